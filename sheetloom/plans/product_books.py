"""Write the loaded tables back as workbooks, one for each product, for pricing staff to edit."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetloom.functions import cells as C
from sheetloom.operators import binding as B
from sheetloom.operators.numbering import number_rows
from sheetloom.operators.specs import LoadSpec, spec_by_sheet
from sheetloom.plans import returns
from sheetloom.plans.context import Workbooks
from sheetloom.sources import tables, xlsx, xlsx_writer
from sheetloom.sources.tables import stored
from sheetloom.sources.workbooks import read_workbook_files

CODE = "prod_code"
PRODUCTS = "pro_list"


def _cell(name: str, data_type: T.DataType) -> Column:
    """A table value as the cell that loads as the same value; null for a blank one."""
    value = F.col(name)
    if isinstance(data_type, T.StringType):
        return F.when(value.isNotNull(), F.struct(F.lit(xlsx.STRING).alias("kind"), value.alias("text")))
    finite = value.isNotNull() & (F.abs(value.cast("double")) < float("inf"))
    return F.when(finite, F.struct(F.lit(xlsx.NUMBER).alias("kind"), value.cast("string").alias("text")))


def _product_rows(table: DataFrame, spec: LoadSpec, sheet_no: int) -> DataFrame:
    """The rows of one table with the workbook of their product that they go to."""
    rows = table.where(F.col(CODE).isNotNull() & ~C.is_marker(F.col(CODE)))
    room = xlsx_writer.MAX_ROWS - spec.header_row - 1
    cells = F.array(*(_cell(field.name, field.dataType) for field in table.schema))
    # The order within a product does not matter, but it lets many tasks share one.
    spread = F.xxhash64(*table.columns).alias("spread")
    placed = number_rows(rows.select(CODE, spread, cells.alias("cells")), [CODE], ["spread"], "place", "n_rows")
    return placed.select(CODE, F.floor(F.col("place") / room).alias("book"), F.lit(sheet_no).alias("sheet_no"), "cells")


def write_product_workbooks(loaded: dict[str, DataFrame], specs: list[LoadSpec], folder: str) -> DataFrame:
    """Write a workbook for each product of the ``loaded`` tables (by target name).

    The rows stand where ``specs`` has the ranges of the tables, below a header
    of their column names; the range ``pro_list`` holds the product itself.  Codes
    compare exactly; null codes and texts that load as missing get no workbook.
    A product with more rows than a sheet can have gets further workbooks, which
    different tasks write.  Files are named by a digest of the code, so a rerun
    replaces them.  Returns ``prod_code``, ``book`` (from 0) and ``file``.
    """
    layout = [(spec, [field.name for field in loaded[spec.target].schema] if spec.target in loaded else ["prod_name"]) for spec in specs]
    rows = [_product_rows(loaded[spec.target], spec, n) for n, spec in enumerate(specs) if spec.target in loaded]
    file = F.concat(F.substring(F.sha2(CODE, 256), 1, 3), F.lit("/"), F.sha2(CODE, 256), F.lit("-"), F.col("book").cast("string"), F.lit(".xlsx"))
    dealt = reduce(DataFrame.unionByName, rows).withColumn("file", file).repartition("file").sortWithinPartitions("file", "sheet_no")

    def finish(draft: xlsx_writer.WorkbookWriter, data, row: dict, done: int) -> None:
        """Begin the sheets after number ``done`` that have no rows, then publish."""
        for n in range(done + 1, len(layout)):
            begin(draft, n, row)
        draft.close()
        returns.publish(data, folder, row["file"])

    def begin(draft: xlsx_writer.WorkbookWriter, n: int, row: dict) -> None:
        spec, names = layout[n]
        draft.start_sheet(spec.sheet, n)
        draft.add_row(spec.header_row, [(col, xlsx.STRING, name, None) for col, name in sorted(zip(spec.usecols, names))])
        if spec.target == PRODUCTS:
            draft.add_row(spec.header_row + 1, [(spec.usecols[0], xlsx.STRING, row[CODE], None)])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draft = data = last = None
        sheet = at = -1
        for batch in batches:
            written = []
            for row in batch.to_pylist():
                if last is None or row["file"] != last["file"]:
                    if last is not None:
                        finish(draft, data, last, sheet)
                        written.append(last)
                    data, sheet = tempfile.TemporaryFile(), -1
                    draft = xlsx_writer.WorkbookWriter(data)
                while sheet < row["sheet_no"]:
                    sheet += 1
                    begin(draft, sheet, row)
                    at = layout[sheet][0].header_row
                at, last = at + 1, row
                cells = sorted((col, cell["kind"], cell["text"], None) for col, cell in zip(layout[sheet][0].usecols, row["cells"]) if cell)
                draft.add_row(at, cells)
            yield listed(written)
        if last is not None:
            finish(draft, data, last, sheet)
            yield listed([last])

    def listed(rows: list[dict]) -> pa.RecordBatch:
        types = {CODE: pa.string(), "book": pa.int64(), "file": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], kind) for name, kind in types.items()], [*types])

    for module in (tables, xlsx, xlsx_writer, returns, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    store, base = tables.open_folder(folder)
    store.create_dir(base, recursive=True)
    return stored(dealt.mapInArrow(write, f"{CODE} string, book long, file string"), "product-workbooks")


def read_product_workbooks(spark: SparkSession, folder: str, loaded: dict[str, DataFrame], specs: list[LoadSpec]) -> dict[str, DataFrame]:
    """The distinct rows that a load of the written workbooks gives, with ``n_copies``."""
    files = read_workbook_files(spark, folder)
    read = {}
    for target, table in loaded.items():
        spec = spec_by_sheet(specs, next(s.sheet for s in specs if s.target == target))
        rows = B.bind_positional(Workbooks(files, [spec]).spec_rows(spec), spec, list(table.schema))
        read[target] = rows.groupBy(*rows.columns).agg(F.count("*").alias("n_copies"))
    return read
