"""Spark scan of dropped workbooks into grid rows.

``scan_workbooks`` turns a DataFrame of workbook files (one row per file, with
its bytes) into *scan records*, decoding every file once, in parallel, inside
``mapInArrow`` tasks.  A file is never split: it is decoded whole by the task
that holds its row, and the partitioning of the input decides the parallelism.

There are two kinds of scan record, told apart by ``row_idx``:

* a **grid row** (``row_idx`` set): one per sheet row from the A1 row down to
  the last row holding a non-blank cell.  ``cells[i]`` is column ``i`` up to
  the row's last non-blank cell, null where the column holds no value (a
  blank); rows without cells have an empty array.  ``public_cells`` gives
  the public shape, with blanks spelled out.
  ``n_rows`` and ``n_cols`` repeat the sheet's used extent on every row, so a
  range can be checked against its sheet without a join.
* a **file record** (``row_idx`` null): exactly one per input file.  ``sheets``
  lists the workbook's sheets in workbook order with their extents; ``error``
  is set, and ``sheets`` null, when the file does not open as a workbook.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetloom.sources import xlsx

CELL_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

FORMULA_TYPE = T.StructType(
    [T.StructField("col", T.IntegerType()), T.StructField("formula", T.StringType())]
)

SHEET_TYPE = T.StructType(
    [
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("n_cols", T.IntegerType()),
    ]
)

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(CELL_TYPE)),
        T.StructField("formulas", T.ArrayType(FORMULA_TYPE)),
        T.StructField("n_rows", T.IntegerType()),
        T.StructField("n_cols", T.IntegerType()),
        T.StructField("sheets", T.ArrayType(SHEET_TYPE)),
        T.StructField("error", T.StringType()),
    ]
)

# Public shape of a grid row: a cell is its kind and text only.
GRID_CELLS_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())])
)

_ARROW_CELL = pa.struct([("kind", pa.string()), ("text", pa.string()), ("raw", pa.string())])
_ARROW_FORMULA = pa.struct([("col", pa.int32()), ("formula", pa.string())])
_ARROW_SHEET = pa.struct(
    [("sheet", pa.string()), ("sheet_pos", pa.int32()), ("n_rows", pa.int32()), ("n_cols", pa.int32())]
)
_ARROW_SCHEMA = pa.schema(
    [
        ("drop_id", pa.int64()),
        ("sheet", pa.string()),
        ("sheet_pos", pa.int32()),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(_ARROW_CELL)),
        ("formulas", pa.list_(_ARROW_FORMULA)),
        ("n_rows", pa.int32()),
        ("n_cols", pa.int32()),
        ("sheets", pa.list_(_ARROW_SHEET)),
        ("error", pa.string()),
    ]
)

_ROWS_PER_BATCH = 8192
_CELLS_PER_BATCH = 1 << 20


class CorruptWorkbookError(RuntimeError):
    """A workbook could not be decoded and the scan was asked to fail."""


def _repeated(value, kind: pa.DataType, n: int) -> pa.Array:
    return pa.array([value], kind).take(pa.array(np.zeros(n, np.int64)))


def _batch(n: int, values: dict, kept: dict[pa.Field, object]) -> pa.RecordBatch:
    """``n`` scan records: columns that are arrays, values that all of them share, else nulls."""
    schema = pa.schema([*_ARROW_SCHEMA, *kept])
    given = [*(values.get(field.name) for field in _ARROW_SCHEMA), *kept.values()]
    columns = [value if isinstance(value, pa.Array) else _repeated(value, field.type, n) for field, value in zip(schema, given)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _grid_batches(data: xlsx.SheetData, start: int, end: int, shared: dict, kept: dict) -> Iterator[pa.RecordBatch]:
    """Grid rows from ``start`` up to ``end``, made column by column.

    Columns between a row's cells that the sheet does not store are null
    elements, not blank structs: half of a typical grid is such padding, and a
    null element costs a bit where a struct costs its three fields.  Readers
    treat a null cell as blank.
    """
    rows, cols, kinds, texts, raws = data.cells
    by_row = data.formulas_by_row()
    inside = slice(*np.searchsorted(rows, [start, end]))
    widths = np.zeros(end - start, np.int64)
    widths[rows[inside] - start] = cols[inside] + 1  # a row's last cell counts
    offsets = np.append(0, np.cumsum(widths))
    names = pa.array(xlsx.KINDS, pa.string())
    at = 0
    while at < end - start:
        most = int(np.searchsorted(offsets, offsets[at] + _CELLS_PER_BATCH, "right")) - 1
        to = min(at + _ROWS_PER_BATCH, max(at + 1, most), end - start)
        a, b = np.searchsorted(rows, [start + at, start + to])
        stored = np.full(offsets[to] - offsets[at], -1)
        stored[offsets[rows[a:b] - start] - offsets[at] + cols[a:b]] = np.arange(a, b)
        absent = stored < 0
        place = pa.array(stored, mask=absent)
        cells = pa.StructArray.from_arrays(
            [names.take(pa.array(kinds).take(place)), texts.take(place), raws.take(place)], fields=list(_ARROW_CELL), mask=pa.array(absent)
        )
        formulas = [sorted(by_row[row]) if row in by_row else None for row in range(start + at, start + to)] if by_row else None
        yield _batch(
            to - at,
            shared
            | {
                "row_idx": pa.array(np.arange(start + at, start + to), pa.int32()),
                "cells": pa.ListArray.from_arrays(pa.array(offsets[at : to + 1] - offsets[at], pa.int32()), cells),
                "formulas": formulas and pa.array(formulas, pa.list_(_ARROW_FORMULA)),
            },
            kept,
        )
        at = to


def _decoder(wanted_sheets, fail_on_corrupt, files_only=False, keep=()):
    wanted = frozenset(wanted_sheets) if wanted_sheets else None

    def decode_batches(batches):
        for batch in batches:
            ids = batch.column("drop_id").to_pylist()
            contents = batch.column("content")
            paths = batch.column("path").to_pylist() if "path" in batch.schema.names else [None] * len(ids)
            for i, drop_id in enumerate(ids):
                content = contents[i].as_py()
                kept = {batch.schema.field(name): batch.column(name)[i].as_py() for name in keep}
                try:
                    if content is None:
                        raise xlsx.WorkbookError("no content")
                    sheets = xlsx.decode(content, wanted)
                except xlsx.WorkbookError as exc:
                    if fail_on_corrupt:
                        raise CorruptWorkbookError(f"cannot open workbook {paths[i] or drop_id}: {exc}") from exc
                    yield _batch(1, {"drop_id": drop_id, "cells": [], "error": str(exc)}, kept)
                else:
                    summary = []
                    for name, pos, data in sheets:
                        if data is None:
                            summary.append({"sheet": name, "sheet_pos": pos, "n_rows": None, "n_cols": None})
                            continue
                        n_rows, n_cols = data.n_rows, data.n_cols
                        summary.append({"sheet": name, "sheet_pos": pos, "n_rows": n_rows, "n_cols": n_cols})
                        if files_only:
                            continue
                        shared = {"drop_id": drop_id, "sheet": name, "sheet_pos": pos, "n_rows": n_rows, "n_cols": n_cols}
                        for part in data.parts():
                            yield from _grid_batches(*part, shared, kept)
                    yield _batch(1, {"drop_id": drop_id, "cells": [], "sheets": summary}, kept)
                del content
            del batch, contents  # before the next files arrive

    return decode_batches


def scan_workbooks(
    files: DataFrame,
    sheets: list[str] | None = None,
    fail_on_corrupt: bool = False,
    files_only: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode each workbook of ``files`` into scan records (see module doc).

    ``files`` needs ``drop_id`` (bigint) and ``content`` (binary); a ``path``
    column, when present, names the file in errors.  ``sheets`` restricts
    decoding to those sheet names (other sheets are still listed, with unknown
    extent).  With ``fail_on_corrupt`` a file that does not open stops the job
    with an error naming its path; otherwise it yields a file record with
    ``error`` set.  With ``files_only`` only the file records are emitted
    (sheets are still parsed for their extents), for jobs that check or list
    sheets without reading cells.  The columns of ``files`` that ``keep`` names
    are repeated on each record, which spares a join with the decoded rows.
    """
    # The decoder travels with the task by value, so executors need not have
    # this package installed.
    cloudpickle.register_pickle_by_value(xlsx)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cols = dict.fromkeys(["drop_id", "content", *(["path"] if "path" in files.columns else []), *keep])
    schema = T.StructType([*SCAN_SCHEMA.fields, *(files.schema[name] for name in keep)])
    return files.select(*cols).mapInArrow(_decoder(sheets, fail_on_corrupt, files_only, keep), schema)


def grid_rows(scan: DataFrame) -> DataFrame:
    """Grid rows of a scan."""
    return scan.filter(F.col("row_idx").isNotNull())


def file_records(scan: DataFrame) -> DataFrame:
    """One record per scanned file: its sheet list, or its error."""
    return scan.filter(F.col("row_idx").isNull()).select("drop_id", "sheets", "error")


def read_saved_scan(spark: SparkSession, path: str) -> DataFrame:
    """A scan written by ``plans.exports.save_scan``, as ``scan_workbooks`` gives it.

    The folder is partitioned by sheet, null for file records, so a filter on
    the sheet prunes it to that sheet's files.
    """
    return spark.read.schema(SCAN_SCHEMA).parquet(path).select(*SCAN_SCHEMA.names)


def public_cells(cells: Column) -> Column:
    """Cells reduced to their kind and text; unstored cells become blanks."""
    return F.transform(
        cells,
        lambda c: F.struct(F.coalesce(c["kind"], F.lit(xlsx.BLANK)).alias("kind"), c["text"].alias("text")),
    )


def read_workbook_files(spark: SparkSession, paths: str | list[str], glob: str = "*.xlsx") -> DataFrame:
    """Workbook files of a folder or glob, shaped like the drop table.

    ``drop_id`` is a 64-bit hash of the path, ``modified`` and
    ``received_at`` the file's modification time, ``sender`` null.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return files.select(
        F.xxhash64("path").alias("drop_id"),
        F.col("path"),
        F.col("modificationTime").alias("modified"),
        F.col("modificationTime").alias("received_at"),
        F.col("length"),
        F.col("content"),
        F.lit(None).cast("string").alias("sender"),
    )
