"""Give workbooks back to their senders, with the rows marked that cannot load."""

from __future__ import annotations

import shutil
import sys
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.operators import ranges as R
from sheetloom.operators.specs import LoadSpec
from sheetloom.plans.context import spread_files
from sheetloom.sources import tables, xlsx, xlsx_writer
from sheetloom.sources.tables import open_folder, stored
from sheetloom.sources.workbooks import grid_rows, public_cells, read_workbook_files, scan_workbooks

#: Subfolders that written workbooks are spread over.
SUBFOLDERS = 1000


def publish(file, folder: str, name: str) -> str:
    """Copy a finished file to ``folder/name`` so that readers see it whole or not at all.

    It is written under a name that Spark's readers skip, then renamed; a task
    that runs again replaces the file by an equal one.
    """
    store, base = open_folder(f"{folder}/{name}")
    parent, _, last = base.rpartition("/")
    store.create_dir(parent, recursive=True)
    draft = f"{parent}/_{last}-{uuid.uuid4().hex}"
    file.seek(0)
    with store.open_output_stream(draft) as out:
        shutil.copyfileobj(file, out)
    store.move(draft, base)
    return f"{folder}/{name}"


class _Draft:
    """One drop's workbook while its rows arrive."""

    def __init__(self, drop_id: int) -> None:
        self.drop_id, self.n_marked, self.sheet = drop_id, 0, None
        self.file = tempfile.TemporaryFile()
        self.book = xlsx_writer.WorkbookWriter(self.file)

    def add(self, row: dict) -> None:
        if row["sheet_pos"] != self.sheet:
            self.sheet = row["sheet_pos"]
            self.book.start_sheet(row["sheet"], self.sheet)
        cells = [(col, c["kind"], c["text"], c["raw"]) for col, c in enumerate(row["cells"]) if c is not None]
        if row["bad_col"] is not None:
            self.n_marked += 1
            cells.append((row["n_cols"], xlsx.STRING, f"{xlsx.column_letters(row['bad_col'])}{row['row_idx'] + 1}", None))
        self.book.add_row(row["row_idx"], cells)

    def finish(self, sheets: list[dict], folder: str) -> str:
        """Add the sheets without rows and publish the workbook."""
        for sheet in sheets:
            if sheet["n_rows"] == 0:
                self.book.start_sheet(sheet["sheet"], sheet["sheet_pos"])
        self.book.close()
        return publish(self.file, folder, f"{self.drop_id % SUBFOLDERS:03d}/{self.drop_id}.xlsx")


def return_bad_workbooks(drops: DataFrame, specs: list[LoadSpec], folder: str) -> DataFrame:
    """Write each drop with a bad row as a workbook under ``folder``.

    It has the sheets that ``specs`` name.  Each bad row gets one more cell,
    right of all others in its sheet, which names the row's first bad cell, such
    as I17.  Files are named by their drop; a rerun replaces them.  Returns
    ``drop_id``, ``path``, ``sender``, ``file`` and ``n_marked`` of each.

    A task decodes a drop and writes it again row by row, so neither a shuffle
    nor a whole sheet of cells is needed.  Drops without a bad row are dropped
    at their end, when this is known.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draft = None
        for batch in batches:
            found = {"drop_id": [], "path": [], "sender": [], "file": [], "n_marked": []}
            for row in batch.to_pylist():
                if row["row_idx"] is not None:
                    draft = draft or _Draft(row["drop_id"])
                    draft.add(row)
                    continue
                # The file's own record follows its rows.
                if draft is not None and draft.n_marked:
                    file = draft.finish(row["sheets"], folder)
                    for name, value in zip(found, (row["drop_id"], row["path"], row["sender"], file, draft.n_marked)):
                        found[name].append(value)
                draft = None
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.int64() if name in ("drop_id", "n_marked") else pa.string()) for name, values in found.items()], [*found]
            )

    for module in (tables, xlsx, xlsx_writer, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    store, base = open_folder(folder)
    store.create_dir(base, recursive=True)
    scan = scan_workbooks(spread_files(drops), sheets=sorted({s.sheet for s in specs}), keep=("path", "sender"))
    marked = scan.select(
        "drop_id", "path", "sender", "sheet", "sheet_pos", "row_idx", "cells", "n_cols", "sheets", R.leftmost_bad_column(specs).alias("bad_col")
    )
    return stored(marked.mapInArrow(write, "drop_id long, path string, sender string, file string, n_marked long"), "returned-workbooks")


def returned_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all returned workbooks, as a scan of their files gives them."""
    drop_id = F.regexp_extract("path", r"(-?[0-9]+)\.xlsx$", 1).cast("long")
    files = read_workbook_files(spark, folder).withColumn("drop_id", drop_id)
    return grid_rows(scan_workbooks(files)).select("drop_id", "sheet", "row_idx", public_cells(F.col("cells")).alias("cells"))
