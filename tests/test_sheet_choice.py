"""Range jobs decode only the specs' sheets; inventory jobs decode all."""

import io
import zipfile

from pyspark.sql import functions as F

from drop_tables import drops_frame, specs
from sheetloom.plans.context import Workbooks
from workbook_builder import build_workbook, golden_sheets


def sheet_rows(wb):
    return {r["sheet"]: r["n"] for r in wb.grid.groupBy("sheet").agg(F.count(F.lit(1)).alias("n")).collect()}


def listed(wb):
    (row,) = wb.files.collect()
    return {s["sheet"]: s["n_rows"] for s in row["sheets"]}


def test_spec_sheets_only_by_default(spark):
    drops = drops_frame(spark, [build_workbook(golden_sheets())])
    ranges_only = Workbooks(drops, specs())
    everything = Workbooks(drops, specs(), all_sheets=True)

    assert set(sheet_rows(ranges_only)) == {"discount", "highage", "pro_list"}
    assert "notes" in sheet_rows(everything)
    # Skipped sheets are still listed by name, with unknown extent.
    assert listed(ranges_only)["notes"] is None
    assert listed(everything)["notes"] == 2
    for name in ("discount", "highage", "pro_list"):
        assert listed(ranges_only)[name] == listed(everything)[name]
        assert sheet_rows(ranges_only)[name] == sheet_rows(everything)[name]
    assert ranges_only.ranges.exceptAll(everything.ranges).count() == 0
    assert everything.ranges.exceptAll(ranges_only.ranges).count() == 0


def test_damage_in_any_sheet_makes_the_file_unreadable(spark):
    content = bytearray(build_workbook(golden_sheets()))
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        part = book.getinfo("xl/worksheets/sheet4.xml")  # the notes, which no range needs
    # Deliberately corrupted for the test.
    content[part.header_offset + 30 + len(part.filename) + part.compress_size // 2] ^= 0xFF
    drops = drops_frame(spark, [bytes(content)])
    for all_sheets in (False, True):
        wb = Workbooks(drops, specs(), all_sheets=all_sheets)
        assert {r["error"] for r in wb.errors.collect()} == {"unreadable"}
        assert wb.grid.count() == 0
