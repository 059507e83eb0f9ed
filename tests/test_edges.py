"""Stops at awkward places, empty versions, and cells as XML means them."""

import uuid

import pytest
from pyspark.sql import functions as F

from drop_tables import drops_frame, specs
from sheetloom.functions import cells as C
from sheetloom.plans import jobs
from sheetloom.plans.context import Workbooks
from sheetloom.sources import xlsx
from sheetloom.sources.tables import read_if_exists
from test_loads import book
from workbook_builder import build_workbook


def tables_of(spark, folder, books, **columns):
    """A folder with drops, specs and an empty highage table."""
    drops_frame(spark, books, **columns).write.parquet(f"{folder}/workbook_drops.parquet")
    rows = [(s.spec_id, s.sheet, s.header_row, list(s.usecols), list(s.int_cols), s.target, s.read_order, s.write_order) for s in specs()]
    kinds = "spec_id long, sheet string, header_row int, usecols array<int>, int_cols array<int>, target string, read_order int, write_order int"
    spark.createDataFrame(rows, kinds).write.parquet(f"{folder}/load_specs.parquet")
    spark.createDataFrame([], "prod_code string, term long, max_age long").write.parquet(f"{folder}/highage.parquet")
    return folder


def test_good_rows_beside_a_bad_one_are_bound(spark, scratch):
    def spoil(sheets):
        sheets["highage"][4][6] = "old"

    folder = tables_of(spark, scratch, [book(spoil)])
    assert [tuple(r)[2:] for r in jobs.bind_positional(spark, folder).collect()] == [("商品乙", 20, 64)]


def test_prefix_lists_a_drop_that_uses_only_other_sheets(spark, scratch):
    only_notes = build_workbook([("notes", {0: {0: "nothing to load"}})])
    rows = jobs.valid_prefix(spark, tables_of(spark, scratch, [book(), only_notes])).collect()
    assert {r["drop_id"] for r in rows} == {1000, 1001}
    assert all(r["n_rows"] == 0 for r in rows if r["drop_id"] == 1001)


def test_only_a_missing_path_counts_as_no_table(spark, scratch):
    assert read_if_exists(spark, f"{scratch}/none") is None
    with open(f"{scratch}/broken.parquet", "w") as file:
        file.write("made-up text that is no Parquet file")
    with pytest.raises(Exception):
        read_if_exists(spark, f"{scratch}/broken.parquet")


def test_workbooks_are_built_without_running_a_job(spark, scratch):
    drops = drops_frame(spark, [book()]).groupBy("drop_id").agg(F.first("content").alias("content"))
    spark.sparkContext.setJobGroup("building", "")
    Workbooks(drops, specs())
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_text_is_read_as_xml_means_it():
    cell = '<c r="A1" t="inlineStr"><is><t>a\r\nb&#150;&#13;&lt;&amp;lt;</t></is></c>'
    ((_, _, sheet),) = xlsx.decode(build_workbook([("s", {0: {0: ("raw", cell)}})]))
    assert sheet.rows[0][0][1] == "a\nb\x96\r<&lt;"


def test_whole_numbers_near_the_64_bit_limit(spark):
    texts = ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "5.0", "5.5"]
    kind = "struct<kind:string,text:string,raw:string>"
    cells = spark.createDataFrame([((C.NUMBER, t, None),) for t in texts], f"cell {kind}")
    assert [r[0] for r in cells.select(C.is_whole_number(F.col("cell"))).collect()] == [True, False, True, True, False]
