import copy
import uuid

import pytest
from pyspark.sql import functions as F

from drop_tables import drops_frame, specs
from sheetloom.operators import ranges as R
from sheetloom.plans.context import Workbooks
from sheetloom.sources.targets import TableTarget
from workbook_builder import build_workbook, golden_sheets

DISCOUNT = [("A01", 10, 0.015, 100, 499), ("A01", 20, 0.02, 500, 3000000000), ("商品乙", 6, None, -2, 0)]
PRO_LIST = [("A01",), ("A01",), ("O'Neil & Co",)]
HIGHAGE = [("A01", 10, 70), ("商品乙", 20, 64)]


def variant(change=None):
    sheets = copy.deepcopy(golden_sheets())
    if change:
        change(dict(sheets))
    return sheets


def book(change=None, **kw):
    sheets = copy.deepcopy(golden_sheets())
    named = {name: rows for name, rows in sheets}
    if change:
        change(named)
    return build_workbook([(name, named[name]) for name, _ in sheets if name in named], **kw)


def make_targets(spark, scratch, prior=0):
    schemas = {
        "discount": "prod_code string, term bigint, disc_rate double, prem_from bigint, prem_to bigint",
        "pro_list": "prod_name string",
        "highage": "prod_code string, term bigint, max_age bigint",
    }
    out = {}
    for name, schema in schemas.items():
        table = f"{name}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet LOCATION '{scratch}/{table}'")
        out[name] = TableTarget(spark, table)
    return out


def rows_of(target):
    return sorted(tuple(r) for r in target.read().collect())


def test_structural_errors(spark):
    def rename(s):
        s["Highage"] = s.pop("highage")

    def narrow(s):
        for row in s["discount"].values():
            row.pop(11, None)
            row.pop(12, None)

    def title_only(s):
        s["highage"] = {0: {0: "title"}}

    books = [book(rename), book(narrow), book(title_only), b"truncated"]
    wb = Workbooks(drops_frame(spark, books), specs())
    errors = sorted(tuple(r) for r in wb.errors.collect())
    assert errors == [
        (1000, "highage", "missing_sheet"),
        (1001, "discount", "column_out_of_range"),
        (1002, "highage", "header_past_end"),
        (1003, "discount", "unreadable"),
        (1003, "highage", "unreadable"),
        (1003, "pro_list", "unreadable"),
    ]


def test_notes_below_data_and_labels(spark):
    def note(s):
        s["pro_list"][9] = {0: "note"}
        s["highage"][3] = {4: "x", 6: "x"}

    wb = Workbooks(drops_frame(spark, [book(note)]), specs())
    names = [r[0] for r in wb.spec_rows(wb.spec("pro_list"), valid_only=False).orderBy("row_idx").select(
        F.col("v0.text")).collect()]
    assert names == ["A01", "A01", "O'Neil & Co", None, None]
    labels = sorted(tuple(r) for r in R.header_labels(wb.grid, [wb.spec("highage")]).select("drop_id", "col_idx", "label").collect())
    assert labels == [(1000, 4, "x"), (1000, 5, "Unnamed: 5"), (1000, 6, "x.1")]


def test_texts_that_mean_missing_can_be_added(spark):
    def mark(sheets):
        sheets["discount"][4][9], sheets["highage"][5][6], sheets["pro_list"][5][5] = "k. A.", -1, "n/a "

    drops = drops_frame(spark, [book(mark)])
    for na_values, missing in (((), ["A01", "n/a "]), (("k. A.", "-1", "n/a "), ["A01"])):
        wb = Workbooks(drops, specs(), na_values=na_values)
        names = wb.spec_rows(wb.spec("pro_list")).where("v0.text != \"O'Neil & Co\"").select("v0.text").collect()
        assert sorted(r[0] for r in names) == missing
        assert wb.status.where("sheet = 'highage' and valid").count() == (not na_values)
