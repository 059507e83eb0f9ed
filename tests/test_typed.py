"""Types and labels of ranges, on made-up cells that tell the rules apart."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from drop_tables import drops_frame, specs
from sheetloom.operators import analytics as A
from sheetloom.operators.ranges import rename_labels
from sheetloom.operators.specs import LoadSpec
from sheetloom.plans import exports, typed
from sheetloom.plans.context import Workbooks
from test_loads import book
from workbook_builder import build_workbook

DATE = ("date", 46024.5)  # 2026-01-02 12:00


@pytest.mark.parametrize("labels, renamed", [
    (["x", "x", "x.1"], ["x", "x.2", "x.1"]),
    (["term", None, "term", "term"], ["term", "Unnamed: 1", "term.1", "term.2"]),
    ([None, "Unnamed: 0", None], ["Unnamed: 0.1", "Unnamed: 0", "Unnamed: 2"]),
    (["x.1", "x", "x", "x"], ["x.1", "x", "x.2", "x.3"]),
    (["x", " x", "X"], ["x", " x", "X"]),
])
def test_repeated_labels(labels, renamed):
    assert rename_labels(labels, [False] * len(labels)) == renamed


def test_a_number_is_no_text_in_labels():
    assert rename_labels(["2019", "2019", "2019", "2019.1"], [True, False, True, True]) == ["2019", "2019", "2019.1", "2019.1"]


def one_sheet(spark, columns, width=None):
    """Range records of a workbook whose columns hold the given cells."""
    rows = {0: {k: "h" for k in range(len(columns))}} | {r + 1: {k: c[r] for k, c in enumerate(columns)} for r in range(len(columns[0]))}
    spec = LoadSpec(1, "s", 0, tuple(range(len(columns))))
    return Workbooks(drops_frame(spark, [build_workbook([("s", rows), ("007", {0: {0: "x"}})])]), [spec]), spec


def test_labels_left_of_the_range_count(spark):
    from sheetloom.operators.ranges import header_labels

    def repeat(sheets):
        sheets["highage"][3] |= {0: "term", 9: "age"}

    wb = Workbooks(drops_frame(spark, [book(repeat)]), specs())
    found = {r.col_idx: r.label for r in header_labels(wb.grid, wb.specs).where("sheet = 'highage'").collect()}
    assert found == {4: "code", 5: "term.1", 6: "age"}


COLUMNS = [["007", 8, None], ["007", "x", 1.5], [1, "2.5", "NA"], [True, None, False], [DATE, DATE, None], [None, None, ("err", "#N/A")], [True, 1, 2]]


def test_values_take_the_type_of_their_column(spark):
    wb, spec = one_sheet(spark, COLUMNS)
    found = {}
    for row in typed.typed_ranges(wb).orderBy("row_idx").collect():
        values = [row[name] for name, _ in typed.TYPES.values() if row[name] is not None]
        found.setdefault((row.col_idx, row.spark_type), []).append(values)
    noon = dt.datetime(2026, 1, 2, 12)
    assert found == {
        (0, "bigint"): [[7], [8], []], (1, "string"): [["007"], ["x"], ["1.5"]], (2, "double"): [[1.0], [2.5], []],
        (3, "boolean"): [[True], [], [False]], (4, "timestamp"): [[noon], [noon], []], (5, "string"): [[], [], []], (6, "string"): [["TRUE"], ["1"], ["2"]],
    }


def test_doubles_in_shortest_form(spark):
    rng = random.Random(1)
    values = [1e100, 2e23, 5e-324, 1.7976931348623157e308, -0.0, 1e22, *(rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 300) for _ in range(500))]
    table = spark.createDataFrame([(v,) for v in values], "v double").select(A.shortest_double_text(F.col("v")))
    assert [row[0] for row in table.collect()] == [*map(repr, values)]


def test_sheets_named_by_numbers_stay_texts(spark, scratch):
    drops = drops_frame(spark, [build_workbook([("007", {0: {0: "x"}})])])
    assert [r.sheet for r in exports.export_grid(drops, f"{scratch}/grid").collect()] == ["007"]
