"""Loads up to a bad row, by branch layouts, and after stopped loads, on small made-up books."""

import datetime as dt
import random

import pytest

from drop_tables import drops_frame, specs
from sheetloom.plans import context
from sheetloom.plans import partial_loads as partial
from sheetloom.plans.context import Workbooks
from sheetloom.sources.targets import TargetError
from test_loads import DISCOUNT, HIGHAGE, PRO_LIST, book, make_targets, rows_of
from workbook_builder import build_workbook


def bad_discount(sheets):
    sheets["discount"][5][10] = "x"


def bad_age(sheets):
    sheets["highage"][5][6] = None


def no_products(sheets):
    sheets.pop("pro_list")


def test_rows_before_the_first_bad_one_stay(spark, scratch):
    drops = drops_frame(spark, [book(), book(bad_discount), book(bad_age), book(no_products), b"damaged"])
    targets = make_targets(spark, scratch)
    targets["pro_list"].append(spark.createDataFrame([("earlier",)], "prod_name string"))
    wb = Workbooks(drops, specs(), cache_ranges=True)
    rows = partial.appended_rows(partial.load_until_bad_row(wb, targets, f"{scratch}/stops"), "drop_id").collect()
    wb.close()
    assert sorted((r.drop_id, r.target, r.row_idx) for r in rows) == sorted(
        [(d, "discount", i) for d in (1000, 1002) for i in (4, 5, 6)] + [(1001, "discount", 4)]
        + [(d, "pro_list", i) for d in (1000, 1002) for i in (5, 6, 7)] + [(1000, "highage", 4), (1000, "highage", 5), (1002, "highage", 4)]
    )
    assert rows_of(targets["discount"]) == sorted(DISCOUNT * 2 + DISCOUNT[:1])
    assert rows_of(targets["pro_list"]) == sorted(PRO_LIST * 2 + [("earlier",)])
    assert rows_of(targets["highage"]) == sorted(HIGHAGE + HIGHAGE[:1])
    stops = {tuple(r) for r in spark.read.parquet(f"{scratch}/stops").collect()}
    assert stops == {(1001, "drops/book 1.xlsx", "discount", "K6", "x"), (1002, "drops/book 2.xlsx", "highage", "G6", None)}


START = dt.datetime(2026, 1, 1)
BOOKS = "book_id long, branch string, path string, modified timestamp, length long, content binary"
LAYOUTS = "spec_id long, branch string, target string, valid_from timestamp, sheet string, header_row int, usecols array<int>, int_cols array<int>"


def books_frame(spark, rows):
    return spark.createDataFrame([(i, branch, f"{branch}/{i}.xlsx", START + dt.timedelta(days=day), len(c), bytearray(c)) for i, branch, day, c in rows], BOOKS)


def placed(discount, ages=(), sheet="Rates & more", first=2, column=1):
    """A book whose discount range starts anywhere."""
    table = lambda rows, top, left: {top: {left: "first", left + 4: "last"}} | {top + 1 + n: dict(enumerate(row, left)) for n, row in enumerate(rows)}
    return build_workbook([(sheet, table(discount, first, column)), ("ages", table(ages, 0, 0))])


def layout(spec_id, branch, target, day, sheet, header_row, left):
    width, ints = {"discount": (5, [1, 3, 4]), "highage": (3, [1, 2]), "pro_list": (1, [])}[target]
    return spec_id, branch, target, START + dt.timedelta(days=day), sheet, header_row, [*range(left, left + width)], ints


def test_books_load_by_the_layout_of_their_time(spark, scratch):
    rates, ages = [("A", 1, 0.5, 0, 9), ("A", 1, 0.5, 0, 9)], [("A", 1, 60)]
    layouts = spark.createDataFrame([
        layout(1, "north", "discount", 0, "Rates & more", 2, 1), layout(2, "north", "discount", 10, "Rates & more", 5, 3),
        layout(3, "north", "discount", 10, "wrong", 0, 0), layout(4, "north", "discount", 10, "Rates & more", 5, 3),
        layout(5, "north", "highage", 5, "ages", 0, 0), layout(6, "south", "highage", 0, "ages", 0, 0), layout(7, "south", "discount", 0, "gone", 0, 0),
    ], LAYOUTS)
    books = books_frame(spark, [
        (1, "north", 3, placed(rates, ages)), (2, "north", 10, placed(rates, ages, first=5, column=3)),
        (3, "south", 3, placed(rates, [("A", 1, "old")])), (4, "NORTH", 3, placed(rates, ages)), (5, "north", 3, b"damaged"),
    ])
    targets = make_targets(spark, scratch)
    rows = partial.appended_rows(partial.load_branch_books(books, layouts, targets, f"{scratch}/refused"), "book_id").collect()
    assert sorted((r.book_id, r.target, r.row_idx, r.name, r.term, r.max_age) for r in rows) == [
        (1, "discount", 3, "A", 1, None), (1, "discount", 4, "A", 1, None), (2, "discount", 6, "A", 1, None), (2, "discount", 7, "A", 1, None),
        (2, "highage", 1, "A", 1, 60),
    ]
    assert rows_of(targets["discount"]) == rates * 2 and rows_of(targets["highage"]) == ages and rows_of(targets["pro_list"]) == []
    refused = {(r.book_id, r.target): r.reason for r in spark.read.parquet(f"{scratch}/refused").collect()}
    none = partial.NO_LAYOUT
    assert refused == {
        (1, "pro_list"): none, (1, "highage"): none, (2, "pro_list"): none, (3, "discount"): "missing_sheet", (3, "highage"): "bad_row",
        (3, "pro_list"): none, (4, "discount"): none, (4, "highage"): none, (4, "pro_list"): none, (5, "discount"): "unreadable",
        (5, "highage"): none, (5, "pro_list"): none,
    }


def test_books_are_dealt_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(context, "MANY_BYTES", 0)
    monkeypatch.setattr(context, "TASK_BYTES", 1)
    layouts = spark.createDataFrame([layout(1, "a", "discount", 0, "Rates & more", 2, 1)], LAYOUTS)
    books = books_frame(spark, [(i, "a", 1, placed([("A", 1, 0.5, 0, 9)])) for i in range(9)])
    assert len(partial.branch_ranges(books, layouts, ["discount"]).inputFiles()) > 1


def test_a_layout_must_fit_its_target(spark, scratch):
    wrong = spark.createDataFrame([(*layout(1, "a", "discount", 0, "s", 0, 0)[:6], [1, 2], [1])], LAYOUTS)
    with pytest.raises(TargetError, match="layout 1"):
        partial.load_branch_books(books_frame(spark, [(1, "a", 1, b"")]), wrong, make_targets(spark, scratch), f"{scratch}/refused")


def progress(rows, table, times):
    """The longest stretch of rows that a table holds so many times."""
    n = 0
    while n < len(rows) and None not in (rows[n][1], rows[n][3], rows[n][4]) and table.count(rows[n]) >= times * rows[: n + 1].count(rows[n]):
        n += 1
    return n


def test_stopped_loads_are_completed_once(spark, scratch):
    rng = random.Random(9)
    kinds = [("A", 1, 0.5, 0, 9), ("A", 1, None, 0, 9), (None, 2, 0.5, 0, 9), ("B", 2, 0.25, 10, 19), ("C", 3, 0.1, 0, 9)]
    kinds += [("D", n, 0.5, 0, 9) for n in range(8)]
    contents = {i: [rng.choice(kinds) for _ in range(rng.randrange(0, 12))] for i in range(8)}
    contents[8] = [kinds[0], ("A", None, 0.5, 0, 9), kinds[1]]
    table = [row for i in (0, 1, 2, 8) for row in contents[i][: rng.randrange(1, 12)]] + contents[1]
    layouts = spark.createDataFrame([layout(1, "a", "discount", 0, "Rates & more", 2, 1)], LAYOUTS)
    books = books_frame(spark, [(i, "a", 1, placed(rows)) for i, rows in contents.items()] + [(20, "b", 1, placed(kinds)), (21, "a", 1, b"damaged")])
    target = make_targets(spark, scratch)["discount"]
    target.append(spark.createDataFrame(table, "a string, b long, c double, d long, e long"))
    found = sorted(map(tuple, partial.resume_branch_loads(books, layouts, target).collect()))
    assert found == [(i, len(rows), progress(rows, table, 1), progress(rows, table, 2)) for i, rows in contents.items()]
    missing = [row for i, n_rows, n_loaded, _ in found if i != 8 for row in contents[i][n_loaded:]]
    assert sorted(str(tuple(row)) for row in target.read().collect()) == sorted(map(str, table + missing)) and missing
    partial.resume_branch_loads(books, layouts, target)
    assert target.read().count() == len(table + missing)

