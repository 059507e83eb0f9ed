"""Bands, periods and prices against brute force over small made-up tables."""

import datetime as dt
import math
import random
import re

import pytest

from sheetloom.operators.bands import HIGHEST, applying_bands, separate_bands
from sheetloom.operators.numbering import number_rows
from sheetloom.plans import pricing
from test_edges import tables_of
from test_loads import book

LOWEST = -HIGHEST - 1
BANDS = "k string, low long, high long, value double, n long"
ROWS = "prod_code string, term long, disc_rate double, prem_from long, prem_to long"


def made_up_bands(seed, n):
    rng = random.Random(seed)
    ends = [LOWEST, LOWEST + 1, -1, 0, 1, HIGHEST - 1, HIGHEST, *range(-20, 200, 7), *(rng.randrange(-(1 << 40), 1 << 40) for _ in range(5))]
    # One key has most of the bands; some bands are reversed or repeat.
    rows = [(rng.choice("aaaab"), rng.choice(ends), rng.choice(ends), rng.choice([None, 0.5, rng.random()]), rng.choice([1, 3])) for _ in range(n)]
    return rows + rows[:5] + [(None, 0, 9, 1.0, 1)]


def held(bands, key, at):
    here = [b for b in bands if b[0] == key and b[1] <= at <= b[2]]
    values = [b[3] for b in here if b[3] is not None]
    return sum(b[4] for b in here), min(values, default=None), max(values, default=None)


def joins(df):
    return set(re.findall(r"\w+Join\b", df._jdf.queryExecution().executedPlan().toString()))


def test_points_and_bands_are_not_broadcast(spark):
    bands = spark.createDataFrame(made_up_bands(3, 20), BANDS)
    points = spark.createDataFrame([("a", 5), ("b", 7)], "k string, at long")
    assert joins(applying_bands(points, bands, ["k"], "at")) == {"SortMergeJoin"}


def test_ends_of_bands_are_not_broadcast(spark):
    assert joins(separate_bands(spark.createDataFrame(made_up_bands(4, 20), BANDS), ["k"])) == {"SortMergeJoin"}


@pytest.mark.parametrize("seed", [1, 2])
def test_separate_bands_hold_what_applies(spark, seed):
    bands = made_up_bands(seed, 60)
    found = sorted(tuple(row) for row in separate_bands(spark.createDataFrame(bands, BANDS), ["k"]).select("k", "low", "high", "n", "min_value", "max_value").collect())
    for key, low, high, *rest in found:
        assert low <= high
        assert {held(bands, key, at) for at in (low, high, (low + high) // 2)} == {tuple(rest)}
    # Every end of a band starts or ends a result, and nothing in between is missing.
    for key in "ab":
        edges = sorted({e for b in bands if b[0] == key and b[1] <= b[2] for e in (b[1], b[2] + 1)})
        expected = [(key, a, b - 1) for a, b in zip(edges, edges[1:]) if held(bands, key, a)[0]]
        assert [row[:3] for row in found if row[0] == key] == expected


def test_points_meet_their_bands(spark):
    bands = made_up_bands(3, 80)
    points = [(key, at) for key in ("a", "b", "c", None) for at in (LOWEST, -3, 0, 17, 70, HIGHEST, None)]
    found = applying_bands(spark.createDataFrame(points * 2, "k string, at long"), spark.createDataFrame(bands, BANDS), ["k"], "at").collect()
    expected = {(k, at, *held(bands, k, at)) for k, at in points if k and at is not None}
    assert {tuple(row) for row in found} == {row for row in expected if row[2]} and len(found) == len({(r.k, r.at) for r in found})


def test_rows_are_numbered_across_tasks(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["x"] * 6 + ["y", None]), rng.randrange(300), i) for i in range(900)]
    table = spark.createDataFrame(rows, "g string, v long, position string")
    found = number_rows(table.repartition(7), ["g"], ["v", "position"], "place", "size").collect()
    for group in ("x", "y", None):
        mine = sorted((r.place, r.v, r.position) for r in found if r.g == group)
        assert [r[0] for r in mine] == [*range(len(mine))] and {r.size for r in found if r.g == group} == {len(mine)}
        assert [r[1:] for r in mine] == sorted((v, str(i)) for g, v, i in rows if g == group)
    assert sorted(r.place for r in number_rows(table, [], ["v"], "place", "size").collect()) == [*range(900)]
    assert number_rows(table.limit(0), [], ["v"], "place", "size").collect() == []


def price_tables(spark, folder, orders, discount, highage):
    schemas = {"orders": "o_orderkey long, o_totalprice double", "discount": ROWS, "highage": "prod_code string, term long, max_age long"}
    for (name, schema), rows in zip(schemas.items(), (orders, discount, highage)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_policies_equal_reference_sql_with_a_hot_product(spark, scratch):
    import duckdb

    rng = random.Random(6)
    discount = [(rng.choice(["hot"] * 5 + ["p", "P ", None]), rng.choice([1, 10]), rng.choice([None, 0.1, 0.2]), low, low + rng.randrange(-5, 300))
                for low in (rng.randrange(0, 900) for _ in range(200))]
    discount += discount[:20]
    prices = [None, math.nan, math.inf, 1e19, -1e19, -15.5, 0.0, 9.99, 10.0, *(rng.random() * 12_000 for _ in range(300))]
    orders = [(key - 7, price) for key, price in enumerate(prices)]
    folder = price_tables(spark, scratch, orders, discount, [("hot", 1, 60), ("hot", 1, 70), (None, 1, 99), ("p", 10, 5)])
    con = duckdb.connect()
    for name in ("orders", "discount", "highage"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    expected = con.execute(pricing.PRICE_POLICIES_SQL).fetchall()
    assert sorted(map(tuple, pricing.price_policies(spark, folder).collect())) == sorted(expected)


def test_policies_without_discount_rows(spark, scratch):
    folder = price_tables(spark, scratch, [(5, 123.0)], [(None, 1, 0.1, 0, 9)], [])
    assert [tuple(row) for row in pricing.price_policies(spark, folder).collect()] == [(5, None, None, 12, 0, None, None, None)]


def test_codes_of_one_product_are_merged(spark):
    rows = [("ａ01", 1, 0.1, 0, 9), (" A01 ", 1, 0.3, 5, 20), ("a01", 1, None, 5, 20), ("A01", 2, 0.1, 0, 9), ("　", 1, 0.1, 0, 9), (None, 1, 0.1, 0, 9)]
    found = sorted(map(tuple, pricing.merge_discounts(spark.createDataFrame(rows, ROWS)).collect()))
    assert found == [("A01", 1, 0, 4, 1, 0.1, 0.1), ("A01", 1, 5, 9, 3, 0.1, 0.3), ("A01", 1, 10, 20, 2, 0.3, 0.3), ("A01", 2, 0, 9, 1, 0.1, 0.1)]


def test_periods_equal_brute_force(spark):
    rng, start = random.Random(8), dt.datetime(2026, 1, 1)
    # Most drops are versions of one path; some versions have no rows or equal times.
    versions = [(i, rng.choice(["hot"] * 5 + ["b"]), start + dt.timedelta(days=rng.randrange(40)), start + dt.timedelta(days=50 + rng.randrange(3))) for i in range(60)]
    entries = [("A", 1, 0.5, 0, 9), ("A", 1, None, 0, 9), (None, 1, 0.5, 0, 9)]
    rows = [(v[0], *e) for v in versions if rng.random() < 0.9 for e in entries if rng.random() < 0.7 for _ in range(rng.choice([1, 2]))]
    found = pricing.entry_periods(
        spark.createDataFrame(versions, "drop_id long, path string, modified timestamp, received_at timestamp"), spark.createDataFrame(rows, f"drop_id long, {ROWS}")
    )
    expected = []
    for path in ("hot", "b"):
        mine = sorted((v[2], v[3], v[0]) for v in versions if v[1] == path)
        for entry in entries:
            first = None
            for n, (modified, _, drop_id) in enumerate([*mine, (None, None, None)]):
                there = (drop_id, *entry) in rows
                if there and first is None:
                    first = n
                if not there and first is not None:
                    expected.append((path, *entry, mine[first][2], mine[first][0], modified))
                    first = None
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


@pytest.fixture(scope="module")
def three_versions(spark, tmp_path_factory):
    """A row changes, then comes back; an invalid version in between does not count."""

    def changed(sheets):
        sheets["discount"][4][9] = 0.5

    def broken(sheets):
        sheets["discount"][4][8] = "many"

    return tables_of(spark, str(tmp_path_factory.mktemp("tables")), [book(), book(changed), book(broken), book()], paths=dict.fromkeys(range(4), "a.xlsx"))


def test_history_of_a_workbook(spark, three_versions):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    found = [tuple(r) for r in pricing.discount_history(spark, three_versions).where("prod_code = 'A01' and term = 10").collect()]
    entry = lambda rate: ("a.xlsx", "A01", 10, rate, 100, 499)
    assert sorted(found) == [(*entry(0.015), 1000, day(0), day(1)), (*entry(0.015), 1003, day(3), None), (*entry(0.5), 1001, day(1), day(3))]


def test_book_of_the_newest_workbooks(spark, three_versions):
    found = sorted(map(tuple, pricing.discount_book(spark, three_versions).collect()))
    assert found == [("A01", 10, 100, 499, 1, 0.015, 0.015), ("A01", 20, 500, 3000000000, 1, 0.02, 0.02), ("商品乙", 6, -2, 0, 1, None, None)]
