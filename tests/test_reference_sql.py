"""Jobs over plain tables compared with their reference SQL run in DuckDB."""

import datetime as dt
import math
import os

import pytest

from sheetloom.operators import analytics, versions
from sheetloom.plans import jobs
from sheetloom.plans.context import read_table


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime):
                v = v.replace(tzinfo=None)
            if isinstance(v, float) and math.isnan(v):
                v = "nan"
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    import duckdb

    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("workbook_drops", "discount", "pro_list", "highage"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con, folder


@pytest.mark.parametrize(
    "sql,job",
    [
        (versions.LATEST_DROP_PER_PATH_SQL, lambda s, d: jobs.latest_drop_per_path(s, d)),
        (versions.LATE_DROPS_SQL, lambda s, d: jobs.late_drops(s, d)),
        (versions.RESEND_GROUPS_SQL, lambda s, d: jobs.resend_groups(s, d)),
        (analytics.TARGET_DUPLICATES_SQL, lambda s, d: jobs.target_duplicates(s, d)),
        (analytics.DISCOUNT_DISTINCT_ROWS_SQL, lambda s, d: analytics.distinct_rows_with_copies(read_table(s, d, "discount"))),
    ],
)
def test_job_matches_reference_sql(spark, duck, sql, job):
    con, folder = duck
    want = normalise(con.execute(sql).fetchall())
    got = normalise(job(spark, folder).collect())
    assert got == want


def test_odd_tables_match_reference_sql(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("workbook_drops", "discount", "pro_list", "highage"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for sql, job in [
        (versions.LATEST_DROP_PER_PATH_SQL, jobs.latest_drop_per_path),
        (versions.LATE_DROPS_SQL, jobs.late_drops),
        (analytics.TARGET_DUPLICATES_SQL, jobs.target_duplicates),
    ]:
        assert normalise(job(spark, folder).collect()) == normalise(con.execute(sql).fetchall())
