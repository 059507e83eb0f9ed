import datetime as dt
import random

from pyspark.sql import functions as F

from sheetloom.operators import versions as VS

SCHEMA = "drop_id bigint, path string, modified timestamp, received_at timestamp, length bigint, content binary"


def random_drops(seed=7, n=300):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        # One path holds a third of the drops, like a master rate book.
        path = "hot.xlsx" if rnd.random() < 0.34 else f"p{rnd.randrange(20)}.xlsx"
        modified = base + dt.timedelta(hours=rnd.randrange(24 * 60))
        received = modified + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20))
        if rnd.random() < 0.05 and rows:
            received = rows[-1][3]
        content = bytes([rnd.randrange(4)])
        rows.append((i, path, modified, received, len(content), bytearray(content)))
    return rows


def test_late_drops_match_brute_force(spark):
    rows = random_drops()
    got = {r["drop_id"]: (r["newer_drop_id"], r["lag_seconds"]) for r in VS.late_drops(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {}
    for d in rows:
        newer = [e for e in rows if e[1] == d[1] and e[2] > d[2] and e[3] < d[3]]
        if newer:
            best = max(newer, key=lambda e: (e[2], -e[0]))
            want[d[0]] = (best[0], int((d[3] - d[2]).total_seconds() // 1))
    assert got == want and want


def test_previous_version_matches_brute_force(spark):
    rows = random_drops(seed=3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["drop_id"]: r["prev_drop_id"] for r in VS.with_previous(df, ["path"]).collect()}
    want = {}
    for d in rows:
        earlier = [e for e in rows if e[1] == d[1] and (e[2], e[3], e[0]) < (d[2], d[3], d[0])]
        want[d[0]] = max(earlier, key=lambda e: (e[2], e[3], e[0]))[0] if earlier else None
    assert got == want


def test_latest_and_resends(spark):
    rows = random_drops(seed=11, n=120)
    df = spark.createDataFrame(rows, SCHEMA)
    latest = {r["path"]: (r["latest_drop_id"], r["n_drops"], r["n_versions"]) for r in VS.latest_drop_per_path(df).collect()}
    for path in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == path]
        best = max(mine, key=lambda e: (e[2], e[3], e[0]))
        assert latest[path] == (best[0], len(mine), len({bytes(r[5]) for r in mine}))
    groups = {r["first_drop_id"]: (r["n_drops"], r["n_paths"]) for r in VS.resend_groups(df).collect()}
    by_content = {}
    for r in rows:
        by_content.setdefault(bytes(r[5]), []).append(r)
    want = {}
    for members in by_content.values():
        if len(members) >= 2:
            first = min(members, key=lambda e: (e[3], e[0]))
            want[first[0]] = (len(members), len({m[1] for m in members}))
    assert groups == want


def test_version_diff_counts_multisets(spark):
    drops = spark.createDataFrame(
        [
            (1, "a.xlsx", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)),
            (2, "a.xlsx", dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)),
            (3, "a.xlsx", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)),
        ],
        "drop_id bigint, path string, modified timestamp, received_at timestamp",
    )
    bound = spark.createDataFrame(
        [(1, "x", None), (1, "x", None), (1, "y", 1.0), (2, "x", None), (2, "z", 2.0), (2, "z", 2.0)],
        "drop_id bigint, code string, rate double",
    )
    got = sorted(tuple(r) for r in VS.version_diff(bound, drops, ["code", "rate"]).select("drop_id", "prev_drop_id", "n_added", "n_removed").collect())
    assert got == [(2, 1, 2, 2), (3, 2, 0, 3)]
