"""Versions of workbook paths: newest, late, resent, consecutive differences.

Ordering drops within a path needs "the rows before this one".  A single
window over the path would put every drop of a hot path (the master rate
book can carry a large share of all drops) into one task, so the prefix is
computed in two levels: a window within (path, day bucket), and a running
maximum over the per-bucket summaries of the path, which has one row per
day rather than one per drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLS = ("modified", "received_at", "drop_id")


def prefix_max(
    df: DataFrame,
    group: list[str],
    order: Column,
    value: Column,
    bucket: Column,
    out: str,
    strict_ties: bool = False,
) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows of the same group.

    "Earlier" means a smaller ``order``.  ``bucket`` must not decrease as
    ``order`` grows (a day of the ordering timestamp, say); it splits hot
    groups across tasks.  With ``strict_ties`` rows with an equal ``order``
    are not earlier (``order`` must then be numeric); otherwise ``order``
    must be unique within the group.
    """
    df = df.withColumn("_order", order).withColumn("_value", value).withColumn("_bucket", bucket)
    w = Window.partitionBy(*group, "_bucket").orderBy("_order")
    frame = w.rangeBetween(Window.unboundedPreceding, -1) if strict_ties else w.rowsBetween(Window.unboundedPreceding, -1)
    within = df.withColumn("_within", F.max("_value").over(frame))
    per_bucket = df.groupBy(*group, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*group, "_bucket", F.max("_bucket_max").over(running).alias("_before"))
    joined = within.join(before, [*group, "_bucket"], "left")
    return joined.withColumn(out, F.greatest("_within", "_before")).drop("_order", "_value", "_bucket", "_within", "_before")


def with_previous(drops: DataFrame, group: list[str]) -> DataFrame:
    """Add ``prev_drop_id``: the drop before each drop of its group.

    Drops are ordered by modified, then received_at, then drop_id.
    """
    key = F.struct(*[F.col(c) for c in ORDER_COLS])
    out = prefix_max(drops, group, key, key, F.to_date("modified"), "_prev")
    return out.withColumn("prev_drop_id", F.col("_prev.drop_id")).drop("_prev")


def content_digest(content: Column) -> Column:
    """SHA-256 of the file bytes, standing for the bytes in comparisons."""
    return F.sha2(content, 256)


def latest_drop_per_path(drops: DataFrame) -> DataFrame:
    """Newest version of each path, with its drop and content counts."""
    best = F.max(F.struct(*[F.col(c) for c in ORDER_COLS]))
    return drops.groupBy("path").agg(
        best.alias("best"),
        F.count(F.lit(1)).alias("n_drops"),
        F.count_distinct(content_digest(F.col("content")), F.col("length")).alias("n_versions"),
    ).select(
        "path",
        F.col("best.drop_id").alias("latest_drop_id"),
        F.col("best.modified").alias("latest_modified"),
        "n_drops",
        "n_versions",
    )


def late_drops(drops: DataFrame) -> DataFrame:
    """Drops that arrived after a newer version of the same path had arrived.

    A drop is late when some drop of its path has a strictly greater
    ``modified`` and a strictly smaller ``received_at``; ``newer_drop_id`` is
    the one with the greatest ``modified`` (ties: smaller id).
    """
    meta = drops.select("drop_id", "path", "modified", "received_at")
    value = F.struct(F.col("modified").alias("modified"), (-F.col("drop_id")).alias("neg_id"))
    flagged = prefix_max(
        meta, ["path"], F.unix_micros("received_at"), value, F.to_date("received_at"), "_newest", strict_ties=True
    )
    late = flagged.filter(F.col("_newest.modified") > F.col("modified"))
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("modified")) / F.lit(1_000_000))
    return late.select(
        "drop_id",
        "path",
        (-F.col("_newest.neg_id")).alias("newer_drop_id"),
        lag.cast("bigint").alias("lag_seconds"),
    )


def resend_groups(drops: DataFrame) -> DataFrame:
    """Groups of two or more drops with byte-identical files."""
    first = F.min(F.struct("received_at", "drop_id"))
    return (
        drops.groupBy(content_digest(F.col("content")).alias("digest"), "length")
        .agg(
            first.alias("first"),
            F.count(F.lit(1)).alias("n_drops"),
            F.count_distinct("path").alias("n_paths"),
        )
        .filter(F.col("n_drops") >= 2)
        .select(F.col("first.drop_id").alias("first_drop_id"), "n_drops", "n_paths", "length")
    )


def version_diff(bound: DataFrame, valid_drops: DataFrame, value_cols: list[str]) -> DataFrame:
    """Rows added and removed between consecutive valid versions of a path.

    ``bound`` holds the rows of each drop (``drop_id`` plus ``value_cols``);
    ``valid_drops`` the drops to order (``drop_id``, ``path``, ``modified``,
    ``received_at``).  Rows compare as multisets, nulls equal to nulls.
    """
    ordered = with_previous(valid_drops, ["path"]).filter(F.col("prev_drop_id").isNotNull())
    pairs = ordered.select("path", "drop_id", "prev_drop_id")
    counts = bound.groupBy("drop_id", *value_cols).agg(F.count(F.lit(1)).alias("n"))
    # A drop's rows are new in its own comparison and old in that of the next version.
    roles = pairs.select(F.col("drop_id").alias("of"), "drop_id", F.lit(1).alias("sign")).union(
        pairs.select(F.col("prev_drop_id"), "drop_id", F.lit(-1))
    )
    placed = counts.withColumnRenamed("drop_id", "of").join(roles, "of")
    diffs = (
        placed.groupBy("drop_id", *value_cols)
        .agg(F.sum(F.col("n") * F.col("sign")).alias("more"))
        .groupBy("drop_id")
        .agg(F.sum(F.greatest("more", F.lit(0))).alias("n_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("n_removed"))
    )
    return pairs.join(diffs, "drop_id", "left").select(
        "path",
        "drop_id",
        "prev_drop_id",
        F.coalesce("n_added", F.lit(0)).cast("bigint").alias("n_added"),
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
    )


def header_drift(labels: DataFrame, drops: DataFrame) -> DataFrame:
    """Header labels that changed from the previous version of a path.

    ``labels`` has ``drop_id``, ``sheet``, ``col_idx``, ``label`` for drops
    whose range reads; ``drops`` has the drop metadata.  Versions are ordered
    per path and sheet among the drops that have labels for that sheet.
    """
    having = labels.select("drop_id", "sheet").distinct().join(drops.select("drop_id", *ORDER_COLS[:2], "path"), "drop_id")
    ordered = with_previous(having, ["path", "sheet"]).filter(F.col("prev_drop_id").isNotNull())
    pairs = ordered.select("drop_id", "sheet", "prev_drop_id")
    new = labels.join(pairs.select("drop_id", "sheet"), ["drop_id", "sheet"]).select(
        "drop_id", "sheet", "col_idx", F.col("label").alias("new_label"), F.lit(None).cast("string").alias("old_label")
    )
    old = labels.join(
        pairs.select(F.col("prev_drop_id").alias("drop_id"), "sheet", F.col("drop_id").alias("next_id")), ["drop_id", "sheet"]
    ).select(
        F.col("next_id").alias("drop_id"), "sheet", "col_idx", F.lit(None).cast("string").alias("new_label"), F.col("label").alias("old_label")
    )
    merged = new.unionByName(old).groupBy("drop_id", "sheet", "col_idx").agg(
        F.max("old_label").alias("old_label"), F.max("new_label").alias("new_label")
    )
    return merged.filter(~F.col("old_label").eqNullSafe(F.col("new_label"))).select(
        "drop_id", "sheet", "col_idx", "old_label", "new_label"
    )


# Reference SQL (DuckDB dialect) over the drop table, stating what the jobs
# above return; the tests compare the jobs with it.

LATEST_DROP_PER_PATH_SQL = """
SELECT path,
       arg_max(drop_id, (modified, received_at, drop_id)) AS latest_drop_id,
       CAST(max(modified) AS TIMESTAMP) AS latest_modified,
       count(*) AS n_drops,
       count(DISTINCT content) AS n_versions
FROM workbook_drops
GROUP BY path
"""

LATE_DROPS_SQL = """
SELECT drop_id, path, newer_drop_id, lag_seconds FROM (
  SELECT d.drop_id, d.path,
         (SELECT e.drop_id FROM workbook_drops e
          WHERE e.path = d.path AND e.modified > d.modified AND e.received_at < d.received_at
          ORDER BY e.modified DESC, e.drop_id ASC LIMIT 1) AS newer_drop_id,
         CAST(floor((epoch_us(d.received_at) - epoch_us(d.modified)) / 1000000.0) AS BIGINT) AS lag_seconds
  FROM workbook_drops d)
WHERE newer_drop_id IS NOT NULL
"""

RESEND_GROUPS_SQL = """
SELECT arg_min(drop_id, (received_at, drop_id)) AS first_drop_id,
       count(*) AS n_drops,
       count(DISTINCT path) AS n_paths,
       min(length) AS length
FROM workbook_drops
GROUP BY content
HAVING count(*) >= 2
"""

CURRENT_VERSIONS_SQL = """
SELECT path,
       arg_max(drop_id, (modified, received_at, drop_id)) AS drop_id,
       CAST(max(modified) AS TIMESTAMP) AS modified
FROM workbook_drops
GROUP BY path
"""

DROPS_PER_DAY_SQL = """
WITH late AS (
  SELECT d.drop_id FROM workbook_drops d
  WHERE EXISTS (SELECT 1 FROM workbook_drops e
                WHERE e.path = d.path AND e.modified > d.modified AND e.received_at < d.received_at))
SELECT CAST(CAST(received_at AS TIMESTAMP) AS DATE) AS day,
       count(*) AS n_drops,
       sum(length) AS n_bytes,
       count(*) FILTER (WHERE drop_id IN (SELECT drop_id FROM late)) AS n_late
FROM workbook_drops
GROUP BY 1
"""
