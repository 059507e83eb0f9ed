"""Analyses of loadable rows and of the target tables.

All of them are aggregations with map-side partial aggregation or joins
keyed by drop; a join of two ranges pre-aggregates its right side to one row
per key before shuffling, so a hot product code never multiplies rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of each table.

    Rows are equal when every column is equal, nulls equal to nulls.
    """
    out = None
    for name, df in tables.items():
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        one = distinct.agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).select(
            F.lit(name).alias("target"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.col("n_distinct").cast("bigint").alias("n_distinct"),
        )
        out = one if out is None else out.unionByName(one)
    return out.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def distinct_rows_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with ``n_copies``, nulls equal to nulls."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table column: count, nulls, distinct non-null values, min and max.

    One aggregation per table computes every column's statistics at once.
    """
    out = None
    for name, df in tables.items():
        aggs = []
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs += [
                F.count(c).alias(f"{f.name}__nn"),
                F.count_distinct(c).alias(f"{f.name}__nd"),
                F.min(c).alias(f"{f.name}__min"),
                F.max(c).alias(f"{f.name}__max"),
            ]
        stats = df.agg(F.count(F.lit(1)).alias("__n"), *aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("col_name"),
                    F.col("__n").alias("n"),
                    (F.col("__n") - F.col(f"{f.name}__nn")).alias("n_null"),
                    F.col(f"{f.name}__nd").cast("bigint").alias("n_distinct"),
                    _shortest(F.col(f"{f.name}__min"), f.dataType).alias("min_value"),
                    _shortest(F.col(f"{f.name}__max"), f.dataType).alias("max_value"),
                )
                for f in df.schema.fields
            ]
        )
        one = stats.select(F.lit(name).alias("target"), F.inline(rows))
        out = one if out is None else out.unionByName(one)
    return out


def _shortest(col: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return shortest_double_text(col)
    return col.cast("string")


def shortest_double_text(col: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    Java writes some doubles with more digits than they need, so Python writes
    them; this is for single results, not for columns of a large table.
    """

    @F.pandas_udf(T.StringType())
    def shortest(values: pd.Series) -> pd.Series:
        return values.map(lambda value: None if pd.isna(value) else repr(float(value)))

    return F.when(F.isnan(col), F.lit("nan")).otherwise(shortest(col.cast("double")))


def match_max(left: DataFrame, right: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Left rows with the largest matching ``value`` and the match count.

    The right side is reduced to one row per key before the join, so the join
    never multiplies left rows.  Null keys never match.
    """
    agg = right.groupBy(*keys).agg(F.max(value).alias(out), F.count(F.lit(1)).alias("n_matches"))
    nonnull = None
    for k in keys:
        cond = F.col(k).isNotNull()
        nonnull = cond if nonnull is None else nonnull & cond
    agg = agg.filter(nonnull)
    joined = left.join(agg, keys, "left")
    return joined.withColumn("n_matches", F.coalesce("n_matches", F.lit(0)).cast("bigint"))


def codes_missing_from_list(codes: DataFrame, listed: DataFrame) -> DataFrame:
    """Per drop, sheet and code: codes not listed by the same drop.

    ``codes``: ``drop_id``, ``sheet``, ``code`` (one row per range row);
    ``listed``: ``drop_id``, ``code``.  Counts are taken before the anti-join.
    """
    counted = codes.filter(F.col("code").isNotNull()).groupBy("drop_id", "sheet", "code").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    names = listed.filter(F.col("code").isNotNull()).select("drop_id", "code").distinct()
    return counted.join(names, ["drop_id", "code"], "left_anti").select("drop_id", "sheet", "code", "n_rows")


def first_seen(rows: DataFrame) -> DataFrame:
    """Per code: first and last modified of drops carrying it, drops and rows.

    ``rows`` has one row for each drop and code, with its ``count`` of rows.
    """
    return rows.filter(F.col("prod_code").isNotNull()).groupBy("prod_code").agg(
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
        F.count(F.lit(1)).alias("n_drops"),
        F.sum("count").alias("n_rows"),
    )


def approx_distinct_per_group(
    rows: DataFrame, members: DataFrame, member: str, group: str, value: str, precision: int = 14
) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per group, exact row count.

    ``members`` gives each ``member`` its ``group``.  Rows become one sketch for
    each member first, so the join and the merge move sketches, not rows.  The
    standard error is about 1 / sqrt(2 ** precision).
    """
    sketches = rows.groupBy(member).agg(
        F.hll_sketch_agg(value, precision).alias("sketch"), F.count(F.lit(1)).alias("n_rows")
    )
    return sketches.join(members, member).groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_codes"), F.sum("n_rows").alias("n_rows")
    )


def approx_quantiles(rows: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of ``value`` per group (rank error 1/accuracy)."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(group, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# Reference SQL (DuckDB dialect) over the target tables, stating what the
# jobs above return; the tests compare the jobs with it.

TARGET_DUPLICATES_SQL = """
SELECT 'discount' AS target, (SELECT count(*) FROM discount) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM discount)) AS n_distinct,
       (SELECT count(*) FROM discount) - (SELECT count(*) FROM (SELECT DISTINCT * FROM discount)) AS n_repeated
UNION ALL
SELECT 'pro_list', (SELECT count(*) FROM pro_list),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pro_list)),
       (SELECT count(*) FROM pro_list) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pro_list))
UNION ALL
SELECT 'highage', (SELECT count(*) FROM highage),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM highage)),
       (SELECT count(*) FROM highage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM highage))
"""

DISCOUNT_DISTINCT_ROWS_SQL = """
SELECT prod_code, term, disc_rate, prem_from, prem_to, count(*) AS n_copies
FROM discount
GROUP BY ALL
"""
