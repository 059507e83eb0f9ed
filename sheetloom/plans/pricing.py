"""Jobs that answer pricing questions from the loaded tables and from all workbooks.

* ``price_policies``: the rates and the maximum age for every policy of a book.
* ``discount_book``: one book of discounts from the newest workbooks.
* ``discount_history``: when each discount row was in force.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetloom.operators import binding as B
from sheetloom.operators.bands import applying_bands, separate_bands
from sheetloom.operators.numbering import number_rows
from sheetloom.plans import loads
from sheetloom.plans.context import Workbooks, read_table
from sheetloom.sources.tables import stored

DISCOUNT_FIELDS = list(
    T.StructType().add("prod_code", "string").add("term", "long").add("disc_rate", "double").add("prem_from", "long").add("prem_to", "long")
)
ENTRY = [field.name for field in DISCOUNT_FIELDS]
PRODUCT = ["prod_code", "term"]
LIMIT = 2.0**63

#: DuckDB over the tables ``orders``, ``discount`` and ``highage``.
PRICE_POLICIES_SQL = """
WITH numbered AS (
    SELECT prod_code, term, row_number() OVER (ORDER BY prod_code, term) - 1 AS number, count(*) OVER () AS n
    FROM discount WHERE prod_code IS NOT NULL
), policies AS (
    SELECT o_orderkey AS policy_id, prod_code, term, try_cast(trunc(o_totalprice) AS bigint) // 10 AS premium
    FROM orders LEFT JOIN numbered ON number = ((o_orderkey % n) + n) % n
), rates AS (
    SELECT policy_id, count(*) AS n_bands, min(disc_rate) AS min_rate, max(disc_rate) AS max_rate
    FROM policies p JOIN (SELECT DISTINCT * FROM discount) d
      ON d.prod_code = p.prod_code AND d.term = p.term AND premium BETWEEN prem_from AND prem_to
    GROUP BY policy_id
), ages AS (SELECT prod_code, term, max(max_age) AS max_age FROM highage GROUP BY ALL)
SELECT policy_id, p.prod_code, p.term, premium, coalesce(n_bands, 0) AS n_bands, min_rate, max_rate, max_age
FROM policies p LEFT JOIN rates USING (policy_id) LEFT JOIN ages a ON a.prod_code = p.prod_code AND a.term = p.term
"""


def price_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discount rates and the maximum entry age of every order, taken as a policy.

    The premium is a tenth of the order's price, in whole numbers.  Product and
    term come from the discount row (by product, then term) whose number, from 0,
    is the order's key modulo the number of rows.  ``n_bands`` counts the
    distinct discount rows that apply at the premium.
    """
    discount = read_table(spark, tables_dir, "discount").where("prod_code is not null")
    ages = read_table(spark, tables_dir, "highage").groupBy(*PRODUCT).agg(F.max("max_age").alias("max_age"))
    products = number_rows(discount.select(*PRODUCT), [], PRODUCT, "number", "n_rows").drop("n_rows").join(ages, PRODUCT, "left")
    price = F.col("o_totalprice").cast("double")
    whole = F.when((price >= -LIMIT) & (price < LIMIT), price.cast("long"))
    n_rows = F.lit(discount.count() or None).cast("long")
    policies = read_table(spark, tables_dir, "orders").select(
        F.col("o_orderkey").alias("policy_id"), F.call_function("div", whole, F.lit(10)).alias("premium"), F.pmod("o_orderkey", n_rows).alias("number")
    )
    policies = stored(policies.join(products, "number", "left").drop("number"), "policies")
    bands = discount.distinct().select(
        *PRODUCT, F.col("prem_from").alias("low"), F.col("prem_to").alias("high"), F.col("disc_rate").alias("value"), F.lit(1).alias("n")
    )
    rates = applying_bands(policies, bands, PRODUCT, "premium")
    return policies.join(rates, [*PRODUCT, "premium"], "left").select(
        "policy_id", *PRODUCT, "premium", F.coalesce("n", F.lit(0)).alias("n_bands"),
        F.col("min_value").alias("min_rate"), F.col("max_value").alias("max_rate"), "max_age",
    )


def merge_discounts(rows: DataFrame) -> DataFrame:
    """One discount book with separate premium bands from discount rows that may overlap.

    ``n_rows`` tells how many rows apply in a band; where their rates differ,
    ``min_rate`` and ``max_rate`` do.  Codes that differ only in case, letter
    width or outer spaces are one product.  Rows without a code are left out.
    """

    @F.pandas_udf(T.StringType())
    def plain_code(codes: pd.Series) -> pd.Series:
        return codes.map(lambda code: unicodedata.normalize("NFKC", code).upper().strip())

    # Equal rows are counted before their codes are brought to one form.
    counted = rows.where("prod_code is not null").groupBy(*ENTRY).agg(F.count("*").alias("n"))
    bands = counted.withColumn("prod_code", plain_code("prod_code")).where("prod_code != ''").select(
        *PRODUCT, F.col("prem_from").alias("low"), F.col("prem_to").alias("high"), F.col("disc_rate").alias("value"), "n"
    )
    return separate_bands(stored(bands, "discount-bands"), PRODUCT).select(
        *PRODUCT, F.col("low").alias("prem_from"), F.col("high").alias("prem_to"), F.col("n").alias("n_rows"),
        F.col("min_value").alias("min_rate"), F.col("max_value").alias("max_rate"),
    )


def discount_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid discount range of every path, merged into one book."""
    wb = Workbooks.from_tables(spark, tables_dir, cache_ranges=True, only=("discount",))
    newest = loads.latest_valid_rows(wb, wb.spec("discount"), DISCOUNT_FIELDS).where("row_idx is not null")
    book = merge_discounts(newest)
    wb.close()
    return book


def entry_periods(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """From when to when each path contained each discount row.

    ``versions`` has ``drop_id``, ``path``, ``modified`` and ``received_at`` of
    all valid versions; ``rows`` has ``drop_id`` and the discount columns.  A
    version counts although it has no rows: it ends what was in force before.
    """
    placed = stored(number_rows(versions, ["path"], ["modified", "received_at", "drop_id"], "nth", "n_versions"), "versions")
    newer = placed.select(F.col("path").alias("same_path"), (F.col("nth") - 1).alias("before"), F.col("modified").alias("replaced_at"))
    next_version = F.col("path").eqNullSafe(F.col("same_path")) & (F.col("nth") == F.col("before"))
    placed = placed.join(newer, next_version, "left").select("drop_id", "path", "nth", "modified", "replaced_at")
    held = rows.select("drop_id", *ENTRY).distinct().join(placed, "drop_id")
    # Within a run of versions, the version's number less the row's stays the same.
    order = Window.partitionBy("path", *ENTRY).orderBy("nth")
    runs = held.withColumn("run", F.col("nth") - F.row_number().over(order)).groupBy("path", *ENTRY, "run")
    return runs.agg(
        F.min_by("drop_id", "nth").alias("from_drop_id"), F.min_by("modified", "nth").alias("valid_from"), F.max_by("replaced_at", "nth").alias("valid_to")
    ).drop("run")


def discount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each discount row was in force, for every workbook path."""
    wb = Workbooks.from_tables(spark, tables_dir, cache_ranges=True, only=("discount",))
    spec = wb.spec("discount")
    valid = wb.status.where("valid").select("drop_id")
    versions = stored(wb.meta.select("drop_id", "path", "modified", "received_at").join(valid, "drop_id", "left_semi"), "valid-versions")
    rows = stored(B.bind_positional(wb.spec_rows(spec), spec, DISCOUNT_FIELDS, keep=["drop_id"]).distinct(), "entries")
    wb.close()
    return entry_periods(versions, rows)
