"""Jobs that write derived tables: the decoded grid, quarantines, rewrites."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.operators import analytics as A
from sheetloom.operators import validation as V
from sheetloom.plans.context import Workbooks, spread_files
from sheetloom.sources.tables import stored
from sheetloom.sources.workbooks import grid_rows, public_cells, scan_workbooks


def export_grid(drops: DataFrame, path: str) -> DataFrame:
    """Write the decoded grid of all drops as parquet partitioned by sheet.

    Each grid row carries its drop's path and arrival time.  A rerun replaces
    the folder.  Later jobs read this table instead of decoding workbooks
    again, with the sheet filter pruning partitions.  Returns the table read
    back.
    """
    grid = grid_rows(scan_workbooks(spread_files(drops), keep=("path", "received_at")))
    rows = grid.select("drop_id", "path", "received_at", "sheet", "row_idx", public_cells(F.col("cells")).alias("cells"))
    rows.write.mode("overwrite").partitionBy("sheet").parquet(path)
    # With its type given, a sheet named 007 stays a text.
    return drops.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def save_scan(wb: Workbooks, path: str) -> None:
    """Write the full scan of all drops so later jobs skip decoding.

    Unlike ``export_grid`` this keeps everything the range jobs use: cached
    and raw cell values, formulas, sheet extents, and one file record per
    drop (its sheet list or its error).  One pass writes all of it, partitioned
    by sheet so a range job reads only its sheet's folder.  A rerun replaces it.
    ``read_saved_scan`` (and ``Workbooks.from_saved_scan``) read them back.
    """
    wb.scan.write.mode("overwrite").partitionBy("sheet").parquet(path)


def quarantine_bad_rows(wb: Workbooks, path: str) -> DataFrame:
    """Append every bad range row, with its drop's path, to a quarantine folder.

    Returns the bad rows (without the path), as they were stored.
    """
    bad = stored(V.bad_rows(wb.ranges), "bad-rows")
    bad.join(wb.meta.select("drop_id", "path"), "drop_id").write.mode("append").parquet(path)
    return bad


def dedupe_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Rewrite a catalog table keeping one copy of each distinct row.

    The distinct rows are written to a new folder under ``folder`` first; the
    table is then pointed at it in one catalog operation, so readers see
    either the old or the new contents.  Returns the distinct rows with
    ``n_copies``.
    """
    source = spark.table(table)
    counted = A.distinct_rows_with_copies(source)
    location = f"{folder.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    counted.write.parquet(location)
    written = spark.read.parquet(location)
    written.select(*source.columns).write.parquet(location + "-rows")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}-rows'")
    spark.catalog.refreshTable(table)
    return written
