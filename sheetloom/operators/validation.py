"""Row and file validation: integer cells, bad rows, per-drop status.

A range row is *bad* when one of its integer positions does not convert
(``functions.cells.int_value``); blank rows inside the data, and rows below it
that exist only because of a note elsewhere in the sheet, are bad for ranges
with integer columns.  A drop is *valid for a spec* when its range reads
without a structural error and has no bad row; it is *clean* when it is valid
for every spec.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetloom.functions import cells as C
from sheetloom.operators.ranges import ERRORS

BAD_ROW = "bad_row"


def readable_ranges(ranges: DataFrame) -> DataFrame:
    """Range rows of files without a structural error for their spec.

    Apart from wide-enough sheets (``in_bounds``), a grid row can only exist
    for a readable file, a present sheet and a header inside the sheet, so
    the check needs no join.
    """
    return ranges.filter(F.col("in_bounds"))


def bad_rows(ranges: DataFrame) -> DataFrame:
    """One row per bad range row: its leftmost bad sheet column and text."""
    bad = readable_ranges(ranges).filter(F.col("bad_col").isNotNull())
    return bad.select(
        "drop_id",
        F.col("spec.sheet").alias("sheet"),
        "row_idx",
        F.col("bad_col").alias("col_idx"),
        F.col("bad_text").alias("raw_value"),
    )


def int_cells(ranges: DataFrame) -> DataFrame:
    """Every integer-position cell of readable ranges with its converted value."""
    rows = readable_ranges(ranges).select(
        "drop_id", "spec", "row_idx", "vals", F.explode("spec.int_cols").alias("k")
    )
    col_idx = F.get(F.col("spec.usecols"), F.col("k"))
    cell = F.get(F.col("vals"), F.col("k"))
    return rows.select(
        "drop_id",
        F.col("spec.sheet").alias("sheet"),
        "row_idx",
        col_idx.cast("int").alias("col_idx"),
        cell["text"].alias("raw_value"),
        C.int_value(cell).alias("int_value"),
    )


def spec_status(records: DataFrame) -> DataFrame:
    """Per drop and spec: structural error, bad-row count and first bad row.

    One aggregation over ``ranges.spec_records``, summed up before the shuffle.
    Columns: ``drop_id``, ``spec_id``, ``sheet``, ``target``, ``header_row``,
    ``read_order``, ``write_order``, ``used``, ``error``, ``n_rows``, ``n_bad``,
    ``first_bad_row``, ``valid`` (no structural error and no bad row).
    """
    bad = F.col("in_bounds") & F.col("bad_col").isNotNull()
    # As a number the error fits a hash aggregation; text would need a sort.
    known = F.array(*map(F.lit, ERRORS))
    counts = records.groupBy(
        "drop_id", "spec.spec_id", "spec.sheet", "spec.target", "spec.header_row", "spec.read_order", "spec.write_order"
    ).agg(
        F.bool_or("used").alias("used"),
        F.max(F.array_position(known, F.col("error"))).alias("error"),
        F.count_if("in_bounds").alias("n_rows"),
        F.count_if(bad).alias("n_bad"),
        F.min(F.when(bad, F.col("row_idx"))).alias("first_bad_row"),
    )
    return counts.withColumn("valid", F.col("error").isNull() & (F.col("n_bad") == 0)).withColumn(
        "error", F.get(known, F.col("error").cast("int") - 1)
    )


def reached_ranges(status: DataFrame) -> DataFrame:
    """Add whether a load that stops at a drop's first bad row gets to each range.

    Ranges follow each other in write order.  A drop with a structural error in
    any of them is not begun, since all are read before the first is written.
    """
    whole_drop = Window.partitionBy("drop_id")
    before = whole_drop.orderBy("write_order").rowsBetween(Window.unboundedPreceding, -1)
    unread = F.max(F.col("error").isNotNull()).over(whole_drop)
    stopped = F.coalesce(F.max(F.col("n_bad") > 0).over(before), F.lit(False))
    return status.withColumn("reached", ~unread & ~stopped)


def load_report(status: DataFrame) -> DataFrame:
    """Per drop and spec: structural error, or data, good and bad row counts."""
    counted = lambda n: F.when(F.col("error").isNull(), n).otherwise(F.lit(0)).cast("bigint")
    return status.select(
        "drop_id",
        "sheet",
        "error",
        counted(F.col("n_rows")).alias("n_rows"),
        counted(F.col("n_rows") - F.col("n_bad")).alias("n_good"),
        counted(F.col("n_bad")).alias("n_bad"),
    )


def drop_status(status: DataFrame) -> DataFrame:
    """Per drop: whether it is clean, and its first error.

    The first error is the structural error met first in read order (all
    reads come before any write), else ``bad_row`` when a range has a bad
    row.  Columns: ``drop_id``, ``clean``, ``error``, ``unreadable``.
    """
    return status.groupBy("drop_id").agg(
        F.bool_and("valid").alias("clean"),
        F.coalesce(
            F.min_by("error", F.when(F.col("error").isNotNull(), F.col("read_order"))),
            F.when(F.max("n_bad") > 0, F.lit(BAD_ROW)),
        ).alias("error"),
        F.bool_or(F.col("error") == "unreadable").alias("unreadable"),
    )
