"""Row numbers over whole tables and large groups, without one task that sorts them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetloom.sources.tables import stored

#: ``monotonically_increasing_id`` keeps the partition above so many bits.
_ROW_BITS = 33


def number_rows(rows: DataFrame, groups: list[str], order: list[str], position: str, size: str) -> DataFrame:
    """Add each row's ``position`` (from 0) in its group, and the group's ``size``.

    Rows are dealt to tasks by ranges of ``groups`` and ``order`` (ascending,
    nulls first) and numbered there; a small table of the rows before each task
    then turns the numbers into positions.  The dealt rows are stored, so that a
    lost executor cannot deal them anew.  Rows that are equal in all these columns stand in
    any order.  Without ``groups`` the whole table is one group.
    """
    keys = [*groups, *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    dealt = stored(dealt, "dealt-rows").withColumn("_task", F.shiftright("_row", _ROW_BITS))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (
        dealt.groupBy(*groups, "_task")
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
        .select(
            *[F.col(g).alias(f"_group{n}") for n, g in enumerate(groups)],
            F.col("_task").alias("_of"),
            (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(group).alias(size),
        )
    )
    same = reduce(
        lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_group{n}")) for n, g in enumerate(groups)], F.col("_task") == F.col("_of")
    )
    return dealt.join(tasks, same).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(position), size)
