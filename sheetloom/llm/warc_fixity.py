"""Find damaged records of web archives by comparing hash trees of two replicas.

Every record of a WARC file has a digest.  The digests of each stretch of the
file, in order of their offsets, are hashed together, then those of sixteen
stretches, and so on up to one root for each file.  Two replicas are alike where
their roots are; elsewhere only the branches that differ are followed down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetloom.llm.common import stored

#: Bytes of a file under one node of each level, from small to large; one more
#: level holds whole files.
STRETCHES = (1 << 16, 1 << 20, 1 << 24, 1 << 28)


def _node(level: int) -> Column:
    """The stretch that an offset falls into; the top level has one for a file."""
    if level == len(STRETCHES):
        return F.lit(0).cast("long")
    return F.floor(F.col("offset") / STRETCHES[level])


def _hashed(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ",").cast("binary"), 256)


def record_digests(records: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``length``, ``record_id`` and ``digest`` of each record.

    ``records`` has the first four and ``content``, the record's bytes; a null
    content counts as empty.  A row that repeats counts once.  Rows without a
    file or an offset cannot be placed and count as offset -1 or file ''.
    """
    return records.select(
        F.coalesce("file", F.lit("")).alias("file"),
        F.coalesce(F.col("offset").cast("long"), F.lit(-1).cast("long")).alias("offset"),
        F.col("length").cast("long").alias("length"),
        F.col("record_id").cast("long").alias("record_id"),
        F.sha2(F.coalesce("content", F.lit("").cast("binary")), 256).alias("digest"),
    )


def hash_tree(digests: DataFrame) -> DataFrame:
    """``level``, ``file``, ``node`` and ``hash`` of all nodes over the records.

    A node's group has the records of one stretch or sixteen nodes below, so a
    file of any size is hashed by many tasks.
    """
    ordered = F.array_sort(F.collect_set(F.struct("offset", F.concat_ws(":", "offset", "length", "digest").alias("value"))))
    level = digests.groupBy("file", _node(0).alias("node")).agg(_hashed(ordered["value"]).alias("hash"))
    levels = [level]
    for k in range(1, len(STRETCHES) + 1):
        above = F.floor(F.col("node") / (STRETCHES[k] // STRETCHES[k - 1])) if k < len(STRETCHES) else F.lit(0).cast("long")
        ordered = F.array_sort(F.collect_list(F.struct("node", "hash")))
        level = level.groupBy("file", above.alias("above")).agg(_hashed(ordered["hash"]).alias("hash"))
        level = level.withColumnRenamed("above", "node")
        levels.append(level)
    tree = levels[0].withColumn("level", F.lit(0))
    for k, level in enumerate(levels[1:], 1):
        tree = tree.unionByName(level.withColumn("level", F.lit(k)))
    return tree


def compare_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records in which two replicas differ.

    Returns ``file``, ``offset``, ``record_id``, and ``state``: ``changed``,
    ``missing`` (only in the first) or ``extra`` (only in the second).  Two
    empty replicas, or equal ones, give no row.
    """
    digests = [stored(record_digests(replica), "digests") for replica in (first, second)]
    trees = [stored(hash_tree(d), "hash-tree") for d in digests]
    suspects = None
    for k in range(len(STRETCHES), -1, -1):
        sides = [tree.where(F.col("level") == k).select("file", "node", "hash") for tree in trees]
        if suspects is not None:
            wide = STRETCHES[k + 1] // STRETCHES[k] if k + 1 < len(STRETCHES) else None
            above = F.floor(F.col("node") / wide) if wide else F.lit(0).cast("long")
            parents = suspects.select("file", F.col("node").alias("above"))
            sides = [side.withColumn("above", above).join(parents, ["file", "above"], "left_semi").drop("above") for side in sides]
        left, right = (side.withColumnRenamed("hash", name) for side, name in zip(sides, ("left", "right")))
        # Stored, since the next level reads them on both sides.
        suspects = stored(left.join(right, ["file", "node"], "full").where(~F.col("left").eqNullSafe(F.col("right"))), "suspects")
    damaged = suspects.select("file", "node")
    left, right = (
        d.withColumn("node", _node(0)).join(damaged, ["file", "node"], "left_semi").groupBy("file", "offset").agg(
            F.min("record_id").alias(f"id_{side}"),
            F.array_sort(F.collect_set(F.concat_ws(":", "length", "digest"))).alias(side),
        )
        for d, side in zip(digests, ("left", "right"))
    )
    state = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").otherwise("changed")
    return left.join(right, ["file", "offset"], "full").where(~F.col("left").eqNullSafe(F.col("right"))).select(
        "file", "offset", F.coalesce("id_left", "id_right").alias("record_id"), state.alias("state")
    )
