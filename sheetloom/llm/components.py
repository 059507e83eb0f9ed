"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetloom.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    ``edges`` has columns ``a`` and ``b`` of type long.  Each round links every
    node's larger neighbours, then its smaller ones, to the smallest of its
    neighbours, until each component is a star.  Minima are summed up before
    they are shuffled, and the joins are plain ones, which Spark splits where
    one node has many neighbours.  Each round is a table in the shared folder.
    Nodes without an edge to another node are not listed.
    """
    larger = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(edges.where("a != b").select(*larger("a", "b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # The larger neighbours b of a move to the smallest neighbour of a.
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = F.explode(F.array(*[F.struct(F.col(end).alias("a"), F.col("low").alias("b")) for end in ("a", "b")]))
        small = large.join(low, "a").select(moved.alias("edge")).select("edge.a", "edge.b")
        edges = stored(small.where("a != b").distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.toDF("node", "component")
