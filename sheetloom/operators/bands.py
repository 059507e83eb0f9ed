"""Which bands of whole numbers apply at a point, and what they hold together.

A join of points and bands by range would pair every point of a hot key with all
bands of that key.  Here each band is cut into *nodes*: stretches of 2^k numbers
that start at a multiple of 2^k, at most two for each k.  Every point lies in
exactly one node of each length, so both sides meet by equal keys, and bands that
share a node are summed up before any point meets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetloom.sources.tables import stored

#: The largest 64-bit number.
HIGHEST = (1 << 63) - 1


def _shifted(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def covering_nodes(low: Column, high: Column) -> Column:
    """The fewest nodes that make up a band, both ends included, as ``level`` and ``node``.

    A band whose low end is the greater has none.
    """

    def of_level(level: Column) -> Column:
        rest = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), level))
        # The first and last node of this length that lie wholly in the band;
        # those that the next length cannot take up are used.
        first = _shifted(low, level) + F.when(low.bitwiseAND(rest) != 0, 1).otherwise(0)
        last = _shifted(high, level) - F.when(high.bitwiseAND(rest) != rest, 1).otherwise(0)
        node = lambda value, used: F.when((first <= last) & used, F.struct(level.alias("level"), value.alias("node")))
        return F.array(node(first, first.bitwiseAND(F.lit(1)) == 1), node(last, last.bitwiseAND(F.lit(1)) == 0))

    # No node is longer than the stretch in which both ends differ.
    longest = F.least(F.length(F.bin(low.bitwiseXOR(high))), F.lit(63))
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), longest), of_level)))


def applying_bands(points: DataFrame, bands: DataFrame, keys: list[str], at: str) -> DataFrame:
    """What applies at each distinct point: ``n``, ``min_value`` and ``max_value``.

    ``points`` has ``keys`` and ``at``.  ``bands`` has ``keys``, ``low`` and
    ``high`` (both included), ``value`` and ``n``, how often the band counts.
    Points without a band, and null keys and points, give no row.
    """
    nodes = bands.select(*keys, "n", "value", F.inline(covering_nodes(F.col("low"), F.col("high"))))
    totals = [F.sum("n").alias("n"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")]
    nodes = nodes.withColumns({"min_value": F.col("value"), "max_value": F.col("value")})
    nodes = stored(nodes.groupBy(*keys, "level", "node").agg(*totals), "band-nodes")
    levels = [row["level"] for row in nodes.select("level").distinct().collect()]  # 64 at most
    asked = points.select(*keys, at).distinct().withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
    # Spark takes the points for as small as they were without their levels, and would broadcast them.
    met = asked.withColumn("node", _shifted(F.col(at), F.col("level"))).join(nodes.hint("merge"), [*keys, "level", "node"])
    return met.groupBy(*keys, at).agg(*totals)


def separate_bands(bands: DataFrame, keys: list[str]) -> DataFrame:
    """Cut overlapping bands into ones that do not overlap.

    ``bands`` is as in :func:`applying_bands`.  Each result row is a longest
    run of numbers to which the same bands apply: ``keys``, ``low``, ``high``,
    ``n``, ``min_value`` and ``max_value``.  Ends that many bands share are
    merged first, so a key has at most as many rows here as it has numbers.
    """
    ends = F.array(F.col("low"), F.when(F.col("high") < HIGHEST, F.col("high") + 1))
    edges = bands.where("low <= high").select(*keys, F.explode(F.array_compact(ends)).alias("low")).distinct()
    order = Window.partitionBy(*keys).orderBy("low")
    high = F.coalesce(F.lead("low").over(order) - 1, F.lit(HIGHEST))
    edges = stored(edges.withColumns({"high": high, "place": F.row_number().over(order).cast("long")}), "band-edges")
    # Bands are cut by the places of their ends: a key has far fewer ends than numbers.
    first = edges.select(*keys, "low", F.col("place").alias("first"))
    last = edges.select(*keys, "high", F.col("place").alias("last"))
    # The stored ends are small only as files, so they are not to be broadcast.
    placed = bands.join(first.hint("merge"), [*keys, "low"]).join(last.hint("merge"), [*keys, "high"]).select(
        *keys, F.col("first").alias("low"), F.col("last").alias("high"), "value", "n"
    )
    return edges.hint("merge").join(applying_bands(edges, placed, keys, "place"), [*keys, "place"]).drop("place")
