"""Mix overlapping sources to target weights by a min-cost flow.

Documents with the same set of sources form one pattern.  Word capacity flows
from patterns to the sources' quotas; every further copy of a pattern's words
costs more than the one before, so documents repeat only where a quota needs
it.  The flow says how much of each pattern to take; documents are then chosen
by a seeded hash, large ones first and small ones to even out what is left.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.llm.common import read_table, stored, words_of

#: Documents of one pattern and size class fall into so many hash steps.
STEPS = 128
SEED = 20


def share_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; none above ``most`` times its size, what is
    over going to the others by weight until none is above."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ -= full
    return targets


def cheapest_flow(arcs: list[tuple[Hashable, Hashable, int, int]], source: Hashable, sink: Hashable) -> list[int]:
    """The flow on each arc (from, to, capacity, cost) of a maximum flow of least cost.

    Successive shortest paths: each round fills the cheapest path that is left.
    """
    ends, room, cost, leaving = [], [], [], {source: [], sink: []}
    for a, b, capacity, price in arcs:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            leaving.setdefault(x, []).append(len(ends))
            leaving.setdefault(y, [])
            ends.append(y), room.append(r), cost.append(c)
    while True:
        distance, by, queue, queued = {source: 0}, {}, deque([source]), {source}
        while queue:
            x = queue.popleft()
            queued.discard(x)
            for arc in leaving[x]:
                y, far = ends[arc], distance[x] + cost[arc]
                if room[arc] > 0 and far < distance.get(y, float("inf")):
                    distance[y], by[y] = far, arc
                    if y not in queued:
                        queue.append(y)
                        queued.add(y)
        if sink not in distance:
            return [arcs[k][2] - room[2 * k] for k in range(len(arcs))]
        path, x = [], sink
        while x != source:
            path.append(by[x])
            x = ends[by[x] ^ 1]
        amount = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= amount
            room[arc ^ 1] += amount


def route_words(patterns: dict[tuple, int], targets: dict[Hashable, float], copies: int) -> dict[tuple, int]:
    """Words to take of each pattern (a tuple of sources) with ``patterns`` words."""
    arcs = [("start", ("pattern", p), size, copy**2) for p, size in patterns.items() for copy in range(1, copies + 1)]
    arcs += [(("pattern", p), ("source", s), copies * size, 0) for p, size in patterns.items() for s in set(p)]
    arcs += [(("source", s), "end", round(target), 0) for s, target in targets.items()]
    taken = dict.fromkeys(patterns, 0)
    for (start, node, *_), flow in zip(arcs, cheapest_flow(arcs, "start", "end")):
        if start == "start":
            taken[node[1]] += flow
    return taken


def choose_steps(classes: dict[int, list[int]], take: int) -> dict[int, tuple[int, int]]:
    """Per size class: copies of every document, and the number of hash steps
    whose documents get one more.

    ``classes`` has the words in each hash step.  Classes go from large to
    small; what one takes too much or too little, the next makes up for.
    """
    total, chosen = sum(map(sum, classes.values())), {}
    whole, extra = divmod(take, total) if total else (0, 0)
    wanted = 0.0
    for size_class in sorted(classes, reverse=True):
        steps = classes[size_class]
        wanted += extra * sum(steps) / total if total else 0
        count, got = 0, 0
        while count < len(steps) and abs(got + steps[count] - wanted) <= abs(got - wanted):
            got, count = got + steps[count], count + 1
        chosen[size_class] = whole, count
        wanted -= got
    return chosen


def _parts(size: Column) -> tuple[Column, Column]:
    """A document's size class (doublings) and hash step."""
    step = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text"), F.lit(STEPS)).cast("int")
    return F.length(F.bin(size)).cast("int"), step


def mix_sources(
    docs: DataFrame,
    members: Column,
    weigh=lambda sources: [(3, 1, 2)[i % 3] for i in range(len(sources))],
    total: float = 1.5,
    copies: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document enters the mix.

    ``members`` is the array of a document's sources (null is a source, too);
    ``weigh`` gives the weights of the sources in code-point order, null last.
    The mix has ``total`` times all words, and no document more than ``copies``
    times.  Returns the documents, as a struct ``row`` with ``members``,
    ``size`` and ``copies``, and a table of ``source``, ``source_size`` and
    ``target``.

    Null and empty texts have no words and are never taken.  Rows alike in id
    and text are taken alike.  One row for each pattern of sources reaches the
    driver, for the flow; the documents of a pattern are chosen on executors.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.struct(*docs.columns).alias("row"), F.array_sort(F.array_distinct(members)).alias("members"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"), "doc_id", "text",
    )
    size_class, step = _parts(F.col("size"))
    placed = sized.select("row", "members", "size", size_class.alias("class"), step.alias("step"))
    sums = stored(placed.groupBy("members", "class", "step").agg(F.sum("size").alias("words")), "step-sums")

    patterns = {tuple(members_): words for members_, words in sums.groupBy("members").agg(F.sum("words")).collect()}
    patterns = dict(sorted(patterns.items(), key=str))
    sources = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = [sum(size for p, size in patterns.items() if s in p) for s in sources]
    targets = share_targets(sizes, weigh(sources), total * sum(patterns.values()), copies)
    taken = route_words(patterns, dict(zip(sources, targets)), copies)

    def choose(sums: pd.DataFrame) -> pd.DataFrame:
        classes: dict[int, list[int]] = {}
        for class_, step_, words in zip(sums["class"], sums["step"], sums["words"]):
            classes.setdefault(class_, [0] * STEPS)[step_] = words
        chosen = choose_steps(classes, int(sums["take"].iloc[0]))
        return pd.DataFrame([(sums["members"].iloc[0], class_, *how) for class_, how in chosen.items()], columns=["members", "class", "whole", "steps"])

    kind = placed.schema["members"].dataType.simpleString()
    takes = spark.createDataFrame([(list(p), take) for p, take in taken.items()], f"members {kind}, take long")
    plan = sums.join(takes, "members").groupBy("members").applyInPandas(choose, f"members {kind}, class int, whole int, steps int")
    # Texts without words share a size class with texts of one word.
    copied = F.when(F.col("size") > 0, F.col("whole") + (F.col("step") < F.col("steps")).cast("int")).otherwise(0)
    mixed = placed.join(plan, ["members", "class"]).select("row", "members", "size", copied.alias("copies"))
    source = placed.schema["members"].dataType.elementType.simpleString()
    quotas = spark.createDataFrame(list(zip(sources, sizes, map(float, targets))), f"source {source}, source_size long, target double")
    return mixed, quotas


def repeat_documents(docs: DataFrame, members: Column) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, or not at all."""
    mixed, _ = mix_sources(docs, members)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words taken."""
    mixed, quotas = mix_sources(read_table(spark, folder, "documents"), F.array("source"))
    return mixed.join(quotas, F.element_at("members", 1).eqNullSafe(F.col("source"))).select(
        "row.doc_id", "row.source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
