"""Exact search for the vectors with the highest inner products.

Each block of candidates keeps one list for every dimension, sorted by value.
A query reads all lists from its best end at once and scores each vector when
it first meets it.  What the lists hold at the depth reached bounds the score of
every vector not met yet; once that bound is below the k-th best score, the
block cannot change the result any more (the threshold algorithm).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetloom.llm.common import read_table

#: Vectors in a block of candidates, and queries in a block of queries.
CANDIDATES, QUERIES = 8192, 8192
SCALE = 256
#: Larger components are scaled as Python integers, which have no limit.
LARGE = 2.0**53


def scaled(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """``floor(256 x)`` of each component; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    if np.abs(out).max(initial=0) < LARGE:
        return np.floor(SCALE * out).astype(np.int64)
    # Doubles from LARGE on are whole numbers.
    whole = lambda x: int(x) * SCALE if abs(x) >= LARGE else math.floor(x * SCALE)
    return np.frompyfunc(whole, 1, 1)(out)


class SortedLists:
    """A block of vectors with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.largest = int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        self.exact = vectors
        self.fast = vectors.astype(np.float64) if self.largest < 2**53 else None
        self.lists = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors, self.lists.T, axis=0).T.copy()

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (id, score), ties to the smaller id, without the query itself."""
        # Products of doubles are exact, and much faster, while sums stay below
        # 2^53; sums from 2^63 on need Python integers.
        reach = self.largest * max(int(np.abs(query).max(initial=0)), 1)
        query = query.astype(np.int64 if reach < 2**63 else object)
        vectors, weights = (self.fast, query.astype(np.float64)) if reach < 2**53 else (self.exact, query)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        n, depth, step = len(self.ids), 0, 32
        met, best = np.zeros(n, bool), np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        while depth < n:
            until = min(n, depth + step)
            now = np.zeros(n, bool)
            now[self.lists[up, n - until : n - depth]] = True
            now[self.lists[down, depth:until]] = True
            if not len(up) and not len(down):
                now[:], until = True, n  # every score is zero
            new = np.flatnonzero(now & ~met)
            met |= now
            new = new[self.ids[new] != query_id]
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, (vectors[new] @ weights).astype(query.dtype)])
            # Places follow the ids, so a tie goes to the smaller place.
            kept = np.lexsort((best, -scores))[:k]
            best, scores, depth, step = best[kept], scores[kept], until, step * 2
            if len(best) == k:
                bound = query[up] @ self.values[up, n - depth] + query[down] @ self.values[down, depth - 1]
                if bound < scores[-1]:
                    break
        if any(not -(2**63) <= score < 2**63 for score in scores.tolist()):
            raise OverflowError(f"a score of vector {query_id} does not fit a long")
        return list(zip(self.ids[best].tolist(), scores.tolist()))


def _blocks(count: int, size: int) -> int:
    return max(1, -(-count // size))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows without an id, and
    vectors that are null or hold a null, infinite or undefined component, take
    no part.  An id that repeats among the queries counts once, with its
    smallest vector; repeated candidates each count.  Scores are exact; one that
    is among the best of its block and does not fit a long raises an error.  A
    query meets every block of candidates, and blocks of both have a fixed size,
    so no task grows.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)
    )
    asked = usable.where("asks").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n, n_asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    rows, columns = _blocks(n_asked, QUERIES), _blocks(n, CANDIDATES)
    block = lambda count, *key: F.pmod(F.xxhash64(*key), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = asked.withColumn("row", block(rows, "vec_id")).withColumn("column", every(columns))
    # By their place in the table, so that rows which repeat do not share a block.
    place = F.monotonically_increasing_id()
    candidates = usable.drop("asks").withColumn("column", block(columns, place)).withColumn("row", every(rows))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if queries.empty or candidates.empty:
            return pd.DataFrame(columns=names)
        width = max(map(len, [*queries["embedding"], *candidates["embedding"]]))
        lists = SortedLists(candidates["vec_id"].to_numpy(), scaled(candidates["embedding"], width))
        asked = zip(queries["vec_id"].tolist(), scaled(queries["embedding"], width))
        return pd.DataFrame([(q, *hit) for q, vector in asked for hit in lists.top(q, vector, k)], columns=names)

    found = queries.groupBy("row", "column").cogroup(candidates.groupBy("row", "column")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read_table(spark, folder, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))
