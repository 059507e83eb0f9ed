"""Rank documents for queries by their words, and skip what cannot win.

Documents are indexed in blocks.  Each term of a block has the list of documents
that hold it.  In a search, a term's list turns into impacts, its share of the
score of each document.  Terms of a query are taken in pairs: where two lists
intersect, their highest joint impact is stored.  It is at most, and mostly far
below, the sum of both terms' own maxima, since their best documents differ.
Pairs are read from the highest bound down.  As soon as the bounds of those left
add up to less than the k-th best score, documents not met yet cannot win, and
the lists left are read only for those that still can (MaxScore).
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetloom.llm.common import TO_WORDS, read_table, stored

#: A block of documents ends when its lists have so many entries.
BLOCK_ENTRIES = 1 << 20
#: Queries that search a block together.
QUERIES = 1024
#: Bytes of a text that are taken apart at once.
PIECE = 1 << 20

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

INDEX_SCHEMA = "block long, term string, places array<long>, counts array<long>"


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a text in UTF-8."""
    counts, start, size = Counter(), 0, PIECE
    while start < len(text):
        piece = text[start : start + size].translate(TO_WORDS)
        # A term that the piece cuts goes to the next one.
        end = len(piece) if start + size >= len(text) else piece.rfind(b" ") + 1
        counts.update(piece[:end].split())
        start, size = start + end, PIECE if end else 2 * size
    return counts


class _Block:
    """The lists of the documents of one block while they are gathered."""

    def __init__(self, number: int) -> None:
        self.number, self.terms = number, {}
        self.ids, self.lengths = array("q"), array("q")
        self.entries = array("q"), array("q"), array("q")

    def add(self, doc_id: int, counts: Counter) -> None:
        terms, places, times = self.entries
        known = self.terms
        terms.extend([known.setdefault(term, len(known)) for term in counts])
        places.extend([len(self.ids)] * len(counts))
        times.extend(counts.values())
        self.ids.append(doc_id)
        self.lengths.append(counts.total())

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row for each term, and one without a term: ids and lengths of the documents."""
        terms, places, times = (np.frombuffer(column, np.int64) for column in self.entries)
        order = np.argsort(terms, kind="stable")
        ends = np.cumsum(np.bincount(terms, minlength=len(self.terms)))
        lists = lambda values, ends: pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(values))
        batch = lambda names, a, b: pa.RecordBatch.from_arrays(
            [pa.array([self.number] * len(names), pa.int64()), pa.array(names, pa.binary()).cast(pa.string()), a, b],
            ["block", "term", "places", "counts"],
        )
        yield batch([None], *(lists(np.frombuffer(column, np.int64), [len(column)]) for column in (self.ids, self.lengths)))
        if self.terms:
            yield batch([*self.terms], lists(places[order], ends), lists(times[order], ends))


def index_texts(docs: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Index ``text`` by its terms; returns a stored table that any number of searches can use.

    A block has one row for each term, with the places of its documents in the
    block and how often they hold it, and one row without a term, with the ids
    of all documents and their numbers of terms.  Rows without a ``doc_id`` are
    left out; a repeated id counts as one more document; a null text has no term.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                block.add(doc_id, term_counts(text.as_py() or b""))
                if len(block.entries[0]) + len(block.ids) >= block_entries:
                    yield from block.rows()
                    block = _Block(block.number + 1)
        if block.ids:
            yield from block.rows()

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").where("doc_id is not null")
    return stored(texts.mapInArrow(index, INDEX_SCHEMA), "term-index")


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and each distinct ``term`` of its ``text``; rows without an id are left out."""
    terms = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({TERM})"))
    return queries.where("item_id is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.explode(terms).alias("term")
    ).distinct()


def _weight(n_docs: int, holding: Column) -> Column:
    return F.floor(F.lit(1000) * F.ln(F.lit(2.0 * n_docs + 2) / (2 * holding + 1)))


class Impacts:
    """What one term adds to the score of each document of a block that holds it."""

    def __init__(self, places: np.ndarray, values: np.ndarray) -> None:
        self.places, self.values, self.highest = places, values, int(values.max(initial=0))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The impacts at some places, 0 where the document lacks the term."""
        found = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[found] == places, self.values[found], 0)


def highest_joint(one: Impacts, other: Impacts) -> int:
    """The most that two terms add to the score of any document together."""
    _, a, b = np.intersect1d(one.places, other.places, assume_unique=True, return_indices=True)
    return max(one.highest, other.highest, int((one.values[a] + other.values[b]).max(initial=0)))


def best_places(groups: list[tuple[int, list[Impacts]]], n_docs: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of a block's ``k`` best documents, ties to the smaller id.

    ``groups`` has terms with the highest sum of their impacts on one document.
    """
    groups = sorted(groups, key=lambda group: -group[0])
    left = sum(bound for bound, _ in groups)
    scores, floor, met = np.zeros(n_docs, np.int64), 1, None
    for bound, lists in groups:
        if met is None and left >= floor:
            for impacts in lists:
                scores[impacts.places] += impacts.values
            if n_docs >= k:
                floor = max(floor, int(np.partition(scores, n_docs - k)[n_docs - k]))
        else:
            met = np.flatnonzero(scores) if met is None else met
            met = met[scores[met] + left >= floor]
            for impacts in lists:
                scores[met] += impacts.at(met)
        left -= bound
    met = np.flatnonzero(scores) if met is None else met
    met = met[scores[met] >= floor]
    met = met[np.lexsort((ids[met], -scores[met]))[:k]]
    return met, scores[met]


def rank_texts(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each query's ``k`` best documents.

    ``index`` comes from :func:`index_texts`; ``queries`` has ``item_id`` and
    ``text``, and rows with one id are one query.  The score is a BM25 in whole
    numbers; documents with score 0 are never listed, and equal scores go by
    ``doc_id``.  Queries without a known term, and an empty index, give no row.
    Each block is searched by itself, so no task grows with the corpus.
    """
    documents = index.where("term is null")
    lengths = documents.select(F.explode("counts").alias("n"))
    n_docs, n_terms = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    asked = stored(query_terms(queries), "query-terms")
    parts = max(1, -(-asked.select("item_id").distinct().count() // QUERIES))
    lists = index.join(asked.select("term").distinct(), "term", "left_semi")
    holding = lists.groupBy("term").agg(F.sum(F.size("places")).alias("holding"))
    # The rarest two terms of a query make its first pair, and so on.
    rarity = Window.partitionBy("item_id").orderBy("holding", "term")
    paired = asked.join(holding, "term").withColumn("pair", F.floor((F.row_number().over(rarity) - 1) / 2))
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int")
    terms = paired.groupBy(part.alias("part"), "term").agg(
        F.first(_weight(n_docs, F.col("holding"))).alias("weight"), F.collect_list(F.struct("item_id", "pair")).alias("asking")
    )
    terms = stored(terms, "weighted-terms")  # of known size, so that Spark can tell whether to shuffle the index
    columns = ["block", "part", "term", "places", "counts", "weight", "asking.item_id", "asking.pair"]
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    heads = documents.withColumn("part", every).withColumn("weight", F.lit(None).cast("long")).withColumn(
        "asking", F.lit(None).cast("array<struct<item_id:long,pair:long>>")
    )
    work = index.join(terms, "term").select(*columns).union(heads.select(*columns))

    def search(rows: pa.Table) -> pa.Table:
        ids = lengths = None
        raw, asking = {}, {}
        for row in rows.to_batches():
            values = lambda name, n: row[name][n].values.to_numpy(zero_copy_only=False)
            for n, term in enumerate(row["term"].to_pylist()):
                if term is None:
                    ids, lengths = values("places", n), values("counts", n)
                    continue
                raw[term] = values("places", n), values("counts", n), row["weight"][n].as_py()
                for item, pair in zip(row["item_id"][n].as_py(), row["pair"][n].as_py()):
                    asking.setdefault(item, {}).setdefault(pair, []).append(term)
        found = {"item_id": [], "doc_id": [], "score": []}
        if raw:
            norm = 8 * (10 + 90 * lengths * n_docs // n_terms)
            impacts = {
                term: Impacts(places, weight * (10**9 * counts // (1000 * counts + norm[places])))
                for term, (places, counts, weight) in raw.items()
            }
            pairs = {tuple(sorted(pair)) for pairs in asking.values() for pair in pairs.values()}
            bounds = {pair: highest_joint(*(impacts[t] for t in pair)) if len(pair) > 1 else impacts[pair[0]].highest for pair in pairs}
            for item, pairs in asking.items():
                groups = [(bounds[tuple(sorted(pair))], [impacts[t] for t in pair]) for pair in pairs.values()]
                places, scores = best_places(groups, len(ids), ids, k)
                found["item_id"] += [item] * len(places)
                found["doc_id"] += ids[places].tolist()
                found["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    best = work.groupBy("block", "part").applyInArrow(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are closest to each benchmark item by their words."""
    return rank_texts(index_texts(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
