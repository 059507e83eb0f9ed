"""A factorisation machine that scores the quality of texts.

Features are hashed words, statistics of the text's structure, and its length.
Besides a weight, each feature has a short vector; two features that occur
together add the product of their vectors.  The sum over all pairs is half the
difference between the squared sum and the sum of squares, so a score costs time
in proportion to the number of features, not of pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.llm.common import read_table

#: Number of hashed features.
WIDTH = 1 << 15
#: Labelled documents that a model is fitted on at most, chosen by a hash of their id.
MAX_TRAINING_DOCS = 8000

_symbol = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:!?'\"()-")
_capital = bytes(range(65, 91))
_digit = bytes(range(48, 58))


def features(text: bytes, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a UTF-8 text; an empty text has some too.

    Words share a total squared weight of 1, whatever the text's length; each
    statistic falls into one of a few steps that are features of their own.
    """
    words = text.lower().split()
    counts = Counter(words)
    size, lines = max(len(text), 1), [line for line in text.split(b"\n") if line.strip()]
    count_of = lambda kept: len(text) - len(text.translate(None, kept))
    n = max(len(words), 1)
    statistics = {
        "words": math.log2(len(words) + 1),
        "symbols": 40 * count_of(_symbol) / size,
        "capitals": 20 * count_of(_capital) / size,
        "digits": 20 * count_of(_digit) / size,
        "marks": 40 * count_of(b"!?|") / size,
        "word length": len(text) / n,
        "distinct": 10 * len(counts) / n,
        "most frequent": 20 * max(counts.values(), default=0) / n,
        "repeated lines": 10 * (1 - len(set(lines)) / max(len(lines), 1)),
        "line length": math.log2(size / max(len(lines), 1)),
        "length": -1 if n_chars is None else math.log2(max(n_chars, 0) + 1),
    }
    steps = [crc32(f"{name} {min(math.ceil(value), 20)}".encode()) % WIDTH for name, value in statistics.items()]
    hashed = [crc32(word) % WIDTH for word in counts]
    weight = 1 / math.sqrt(max(len(hashed), 1))
    values = np.full(len(steps) + len(hashed), weight, np.float32)
    values[: len(steps)] = 0.5
    return np.array(steps + hashed, np.int32), values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each document and its summed vectors; documents lie one
        after another and none is without features."""
        scaled = self.factors[index] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[index] * values, starts) + pairs, sums


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 4, epochs: int = 12, seed: int = 7) -> FactorisationMachine:
    """Minimise the logistic loss by AdaGrad over small batches.

    The same rows in the same order give the same model.  Without any row,
    every score is one half.
    """
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(WIDTH), rng.normal(0, 0.02, (WIDTH, rank)))
    if not rows:
        model.factors[:] = 0
        return model
    share = np.clip(np.mean([y for _, _, y in rows]), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen_w, seen_v, rate, decay = np.full(WIDTH, 1e-6), np.full((WIDTH, rank), 1e-6), 0.1, 1e-4
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 64):
            batch = [rows[i] for i in order[at : at + 64]]
            index, values = (np.concatenate(part) for part in list(zip(*batch))[:2])
            sizes = np.array([len(i) for i, _, _ in batch])
            margins, sums = model.margins(index, values, np.cumsum(sizes) - sizes)
            labels = np.array([y for _, _, y in batch])
            slope = np.repeat((1 / (1 + np.exp(-margins)) - labels) / len(batch), sizes) * values
            used, place = np.unique(index, return_inverse=True)
            towards = np.repeat(sums, sizes, axis=0) - model.factors[index] * values[:, None]
            grad_w = np.bincount(place, slope) + decay * model.weights[used]
            grad_v = np.stack([np.bincount(place, slope * towards[:, f]) for f in range(rank)], 1)
            grad_v += decay * model.factors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.2 * rate * grad_v / np.sqrt(seen_v[used])
    return model


def _inputs(docs: DataFrame) -> DataFrame:
    n_chars = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), n_chars.alias("n_chars")
    )


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> FactorisationMachine:
    """Fit a model to ``labels`` (doc_id, quality) of at most ``max_docs`` documents.

    Rows without an id or a label are left out; an id with several labels
    takes the smallest.  Executors extract the features; only those of the
    chosen documents come to the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py() or b"", n.as_py()) for t, n in zip(batch["text"], batch["n_chars"])]
            columns = [batch["doc_id"], batch["quality"]]
            columns += [pa.array([part[k].tobytes() for part in found], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "index", "values"])

    # The chosen ids are at most max_docs rows of two numbers.
    rows = (
        _inputs(docs).join(F.broadcast(chosen.selectExpr("cast(doc_id as long) doc_id", "cast(quality as int) quality")), "doc_id")
        .mapInArrow(extract, "doc_id long, quality int, index binary, values binary")
        .groupBy("doc_id").agg(F.min(F.struct("quality", "index", "values")).alias("row"))
        .collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    unpack = lambda row: (np.frombuffer(row["index"], np.int32), np.frombuffer(row["values"], np.float32), row["quality"])
    return fit([unpack(r["row"]) for r in rows])


def _scores(model: FactorisationMachine, batch: pa.RecordBatch) -> np.ndarray:
    """The score of each row of a batch with ``text`` and ``n_chars``."""
    scores = [np.empty(0)]
    lengths = batch["n_chars"] if "n_chars" in batch.schema.names else pa.nulls(len(batch))
    for at in range(0, len(batch), 256):
        texts = (t.as_py() or b"" for t in batch["text"].slice(at, 256))
        texts = (t.encode() if isinstance(t, str) else t for t in texts)
        found = [features(t, n.as_py()) for t, n in zip(texts, lengths.slice(at, 256))]
        index, values = (np.concatenate(part) for part in zip(*found))
        sizes = np.array([len(i) for i, _ in found])
        margins, _ = model.margins(index, values, np.cumsum(sizes) - sizes)
        scores.append(1 / (1 + np.exp(-np.clip(margins, -500, 500))))
    return np.concatenate(scores)


def score_texts(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the chance of good quality, for each row.

    Null and empty texts are scored by their statistics like any other.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(model, batch))], ["doc_id", "score"])

    return _inputs(docs).mapInArrow(score, "doc_id long, score double")


def keep_good_texts(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> F.Column:
    """A third of all ids, never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score by a model that saw none of the held-out ids."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
