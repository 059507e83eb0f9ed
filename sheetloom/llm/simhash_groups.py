"""Near-duplicate documents by the bits of their SimHash fingerprints.

Fingerprints that differ in at most four bits agree in at least two of six
segments, so every fingerprint goes to one bucket for each pair of segments,
keyed by the bits it has there.  Within a bucket a tree is built over the
fingerprints in Gray-code order, where neighbours differ in few bits.  A node
holds the bits that all fingerprints below it share and that its parent does not
hold yet.  A search adds up the differences on its way down and leaves a whole
group as soon as they are too many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.llm.common import read_table, stored
from sheetloom.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
#: Children of a node.
FAN = 8
#: Fingerprints of a larger bucket are dealt out, and every two parts compared.
BUCKET = 8192
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 for no words.

    A bit is set if more than half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*accumulate(map(len, words), lambda end, n: end + 1 + n)]
    starts = [0, *(end + 1 for end in ends)]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.array(hashes[at : at + 4096], "<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long) of each row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_hash", "fingerprint"]
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))], names)

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_hash", "cast(text as binary) text")
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b``; a label is its group's first member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


class GrayTree:
    """Trees over the fingerprints of many buckets, built and searched together."""

    def __init__(self, bucket: np.ndarray, codes: np.ndarray) -> None:
        """``bucket`` must be sorted, and ``codes`` by Gray rank within a bucket."""
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        size = np.diff(np.r_[first, len(bucket)])
        ones, zeros = codes, ~codes
        masks, self.levels = [np.full(len(codes), ALL)], []
        starts, counts = [np.arange(len(codes))], [size]
        patterns, children = [codes], []
        while counts[-1].max() > 1:
            # Groups of FAN neighbours, never across a bucket.
            place = np.arange(counts[-1].sum()) - np.repeat(np.cumsum(counts[-1]) - counts[-1], counts[-1])
            heads = np.flatnonzero(place % FAN == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, heads), np.bitwise_and.reduceat(zeros, heads)
            children.append(np.r_[heads, len(place)])
            starts.append(starts[-1][heads])
            counts.append(-(-counts[-1] // FAN))
            masks.append(ones | zeros)
            patterns.append(ones)
        for level, pattern in enumerate(patterns):
            above = np.repeat(masks[level + 1], np.diff(children[level])) if level < len(children) else np.uint64(0)
            held = children[level - 1] if level else None
            self.levels.append((pattern, masks[level] & ~above, starts[level], held))
        self.codes, self.sizes = codes, size
        self.root = np.repeat(np.arange(len(first)), size)

    def link(self, distance: int) -> np.ndarray:
        """For each fingerprint, the first of those in its bucket that a chain
        of steps of at most ``distance`` bits leads to.

        A group that already belongs with the searched fingerprint as a whole
        is left, so a dense bucket costs little more than a sparse one.
        """
        labels = np.arange(len(self.codes))
        near = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= distance
        pairs = np.flatnonzero(near & (self.root[1:] == self.root[:-1]))
        labels = merge(labels, pairs, pairs + 1)
        # So many fingerprints at a time that their buckets add up to a bounded size.
        work = np.cumsum(np.repeat(self.sizes, self.sizes)) // (1 << 19)
        for query in np.split(np.arange(len(self.codes)), np.flatnonzero(np.diff(work)) + 1):
            labels = self._search(query, labels, distance)
        return labels

    def _search(self, query: np.ndarray, labels: np.ndarray, distance: int) -> np.ndarray:
        node, spent = self.root[query], np.zeros(len(query), np.uint8)
        for level in range(len(self.levels) - 1, -1, -1):
            pattern, mask, starts, held = self.levels[level]
            spent = spent + np.bitwise_count((self.codes[query] ^ pattern[node]) & mask[node])
            low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
            ends = np.r_[starts[1:], len(labels)]
            own = labels[query]
            # Pairs are tried once, from the member that comes first.
            going = (spent <= distance) & (ends[node] > query + 1) & ~((low[node] == own) & (high[node] == own))
            query, node, spent = query[going], node[going], spent[going]
            if level:
                below = held[node + 1] - held[node]
                first = np.repeat(held[node] - (np.cumsum(below) - below), below)
                query, spent = np.repeat(query, below), np.repeat(spent, below)
                node = first + np.arange(len(query))
        return merge(labels, query, node)


def _link_buckets(distance: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; one that a batch cuts waits for the next."""

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            changes = np.r_[False, (rows[1:, :4] != rows[:-1, :4]).any(1)]
            bucket, codes = np.cumsum(changes), rows[:, 4].view(np.uint64)
            order = np.lexsort((gray_rank(codes), bucket))
            codes = codes[order]
            labels = GrayTree(bucket[order], codes).link(distance)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            ends = codes.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(ends[moved]), pa.array(ends[labels[moved]])], ["a", "b"])

        waiting = []
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], 1)
            if not len(rows):
                continue
            cut = np.flatnonzero((rows[:, :4] != rows[-1, :4]).any(1))
            if len(cut):
                yield linked(np.concatenate([*waiting, rows[: cut[-1] + 1]]))
                waiting, rows = [], rows[cut[-1] + 1 :]
            elif waiting and (waiting[-1][-1, :4] != rows[0, :4]).any():
                yield linked(np.concatenate(waiting))
                waiting = []
            waiting.append(rows)
        if waiting:
            yield linked(np.concatenate(waiting))

    return link


def segment_masks(distance: int) -> list[int]:
    """Masks such that codes within ``distance`` bits agree under one at least."""
    n = distance + 2
    cuts = [64 * i // n for i in range(n + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [signed(a | b) for a, b in combinations(segments, 2)]


def near_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``codes`` has one ``fingerprint`` a row, each once.  A bucket gives one link
    for each member at most, so a large group never becomes all of its pairs.
    A bucket of more than ``BUCKET`` members is dealt to parts, and each two of
    them meet in a task of their own.
    """
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("segments"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(segment_masks(distance))
    ]))
    keyed = codes.select("fingerprint", keys.alias("key")).select("key.segments", "key.bits", "fingerprint")
    shared = keyed.groupBy("segments", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET)
    mine = F.pmod(F.xxhash64("fingerprint"), parts)
    others = F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), parts - 1), mine)
    )
    met = (
        keyed.join(shared, ["segments", "bits"])
        .select("segments", "bits", mine.alias("mine"), F.explode(others).alias("other"), "fingerprint")
        .select("segments", "bits", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "fingerprint")
        .repartition("segments", "bits", "low", "high")
        .sortWithinPartitions("segments", "bits", "low", "high")
    )
    return met.mapInArrow(_link_buckets(distance), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id`` of each row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked.
    ``component`` names the group, and ``component_id`` is the smallest doc_id
    that links lead to, null if the whole group has none.  Texts that are null
    or without words have fingerprint zero and are linked like others.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    groups = connected_components(near_links(codes.select("fingerprint"), distance))
    labelled = codes.join(groups, codes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(labelled.drop("first_id").join(smallest, "component"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` with the smallest id in each group of near-duplicates.

    Of rows that share that id, the one with the smallest text hash stays, and
    a row that repeats stays once.  A row without an id stays only if no other
    in its group has one.
    """
    key = lambda row_id, text_hash: F.struct(row_id.isNull(), F.coalesce(row_id, F.lit(-1)).alias("id"), text_hash.alias("hash"))
    first = (
        near_duplicate_groups(docs, shingle, distance)
        .groupBy("component").agg(F.min(key(F.col("doc_id"), F.col("text_hash"))).alias("first"))
        .select("first.id", "first.hash")
    )
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.xxhash64("text").alias("hash"),
    )
    return rows.join(first, ["id", "hash"], "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
