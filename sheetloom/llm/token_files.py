"""Tokenised corpora as files that give any token without decoding a block.

Ids are stored as directly addressable codes.  Level 0 holds the low byte of
every id and a bitmap that marks the ids with more bytes; level 1 holds the
next byte of just those, with a bitmap of its own, and so on.  A rank directory
(set bits before each block of the bitmap) leads from an id's place in one
level to its place in the next, so one id costs one short read per level.
"""

from __future__ import annotations

import json
import re
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetloom.llm.common import RecentWords, as_byte_symbols, read_table, shared_folder, stored

MAGIC = b"DACTOK01"
#: Bytes of a bitmap that share one entry of the rank directory.
BLOCK = 64
#: A file is closed once it holds this many ids, whatever the partition's size.
FILE_TOKENS = 1 << 24


class TokenFileWriter:
    """Collects documents and lays them out as one file."""

    def __init__(self) -> None:
        self.doc_ids: list[int | None] = []
        self.ends: list[int] = []
        self.levels: list[tuple[list[np.ndarray], list[np.ndarray]]] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.n_tokens += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.n_tokens)
        level = 0
        while len(ids):
            if level == len(self.levels):
                self.levels.append(([], []))
            more = ids > 255
            self.levels[level][0].append(ids.astype(np.uint8))
            self.levels[level][1].append(more)
            ids, level = ids[more] >> 8, level + 1

    def parts(self) -> Iterator[bytes]:
        known = np.array([i is not None for i in self.doc_ids], np.uint8)
        yield MAGIC + struct.pack("<QQQ", len(self.doc_ids), self.n_tokens, len(self.levels))
        yield np.array([i or 0 for i in self.doc_ids], "<i8").tobytes()
        yield np.array(self.ends, "<u8").tobytes()
        yield known.tobytes()
        for chunks, flags in self.levels:
            low, bitmap = np.concatenate(chunks), np.packbits(np.concatenate(flags), bitorder="little")
            sums = np.add.reduceat(np.bitwise_count(bitmap).astype("<u8"), np.arange(0, len(bitmap), BLOCK))
            yield struct.pack("<Q", len(low))
            yield low.tobytes()
            yield bitmap.tobytes()
            yield (np.cumsum(sums) - sums).astype("<u8").tobytes()


class TokenFile:
    """Reads a file's documents and single ids from bytes or a memory map."""

    def __init__(self, data) -> None:
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        n_docs, self.n_tokens, n_levels = struct.unpack("<QQQ", data[8:32])
        at = 32

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += found.nbytes
            return found

        self.doc_ids, self.ends, self.known = take("<i8", n_docs), take("<u8", n_docs), take("u1", n_docs)
        self.levels = []
        for _ in range(n_levels):
            (count,) = take("<u8", 1)
            n_bytes = -(-int(count) // 8)
            self.levels.append((take("u1", int(count)), take("u1", n_bytes), take("<u8", -(-n_bytes // BLOCK))))

    def _rank(self, level: int, i: int) -> int:
        """Set bits before place ``i`` in the level's bitmap."""
        _, bitmap, ranks = self.levels[level]
        block = i // 8 // BLOCK
        if block == len(ranks):
            block -= 1
        count = int(ranks[block]) + int(np.bitwise_count(bitmap[block * BLOCK : i // 8]).sum(dtype=np.int64))
        return count + (int(bitmap[i // 8] & ((1 << i % 8) - 1)).bit_count() if i % 8 else 0)

    def token(self, i: int) -> int:
        """The id at place ``i`` of the file."""
        value, level = 0, 0
        while True:
            low, bitmap, _ = self.levels[level]
            value |= int(low[i]) << 8 * level
            if not bitmap[i // 8] >> i % 8 & 1:
                return value
            i, level = self._rank(level, i), level + 1

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; nothing before them is decoded."""
        out, places = np.zeros(end - start, "<u4"), np.arange(end - start)
        for level in range(len(self.levels)):
            if start == end:
                break
            low, bitmap, _ = self.levels[level]
            out[places] |= low[start:end].astype("<u4") << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8 : -(-end // 8)], bitorder="little")
            more = bits[start % 8 : start % 8 + end - start].astype(bool)
            places, start = places[more], self._rank(level, start)
            end = start + len(places)
        return out

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its start in the file, and its ids."""
        start = 0
        for doc_id, end, known in zip(self.doc_ids.tolist(), self.ends.tolist(), self.known.tolist()):
            yield doc_id if known else None, start, self.tokens(start, end)
            start = end


class CachedEncoder:
    """A byte-level BPE of the tokenizers library that encodes a word once.

    Such a tokenizer never joins text across the start of a white-space run,
    so runs with the word that follows are encoded on their own and their ids
    kept.  A text with control characters or white space beyond ASCII, where
    that rule can fail, is encoded whole.
    """

    RUNS = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
    ODD = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
    #: How byte-level tokenizers split text before they merge.
    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, tokenizer_json: str, most: int = 600_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.merge = self.tokenizer.model.tokenize
        self.words, self.pieces = RecentWords(self._encode_run, most), RecentWords(self._merge, most // 4)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_run(self, run: str) -> bytes | bool:
        """The run's ids, or False if they depend on the text around it."""
        # Most runs are a blank, letters, and at times marks: two pieces at most.
        # Letters are the same in every version of Unicode up to U+024F.
        word = run.rstrip(string.punctuation)
        if word[:1] == " " and word[1:].isalpha() and max(word) < "\u0250":
            ids = self.words.get(word) or self._merge(as_byte_symbols(word))
            return ids + self.pieces.look_up([run[len(word) :]])[0] if len(word) < len(run) else ids
        if self.ODD.search(run):
            return False
        if max(run) < "\u0250" and not any(t in run for t in self.special):
            return b"".join(self.pieces.look_up([*map(as_byte_symbols, self.PIECES.findall(run))]))
        return self._encode(run)

    def _merge(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.merge(piece)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        found = self.words.look_up(self.RUNS.findall(text))
        return np.frombuffer(self._encode(text) if False in found else b"".join(found), "<u4")


_encoders: dict[int, CachedEncoder] = {}


def _encoder(tokenizer_json: str) -> CachedEncoder:
    """One encoder for each Python worker, so that kept words serve many tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders[key] = CachedEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) to files in ascending doc_id order.

    Returns the manifest: ``shard``, ``part``, ``path``, ``n_docs``,
    ``n_tokens``, ``start`` (ids in all files before).  A null text is empty
    and still gets its end id; null ids come first; rows that share an id are
    ordered by a hash of their text.  A task that runs twice writes a second
    file under another name, and the manifest names just one of them.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encoder, shard = _encoder(tokenizer_json), TaskContext.get().partitionId()
        part, file = 0, TokenFileWriter()
        end = np.array([end_id], "<u4")

        def close() -> pa.RecordBatch:
            path = f"{shard:06d}-{part:04d}-{uuid.uuid4().hex}.tokens"
            store.create_dir(root, recursive=True)
            with store.open_output_stream(f"{root}/{path}") as out:
                for piece in file.parts():
                    out.write(piece)
            row = {"shard": shard, "part": part, "path": path, "n_docs": len(file.doc_ids), "n_tokens": file.n_tokens}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                file.add(doc_id, np.concatenate([encoder.encode(text.as_py() or ""), end]))
                if file.n_tokens >= FILE_TOKENS:
                    yield close()
                    part, file = part + 1, TokenFileWriter()
        if file.doc_ids:
            yield close()

    tie = F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", tie.alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    files = ordered.mapInArrow(write, "shard long, part long, path string, n_docs long, n_tokens long")
    # One row for each file, so a single ordered window is small.
    before = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Each document in the files: id, place among all ids, count and checksum."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['path']}") as stream:
                    file = TokenFile(stream.read_buffer())
                rows = [
                    (doc_id, row["start"] + start, len(ids), zlib.crc32(ids.tobytes()))
                    for doc_id, start, ids in file.documents()
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    width = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("path", "start").repartition(width).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    import os

    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    files = shared_folder(spark, "token-files")
    manifest = write_token_files(read_table(spark, folder, "documents"), files, tokenizer_json, end_id=2)
    return read_token_files(manifest, files)
