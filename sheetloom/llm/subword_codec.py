"""Byte-pair encoding with forced boundaries, and decoding.

Two neighbouring symbols that stand side by side in no token of the vocabulary
can never be merged across.  Every word is cut at such places, and the short
fragments, of which there are far fewer than words, are encoded on their own.
Joined again, their ids are those of the whole word.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sheetloom.llm.common import RecentWords, as_byte_symbols, read_table


class SubwordCodec:
    """Encodes and decodes as the tokenizers library does with the same file.

    For BPE models with a word-end suffix behind a byte-level pre-tokenizer,
    whose rules never look across white space.
    """

    def __init__(self, tokenizer_json: str, most: int = 100_000) -> None:
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        spec = json.loads(tokenizer_json)
        model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.library, self.most = Tokenizer.from_str(tokenizer_json), most
        self.vocab, self.special = model["vocab"], special
        self.tokens = {i: t for t, i in (self.vocab | special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.last_model, self.inner_model = self.library.model, BPE(self.vocab, merges)
        self.inside, self.last = set(), set()
        for token in self.vocab:
            word = token.removesuffix(model["end_of_word_suffix"])
            pairs = list(zip(word, word[1:]))
            self.inside.update(pairs if word == token else pairs[:-1])
            self.last.update(pairs[-1:] if word != token else ())
        self.fragments: dict[tuple[str, bool], list[int]] = {}
        self.words = RecentWords(lambda run: np.array(self.encode_run(run.decode()), "<u4").tobytes(), most)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def cut(self, word: str) -> list[str]:
        """The fragments of a word between its forced boundaries."""
        end = len(word) - 1
        cuts = [i for i in range(1, len(word)) if (word[i - 1], word[i]) not in (self.last if i == end else self.inside)]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def merge(self, fragment: str, ends_word: bool) -> list[int]:
        """The ids of one fragment; the word's last symbol carries the word-end suffix."""
        return [token.id for token in (self.last_model if ends_word else self.inner_model).tokenize(fragment)]

    def split(self, piece: str) -> list[str]:
        """The words of a piece as the file's pre-tokenizer gives them."""
        if piece.isascii() and piece.isprintable():
            return self.pieces.findall(piece.lower())  # already normal, and its own byte symbols
        if piece and max(piece) < "\u0250" and piece.isprintable():  # no marks to compose
            return [*map(as_byte_symbols, self.pieces.findall(piece.lower()))]
        words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(piece))
        return [word for word, _ in words]

    def encode_run(self, run: str) -> list[int]:
        """The ids of a text without ASCII white space."""
        ids: list[int] = []
        for piece in self.split_special.split(run):
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for word in self.split(piece):
                fragments = self.cut(word)
                for k, fragment in enumerate(fragments, 1):
                    key = fragment, k == len(fragments)
                    found = self.fragments.get(key)
                    if found is None:
                        found = self.merge(*key)
                        if len(fragment) <= 32:
                            if len(self.fragments) >= self.most:
                                self.fragments.clear()
                            self.fragments[key] = found
                    ids += found
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a UTF-8 text.  Words seen lately are looked up."""
        return np.frombuffer(b"".join(self.words.look_up(text.split())), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by blanks: the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_codecs: dict[int, SubwordCodec] = {}


def _codec(tokenizer_json: str) -> SubwordCodec:
    """One codec for each Python worker, so that its words serve many tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _codecs:
        _codecs[key] = SubwordCodec(tokenizer_json)
    return _codecs[key]


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.

    One row for each row of ``docs``, repeated rows included; a null text is
    empty and has no ids.  No shuffle.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [codec.encode(t.as_py() or b"") for t in part["text"]]
                columns = [
                    part["doc_id"],
                    pa.array([i.tobytes() for i in ids], pa.binary()),
                    pa.array([codec.decode(i) for i in ids], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    import os

    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        return file.read()


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return encode_texts(read_table(spark, folder, "documents"), word_tokenizer()).selectExpr(
        "doc_id",
        "cast(length(ids) / 4 as long) n_tokens",
        "sha2(ids, 256) ids_sha256",
        "sha2(cast(decoded as binary), 256) decoded_sha256",
    )
