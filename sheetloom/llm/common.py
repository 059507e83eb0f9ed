"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.sources.tables import shared_folder as shared_folder
from sheetloom.sources.tables import stored as stored

#: What separates words: ASCII white space, as ``bytes.split()`` takes it.
GAP = r"[\x20\x09-\x0D]+"

#: Upper-case letters become lower case and whatever ends a word a blank;
#: bytes of letters beyond ASCII stay, so this works on UTF-8 as it is.
TO_WORDS = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)


def _byte_symbols() -> dict[int, str]:
    """The characters by which byte-level tokenizers write bytes: printable
    ones stand for themselves, the rest for the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()


def as_byte_symbols(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_SYMBOLS)


class RecentWords(dict):
    """Values of words seen lately, within a bounded number of entries.

    Full, it starts anew but keeps the last generation, from which words still
    in use move back in.
    """

    def __init__(self, compute: Callable, most: int) -> None:
        super().__init__()
        self.compute, self.most, self.old = compute, most, {}

    def look_up(self, words: list) -> list:
        values, at = [*map(self.get, words)], 0
        for _ in range(values.count(None)):
            at = values.index(None, at)
            values[at] = self._find(words[at])
        return values

    def _find(self, word):
        value = self.get(word)
        if value is None:
            value = self.old.get(word)
            if value is None:
                value = self.compute(word)
            if len(word) <= 64:
                if len(self) >= self.most:
                    self.old = dict(self)
                    self.clear()
                self[word] = value
        return value


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; no words for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")
