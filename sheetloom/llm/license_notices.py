"""Licence notices in text, also with small misspellings.

A notice of n letters that occurs with at most k errors holds at least one of
any k + 1 pieces of it unchanged.  One Aho-Corasick pass finds such pieces; only
around them does the regex library look for the whole notice within k errors.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.llm.common import TO_WORDS, read_table

#: Phrases that name a licence by themselves.
PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}

#: Notices in lower case without punctuation, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "neither the name of the copyright holder nor the names of its contributors": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "made available under the terms of the eclipse public license": "epl",
    "distributed under the boost software license": "boost",
    "altered source versions must be plainly marked as such": "zlib",
    "do what the fuck you want to public license": "wtfpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons zero public domain dedication": "cc0",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
}

#: One error is allowed for so many letters of a notice.
LETTERS_PER_ERROR = 12


class Found(NamedTuple):
    label: str
    first_word: int
    last_word: int
    errors: int
    similarity: float


class NoticeIndex:
    """The pieces of all notices, and a bounded-error pattern for each notice."""

    def __init__(self, notices: dict[str, str]) -> None:
        self.notices, self.seeds = [], ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (notice, label) in enumerate(notices.items()):
            most = len(notice) // LETTERS_PER_ERROR
            pattern = regex.compile(rf"(?b)(?:{regex.escape(notice)}){{e<={most}}}")
            self.notices.append((notice, label, most, pattern))
            cuts = [len(notice) * k // (most + 1) for k in range(most + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[a:b], []).append((n, b))
        for piece, uses in pieces.items():
            self.seeds.add_word(piece, uses)
        self.seeds.make_automaton()

    def search(self, text: str) -> list[Found]:
        """Notices in a text of words joined by single blanks; of overlapping places
        of one notice the best.  Word numbers count from 0, both ends included.

        A notice is looked for only near where its pieces say it starts, in
        windows of a bounded length, so the time grows in step with the text.
        """
        starts: dict[int, list[int]] = {}
        for last, uses in self.seeds.iter(text):
            for n, end in uses:
                starts.setdefault(n, []).append(last + 1 - end)
        hits = []
        for n, places in starts.items():
            notice, label, most, pattern = self.notices[n]
            matches = []
            for first, last in _close_together(sorted(places), most):
                if match := pattern.search(text, max(0, first - most), last + len(notice) + most):
                    matches.append((sum(match.fuzzy_counts), match.start(), match.end()))
            hits += [(start, end, label, errors, 1 - errors / len(notice)) for errors, start, end in _apart(matches)]
        found, at, words = [], 0, 0
        for start, end, label, errors, similarity in sorted(hits):
            words, at = words + text.count(" ", at, start), start
            held = text[start:end]
            first = words + len(held) - len(held.lstrip(" "))
            found.append(Found(label, first, first + held.strip(" ").count(" "), errors, similarity))
        return found


def _close_together(places: list[int], width: int) -> Iterator[tuple[int, int]]:
    """The first and last of sorted places that lie within ``width`` of the first."""
    first = last = None
    for place in places:
        if first is not None and place > first + width:
            yield first, last
            first = None
        first, last = place if first is None else first, place
    if first is not None:
        yield first, last


def _apart(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The matches with the fewest errors, then the first, that do not overlap."""
    chosen: list[tuple[int, int, int]] = []
    for errors, start, end in sorted(set(matches)):
        at = bisect(chosen, (start,))
        if (at == 0 or chosen[at - 1][1] <= start) and (at == len(chosen) or chosen[at][0] >= end):
            chosen.insert(at, (start, end, errors))
    return [(errors, start, end) for start, end, errors in chosen]


INDEX = NoticeIndex(NOTICES)


def phrase_places(text: bytes) -> list[tuple[int, str]]:
    """(word number, label) of each place where a phrase's words stand together."""
    hits, padded = [], b" " + text + b" "
    for phrase, label in PHRASES.items():
        at = padded.find(b" " + phrase + b" ")
        while at >= 0:
            hits.append((at, label))
            at = padded.find(b" " + phrase + b" ", at + 1)
    places, before, words = [], 0, 0
    for at, label in sorted(hits):
        words, before = words + padded.count(b" ", before, at), at
        places.append((words, label))
    return places


def scan_notices(docs: DataFrame) -> DataFrame:
    """Phrases and notices of each row's text.

    ``phrases`` lists (label, word), ``notices`` (label, first_word, last_word,
    errors, similarity); both are empty for a null or empty text.
    """
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    notice = pa.list_(pa.struct([
        ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("errors", pa.int64()), ("similarity", pa.float64()),
    ]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, phrases, notices = [], [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").translate(TO_WORDS).split()
                joined = b" ".join(words)
                counts.append(len(words))
                phrases.append([{"label": label, "word": word} for word, label in phrase_places(joined)])
                # One character for each byte: only ASCII letters matter here.
                notices.append([found._asdict() for found in INDEX.search(joined.decode("latin-1"))])
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(phrases, place), pa.array(notices, notice)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "phrases", "notices"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(
        scan,
        "doc_id long, n_words long, phrases array<struct<label string, word long>>, "
        "notices array<struct<label string, first_word long, last_word long, errors long, similarity double>>",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence labels and where they stand.

    ``score`` is the similarity of the best match: 1 for an exact phrase or
    notice, less for a misspelt notice, 0 for none.
    """
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    best = F.array_max(F.transform("notices", lambda n: n["similarity"]))
    return scan_notices(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
        "notices",
    )
