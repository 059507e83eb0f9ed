"""Ranked search against a plain scoring of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from sheetloom.llm import lexical_search as search

TERMS = re.compile(search.TERM)


def plain_terms(text):
    return TERMS.findall((text or "").translate(str.maketrans(search.UPPER, search.LOWER)))


def plain_ranking(docs, items, k):
    """Score every document for every query."""
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs if doc_id is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    asked = {}
    for item_id, text in items:
        if item_id is not None:
            asked.setdefault(item_id, set()).update(plain_terms(text))
    rows = set()
    for item_id, terms in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + (90 * c.total() * n_docs) // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms if c[t]
            )
            scores += [(-score, doc_id)] if score > 0 else []
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return rows


def made_up_docs(n, seed=5):
    """Texts of few, unevenly frequent words, so that many scores tie."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    return [(i * 3, " ".join(rng.choices(words, [1 / (j + 1) for j in range(40)], k=rng.randint(0, 30)))) for i in range(n)]


def test_equals_plain_scoring_over_many_blocks(spark):
    docs = made_up_docs(400) + [(5000 + i, "w1 W2, w3!") for i in range(30)]
    items = [(1, "w1 w2 w3 w4 w5"), (2, "W39 w38 w0"), (3, "w7"), (4, "unknown"), (5, ""), (6, None), (7, "w0 w0 w1"), (3, "w8 w30")]
    index = search.index_texts(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), block_entries=300)
    assert index.select("block").distinct().count() > 9
    found = search.rank_texts(index, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert {tuple(row) for row in found.collect()} == plain_ranking(docs, items, 10)


def test_odd_rows(spark, odd_docs):
    items = [(1, "word a b"), (None, "word"), (2, "é" * 70_000 + " licence license")]
    queries = spark.createDataFrame([(*item, "x", 1) for item in items], "item_id long, text string, doc_id string, score int")
    found = search.rank_texts(search.index_texts(odd_docs), queries, 10).collect()
    # The odd rows hold a repeated row: equal ranks are told apart by number only.
    assert {tuple(row) for row in found} == plain_ranking([(r.doc_id, r.text) for r in odd_docs.collect()], items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a word"), (2, 2, None)], none.schema)
    for docs, queries in ((none, one), (one, none), (one.where("doc_id = 2"), one)):
        assert search.rank_texts(search.index_texts(docs), queries).collect() == []


def test_terms_of_a_text_longer_than_a_piece(monkeypatch):
    text = "one two, Three " + "x" * 100 + " é2 one"
    for size in (1, 7, 1000):
        monkeypatch.setattr(search, "PIECE", size)
        assert search.term_counts(text.encode()) == Counter(t.encode() for t in plain_terms(text))


def test_joint_bound_is_tighter_and_never_too_low():
    one = search.Impacts(np.array([0, 2, 5]), np.array([9, 1, 2]))
    other = search.Impacts(np.array([1, 2, 5]), np.array([8, 3, 1]))
    assert search.highest_joint(one, other) == 9 < one.highest + other.highest
    assert one.at(np.array([0, 1, 5, 6])).tolist() == [9, 0, 2, 0]
