"""The documents' reports on one small folder of tables, each against plain Python.

All texts, addresses and numbers are made up for the test.
"""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

from sheetloom.llm import (
    lexical_search, license_notices, personal_data, quality_model, quality_rules, simhash_groups, source_mix, subword_codec, token_files,
    vector_search,
)
from test_lexical_search import plain_ranking

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = "the of and to in is that it was for on are as with his they at be this from river stone table light garden winter".split()
EXTRAS = [
    "Mail joe@example.com, or call +1 (521) 555-6210.", "Host 10.0.0.1 or 999.1.1.1.", "Card 4111 1111 1111 1111 and 4111 1111 1111 1112.",
    "All rights reserved.", "CC BY, General Public License.", "Released under the MIT license.", "a | b $ c * #\nsame line\nsame line\n\n",
]


def made_up_documents():
    rng = random.Random(12)
    texts = [None, "", " \n ", "one"]
    for n in range(80):
        words = [rng.choice(VOCABULARY) + rng.choice(["", "", rng.choice("abcdef")]) for _ in range(rng.choice([5, 60, 200]))]
        texts.append(" ".join([*words, *rng.sample(EXTRAS, rng.randrange(3))]).capitalize())
    texts += [texts[20], texts[20] + " end", texts[21], "buy now " * 80]
    return [(n, text, "en", ["a", "b", None][n % 3], len(text or "")) for n, text in enumerate(texts)]


DOCS = made_up_documents()
VECTORS = [(n, [float(x) for x in np.random.default_rng(n).normal(size=6)]) for n in range(120)] + [(200, None), (201, [1.0, float("nan")])]
ITEMS = [(1, "the river stone"), (2, "Garden winter light mit"), (3, "unknown")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [(n, int((n * 7) % 5 > 0), 0) for n, *_ in DOCS]
    for name, rows, schema in (
        ("documents", DOCS, "doc_id long, text string, lang string, source string, n_chars long"),
        ("embeddings", VECTORS, "vec_id long, embedding array<double>"),
        ("labels", good, "doc_id long, quality int, toxic int"),
        ("benchmark", ITEMS, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(table, *columns):
    return {row[columns[0]]: tuple(row[c] for c in columns[1:]) for row in table.select(*columns).collect()}


def test_quality_rules(spark, folder):
    expected = {}
    for doc_id, text, *_ in DOCS:
        words = WORDS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {n + k for n, window in enumerate(zip(words, words[1:], words[2:])) if windows[window] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[doc_id] = len(words), sum(map(len, words)), symbols, len(lines) - len({*lines}), len(repeated), failed
    table = quality_rules.document_quality_rules(spark, folder)
    assert rows_of(table, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    kept = rows_of(table, "doc_id", "kept")
    assert 10 < sum(k for (k,) in kept.values()) < len(DOCS) and not any(kept[d][0] for d in expected if expected[d][-1])


def plain_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in DOCS}
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    found = rows_of(simhash_groups.document_near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id")
    assert found == {doc_id: (f"{prints[doc_id]:016x}", group[doc_id]) for doc_id in prints}


def test_licenses(spark, folder):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    expected = {}
    for doc_id, text, *_ in DOCS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(n, label) for phrase, label in phrases.items() for n in range(len(words)) if tuple(words[n : n + len(phrase)]) == phrase]
        at = [n for n, _ in places]
        expected[doc_id] = len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))
    table = license_notices.document_licenses(spark, folder)
    assert rows_of(table, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for doc_id, (labels, score) in rows_of(table, "doc_id", "labels", "score").items():
        assert {*expected[doc_id][-1].split(",")} - {""} <= {*labels.split(",")} and (score > 0) == (labels != "")
    assert any("mit" in labels for labels, _ in rows_of(table, "doc_id", "labels", "score").values())


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    return lambda name: Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}.json")


def test_token_files(spark, folder, library):
    tokenizer, expected, start = library("byte_bpe_50k"), {}, 0
    for doc_id, text, *_ in DOCS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[doc_id] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    assert rows_of(token_files.document_token_index(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_subword_round_trip(spark, folder, library):
    tokenizer, expected = library("word_bpe_49k"), {}
    for doc_id, text, *_ in DOCS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()
    assert rows_of(subword_codec.document_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, folder):
    digits = lambda match: re.sub("[^0-9]", "", match.group())
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    expected = {}
    for doc_id, text, *_ in DOCS:
        found = [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text or "") if valid(m)]
        counts = Counter(kind for kind, *_ in found)
        expected[doc_id] = *(counts[kind] for kind in kinds), sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()
    table = personal_data.document_personal_data(spark, folder)
    assert rows_of(table, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected
    assert all(any(row[n] for row in expected.values()) for n in range(4))


def test_source_mix(spark, folder):
    size = {doc_id: len(WORDS.findall(text or "")) for doc_id, text, *_ in DOCS}
    source = {doc_id: source for doc_id, _, _, source, _ in DOCS}
    words = {s: sum(size[d] for d in size if source[d] == s) for s in ("a", "b", None)}
    shares = source_mix.share_targets([*words.values()], [3, 1, 2], 1.5 * sum(words.values()), 2)
    targets = dict(zip(words, shares))
    found = rows_of(source_mix.document_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken")
    assert {d: row[:2] for d, row in found.items()} == {d: (size[d], words[source[d]]) for d in size}
    assert all(row[2] == pytest.approx(targets[source[d]]) and row[3] in (0, size[d], 2 * size[d]) for d, row in found.items())
    for s in words:
        assert sum(row[3] for d, row in found.items() if source[d] == s) == pytest.approx(targets[s], abs=200)
    assert found == rows_of(source_mix.document_mix(spark, folder), "doc_id", "size", "source_size", "target", "taken")


def test_quality_scores(spark, folder):
    found = rows_of(quality_model.document_quality_scores(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert {d: row[0] for d, row in found.items()} == {d: zlib.crc32(str(d).encode()) % 3 == 1 for d, *_ in DOCS}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in found.values())


def test_neighbours(spark, folder):
    scaled = {n: np.floor(256 * np.array(v)).astype(int) for n, v in VECTORS if v and not np.isnan(v).any()}
    expected = set()
    for query in (n for n in scaled if n % 50 == 0):
        scores = sorted((-int(scaled[query] @ vector), n) for n, vector in scaled.items() if n != query)
        expected |= {(query, rank, n, -score) for rank, (score, n) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in vector_search.embedding_neighbours(spark, folder).collect()} == expected


def test_benchmark_matches(spark, folder):
    found = {tuple(row) for row in lexical_search.benchmark_matches(spark, folder).collect()}
    assert found == plain_ranking([doc[:2] for doc in DOCS], ITEMS, 10)
