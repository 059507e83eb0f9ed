"""Quality rules, personal data and licence notices against plain Python."""

import random
import re
from collections import Counter

import pytest

from sheetloom.llm import license_notices, personal_data, quality_rules

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected_measures(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    chars = sum(len(w.decode()) for w in words)
    symbols = sum(text.count(s) for s in quality_rules.SYMBOLS)
    return len(words), chars, symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_of_odd_texts(odd_docs):
    rows = quality_rules.apply_rules(quality_rules.measure_texts(odd_docs)).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    for r in rows:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == expected_measures(texts[r["doc_id"]])
    assert not any(r["kept"] for r in rows)


def is_valid(kind, found):
    digits = [int(c) for c in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_spans_equal_a_search_of_the_whole_text():
    rng = random.Random(3)
    # Made-up numbers and addresses.
    parts = [*"0123456789.@+-() ab_%", "1.2.3.4", "4465758382889437", "@x.co", "+1 (", "255.", "٣", "é"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        want = [(k, m.start(), m.end()) for k in PATTERNS for m in re.finditer(PATTERNS[k], text) if is_valid(k, m[0])]
        assert [(personal_data.KINDS[k], a, b) for k, a, b in personal_data.find_spans(text) if k < 4] == want


def test_added_kinds_and_redaction():
    text = "IBAN DE89370400440532013000 at https://joe:secret@example.org"  # made up
    found = personal_data.find_spans(text)
    assert {personal_data.KINDS[k] for k, _, _ in found} == {"iban", "login", "email"}
    assert "secret" not in personal_data.redact(text, found)


@pytest.mark.parametrize("text, redacted", [  # made-up account numbers
    ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "IBAN <iban> BIC COBADEFFXXX"),
    ("IBAN DE89370400440532013000BIC COBADEFFXXX", "IBAN <iban>BIC COBADEFFXXX"),
    ("IBAN DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32 OK", "IBAN <iban> <iban> OK"),
    ("IBAN: NO93 8601 1117 947, IBAN: GB82 WEST 1234 5698 7654 32", "IBAN: <iban>, IBAN: <iban>"),
    ("IBAN XX46 3704 0044 0532 0130 00 BIC", "IBAN <iban> BIC"),
    ("IBAN DE88 3704 0044 0532 0130 00 BIC", "IBAN DE88 3704 0044 0532 0130 00 BIC"),
])
def test_account_numbers_end_before_what_follows(text, redacted):
    assert personal_data.redact(text, personal_data.find_spans(text)) == redacted


def test_redacted_documents_keep_rows_and_columns(odd_docs):
    cleaned = personal_data.redact_documents(odd_docs)
    assert cleaned.columns == odd_docs.columns and cleaned.count() == odd_docs.count()
    texts = [r["text"] for r in cleaned.collect()]
    assert None in texts and any("<email>" in (t or "") and "<phone>" in t for t in texts)


@pytest.mark.parametrize("text, errors", [
    ("licensed under the apache license version 2 0", 0),
    ("so licenced under teh apache license version 2 0 ok", 3),
])
def test_notice_within_errors(text, errors):
    found = license_notices.INDEX.search(text)
    assert [f.label for f in found] == ["apache-2.0"] and found[0].errors == errors


def test_misspelt_notices_beside_an_exact_one():
    exact, misspelt = "released under the mit license", "released undr the mit license"
    found = license_notices.INDEX.search(" ".join([misspelt, misspelt, exact, misspelt]))
    assert [(f.first_word, f.last_word, f.errors) for f in found] == [(0, 4, 1), (5, 9, 1), (10, 14, 0), (15, 19, 1)]


def test_licenses_of_odd_texts(odd_docs):
    rows = license_notices.scan_notices(odd_docs).collect()
    labels = {p["label"] for r in rows for p in r["phrases"]} | {n["label"] for r in rows for n in r["notices"]}
    assert len(rows) == odd_docs.count() and labels == {"reserved", "mit"}


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    for result in (quality_rules.measure_texts(none), license_notices.scan_notices(none), personal_data.find_personal_data(none)):
        assert result.count() == 0
