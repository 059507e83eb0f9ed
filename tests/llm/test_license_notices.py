"""Licence phrases and notices against plain searches of the same texts."""

import random
import time

import pytest

from sheetloom.llm import license_notices as licenses


def misspelt(text, errors, rng):
    """A made-up copy of a notice with some letters changed, lost or added."""
    letters = list(text)
    for _ in range(errors):
        at = rng.randrange(1, len(letters) - 1)
        letters[at] = rng.choice(["", rng.choice("xyz"), letters[at] + rng.choice("xyz")])
    return "".join(letters)


def least_errors(notice, text):
    """The fewest edits that turn the notice into any part of the text."""
    row = [0] * (len(text) + 1)
    for n, letter in enumerate(notice, 1):
        new = [n]
        for at, other in enumerate(text):
            new.append(min(row[at] + (letter != other), row[at + 1] + 1, new[at] + 1))
        row = new
    return min(row)


def test_notices_equal_a_search_of_every_place():
    rng = random.Random(4)
    notices = [*licenses.NOTICES]
    for _ in range(60):
        parts = []
        for notice in rng.choices(notices, k=2):
            parts += rng.choices(["made", "up", "words", "license", "the"], k=rng.randrange(6)) + [misspelt(notice, rng.randrange(9), rng)]
        text = " ".join(" ".join(parts).split())
        expected = {}
        for notice, label in licenses.NOTICES.items():
            errors = least_errors(notice, text)
            if errors <= len(notice) // licenses.LETTERS_PER_ERROR:
                expected[label] = max(expected.get(label, 0), 1 - errors / len(notice))
        found = {}
        for hit in licenses.INDEX.search(text):
            found[hit.label] = max(found.get(hit.label, 0), hit.similarity)
        assert found == pytest.approx(expected), text


def test_each_copy_of_a_notice_is_listed():
    notice = "released under the mit license"
    text = f"{notice} releasd under the mit license {notice} end"
    assert [(hit.first_word, hit.last_word, hit.errors) for hit in licenses.INDEX.search(text)] == [(0, 4, 0), (5, 9, 1), (10, 14, 0)]


def test_phrases_equal_a_search_of_every_word():
    rng = random.Random(5)
    words = ["cc", "by", "all", "rights", "reserved", "general", "public", "license", "x"]
    for _ in range(200):
        text = rng.choices(words, k=rng.randrange(40))
        expected = []
        for phrase, label in licenses.PHRASES.items():
            parts = phrase.decode().split()
            expected += [(n, label) for n in range(len(text)) if text[n : n + len(parts)] == parts]
        assert licenses.phrase_places(" ".join(text).encode()) == sorted(expected)


def test_time_grows_in_step_with_the_text():
    rng = random.Random(6)
    text = " ".join(misspelt(rng.choice([*licenses.NOTICES]), 2, rng) for _ in range(1500))
    times = []
    for part in (text[: len(text) // 4], text):
        start = time.perf_counter()
        licenses.INDEX.search(part)
        times.append(time.perf_counter() - start)
    assert times[1] < 10 * times[0]
