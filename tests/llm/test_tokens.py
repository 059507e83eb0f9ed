"""Token files and the subword codec against the tokenizers library."""

import os
import random

import numpy as np
import pytest

from sheetloom.llm import subword_codec, token_files
from sheetloom.llm.common import shared_folder

#: Made-up pieces that meet in odd ways: white space, marks, special tokens.
PIECES = [
    "a", "th", "ing", " ", "  ", "\n", "\t", "\x1c", "\xa0", "\u2009", "\u3000", "\xe9", "e\u0301", "\u0301", "\u03a3",
    "\u0130", "'s", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "1", "\u0663", "\xbd", "\u4f60", "\U0001f600", "!",
    "...", "\ufb01", "\u212a", "\u200b", "\x85", "\x00",
]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(folder, file):
    from tokenizers import Tokenizer

    library, text_of = Tokenizer.from_file(f"{folder}/{file}"), random.Random(1)
    with open(f"{folder}/{file}", encoding="utf-8") as stream:
        spec = stream.read()
    words = file.startswith("word")
    codec = subword_codec.SubwordCodec(spec, most=50) if words else token_files.CachedEncoder(spec, most=50)
    for text in ["", "thing" * 9000, *("".join(text_of.choices(PIECES, k=text_of.randint(1, 12))) for _ in range(4000))]:
        want = library.encode(text, add_special_tokens=False).ids
        got = codec.encode(text.encode() if words else text)
        assert got.tolist() == want, repr(text)
        if words:
            assert codec.decode(got) == library.decode(want, skip_special_tokens=False)


def test_random_access():
    rng = np.random.default_rng(2)
    documents = [rng.integers(0, 1 << int(rng.integers(1, 25)), n).astype("<u4") for n in (0, 5, 3000, 1, 0, 9000, 700)]
    writer = token_files.TokenFileWriter()
    for k, ids in enumerate(documents):
        writer.add(k or None, ids)
    file, whole = token_files.TokenFile(b"".join(writer.parts())), np.concatenate(documents)
    assert [d for d, _, _ in file.documents()] == [None, 1, 2, 3, 4, 5, 6]
    assert all(np.array_equal(a, b) for (_, _, a), b in zip(file.documents(), documents))
    for i in [0, len(whole) - 1, *rng.integers(0, len(whole), 300).tolist()]:
        assert file.token(i) == whole[i]


def test_files_of_odd_documents(spark, odd_docs, folder):
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as stream:
        spec = stream.read()
    for docs in (odd_docs, odd_docs.limit(0)):
        files = shared_folder(spark, "files")
        rows = token_files.read_token_files(token_files.write_token_files(docs, files, spec, 2), files).collect()
        rows.sort(key=lambda r: (r["start"], r["n_tokens"]))
        ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
        assert len(rows) == docs.count() and ids == sorted(ids)
        assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:k]) for k in range(len(rows))]


def test_round_trip_of_odd_documents(odd_docs, folder):
    rows = subword_codec.encode_texts(odd_docs, subword_codec.word_tokenizer()).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["decoded"] == "" for r in rows if not len(r["ids"]))
