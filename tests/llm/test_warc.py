"""WARC files are read record by record, and damage to any of them is found."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from sheetloom.llm import warc_files
from sheetloom.llm.warc_fixity import compare_replicas


def record(n, body):
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{n}>\r\nWARC-Target-URI: http://a/{n}\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def made_up_records(n):
    rng = random.Random(n)
    return [record(i, rng.choice([b"", b"\r\n\r\nWARC/1.1\r\n\r\n", rng.randbytes(rng.randrange(3000)), "é".encode() * 50])) for i in range(n)]


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("chunk", [7, 1000, 1 << 20])
def test_records_have_their_places(tmp_path, monkeypatch, packed, chunk):
    monkeypatch.setattr(warc_files, "CHUNK", chunk)
    records = made_up_records(30)
    stored = [gzip.compress(r) if packed else r for r in records]
    path = tmp_path / "a.warc"
    path.write_bytes(b"".join(stored))
    with open(path, "rb") as file:
        found = list(warc_files.read_records(file))
    assert [content for *_, content in found] == records
    starts = [sum(map(len, stored[:n])) for n in range(len(stored))]
    assert [(at, length) for at, length, *_ in found] == [(at, len(r)) for at, r in zip(starts, stored)]
    assert warc_files.headers_of(found[3][2])["warc-target-uri"] == "http://a/3"


def test_damage_is_found_in_files(spark, tmp_path):
    records = made_up_records(200)
    damaged = [r if n not in (5, 90) else r.replace(b"response", b"resp0nse") for n, r in enumerate(records)]
    for name, rows in (("first", records), ("second", damaged)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc.gz").write_bytes(b"".join(gzip.compress(r, mtime=0) for r in rows[:100]))
        (tmp_path / name / "b.warc").write_bytes(b"".join(rows[100:]))
    (tmp_path / "second" / "b.warc").write_bytes(b"".join(damaged[100:-1]))  # the last record is lost
    first, second = (
        warc_files.read_warc(spark, str(tmp_path / name)).withColumn("file", F.element_at(F.split("file", "/"), -1)) for name in ("first", "second")
    )
    assert first.count() == 200
    states = {(r.file, r.state) for r in compare_replicas(first.where("file = 'b.warc'"), second.where("file = 'b.warc'")).collect()}
    assert states == {("b.warc", "missing")}
    numbered = lambda table: table.withColumn("offset", F.regexp_extract("url", r"([0-9]+)$", 1).cast("long") * 100_000)
    changed = compare_replicas(numbered(first), numbered(second)).collect()
    assert sorted((r.offset // 100_000, r.state) for r in changed) == [(5, "changed"), (90, "changed"), (199, "missing")]


def test_any_damage_equals_a_plain_comparison(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), n * 40_000, 10, n, bytearray(rng.randbytes(10))) for n in range(300)]
    copy = [(f, o, s, i, bytearray(b"other") if rng.random() < 0.02 else c) for f, o, s, i, c in rows if rng.random() > 0.02] + [("new", 0, 1, 999, bytearray(b"x"))]
    schema = "file string, offset long, length long, record_id long, content binary"
    found = {(r.record_id, r.state) for r in compare_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)).collect()}
    old, new = ({r[3]: bytes(r[4]) for r in side} for side in (rows, copy))
    expected = {(i, "missing" if i not in new else "extra" if i not in old else "changed") for i in {*old, *new} if old.get(i) != new.get(i)}
    assert found == expected and len(expected) > 5
