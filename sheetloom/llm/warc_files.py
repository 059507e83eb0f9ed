"""Read the records of WARC files, plain or with each record packed by gzip."""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from sheetloom.sources import tables

#: Bytes that are read at once, and that a batch of records holds at least.
CHUNK, BATCH = 1 << 20, 16 << 20


END_OF_HEAD = b"\r\n\r\n"


def headers_of(record: bytes) -> dict[str, str]:
    """The named fields of a record, names in lower case."""
    lines = record.partition(END_OF_HEAD)[0].decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _plain_records(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    at, buffer = 0, b""
    while True:
        while END_OF_HEAD not in buffer and (chunk := file.read(CHUNK)):
            buffer += chunk
        if not buffer:
            return
        # A head and a body, each with its end.
        size = len(buffer.partition(END_OF_HEAD)[0]) + int(headers_of(buffer).get("content-length") or 0) + 2 * len(END_OF_HEAD)
        parts, held = [buffer], len(buffer)
        while held < size and (chunk := file.read(CHUNK)):
            parts.append(chunk)
            held += len(chunk)
        whole = b"".join(parts)
        record, buffer = whole[:size], whole[size:]
        yield at, len(record), record
        at += len(record)


def _packed_records(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    at, data = 0, b""
    while data := data or file.read(CHUNK):
        unpacker, parts, size = zlib.decompressobj(wbits=31), [], 0
        while data and not unpacker.eof:
            parts.append(unpacker.decompress(data))
            size += len(data)
            data = unpacker.unused_data if unpacker.eof else file.read(CHUNK)
        size -= len(data)
        yield at, size, b"".join(parts)
        at += size


def read_records(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of each record; both numbers are places in the file.

    ``content`` is the whole record, headers included.  A record that the end of
    the file cuts has what is left of it.  In a packed file each gzip member is
    one record.
    """
    packed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return _packed_records(file) if packed else _plain_records(file)


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The records of WARC files: ``file``, ``offset``, ``length``, ``record_id``, ``type``, ``url`` and ``content``.

    ``record_id`` is a number made from the record's own id.  Each file is read
    from start to end by one task, which holds a few records at a time.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "offset", "length", "id", "type", "url", "content"]
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, place = tables.open_folder(path)
                rows, held = [], 0
                with store.open_input_file(place) as file:
                    for offset, length, content in read_records(file):
                        headers = headers_of(content)
                        rows.append((path, offset, length, headers.get("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"), content))
                        held += len(content)
                        if held >= BATCH:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

    text = pa.string()
    schema = pa.schema([("file", text), ("offset", pa.int64()), ("length", pa.int64()), ("id", text), ("type", text), ("url", text), ("content", pa.binary())])
    for module in (tables, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select("path")
    records = files.repartition("path").mapInArrow(read, "file string, offset long, length long, id string, type string, url string, content binary")
    return records.selectExpr("file", "offset", "length", "xxhash64(id) record_id", "type", "url", "content")
