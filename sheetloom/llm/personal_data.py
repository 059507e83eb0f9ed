"""Personal data in text, found by expanding from anchors.

One Aho-Corasick pass finds the few places where personal data can be: at-signs,
plus signs, digits, URL schemes and the word IBAN.  A parser for each kind then
reads outwards from the anchor, so the rest of the text is never tried.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.llm.common import read_table

#: Kinds in the order in which spans are listed.  The last two are read from
#: cues: a user name and password in a URL, and an account number after "IBAN".
KINDS = ("email", "ip", "card", "phone", "login", "iban")
BASE_KINDS = KINDS[:4]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ALPHANUMERIC = LOCAL - frozenset("._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CREDENTIALS = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@")
ACCOUNT = re.compile(r"[ :=#,;/]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")

#: Countries by the length of their account numbers, without blanks.
COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNT_LENGTH = {country: length for length, countries in COUNTRIES.items() for country in countries.split()}

Span = tuple[int, int, int]


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    for cue, kind in (("@", "at"), ("+", "plus"), ("://", "scheme"), ("IBAN", "iban"), ("iban", "iban")):
        automaton.add_word(cue, kind)
    automaton.make_automaton()
    return automaton


ANCHORS = _anchors()


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _address_parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Runs of four numbers up to 255 in a chain of numbers joined by dots."""
    parts = text[start:end].split(".")
    for i in range(0, len(parts) - 3, 4):
        four = parts[i : i + 4]
        stop = start + sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
            yield start, stop
        start = stop + 1


def _account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number at ``start`` ends, by its check sum.

    Capitals and digits up to ``end`` can be the number or words behind it.  The
    length that the country prescribes is tried first, then each end of a word,
    from the last one.
    """
    ends = [i + 1 for i in range(start, end) if text[i] != " "]
    length = ACCOUNT_LENGTH.get(text[start : start + 2], 0)
    for stop in ends[length - 1 : length] + [e for e in ends[:13:-1] if text[e : e + 1] not in ALPHANUMERIC]:
        number = text[start:stop].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
            return stop
    return None


def find_spans(text: str) -> list[Span]:
    """Spans as (index in KINDS, start, end), sorted; ends are exclusive.

    Spans of one kind never overlap; those of different kinds can.
    """
    spans: list[Span] = []
    email_end = address_end = card_end = phone_end = account_end = 0
    for last, anchor in ANCHORS.iter(text):
        if anchor == "digit":
            if last >= address_end:
                address_end = DOTTED.match(text, last).end()
                spans += [(1, *span) for span in _address_parts(text, last, address_end)]
            if last >= card_end and (found := GROUPED.match(text, last)):
                card_end = found.end()
                digits = found[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    spans.append((2, last, card_end))
        elif anchor == "at":
            start = last
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (found := DOMAIN.match(text, last + 1)):
                email_end = found.end()
                spans.append((0, start, email_end))
        elif anchor == "plus":
            if last >= phone_end and (found := DIALLED.match(text, last)):
                phone_end = found.end()
                if 8 <= sum(map(str.isdigit, found[0])) <= 15:
                    spans.append((3, last, phone_end))
        elif anchor == "scheme":
            if found := CREDENTIALS.match(text, last + 1):
                spans.append((4, last + 1, found.end() - 1))
        elif last >= account_end:
            # More numbers can follow the first one without a cue of their own.
            account_end = last + 1
            while (found := ACCOUNT.match(text, account_end)) and (end := _account_end(text, *found.span(1))):
                spans.append((5, found.start(1), end))
                account_end = end
    return sorted(spans)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets.

    Where spans overlap, the whole stretch is replaced once, by the kind of
    the span that starts first (the longer one if two start together).
    """
    out, end = [], 0
    covered: list[list[int]] = []
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2], s[0])):
        if covered and a < covered[-1][2]:
            covered[-1][2] = max(covered[-1][2], b)
        else:
            covered.append([kind, a, b])
    for kind, a, b in covered:
        out += [text[end:a], f"<{KINDS[kind]}>"]
        end = b
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters) of each row.

    A null or empty text has an empty list.  One row for each row of ``docs``.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = (find_spans(t.as_py() or "") for t in batch["text"])
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row] for row in rows]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` renewed.

    Every other column, and a null text, stays as it is.
    """

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, find_spans(t)) for t in (t.as_py() for t in batch["text"])]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    cleaned = docs.mapInArrow(replace, docs.schema)
    if "n_chars" not in docs.columns:
        return cleaned
    kind = docs.schema["n_chars"].dataType
    renewed = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind))
    return cleaned.withColumn("n_chars", renewed)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
