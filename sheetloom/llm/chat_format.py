"""Bring chats of many layouts into one, and write them by one template.

Chat records keep their turns in fields of different names and depths.  The paths
of a record's fields are hashed, and that fingerprint selects a declared layout,
which says where roles and texts are.  The turns are then written between control
strings.  A text that holds a control string itself gets a ``!`` after the first
character of that string, which reading takes away again, so that no text can end
its turn or begin another one.
"""

from __future__ import annotations

from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, taken apart behind their first character.
CONTROL = r"(\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"
TRAINED_ROLE = "assistant"


class Turns(NamedTuple):
    """Where a layout keeps one turn, or with ``each`` a list of turns.

    ``role`` is the role itself, or after a ``$`` the field that holds it.  The
    fields in ``texts`` make up the text, a blank line between them.
    """

    role: str
    texts: tuple[str, ...]
    each: str = ""

    def paths(self) -> set[str]:
        fields = {*self.texts, *([self.role[1:]] if self.role.startswith("$") else [])}
        return {self.each, *(f"{self.each}[].{field}" for field in fields)} if self.each else fields


class Layout(NamedTuple):
    turns: tuple[Turns, ...]
    #: Fields that a record of this layout may lack.
    optional: tuple[str, ...] = ()
    #: Other names of roles.
    roles: dict[str, str] = {}


LAYOUTS = {
    "one turn": Layout((Turns("$role", ("text",)),)),
    "messages": Layout((Turns("$role", ("content",), "messages"),), ("messages[].role", "messages[].content")),
    "conversations": Layout(
        (Turns("$from", ("value",), "conversations"),),
        ("conversations[].from", "conversations[].value"),
        {"human": "user", "gpt": "assistant"},
    ),
    "prompt and response": Layout(
        (Turns("system", ("system",)), Turns("user", ("prompt",)), Turns("assistant", ("response",))), ("system",)
    ),
    "prompt and completion": Layout(
        (Turns("system", ("system",)), Turns("user", ("prompt",)), Turns("assistant", ("completion",))), ("system",)
    ),
    "instruction": Layout(
        (Turns("system", ("system",)), Turns("user", ("instruction", "input")), Turns("assistant", ("output",))), ("system", "input")
    ),
    "question and answer": Layout((Turns("user", ("context", "question")), Turns("assistant", ("answer",))), ("context",)),
}


def _layout_paths(layout: Layout) -> set[str]:
    return set().union(*(turns.paths() for turns in layout.turns))


def _value(record: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(record, "$." + path.replace("[]", "[0]"), kind)


def fingerprint(record: Column, layouts: dict[str, Layout] = LAYOUTS) -> Column:
    """A hash of the paths of the fields that a variant has, values aside.

    Only paths that some layout uses count, so other fields do not matter.  The
    first element of a list stands for all of them.
    """
    known = sorted(set().union(*map(_layout_paths, layouts.values())))
    return F.xxhash64(F.concat_ws("\n", *(F.when(_value(record, path, "variant").isNotNull(), path) for path in known)))


def _fingerprints(layout: Layout) -> list[Column]:
    """The fingerprints of a layout, with and without its optional fields."""
    needed = _layout_paths(layout) - {*layout.optional}
    sizes = range(len(layout.optional) + 1)
    return [
        F.xxhash64(F.lit("\n".join(sorted(needed.union(some)))))
        for some in chain.from_iterable(combinations(layout.optional, n) for n in sizes)
    ]


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a record of a known layout."""

    def turn(rule: Turns, source: Column) -> Column:
        role = _value(source, rule.role[1:], "string") if rule.role.startswith("$") else F.lit(rule.role)
        for name, meant in layout.roles.items():
            role = F.when(role == name, meant).otherwise(role)
        # A field that is there but null is an empty text.
        texts = [F.when(_value(source, f, "variant").isNotNull(), F.coalesce(_value(source, f, "string"), F.lit(""))) for f in rule.texts]
        there = F.coalesce(*texts).isNotNull() | F.lit(bool(rule.each))
        return F.when(there, F.struct(F.coalesce(role, F.lit("")).alias("role"), F.concat_ws("\n\n", *texts).alias("text")))

    def part(rule: Turns) -> Column:
        if not rule.each:
            return F.array(turn(rule, record))
        return F.transform(_value(record, rule.each, "array<variant>"), lambda element: turn(rule, element))

    return F.array_compact(F.concat(*map(part, layout.turns)))


def canonical_turns(record: Column, mark: Column, layouts: dict[str, Layout] = LAYOUTS) -> Column:
    """The turns of a variant with a given fingerprint, as an array of ``role`` and ``text``.

    A missing role or text is empty.  The result is null for a null record and
    for one of no declared layout.
    """
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts.values():
        turns = F.when(mark.isin(*_fingerprints(layout)), _turns(record, layout)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(!*)" + CONTROL, "$1!$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])!(!*)" + CONTROL, "$1$2$3")


def format_chats(records: DataFrame, record: Column, chat: str, order: str | None = None) -> DataFrame:
    """Write each chat as one text; returns ``chat``, ``formatted`` and ``loss_mask``.

    ``record`` is a variant.  A chat may be one record or have many, which
    follow each other by the column ``order`` (nulls first, ties by role and text).
    ``loss_mask`` lists ``start`` (from 0) and ``length``, in characters, of the
    texts that a model should learn to write: those of the assistant.  Records
    of unknown layout and chats without turns give no row.  One row holds one
    chat, so a chat must fit a task.
    """
    marked = records.select(
        F.col(chat).alias("chat"), (F.col(order) if order else F.lit(0)).alias("order"), record.alias("record")
    ).withColumn("mark", fingerprint(F.col("record")))
    turns = marked.select(
        "chat", "order", F.posexplode(canonical_turns(F.col("record"), F.col("mark"))).alias("place", "turn")
    ).select("chat", "order", "place", "turn.role", "turn.text")
    # The role ends with its line.
    role = F.replace(F.replace(escape(F.col("role")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    parts = turns.select(
        "chat", "order", "place", "role", F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body")
    )
    size = F.char_length("head") + F.char_length("body") + len(END) + 1
    rows = Window.partitionBy("chat").orderBy("order", "place", "role", "body").rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("end", F.sum(size.cast("long")).over(rows))
    body = F.struct((F.col("end") - len(END) - 1 - F.char_length("body")).alias("start"), F.char_length("body").cast("long").alias("length"))
    written = placed.groupBy("chat").agg(
        F.array_sort(F.collect_list(F.struct("end", F.concat("head", "body", F.lit(END + "\n")).alias("text")))).alias("parts"),
        F.array_sort(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, body))).alias("loss_mask"),
    )
    return written.select(F.col("chat").alias(chat), F.array_join("parts.text", "").alias("formatted"), "loss_mask")


def read_turns(formatted: Column) -> Column:
    """The turns that :func:`format_chats` wrote, as an array of ``role`` and ``text``."""
    without_last_end = F.substr(formatted, F.lit(1), F.char_length(formatted) - len(END) - 1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.replace(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, F.char_length(head) + 2)).alias("text"))

    return F.transform(F.split(without_last_end, r"<\|im_end\|>\n"), turn)


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """What stands under the loss mask, without escapes."""
    under = lambda span: unescape(F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))
    return F.array_join(F.transform(loss_mask, under), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by their turns, and read them back.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The digests are
    of all roles and texts, and of the text that is trained.
    """
    record = F.to_variant_object(F.struct("role", "text"))
    chats = format_chats(rows, record, "conv_id", "turn")
    read = chats.select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_mask")).alias("trained"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
