"""Rule-based quality filter: a table of thresholds becomes one projection.

All measures are Spark SQL expressions, so the filter runs inside the JVM with
no user function and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.llm.common import read_table, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the be to of and a in that have i it for not on with he as you do at is are was by this "
    "de la le et les des en un du une que est pour qui dans par sur au avec il elle ne pas "
    "der die und das den von zu mit sich auf ist im dem nicht ein eine als auch es an "
    "el y los se del las por con para una su al lo como más o pero sus"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        value, sides = F.col(self.measure), []
        if self.low is not None:
            sides.append(value < self.low)
        if self.high is not None:
            sides.append(value > self.high)
        return F.coalesce(sides[0] if len(sides) == 1 else sides[0] | sides[1], F.lit(False))


RULES = (
    Rule("n_words", low=50),
    Rule("repeat_share", high=0.5),
    Rule("mean_word_chars", low=2, high=14),
    Rule("symbols_per_word", high=0.25),
    Rule("stop_word_share", low=0.03),
    Rule("dup_line_share", high=0.5),
)


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each text.

    A null text counts as empty: all counts are 0 and all shares null.
    ``n_repeat_words`` counts the words covered by three-word windows that
    occur at least twice; windows are compared by a 64-bit hash, sorted with
    their positions, so the cost is n log n for a text of any length.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    n = F.size("words")
    windows = F.transform(
        F.slice("words", 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        lines.alias("lines"),
        F.sort_array(windows).alias("windows"),
    )
    twins = F.filter(
        "windows",
        lambda w, k: (w["h"] == F.get("windows", k - 1)["h"]) | (w["h"] == F.get("windows", k + 1)["h"]),
    )
    starts = F.sort_array(F.transform(twins, lambda w: w["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda seen, i: F.struct((seen["words"] + F.least(F.lit(3), i - seen["last"])).alias("words"), i.alias("last")),
        lambda seen: seen["words"],
    )
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return (
        counted.select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_stop_words",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            covered.cast("long").alias("n_repeat_words"),
        )
        .withColumns({
            "repeat_share": share("n_repeat_words", "n_words"),
            "mean_word_chars": share("word_chars", "n_words"),
            "symbols_per_word": share("n_symbols", "n_words"),
            "stop_word_share": share("n_stop_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
        })
    )


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``broken_rules``, the measures out of bounds, and ``kept``."""
    broken = F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.measure)) for r in rules]))
    return measured.withColumn("broken_rules", broken).withColumn("kept", F.size("broken_rules") == 0)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures, the rules it breaks and the verdict."""
    judged = apply_rules(measure_texts(read_table(spark, folder, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"),
        "n_stop_words", "n_lines", "broken_rules",
    )
