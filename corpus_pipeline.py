"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Each stage takes the documents that the one before kept, as a table written and
read again, so a stage that fails can start anew from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetloom.llm.common import read_table, stored
from sheetloom.llm.personal_data import redact_documents
from sheetloom.llm.quality_model import held_out, keep_good_texts, train
from sheetloom.llm.simhash_groups import drop_near_duplicates
from sheetloom.llm.source_mix import repeat_documents
from sheetloom.llm.subword_codec import encode_texts, word_tokenizer


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality model on the labelled documents and drop what it rejects."""
    return keep_good_texts(docs, train(docs, read_table(spark, sf_dir, "labels").where(~held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder for each e-mail address, number and other personal datum."""
    return redact_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of the words."""
    return repeat_documents(docs, F.array("source"))


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with a digest of the text they decode to."""
    return encode_texts(docs, word_tokenizer()).selectExpr(
        "doc_id", "cast(length(ids) / 4 as long) n_tokens", "ids", "sha2(cast(decoded as binary), 256) decoded_sha256"
    )


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_weights),
    ("subword encoding", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
