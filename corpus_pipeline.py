"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes a Spark session, the output of the previous stage and the data directory. All
stages except the last preserve the input columns. The first stage drops texts that are null or
contain no words, and the second drops duplicate rows. Every stage also handles such rows, and an
empty DataFrame, when run on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe
from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.language_id import filter_identified_languages, train_language_model
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.queries import BENCHMARK, DOCUMENTS
from ledgerline.llm.secret_scan import (
    bootstrap_samples,
    redact_secrets,
    train_secret_model,
)
from ledgerline.sources.inputs import read_input
from ledgerline.sources.scratch import RollingCheckpoint, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus's labelled languages."""
    return filter_identified_languages(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `data_dir`."""
    return drop_contaminated(docs, read_input(spark, data_dir, BENCHMARK))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs, train_secret_model(bootstrap_samples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and their count, ``n_tokens``."""
    encoded_df = byte_bpe.encode(docs, byte_bpe.Vocabulary.load())
    return encoded_df.drop("text").withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, checkpointing each result to shared storage.

    A stage's input and scratch space are released as soon as its result is written.
    """
    docs = read_input(spark, data_dir, DOCUMENTS)
    checkpoint = RollingCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.store(stage(spark, docs, data_dir))
    return docs
