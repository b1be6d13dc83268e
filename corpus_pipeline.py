"""A training corpus from raw documents: filter, deduplicate, redact, mix, encode.

Each stage takes the documents that the one before kept. Stages can be run
apart, each on the written result of its predecessor, or together by
:func:`run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm import jobs, minhash_dedup, mixing, quality, secret_scan, sentencepiece_codec
from lakeaudit.llm.tables import saved
from lakeaudit.sources.lake import Lake


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are likelier bad than good, by the labels of those most like them.

    Empty and null texts get about the overall rate of good documents, and
    stay or go by it. Without any label, all documents stay.
    """
    labels = Lake(spark, root).table("labels").select("doc_id", F.col("quality").alias("label")).where("label IS NOT NULL")
    sample = saved(jobs.quality_sample(docs, labels), "labelled")
    if sample.isEmpty():
        return docs
    score = quality.quality_score("text", docs, quality.train_neighbours(sample))
    return docs.withColumn("__score", score).where("__score >= 0.5").drop("__score")


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return minhash_dedup.without_near_duplicates(docs, words=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay. ``n_chars`` follows the new text."""
    model = secret_scan.train_randomness(secret_scan.labelled_strings(docs))
    found = secret_scan.scan_secrets(docs, model).withColumn("text", secret_scan.redact("text", "secrets"))
    found = found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("bigint"))
    return found.select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take sources by weight; a document that is taken twice becomes two rows."""
    return mixing.mixed_documents(docs, [5, 2, 1], 1.5)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return sentencepiece_codec.encode_documents(docs, jobs.sentencepiece_model())


STAGES = [
    ("good_quality", good_quality),
    ("without_copies", without_copies),
    ("without_secrets", without_secrets),
    ("mixed", mixed),
    ("encoded", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``, each on the stored rows of the one before."""
    docs = Lake(spark, root).table("documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
