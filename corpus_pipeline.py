"""From raw documents to training batches, in five stages.

Each stage works on all documents that the one before it kept. Its result is written as Parquet
and read again, so a lost executor repeats one stage at most, and every stage can be run alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm import language_id, mixing, near_duplicates, packing, quality
from shoal.llm.tokens import estimated_tokens
from shoal.steps import Steps

GOOD_QUALITY = 0.5
SIMILARITY = 0.8


def _passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents whose text passes. Their other columns travel as one, so that none can clash
    with what the judge adds."""
    others = [c for c in docs.columns if c != "text"]
    judged = judge(docs.select("text", F.struct(*others).alias("others")))
    return judged.filter(condition).select("text", "others.*").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learnt language explains.

    The languages are learnt from the documents' own labels; without any, all documents stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return _passing(docs, lambda df: language_id.identify(df, model), "accepted")


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are likelier of bad than of good quality, as `labels` marks it.

    If no document is labelled, all stay.
    """
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").selectExpr("doc_id", "quality AS label")
    model = quality.train(docs, labels)
    return _passing(docs, lambda df: quality.score_quality(df, model), f"score >= {GOOD_QUALITY}")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, SIMILARITY)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get evened-out shares of tokens."""
    rows = docs.select("doc_id", "text", "source", "lang", mixing.topic(F.col("text")).alias("topic"),
                       F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    drawn = mixing.sample_to_weights(rows, mixing.POWERS, kept=mixing.KEPT)
    return drawn.select("text", "others.*").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Group the documents into batches of similar length: their ids, lengths and batches."""
    return packing.pack(docs, estimated_tokens(F.col("text")))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `base_dir`; returns the batches."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    steps = Steps(spark)
    for _, stage in STAGES:
        docs = steps.save(stage(spark, docs, base_dir))
    return docs
