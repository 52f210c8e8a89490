"""Turns raw documents into a training mixture, stage by stage.

Documents in no known language go, passages of several lines that repeat are
removed, one document of each group of near duplicates stays, documents holding
benchmark items go, and the rest is mixed to nearly even source weights. Each
stage is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.llm import decontamination, language, line_chunks, mixing, simhash
from dugout.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that labelled documents teach."""
    return language.keep_known_languages(spark, docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of several lines that an earlier document has."""
    return line_chunks.keep_new_passages(docs)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_group(spark, docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaking(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources: a row with its text for each time a document is used."""
    return mixing.mix_sources(spark, docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", new_passages),
    ("simhash_dedup", first_of_near_duplicates),
    ("decontamination", no_benchmark_text),
    ("source_mixing", weighted_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
