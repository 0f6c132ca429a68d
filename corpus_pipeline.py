"""Preparation of a training corpus: from raw documents to tokens, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame that the next one reads back from
Parquet. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, decontaminate, language_id, repeats, simhash
from marquee.session import saved


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the corpus's languages."""
    return language_id.with_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_of_each(docs)


def no_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that recur in the corpus."""
    cut = repeats.without_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def no_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no noteworthy part of a benchmark item."""
    return decontaminate.without_contaminated(
        docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokens of each document instead of its text."""
    return bpe.encode_documents(docs, bpe.vocabulary_file()).select(
        "row.*", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", known_language),
    ("near_copies", one_of_each),
    ("repeated_passages", no_repeats),
    ("benchmark_passages", no_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
