"""Preparation of a training corpus: each stage reads the documents that the one before it kept.

`run` applies the stages to the documents table under a folder. Between stages
the documents are written as Parquet to the session's shared folder and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmworks.llm import bpe, language, mixing, simhash
from crmworks.session import shared_dir
from crmworks.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that are mostly in one of the labelled languages."""
    return language.with_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token count and digests of every document of the mix."""
    return bpe.token_digests(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("source mix", weighted_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table under `base`."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
