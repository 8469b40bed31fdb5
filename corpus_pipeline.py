"""A corpus made ready for training, stage by stage.

Bad documents go first, then near-duplicates and documents that hold benchmark
passages; what is left is mixed to target weights and dealt out to shards.  Each
stage is stored before the next one reads it, so a lost executor never costs more
than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import decontaminate, jobs, mixing, quality, sharding, simhash
from adpulse.session import stored
from adpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what a model learned from the folder's labels rejects."""
    described = quality.described(jobs.labelled(docs.select("doc_id", "text"), spark, folder))
    return quality.good_documents(docs, quality.fit(described))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, words=3, most_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; shorter ones than this also stand in ordinary text by chance."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"), shortest=40)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return sharding.interleaved_shards(docs, shards=8)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
