"""From raw documents to shards of training text.

Toxic documents go, one of each group of near duplicates stays, documents with benchmark passages go, the
sources are mixed to their target weights, and the mix is dealt at random into shards. Each stage takes
(spark, docs, folder) and works on all documents that the one before it kept. Its result is written to the
shared folder and read again, so a stage never depends on executors that an earlier one used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.llm.decontamination import drop_contaminated
from wardstat.llm.mixing import mixed_rows
from wardstat.llm.near_duplicates import drop_near_duplicates
from wardstat.llm.sharding import shuffle_into_shards
from wardstat.llm.toxicity import drop_toxic
from wardstat.settings import materialize

SHARDS = 16


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixed_rows(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix with each row's shard and its place in it."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
