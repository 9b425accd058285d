"""Each operator of this package over the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardstat.llm.byte_pairs import token_report
from wardstat.llm.collocations import collocations
from wardstat.llm.decontamination import contamination_report
from wardstat.llm.html_text import extract_pages
from wardstat.llm.mixing import mix_report
from wardstat.llm.near_duplicates import group_near_duplicates
from wardstat.llm.personal_data import digest
from wardstat.llm.quality import quality_report
from wardstat.llm.sharding import shard_documents
from wardstat.llm.toxicity import toxicity_report
from wardstat.llm.vectors import link_vectors
from wardstat.llm.whitening import whiten_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt at random into 16 shards of equally many rows."""
    return shard_documents(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in each document, disguised ones included."""
    return digest(_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return group_near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, learnt from the labels."""
    return quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    return contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of the sources at target weights takes each document."""
    return mix_report(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels outside a held-out fifth."""
    return toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(_table(spark, folder, "pages"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to near-equal ones and its group."""
    return link_vectors(_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's byte-pair tokens; by default with the word vocabulary in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_report(_table(spark, folder, "documents"), path)


def vector_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the four leading axes of their covariance, scaled to unit variance."""
    return whiten_vectors(_table(spark, folder, "embeddings"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Words that stand together far more often than apart, the best of each language."""
    return collocations(_table(spark, folder, "documents"))
