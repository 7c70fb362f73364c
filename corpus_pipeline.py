"""Preparation of the documents for training: reject, thin out, redact, mix and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import byte_pairs, mixing, personal_data, queries, simhash, toxicity
from shelfcast.session import scratch_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.reject_toxic(docs, queries.toxicity_model(spark, sf_dir, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE, queries.NEAR_BITS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data and credentials replaced by marks."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    mix = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_COPIES)
    return mixing.take_copies(docs, mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = byte_pairs.encode_documents(docs, byte_pairs.default_rank_file())
    return encoded.select("doc_id", "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
