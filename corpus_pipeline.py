"""Prepare ``documents`` for training: drop toxic texts and near copies, redact personal data, mix sources, tokenize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm import byte_pairs, mixing, near_dedup, private_data, toxicity
from keyflow.session import materialize, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by a model learnt from ``labels``."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.deduplicate(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data and secrets replaced by their kind."""
    return private_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that each source reaches its target weight, in random order."""
    return mixing.mix_sources(docs).drop("copy")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode_texts(docs, byte_pairs.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_private_data),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
