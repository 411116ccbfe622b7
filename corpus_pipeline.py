"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

Every stage reads what the one before it wrote, so a run can go on from the last finished stage
and a lost executor costs no more than its own tasks. All stages but the last return the columns
of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.byte_bpe import encode_documents
from rotaflow.llm.mixing import mix_sources
from rotaflow.llm.near_duplicates import without_near_duplicates
from rotaflow.llm.quality_rules import good_documents
from rotaflow.llm.repeated_passages import remove_repeated_passages
from rotaflow.session import scratch_path

MAX_REPEATS = 2.0  # how often a small source may be read for each time the largest one is


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs).drop("n_removed")
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture reads them, each at least once."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text in place of the text."""
    return encode_documents(docs).select(
        *[c for c in docs.columns if c not in ("text", "n_chars", "token_ids")],
        F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", source_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``; returns what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
