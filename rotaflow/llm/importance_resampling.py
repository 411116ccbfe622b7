"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count the hashed words and word pairs of good documents and of the whole
corpus. The logarithm of a text's probability under the first over that under the second is its
log weight. Adding Gumbel noise and taking the largest sums draws documents without replacement,
each in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.word_hashes import sequence_hashes, word_hashes
from rotaflow.session import scratch_path

BUCKET_BITS = 16
GOOD_SAMPLE = 20_000  # labelled good documents that the target model is fitted on, at most
BINS = 4096


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of all words and pairs of neighbouring words, A-Z in lower case."""
    words = word_hashes((text or "").encode().lower())
    both = np.concatenate([words, sequence_hashes(words, 2)])
    return (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fit_log_ratios(documents: DataFrame, good_ids: list[int], key: str, text: str) -> np.ndarray:
    """Log of each bucket's probability in the good documents over that in all documents.

    Every task reduces its rows to one count per bucket, so what is shuffled and collected has a
    fixed size for each task and in total.
    """
    known = documents.sparkSession.sparkContext.broadcast(np.array(good_ids, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, good = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            is_good = np.isin(batch.column("id").fill_null(-1).to_numpy(), known.value)
            for value, target in zip(batch.column("text"), is_good):
                counts = np.bincount(ngram_buckets(value.as_py()), minlength=1 << BUCKET_BITS)
                every += counts
                if target:
                    good += counts
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(every[seen]), pa.array(good[seen])],
            ["bucket", "every", "good"])

    counted = documents.select(documents[f"`{key}`"].cast("long").alias("id"),
                               documents[f"`{text}`"].alias("text")).mapInArrow(
        count, "bucket long, every long, good long")
    sums = np.zeros((2, 1 << BUCKET_BITS))
    for row in counted.groupBy("bucket").agg(F.sum("every"), F.sum("good")).collect():
        sums[:, row[0]] = row[1:]
    # One more of everything keeps unseen n-grams from having no probability at all.
    every, good = (sums + 1) / (sums + 1).sum(1, keepdims=True)
    return np.log(good / every)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by counting in ever narrower bins; no rows are sorted."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / BINS
        if low + width == low or high - width == high:
            break
        number = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        bins = sorted(values.where(F.col(column).between(low, high)).groupBy(
            number.alias("bin")).agg(F.count("*"), F.min(column), F.max(column)).collect(),
            reverse=True)
        for _, count, least, most in bins:
            if above + count >= k:
                low, high = least, most
                break
            above += count
        if count == 1:
            break
    return low


def resample(documents: DataFrame, good: DataFrame, share: float, key: str = "doc_id",
             text: str = "text", seed: int = 0) -> DataFrame:
    """One row per document: its id, ``log_weight``, ``priority`` and whether it is ``kept``.

    ``good`` holds ids of known good documents, under the same name; at most GOOD_SAMPLE of them,
    by a hash of the id, fit the target model. The corpus model covers every document. ``share``
    of all rows is kept; rows that tie with the last of them are kept too. Null and empty texts
    have a log weight of zero, and rows that repeat an id and text are kept or left together. An
    empty table gives an empty result.
    """
    spark = documents.sparkSession
    chosen = good.select(F.col(key).cast("long").alias("id")).where("id is not null").distinct()
    ids = [r[0] for r in chosen.orderBy(F.xxhash64("id"), "id").limit(GOOD_SAMPLE).collect()]
    ratios = spark.sparkContext.broadcast(fit_log_ratios(documents, ids, key, text))

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios.value[ngram_buckets(t.as_py())].sum()) for t in texts],
                        pa.float64())

    def gumbel(id: Column) -> Column:
        even = (F.xxhash64(F.lit(seed), id) / F.lit(2.0 ** 64) + 0.5) * (1 - 2e-16) + 1e-16
        return -F.log(-F.log(even))

    path = scratch_path(spark, "weights")
    documents.select(documents[f"`{key}`"], log_weight(documents[f"`{text}`"]).alias(
        "log_weight")).withColumn("priority", F.col("log_weight") + gumbel(F.col(key))
                                  ).write.parquet(path)
    weighted = spark.read.parquet(path)
    count = round(share * weighted.count())
    least = kth_largest(weighted, "priority", count) if count else None
    return weighted.withColumn("kept", F.coalesce(F.col("priority") >= F.lit(least), F.lit(False)))


def document_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance resampling of all documents towards those labelled good and not toxic.

    The share kept is that of these documents among the labelled ones, so no others are needed to
    fill it. Documents with a missing label don't count.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").dropna(subset=["quality", "toxic"])
    wanted = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(wanted.cast("int"))).first()[0] or 0.0
    return resample(documents, labels.where(wanted), share)
