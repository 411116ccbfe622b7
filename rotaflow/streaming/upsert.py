"""End-of-day rows upserted from the 5-minute sample stream.

Every micro-batch writes its latest sample per (token, day) to a folder of its
own, and readers merge the folders (later date_time wins; equal times take the
larger close). Merging by maximum is idempotent and no stored row is ever
replaced, so a job can stop at any point and go on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.operators.bars import five_minute_samples
from rotaflow.streaming.common import compact_partials, read_partials, run_to_end

EOD_STREAM_SCHEMA = ("security_token long, day date, created_at timestamp_ntz, "
                     "close_price double")


def latest_per_day(rows: DataFrame) -> DataFrame:
    return merge_days(rows.select("security_token", F.to_date("date_time").alias("day"),
                                  F.col("date_time").alias("created_at"),
                                  F.col("close").alias("close_price")))


def merge_days(rows: DataFrame) -> DataFrame:
    """The latest row of every token and day."""
    return (rows.groupBy("security_token", "day")
            .agg(F.max(F.struct("created_at", "close_price")).alias("_b"))
            .select("security_token", "day", "_b.created_at", "_b.close_price"))


def start_eod_upsert(stream: DataFrame, listing: DataFrame, store: str, checkpoint: str,
                     compact_every: int = 10):
    """Upsert one end-of-day row per listed token and day from a minute-bar stream."""
    tokens = listing.select("security_token").distinct()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = five_minute_samples(batch).join(tokens, "security_token", "left_semi")
        latest_per_day(rows).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_partials(batch.sparkSession, store, merge_days)

    return run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_eod_rows(spark: SparkSession, store: str) -> DataFrame:
    merged = read_partials(spark, store, merge_days)
    return spark.createDataFrame([], EOD_STREAM_SCHEMA) if merged is None else merged
