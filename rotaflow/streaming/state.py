"""Previous close per token carried across micro-batches.

The state is one row per token with its last processed close. Every micro-batch reads the state
that the one before it left and writes its own, under its batch id like its results, so a batch
that runs again after a stop gives the same rows. Inside a micro-batch a token's rows are in order
of arrival (ingested_at, date_time, close) and split by hour of arrival, so that a token with a
large part of all rows does not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.operators.bars import five_minute_samples, segmented_lag
from rotaflow.streaming.common import path_exists, run_to_end

OUTPUT_SCHEMA = ("security_token long, date_time timestamp_ntz, ingested_at timestamp_ntz, "
                 "close double, previous_close double")
STATE_SCHEMA = "security_token long, last_close double"
ARRIVAL = ["ingested_at", "date_time", "close"]


def with_previous_close(samples: DataFrame, last_closes: DataFrame) -> DataFrame:
    """Every sample with the close processed before it; the first of a token takes the state's."""
    rows = segmented_lag(samples, "security_token", ARRIVAL, "close",
                         F.date_trunc("hour", "ingested_at"), out="previous_close")
    return rows.join(last_closes, "security_token", "left").select(
        "security_token", "date_time", "ingested_at", "close",
        F.coalesce("previous_close", "last_close").alias("previous_close"))


def next_state(samples: DataFrame, last_closes: DataFrame) -> DataFrame:
    """Last close per token after these samples; tokens without one keep theirs."""
    latest = samples.groupBy("security_token").agg(
        F.max_by("close", F.struct(*ARRIVAL)).alias("last_close"))
    return latest.unionByName(last_closes.join(latest, "security_token", "left_anti"))


def start_previous_close(stream: DataFrame, sink: str, checkpoint: str):
    """Write every sample with the previous close of its token to Parquet at ``sink``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        samples = five_minute_samples(batch).select("security_token", *ARRIVAL)
        last_closes = spark.createDataFrame([], STATE_SCHEMA)
        if batch_id > 0:
            last_closes = spark.read.schema(STATE_SCHEMA).parquet(
                f"{sink}_last_closes/batch_id={batch_id - 1}")
        for rows, folder in ((with_previous_close(samples, last_closes), sink),
                             (next_state(samples, last_closes), f"{sink}_last_closes")):
            rows.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_previous_close(spark: SparkSession, sink: str) -> DataFrame:
    """All samples written so far; an empty frame before the first batch."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink).drop("batch_id")
