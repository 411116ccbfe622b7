"""Continuous 5-minute closing bars per token, with late rows still applied.

Each micro-batch is reduced to one partial row per (token, window): the
latest row by (date_time, ingested_at, close) and a row count. Partials
are written under their batch id (a re-run batch overwrites its own
folder), and readers merge partials per key. A late row only adds a
partial, so no window is ever closed and no state grows in the stream.
Every few batches the partials are folded into a compacted version, so
readers merge a bounded number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.functions.times import usable_close
from rotaflow.streaming.common import (compact_partials, five_minute_window_start,
                                       read_partials, run_to_end)

BAR_COLUMNS = ["security_token", "window_start", "close", "bars"]


def window_partials(rows: DataFrame) -> DataFrame:
    """One partial per (token, 5-minute window) of a set of minute bars."""
    return (rows.filter(usable_close("close"))
            .groupBy("security_token", five_minute_window_start("date_time").alias("window_start"))
            .agg(F.max(F.struct("date_time", "ingested_at", "close")).alias("best"),
                 F.count(F.lit(1)).alias("bars")))


def fold_partials(partials: DataFrame) -> DataFrame:
    """Partials merged per (token, window), still in partial form."""
    return partials.groupBy("security_token", "window_start").agg(
        F.max("best").alias("best"), F.sum("bars").cast("long").alias("bars"))


def start_bars_5min(stream: DataFrame, store: str, checkpoint: str, compact_every: int = 10):
    """Run the 5-minute bar job over ``stream`` until the available input is consumed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        window_partials(batch).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_partials(batch.sparkSession, store, fold_partials)

    return run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_bars_5min(spark: SparkSession, store: str) -> DataFrame:
    """Current 5-minute bars: compacted partials plus later batches, merged per key."""
    folded = read_partials(spark, store, fold_partials)
    if folded is None:
        return spark.createDataFrame(
            [], "security_token long, window_start timestamp_ntz, close double, bars long")
    return folded.select("security_token", "window_start", F.col("best.close").alias("close"),
                         "bars")


def compact_bars_5min(spark: SparkSession, store: str) -> int | None:
    """Fold the store's partials into a new compacted version."""
    return compact_partials(spark, store, fold_partials)
