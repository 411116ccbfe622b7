"""Intraday rotation kept current from the minute streams.

Every micro-batch adds partial sample closes (latest row per token and
5-minute sample time, by date_time, ingested_at, close) under its batch
id, then recomputes the rotation over the lookback window from the
compacted partials plus later batches and writes it as a new result
version. Late rows therefore
revise the samples and every rotation row they affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.functions.times import days_before, on_five_minute_mark, ts_lit, usable_close
from rotaflow.operators.rotation import rotation_on_grid
from rotaflow.sources import stores
from rotaflow.streaming.common import compact_partials, read_partials, run_to_end

ROTATION_COLUMNS = ["security_token", "sample_time", "close", "benchmark_close", "ratio",
                    "momentum", "quadrant"]


def sample_partials(rows: DataFrame, as_of: str, days: int) -> DataFrame:
    r = ts_lit(as_of)
    t = F.date_trunc("minute", "date_time").cast("timestamp_ntz")
    kept = rows.filter(on_five_minute_mark("date_time") & usable_close("close")
                       & (t > days_before(r, days)) & (t <= r))
    return (kept.groupBy("is_benchmark", "security_token", t.alias("sample_time"))
            .agg(F.max(F.struct("date_time", "ingested_at", "close")).alias("best")))


def fold_samples(partials: DataFrame) -> DataFrame:
    """Sample partials merged per (side, token, sample time), still in partial form."""
    return (partials.groupBy("is_benchmark", "security_token", "sample_time")
            .agg(F.max("best").alias("best")))


def rotation_from_partials(folded: DataFrame, n: int) -> DataFrame:
    closes = folded.select("is_benchmark", "security_token", "sample_time",
                           F.col("best.close").alias("close"))
    stocks = closes.filter(~F.col("is_benchmark")).drop("is_benchmark")
    bench = closes.filter(F.col("is_benchmark")).select("sample_time", "close")
    return rotation_on_grid(stocks, bench, "security_token", "sample_time", n=n)


def start_rotation_intraday(stock_stream: DataFrame, index_stream: DataFrame, partial_store: str,
                            result_store: str, checkpoint: str, benchmark: int = 900001,
                            as_of: str = "2026-11-13 15:30:00", days: int = 5, n: int = 10,
                            compact_every: int = 10):
    cols = ["security_token", "date_time", "close", "ingested_at"]
    stream = (stock_stream.select(*cols).withColumn("is_benchmark", F.lit(False))
              .unionByName(index_stream.select(*cols)
                           .filter(F.col("security_token") == benchmark)
                           .withColumn("is_benchmark", F.lit(True))))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sample_partials(batch, as_of, days).write.mode("overwrite").parquet(
            f"{partial_store}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_partials(spark, partial_store, fold_samples)
        result = rotation_from_partials(read_partials(spark, partial_store, fold_samples), n)
        stores.write_version(result.select(*ROTATION_COLUMNS), result_store)

    return run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_rotation(spark: SparkSession, result_store: str) -> DataFrame:
    return stores.read_store(
        spark, result_store,
        "security_token long, sample_time timestamp_ntz, close double, benchmark_close double, "
        "ratio double, momentum double, quadrant string").select(*ROTATION_COLUMNS)
