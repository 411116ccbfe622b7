"""Exactly-once inserts from a minute-bar stream.

Per micro-batch the first arrival of every key is chosen (earliest
ingested_at, then the larger close, nulls last), then rows whose key is
already stored are dropped with an anti join against only the store
partitions (days) the batch touches. A re-run batch finds its own rows
already stored and inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.streaming.common import path_exists, run_to_end, touched_days


def first_arrivals(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: earliest ingested_at, then larger close (nulls last)."""
    close_rank = F.when(F.col("close").isNull(), F.lit(float("inf"))).otherwise(-F.col("close"))
    rest = [v for v in values if v not in ("ingested_at", "close")]
    pick = F.min(F.struct(F.col("ingested_at").alias("_i"), close_rank.alias("_c"),
                          *[F.col(v) for v in ["ingested_at", "close", *rest]])).alias("_p")
    return rows.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_p.{v}").alias(v) for v in values])


def insert_new(batch: DataFrame, store: str, keys: list[str], day_expr) -> None:
    """Append rows of ``batch`` whose key is not in ``store`` (partitioned by day)."""
    spark = batch.sparkSession
    batch = batch.withColumn("day", day_expr)
    days = touched_days(batch)
    if not days:
        return
    new = batch
    if path_exists(spark, store):
        # With the schema given, a folder that a stopped run left without files reads as empty.
        stored = spark.read.schema(batch.schema).parquet(store).filter(F.col("day").isin(days)).select(*keys)
        new = batch.join(stored, keys, "left_anti")
    new.write.mode("append").partitionBy("day").parquet(store)


def start_dedup(stream: DataFrame, store: str, checkpoint: str):
    """Keep the first arrival of every (token, date_time) of a minute-bar stream."""
    values = [c for c in stream.columns if c not in ("security_token", "date_time")]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = first_arrivals(batch, ["security_token", "date_time"], values)
        insert_new(firsts, store, ["security_token", "date_time"], F.to_date("date_time"))

    return run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_store_rows(spark: SparkSession, store: str, columns: list[str], schema) -> DataFrame:
    """Stored rows, or an empty frame of ``schema`` (text or StructType) before the first batch."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    rows = spark.createDataFrame([], schema).withColumn("day", F.current_date())
    return spark.read.schema(rows.schema).parquet(store).select(*columns)
