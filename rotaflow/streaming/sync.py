"""The timed intraday sync as a continuous job.

Stock and index minute streams are sampled on 5-minute marks, joined to
their (static) listings, and each key (token, time) is stored once: its
earliest arrival. After every batch the ``stock_prices`` watermark moves
to the latest stored time; it never moves backwards for late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.operators.bars import five_minute_samples
from rotaflow.operators.listing import one_listing_per_token
from rotaflow.sources import stores
from rotaflow.streaming.common import run_to_end
from rotaflow.streaming.dedup import first_arrivals, insert_new, read_store_rows

SYNC_COLUMNS = ["security_token", "created_at", "current_price", "security_code", "ticker",
                "symbol"]
SYNC_SCHEMA = ("security_token long, created_at timestamp_ntz, current_price double, "
               "security_code string, ticker string, symbol string")


def listed_sample_stream(stock_stream: DataFrame, index_stream: DataFrame,
                         stock_listing: DataFrame, index_listing: DataFrame) -> DataFrame:
    cols = ["security_token", "date_time", "close", "ingested_at"]
    stocks = five_minute_samples(stock_stream.select(*cols)).join(
        one_listing_per_token(stock_listing), "security_token")
    indices = five_minute_samples(index_stream.select(*cols)).join(
        one_listing_per_token(index_listing), "security_token")
    return stocks.unionByName(indices)


def start_intraday_sync(stock_stream: DataFrame, index_stream: DataFrame,
                        stock_listing: DataFrame, index_listing: DataFrame,
                        store: str, marks: str, checkpoint: str):
    """Append each listed 5-minute sample once to ``store`` and keep its watermark."""
    stream = listed_sample_stream(stock_stream, index_stream, stock_listing, index_listing)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_arrivals(batch, ["security_token", "date_time"],
                                ["ingested_at", "close", "security_code", "ticker", "symbol"])
        rows = firsts.select("security_token", F.col("date_time").alias("created_at"),
                             F.col("close").alias("current_price"), "security_code", "ticker",
                             "symbol")
        insert_new(rows, store, ["security_token", "created_at"], F.to_date("created_at"))
        top = rows.agg(F.max("created_at")).first()[0]
        if top is not None:
            old, _ = stores.mark_of(stores.read_marks(spark, marks), "stock_prices")
            mark = max(top, old) if old is not None else top
            stores.upsert_marks(spark, marks, spark.createDataFrame(
                [("stock_prices", mark, False)], stores.WATERMARK_SCHEMA))

    return run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_intraday_store(spark: SparkSession, store: str) -> DataFrame:
    return read_store_rows(spark, store, SYNC_COLUMNS, SYNC_SCHEMA)
