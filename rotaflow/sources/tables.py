"""Reading the market tables.

Every table is one Parquet dataset below a root folder. Reads select the
needed columns right away so that the scan's ``ReadSchema`` holds only
those columns, and filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Market and reference tables this library reads, with their columns.
TABLE_COLUMNS = {
    "equity_bars_1min": ["security_token", "date_time", "open", "high", "low",
                         "close", "volume", "ingested_at"],
    "index_bars_1min": ["security_token", "date_time", "close", "ingested_at"],
    "equity_bars_1d": ["security_code", "date_time", "open", "high", "low",
                       "close", "volume"],
    "index_bars_1d": ["security_code", "date_time", "close"],
    "stock_listing": ["security_token", "security_code", "ticker", "symbol",
                      "company_name"],
    "index_listing": ["security_token", "security_code", "company_name", "symbol",
                      "ticker", "stocks", "security_codes"],
    "security_master": ["security_code", "ticker", "company_code",
                        "security_type_code", "modified_date"],
    "company_master": ["company_code", "company_name", "created_at", "updated_at"],
    "rotation_requests": ["request_id", "received_at", "channel_name", "index_symbol",
                          "timeframe", "date_range", "tickers", "is_custom_index",
                          "skip_cache", "last_traded_time"],
    "sync_marks": ["table_name", "updated_at", "full_refresh_required"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` below ``root``, projecting ``columns`` (all when empty)."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


class Tables:
    """Column-pruned access to the tables of one data set root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, *columns)
