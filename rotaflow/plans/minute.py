"""Jobs over minute bars: sampling, listing joins, lags, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.functions.text import fixed_decimals
from rotaflow.functions.times import days_before, micros_between, ts_lit, whole_seconds_between
from rotaflow.operators.bars import five_minute_samples, latest_row, segmented_lag
from rotaflow.operators.listing import listed_symbols, one_listing_per_token
from rotaflow.sources.tables import Tables


def minute_sample_5min(spark: SparkSession, root: str) -> DataFrame:
    """Stock minute bars on 5-minute marks with a present, non-zero close."""
    return five_minute_samples(Tables(spark, root)("equity_bars_1min"))


MINUTE_SAMPLE_5MIN_SQL = """
SELECT * FROM equity_bars_1min
WHERE minute(date_time) % 5 = 0 AND close IS NOT NULL AND close <> 0
"""


def bars_join_listing(spark: SparkSession, root: str) -> DataFrame:
    """Stock minute bars with code, ticker and symbol of their token's listing."""
    t = Tables(spark, root)
    bars = t("equity_bars_1min", "security_token", "date_time", "close")
    listing = one_listing_per_token(t("stock_listing"))
    return bars.join(listing, "security_token", "inner").select(
        "security_token", "date_time", "close", "security_code", "ticker", "symbol")


BARS_JOIN_LISTING_SQL = """
WITH l AS (
  SELECT security_token, security_code, ticker, symbol FROM stock_listing
  QUALIFY row_number() OVER (PARTITION BY security_token
      ORDER BY security_code NULLS FIRST, ticker NULLS FIRST, symbol NULLS FIRST) = 1)
SELECT b.security_token, b.date_time, b.close, l.security_code, l.ticker, l.symbol
FROM equity_bars_1min b JOIN l USING (security_token)
"""


def previous_close(spark: SparkSession, root: str) -> DataFrame:
    """Previous sampled close per token, as stored with every intraday row.

    Order within a token: date_time, ingested_at, close. The lag runs per
    (token, hour) and is stitched across hours, so one very active token
    is spread over many tasks.
    """
    rows = five_minute_samples(Tables(spark, root)(
        "equity_bars_1min", "security_token", "date_time", "ingested_at", "close"))
    return segmented_lag(rows, "security_token", ["date_time", "ingested_at", "close"], "close",
                         F.date_trunc("hour", "date_time"), out="previous_close")


PREVIOUS_CLOSE_SQL = """
SELECT security_token, date_time, ingested_at, close,
       lag(close) OVER (PARTITION BY security_token ORDER BY date_time, ingested_at, close)
         AS previous_close
FROM equity_bars_1min
WHERE minute(date_time) % 5 = 0 AND close IS NOT NULL AND close <> 0
"""


def _listed_samples(t: Tables, since) -> DataFrame:
    """5-minute samples of stocks and indices since ``since`` with listing symbols."""
    stocks = five_minute_samples(t("equity_bars_1min", "security_token", "date_time",
                                   "close", "ingested_at").filter(F.col("date_time") >= since))
    indices = five_minute_samples(t("index_bars_1min", "security_token", "date_time",
                                    "close", "ingested_at").filter(F.col("date_time") >= since))
    return (stocks.join(listed_symbols(t("stock_listing")), "security_token")
            .unionByName(indices.join(listed_symbols(t("index_listing")), "security_token")))


def latest_bar_per_symbol(spark: SparkSession, root: str,
                          since: str = "2026-11-12 00:00:00") -> DataFrame:
    """Latest valid 5-minute sample of every listed stock and index since ``since``."""
    rows = _listed_samples(Tables(spark, root), ts_lit(since))
    latest = latest_row(rows, ["symbol"], ["date_time", "ingested_at", "close"],
                        ["security_token", "date_time", "close"])
    return latest.select("symbol", "security_token", F.col("date_time").alias("created_at"),
                         F.col("close").alias("close_price"))


LATEST_BAR_PER_SYMBOL_SQL = """
WITH s AS (
  SELECT b.security_token, b.date_time, b.close, b.ingested_at, l.symbol
  FROM equity_bars_1min b JOIN (SELECT DISTINCT security_token, symbol FROM stock_listing) l
    USING (security_token)
  WHERE b.date_time >= TIMESTAMP '2026-11-12 00:00:00' AND minute(b.date_time) % 5 = 0
    AND b.close IS NOT NULL AND b.close <> 0
  UNION ALL
  SELECT b.security_token, b.date_time, b.close, b.ingested_at, l.symbol
  FROM index_bars_1min b JOIN (SELECT DISTINCT security_token, symbol FROM index_listing) l
    USING (security_token)
  WHERE b.date_time >= TIMESTAMP '2026-11-12 00:00:00' AND minute(b.date_time) % 5 = 0
    AND b.close IS NOT NULL AND b.close <> 0)
SELECT symbol, security_token, date_time AS created_at, close AS close_price
FROM s
QUALIFY row_number() OVER (PARTITION BY symbol
    ORDER BY date_time DESC, ingested_at DESC, close DESC, security_token DESC) = 1
"""


def union_stock_index(spark: SparkSession, root: str) -> DataFrame:
    """Stock and index minute bars stacked into one stream with a kind column."""
    t = Tables(spark, root)
    cols = ["security_token", "date_time", "close", "ingested_at"]
    return (t("equity_bars_1min", *cols).select(F.lit("stock").alias("kind"), *cols)
            .unionByName(t("index_bars_1min", *cols).select(F.lit("index").alias("kind"), *cols)))


UNION_STOCK_INDEX_SQL = """
SELECT 'stock' AS kind, security_token, date_time, close, ingested_at FROM equity_bars_1min
UNION ALL
SELECT 'index', security_token, date_time, close, ingested_at FROM index_bars_1min
"""


def rows_per_token(spark: SparkSession, root: str) -> DataFrame:
    """Minute rows per stock token, listed or not."""
    return (Tables(spark, root)("equity_bars_1min", "security_token")
            .groupBy("security_token").agg(F.count(F.lit(1)).alias("rows")))


ROWS_PER_TOKEN_SQL = """
SELECT security_token, count(*) AS rows FROM equity_bars_1min GROUP BY security_token
"""


def symbol_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per token: rows, null closes, first and last bar time."""
    return (Tables(spark, root)("equity_bars_1min", "security_token", "date_time", "close")
            .groupBy("security_token")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("close").isNull()).alias("null_closes"),
                 F.min("date_time").alias("first_time"),
                 F.max("date_time").alias("last_time")))


SYMBOL_STATS_SQL = """
SELECT security_token, count(*) AS rows, count(*) FILTER (WHERE close IS NULL) AS null_closes,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM equity_bars_1min GROUP BY security_token
"""


def data_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: distinct tokens, rows and time range of the stock minute bars.

    The distinct count is a two-level aggregate (distinct tokens first, then
    a count), so no single task holds all token values.
    """
    bars = Tables(spark, root)("equity_bars_1min", "security_token", "date_time")
    per_token = bars.groupBy("security_token").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_time").alias("lo"),
        F.max("date_time").alias("hi"))
    return per_token.agg(F.count(F.lit(1)).alias("tokens"),
                         F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                         F.min("lo").alias("first_time"), F.max("hi").alias("last_time"))


DATA_SUMMARY_SQL = """
SELECT count(DISTINCT security_token) AS tokens, count(*) AS rows,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM equity_bars_1min
"""


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Latest bar time, latest arrival time and row count of each minute source."""
    t = Tables(spark, root)

    def marks(name: str, source: str) -> DataFrame:
        return t(name, "date_time", "ingested_at").agg(
            F.lit(source).alias("source"), F.max("date_time").alias("max_date_time"),
            F.max("ingested_at").alias("max_ingested_at"), F.count(F.lit(1)).alias("rows"))

    return marks("equity_bars_1min", "equity").unionByName(marks("index_bars_1min", "index"))


HIGH_WATERMARK_SQL = """
SELECT 'equity' AS source, max(date_time) AS max_date_time, max(ingested_at) AS max_ingested_at,
       count(*) AS rows FROM equity_bars_1min
UNION ALL
SELECT 'index', max(date_time), max(ingested_at), count(*) FROM index_bars_1min
"""


def late_arrivals(spark: SparkSession, root: str, allowed_minutes: int = 10) -> DataFrame:
    """Per token: rows, rows that arrived later than allowed, and the largest delay."""
    bars = Tables(spark, root)("equity_bars_1min", "security_token", "date_time", "ingested_at")
    delay = whole_seconds_between(F.col("ingested_at"), F.col("date_time"))
    limit_micros = int(allowed_minutes) * 60 * 1_000_000
    late = micros_between(F.col("ingested_at"), F.col("date_time")) > limit_micros
    return bars.groupBy("security_token").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"),
        F.max(delay).alias("max_delay_seconds"))


LATE_ARRIVALS_SQL = """
SELECT security_token, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at - date_time > INTERVAL 10 MINUTE) AS late,
       max(CAST(trunc((epoch_us(ingested_at) - epoch_us(date_time)) / 1000000.0) AS BIGINT))
         AS max_delay_seconds
FROM equity_bars_1min GROUP BY security_token
"""


def active_tokens_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active stock tokens per trading day, as a double.

    Counted exactly in two aggregation levels: (day, token) pairs are
    de-duplicated map-side, then counted per day. The pair set is bounded by
    tokens x days, so this costs no more than a sketch would and is exact.
    """
    bars = Tables(spark, root)("equity_bars_1min", "security_token", "date_time")
    pairs = bars.select(F.to_date("date_time").alias("day"), "security_token").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("tokens"))


ACTIVE_TOKENS_APPROX_SQL = """
SELECT CAST(date_time AS DATE) AS day, CAST(count(DISTINCT security_token) AS DOUBLE) AS tokens
FROM equity_bars_1min GROUP BY 1
"""


def format_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Six-decimal text of each minute close; a missing close shows as zero."""
    bars = Tables(spark, root)("equity_bars_1min", "security_token", "date_time", "close")
    return bars.select("security_token", "date_time", fixed_decimals("close", 6).alias("close_text"))


FORMAT_NUMERIC_SQL = """
SELECT security_token, date_time, printf('%.6f', coalesce(close, 0.0)) AS close_text
FROM equity_bars_1min
"""


def insert_if_absent(spark: SparkSession, root: str,
                     cutoff: str = "2026-11-12 00:00:00") -> DataFrame:
    """Append a batch of 5-minute samples to a store, skipping stored keys.

    Store = samples before the cutoff; batch = samples from one day before
    it, so the two overlap. Batch rows whose (token, time) is already stored
    are skipped; the rest are appended as they are.
    """
    from rotaflow.operators.loads import absent_rows
    from rotaflow.session import scratch_path
    from rotaflow.sources import stores
    samples = five_minute_samples(Tables(spark, root)(
        "equity_bars_1min", "security_token", "date_time", "close", "ingested_at"))
    c = ts_lit(cutoff)
    store = scratch_path(spark, "samples")
    stores.write_version(samples.filter(F.col("date_time") < c), store)
    since = days_before(c, 1)
    batch = samples.filter(F.col("date_time") >= since)
    new = absent_rows(batch, stores.read_store(spark, store), ["security_token", "date_time"],
                      scope=F.col("date_time") >= since)
    stores.append_to_current(new, store)
    return stores.read_store(spark, store).select(*samples.columns)


INSERT_IF_ABSENT_SQL = """
WITH s AS (SELECT security_token, date_time, close, ingested_at FROM equity_bars_1min
           WHERE minute(date_time) % 5 = 0 AND close IS NOT NULL AND close <> 0),
store AS (SELECT * FROM s WHERE date_time < TIMESTAMP '2026-11-12 00:00:00'),
batch AS (SELECT * FROM s WHERE date_time >= TIMESTAMP '2026-11-11 00:00:00')
SELECT * FROM store
UNION ALL
SELECT * FROM batch b WHERE NOT EXISTS (
  SELECT 1 FROM store t WHERE t.security_token = b.security_token AND t.date_time = b.date_time)
"""
