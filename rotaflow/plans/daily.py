"""Jobs over daily bars: resampling, percent changes, windows, fills, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rotaflow.functions.requests import horizon_rows
from rotaflow.functions.text import fixed_decimals
from rotaflow.functions.times import (days_before, eod_label as eod_label_col, local_date,
                                      micros_between, raw_window_superset,
                                      to_local_time as local_time_col, ts_lit,
                                      week_of_year_monday)
from rotaflow.operators.bars import daily_closes, latest_row, period_first_seen
from rotaflow.operators.grid import filled_grid
from rotaflow.operators.ranking import global_position
from rotaflow.operators.reference import current_versions, readable_type
from rotaflow.session import scratch_path
from rotaflow.sources import sinks
from rotaflow.sources.tables import Tables

DAILY_COLUMNS = ["security_code", "date_time", "open", "high", "low", "close", "volume"]

# Calendar periods used to resample daily data: column expressions of a date.
PERIODS = {
    "week": lambda d: [F.year(d).alias("year"), week_of_year_monday(d).alias("week")],
    "month": lambda d: [F.year(d).alias("year"), F.month(d).alias("month")],
    "year": lambda d: [F.year(d).alias("year")],
}


def _period_cols(period: str) -> list[str]:
    return {"week": ["year", "week"], "month": ["year", "month"], "year": ["year"]}[period]


def _closing_bars(spark: SparkSession, root: str, period: str) -> DataFrame:
    """Closing bar per stock and calendar period, stamped with the period's first time."""
    bars = (Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
            .filter(F.col("close").isNotNull())
            .withColumn("local", local_time_col("date_time")))
    bars = bars.select("security_code", "local", "close", *PERIODS[period](F.col("local")))
    keys = _period_cols(period)
    closes = latest_row(bars, ["security_code", *keys], ["local", "close"], ["close"])
    starts = period_first_seen(bars, keys, "local", "created_at")
    return (closes.join(F.broadcast(starts), keys)
            .select("security_code", *keys, F.col("close").alias("close_price"), "created_at"))


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly closing bars per stock (Monday-first weeks, week 0 before the first Monday)."""
    return _closing_bars(spark, root, "week")


WEEKLY_BARS_SQL = """
WITH d AS (SELECT security_code, date_time + INTERVAL 330 MINUTE AS lt, close
           FROM equity_bars_1d WHERE close IS NOT NULL),
p AS (SELECT *, CAST(year(lt) AS INT) AS year, CAST(strftime(lt, '%W') AS INT) AS week FROM d),
s AS (SELECT year, week, min(lt) AS created_at FROM p GROUP BY year, week)
SELECT security_code, year, week, first(close ORDER BY lt DESC, close DESC) AS close_price,
       any_value(s.created_at) AS created_at
FROM p JOIN s USING (year, week) GROUP BY security_code, year, week
"""


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly closing bars per stock, stamped with the month's first time."""
    return _closing_bars(spark, root, "month")


MONTHLY_BARS_SQL = """
WITH d AS (SELECT security_code, date_time + INTERVAL 330 MINUTE AS lt, close
           FROM equity_bars_1d WHERE close IS NOT NULL),
p AS (SELECT *, CAST(year(lt) AS INT) AS year, CAST(month(lt) AS INT) AS month FROM d),
s AS (SELECT year, month, min(lt) AS created_at FROM p GROUP BY year, month)
SELECT security_code, year, month, first(close ORDER BY lt DESC, close DESC) AS close_price,
       any_value(s.created_at) AS created_at
FROM p JOIN s USING (year, month) GROUP BY security_code, year, month
"""


def daily_changes(bars: DataFrame) -> DataFrame:
    """Daily close per stock and local day with the fractional change from the previous day.

    Null closes are ignored; a zero previous close gives a null change.
    Returns security_code, day, close, change.
    """
    closes = daily_closes(bars, skip_zero=False)
    prev = F.lag("close").over(Window.partitionBy("security_code").orderBy("day"))
    return closes.withColumn("change", F.try_divide(F.col("close"), prev) - 1)


def _period_change(spark: SparkSession, root: str, period: str) -> DataFrame:
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
    daily = daily_changes(bars).withColumn("change_percentage", F.col("change") * 100)
    daily = daily.select("security_code", "day", "close", "change_percentage",
                         *PERIODS[period](F.col("day")))
    keys = _period_cols(period)
    last = latest_row(daily, ["security_code", *keys], ["day"], ["change_percentage", "close"])
    starts = period_first_seen(daily, keys, "day", "created_at")
    return (last.join(F.broadcast(starts), keys)
            .select("created_at", "security_code", "change_percentage",
                    F.col("close").alias("close_price")))


def period_change_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Last daily percent change and close per stock and Monday-first week."""
    return _period_change(spark, root, "week")


def period_change_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Last daily percent change and close per stock and month."""
    return _period_change(spark, root, "month")


def period_change_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Last daily percent change and close per stock and year."""
    return _period_change(spark, root, "year")


_DAILY_CHANGE_SQL = """
WITH c AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT *, 100 * (close / nullif(lag(close) OVER (PARTITION BY security_code ORDER BY day), 0) - 1)
         AS change_percentage
  FROM c)
"""

PERIOD_CHANGE_WEEKLY_SQL = _DAILY_CHANGE_SQL + """,
p AS (SELECT *, year(day) AS y, strftime(day, '%W') AS w FROM d),
s AS (SELECT y, w, min(day) AS created_at FROM p GROUP BY y, w)
SELECT any_value(s.created_at) AS created_at, security_code,
       first(change_percentage ORDER BY day DESC) AS change_percentage,
       first(close ORDER BY day DESC) AS close_price
FROM p JOIN s USING (y, w) GROUP BY security_code, y, w
"""

PERIOD_CHANGE_MONTHLY_SQL = _DAILY_CHANGE_SQL + """,
p AS (SELECT *, year(day) AS y, month(day) AS m FROM d),
s AS (SELECT y, m, min(day) AS created_at FROM p GROUP BY y, m)
SELECT any_value(s.created_at) AS created_at, security_code,
       first(change_percentage ORDER BY day DESC) AS change_percentage,
       first(close ORDER BY day DESC) AS close_price
FROM p JOIN s USING (y, m) GROUP BY security_code, y, m
"""

PERIOD_CHANGE_YEARLY_SQL = _DAILY_CHANGE_SQL + """,
p AS (SELECT *, year(day) AS y FROM d),
s AS (SELECT y, min(day) AS created_at FROM p GROUP BY y)
SELECT any_value(s.created_at) AS created_at, security_code,
       first(change_percentage ORDER BY day DESC) AS change_percentage,
       first(close ORDER BY day DESC) AS close_price
FROM p JOIN s USING (y) GROUP BY security_code, y
"""


def pct_change_daily(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day fractional change of every stock's daily close."""
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
    return daily_changes(bars).select("security_code", "day", "close", "change")


PCT_CHANGE_DAILY_SQL = """
WITH c AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2)
SELECT security_code, day, close,
       close / nullif(lag(close) OVER (PARTITION BY security_code ORDER BY day), 0) - 1 AS change
FROM c
"""


def horizon_changes(bars: DataFrame, timeframe: str = "1d") -> DataFrame:
    """Percent change over the timeframe's number of trading rows per stock and day."""
    n = horizon_rows(timeframe)
    closes = daily_closes(bars, skip_zero=False)
    back = F.lag("close", n).over(Window.partitionBy("security_code").orderBy("day"))
    return closes.withColumn("change_pct", (F.try_divide(F.col("close"), back) - 1) * 100)


def pct_change_horizon(spark: SparkSession, root: str, timeframe: str = "1d") -> DataFrame:
    """Percent change over 1d/1w/1m/3m/6m/1y trading rows for every stock and day."""
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
    return horizon_changes(bars, timeframe).select("security_code", "day", "change_pct")


PCT_CHANGE_HORIZON_SQL = """
WITH c AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2)
SELECT security_code, day,
       100 * (close / nullif(lag(close, 1) OVER (PARTITION BY security_code ORDER BY day), 0) - 1)
         AS change_pct
FROM c
"""


def latest_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest day-over-day percent change per stock, four decimals; null ones left out."""
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
    last = latest_row(daily_changes(bars), ["security_code"], ["day"], ["change"])
    return (last.filter(F.col("change").isNotNull())
            .select("security_code", F.round(F.col("change") * 100, 4).alias("change_percentage")))


LATEST_CHANGE_SQL = """
WITH c AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2),
d AS (SELECT security_code, day,
       close / nullif(lag(close) OVER (PARTITION BY security_code ORDER BY day), 0) - 1 AS change
      FROM c)
SELECT security_code, round(100 * change, 4) AS change_percentage FROM d
QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY day DESC) = 1
  AND change IS NOT NULL
"""


def movers(bars: DataFrame, timeframe: str = "1d") -> DataFrame:
    """Stocks ranked by their latest horizon change, largest first (rank 1)."""
    last = latest_row(horizon_changes(bars, timeframe), ["security_code"], ["day"], ["change_pct"])
    last = last.filter(F.col("change_pct").isNotNull())
    return global_position(last, "change_pct", ["security_code"], descending=True, out="rank")


MOVERS_SCHEMA = "rank int, security_code string, change_pct double"


def top_movers(spark: SparkSession, root: str, timeframe: str = "1d",
               output: str | None = None) -> DataFrame:
    """Rank of every stock by its latest percent change over the timeframe horizon.

    The ranking is written as a tab-separated file without header in rank
    order (below ``output``, or a fresh folder under the checkpoint root)
    and returned as read back from that file.
    """
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
    ranked = movers(bars, timeframe).select("rank", "security_code", "change_pct")
    path = output or scratch_path(spark, "top_movers")
    sinks.write_ranked_tsv(ranked, path, "rank", ["rank", "security_code", "change_pct"])
    return spark.read.schema(MOVERS_SCHEMA).option("sep", "\t").csv(path)


TOP_MOVERS_SQL = """
WITH c AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2),
h AS (SELECT security_code, day,
       100 * (close / nullif(lag(close, 1) OVER (PARTITION BY security_code ORDER BY day), 0) - 1)
         AS change_pct FROM c),
l AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY day DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY change_pct DESC, security_code) AS INT) AS rank,
       security_code, change_pct
FROM l WHERE change_pct IS NOT NULL
"""


def movers_json(spark: SparkSession, root: str, timeframe: str = "1d") -> DataFrame:
    """All movers as one JSON array in rank order.

    The response body is a single document by design; it holds one small
    object per security, so its size is bounded by the security universe.
    """
    ranked = movers(Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close"),
                    timeframe)
    items = F.sort_array(F.collect_list(F.struct("rank", "security_code", "change_pct")))
    body = F.transform(items, lambda x: F.struct(x["security_code"].alias("security_code"),
                                                 x["change_pct"].alias("change_pct")))
    return ranked.agg(F.to_json(body).alias("json"))


def coverage_filter(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                    days: int | None = None) -> DataFrame:
    """Stocks with enough daily rows in the lookback for a meaningful rotation.

    With ``days``: rows since ``as_of - days`` and a threshold of half the
    days; without: all rows and a threshold of 365.
    """
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time")
    if days is None:
        threshold = 365
    else:
        bars = bars.filter(F.col("date_time") >= days_before(ts_lit(as_of), days))
        threshold = int(0.5 * days)
    counts = bars.groupBy("security_code").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= threshold)


COVERAGE_FILTER_SQL = """
SELECT security_code, count(*) AS rows FROM equity_bars_1d
GROUP BY security_code HAVING count(*) >= 365
"""

SLICE_DAYS = 730
SLICES = 6


def backfill_slice_stats(spark: SparkSession, root: str,
                         as_of: str = "2026-11-14 00:00:00") -> DataFrame:
    """Rows and latest time of each 2-year slice of the 12-year daily backfill.

    Slice k covers (as_of - 730k days, as_of - 730(k-1) days], newest first.
    Rows get their slice number arithmetically in one scan; the six slice
    bounds form a fixed six-row table, so every slice appears even when empty.
    """
    r = ts_lit(as_of)
    span = SLICE_DAYS * 86_400_000_000
    bars = Tables(spark, root)("equity_bars_1d", "date_time")
    age = micros_between(r, F.col("date_time"))
    sliced = (bars.filter((F.col("date_time") <= r)
                          & (F.col("date_time") > days_before(r, SLICE_DAYS * SLICES)))
              .withColumn("slice", (F.floor(age / span) + 1).cast("int")))
    stats = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("rows"),
                                        F.max("date_time").alias("max_date_time"))
    k = F.col("id").cast("int")
    bounds = spark.range(1, SLICES + 1).select(
        k.alias("slice"),
        F.timestamp_add("DAY", -k * SLICE_DAYS, r).alias("start_exclusive"),
        F.timestamp_add("DAY", -(k - 1) * SLICE_DAYS, r).alias("end_inclusive"))
    return (bounds.join(F.broadcast(stats), "slice", "left")
            .select("slice", "start_exclusive", "end_inclusive",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "max_date_time"))


BACKFILL_SLICE_STATS_SQL = """
WITH k AS (SELECT CAST(range AS INT) AS slice,
                  TIMESTAMP '2026-11-14 00:00:00' - to_days(730 * range) AS start_exclusive,
                  TIMESTAMP '2026-11-14 00:00:00' - to_days(730 * (range - 1)) AS end_inclusive
           FROM range(1, 7))
SELECT k.slice, k.start_exclusive, k.end_inclusive, count(b.date_time) AS rows,
       max(b.date_time) AS max_date_time
FROM k LEFT JOIN equity_bars_1d b
  ON b.date_time > k.start_exclusive AND b.date_time <= k.end_inclusive
GROUP BY ALL
"""


def lookback_filter(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                    days: int = 3650) -> DataFrame:
    """Daily rows inside the price-store lookback window (as_of - days, as_of]."""
    r = ts_lit(as_of)
    bars = Tables(spark, root)("equity_bars_1d", *DAILY_COLUMNS)
    return bars.filter((F.col("date_time") > days_before(r, days)) & (F.col("date_time") <= r))


LOOKBACK_FILTER_SQL = """
SELECT * FROM equity_bars_1d
WHERE date_time > TIMESTAMP '2026-11-14 00:00:00' - INTERVAL 3650 DAY
  AND date_time <= TIMESTAMP '2026-11-14 00:00:00'
"""


def index_universe_filter(spark: SparkSession, root: str, index_code: str = "999901") -> DataFrame:
    """Daily bars of one index's constituents and of the index itself."""
    t = Tables(spark, root)
    members = (t("index_listing", "security_code", "security_codes")
               .filter(F.col("security_code") == index_code)
               .select(F.explode("security_codes").alias("security_code"))
               .filter(F.col("security_code").isNotNull())
               .unionByName(spark.range(1).select(F.lit(index_code).alias("security_code"))))
    cols = ["security_code", "date_time", "close"]
    bars = t("equity_bars_1d", *cols).unionByName(t("index_bars_1d", *cols))
    return bars.join(members, "security_code", "left_semi")


INDEX_UNIVERSE_FILTER_SQL = """
WITH m AS (SELECT unnest(security_codes) AS c FROM index_listing WHERE security_code = '999901'
           UNION SELECT '999901')
SELECT security_code, date_time, close FROM equity_bars_1d WHERE security_code IN (SELECT c FROM m)
UNION ALL
SELECT security_code, date_time, close FROM index_bars_1d WHERE security_code IN (SELECT c FROM m)
"""


def daily_join_listing(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock bars with listing symbol and ticker; repeated listings multiply rows."""
    t = Tables(spark, root)
    return (t("equity_bars_1d", "security_code", "date_time", "close")
            .join(t("stock_listing", "security_code", "symbol", "ticker"), "security_code")
            .select("security_code", "date_time", "close", "symbol", "ticker"))


DAILY_JOIN_LISTING_SQL = """
SELECT b.security_code, b.date_time, b.close, l.symbol, l.ticker
FROM equity_bars_1d b JOIN stock_listing l USING (security_code)
"""


def enrich_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock and index bars with index name, stock company and company code."""
    t = Tables(spark, root)
    cols = ["security_code", "date_time", "close"]
    bars = t("equity_bars_1d", *cols).unionByName(t("index_bars_1d", *cols))
    indices = t("index_listing", "security_code", F.col("company_name").alias("index_name"))
    stocks = t("stock_listing", "security_code", "company_name")
    companies = t("company_master", "company_name", "company_code")
    return (bars.join(indices, "security_code", "left")
            .join(stocks, "security_code", "left")
            .join(companies, "company_name", "left")
            .select(*cols, "index_name", "company_name", "company_code"))


ENRICH_DAILY_SQL = """
WITH b AS (SELECT security_code, date_time, close FROM equity_bars_1d
           UNION ALL SELECT security_code, date_time, close FROM index_bars_1d)
SELECT b.security_code, b.date_time, b.close, i.company_name AS index_name,
       s.company_name, c.company_code
FROM b LEFT JOIN index_listing i ON i.security_code = b.security_code
       LEFT JOIN stock_listing s ON s.security_code = b.security_code
       LEFT JOIN company_master c ON c.company_name = s.company_name
"""


def batch_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One daily row per (security_code, date_time), all values from one input row."""
    bars = Tables(spark, root)("equity_bars_1d", *DAILY_COLUMNS)
    pick = F.max(F.struct("open", "high", "low", "close", "volume")).alias("_r")
    return (bars.groupBy("security_code", "date_time").agg(pick)
            .select("security_code", "date_time", "_r.open", "_r.high", "_r.low", "_r.close",
                    "_r.volume"))


BATCH_DEDUP_SQL = """
SELECT * FROM equity_bars_1d
QUALIFY row_number() OVER (PARTITION BY security_code, date_time
  ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
           close DESC NULLS LAST, volume DESC NULLS LAST) = 1
"""


def eod_label(spark: SparkSession, root: str, shift_days: int = 1) -> DataFrame:
    """End-of-day label: local date of the bar plus ``shift_days``, at midnight."""
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time")
    return bars.select("security_code", "date_time",
                       eod_label_col("date_time", shift_days).alias("label"))


EOD_LABEL_SQL = """
SELECT security_code, date_time,
       CAST(CAST(date_time + INTERVAL 330 MINUTE AS DATE) + 1 AS TIMESTAMP) AS label
FROM equity_bars_1d
"""


def to_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Daily bar times converted from UTC to the exchange's wall clock."""
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time")
    return bars.select("security_code", "date_time", local_time_col("date_time").alias("local_time"))


TO_LOCAL_TIME_SQL = """
SELECT security_code, date_time, date_time + INTERVAL 330 MINUTE AS local_time FROM equity_bars_1d
"""


def ingest_typed(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars typed for the end-of-day store: zero for missing numbers, '' for text."""
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close", "volume")
    return bars.select(F.coalesce("security_code", F.lit("")).alias("security_code"),
                       local_time_col("date_time").alias("created_at"),
                       F.coalesce(F.col("close").cast("double"), F.lit(0.0)).alias("close_price"),
                       F.coalesce("volume", F.lit(0)).cast("long").alias("volume"))


INGEST_TYPED_SQL = """
SELECT coalesce(security_code, '') AS security_code, date_time + INTERVAL 330 MINUTE AS created_at,
       coalesce(close, 0.0) AS close_price, coalesce(volume, 0) AS volume
FROM equity_bars_1d
"""


def week_of_year_w(spark: SparkSession, root: str) -> DataFrame:
    """Monday-first week number of every trading date, numeric and as two digits."""
    days = (Tables(spark, root)("equity_bars_1d", "date_time")
            .select(local_date("date_time").alias("day")).distinct())
    week = week_of_year_monday("day")
    return days.select("day", F.year("day").alias("year"), week.alias("week"),
                       F.lpad(week.cast("string"), 2, "0").alias("week_text"))


WEEK_OF_YEAR_W_SQL = """
SELECT DISTINCT CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
       CAST(year(day) AS INT) AS year, CAST(strftime(day, '%W') AS INT) AS week,
       strftime(day, '%W') AS week_text
FROM equity_bars_1d
"""


QUALITY_REQUIRED_COLUMNS = ["security_code", "date_time", "close"]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per security: rows, null and non-positive closes, and whether its current type is valid.

    The load fails when a required price column is missing.
    """
    t = Tables(spark, root)
    bars = t("equity_bars_1d")
    missing = [c for c in QUALITY_REQUIRED_COLUMNS if c not in bars.columns]
    if missing:
        raise ValueError(f"daily bars lack required columns: {missing}")
    stats = bars.groupBy("security_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
        F.count_if(F.col("close") <= 0).alias("nonpositive_closes"))
    versions = current_versions(t("security_master")).select(
        "security_code", readable_type("security_type_code").isin(5, 26).alias("_ok"))
    return (stats.join(versions, "security_code", "left")
            .select("security_code", "rows", "null_closes", "nonpositive_closes",
                    F.coalesce("_ok", F.lit(False)).alias("type_ok")))


QUALITY_REPORT_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM security_master
  QUALIFY row_number() OVER (PARTITION BY security_code
     ORDER BY modified_date DESC, ticker DESC NULLS LAST, company_code DESC NULLS LAST,
              security_type_code DESC NULLS LAST) = 1)
SELECT b.security_code, count(*) AS rows, count(*) FILTER (WHERE b.close IS NULL) AS null_closes,
       count(*) FILTER (WHERE b.close <= 0) AS nonpositive_closes,
       coalesce(any_value(TRY_CAST(trim(v.security_type_code) AS INTEGER) IN (5, 26)), false)
         AS type_ok
FROM equity_bars_1d b LEFT JOIN v USING (security_code)
GROUP BY b.security_code
"""


def datalists(bars: DataFrame) -> DataFrame:
    """Per stock, its daily price points in time order as six-decimal text records.

    Each group holds one stock's rows of a lookback window (about one per
    trading day), so the collected list is bounded by the window length.
    """
    local = local_time_col("date_time")
    record = F.struct(
        F.date_format(local, "yyyy-MM-dd").alias("date"),
        F.date_format(local, "HH:mm:ss").alias("time"),
        fixed_decimals(F.coalesce("open", "close")).alias("open"),
        fixed_decimals(F.coalesce("high", "close")).alias("high"),
        fixed_decimals(F.coalesce("low", "close")).alias("low"),
        fixed_decimals("close").alias("close"),
        fixed_decimals("volume").alias("volume"),
        fixed_decimals(F.lit(None)).alias("value"),
        fixed_decimals(F.lit(None)).alias("trades"))
    keyed = F.struct(F.col("date_time").alias("t"), F.col("close").alias("c"), record.alias("r"))
    return (bars.groupBy("security_code")
            .agg(F.sort_array(F.collect_list(keyed)).alias("_pts"))
            .select("security_code", F.transform("_pts", lambda p: p["r"]).alias("data")))


DATALIST_SCHEMA = ("security_code string, data array<struct<date:string,time:string,open:string,"
                   "high:string,low:string,close:string,volume:string,value:string,"
                   "trades:string>>")


def price_datalists(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                    days: int = 365, output: str | None = None) -> DataFrame:
    """Chart data lists of every stock over the window, written per stock and as one file.

    Returns the whole file as read back.
    """
    r = ts_lit(as_of)
    bars = (Tables(spark, root)("equity_bars_1d", *DAILY_COLUMNS)
            .filter((F.col("date_time") > days_before(r, days)) & (F.col("date_time") <= r)))
    lists = datalists(bars)
    path = output or scratch_path(spark, "price_datalists")
    sinks.write_per_key(lists, f"{path}/by_symbol", "security_code")
    sinks.write_document(lists, f"{path}/all")
    return spark.read.schema(DATALIST_SCHEMA).json(f"{path}/all")


PRICE_DATALISTS_SQL = """
WITH b AS (SELECT *, date_time + INTERVAL 330 MINUTE AS lt FROM equity_bars_1d
           WHERE date_time > TIMESTAMP '2026-11-14 00:00:00' - INTERVAL 365 DAY
             AND date_time <= TIMESTAMP '2026-11-14 00:00:00')
SELECT security_code, list({'date': strftime(lt, '%Y-%m-%d'), 'time': strftime(lt, '%H:%M:%S'),
    'open': printf('%.6f', coalesce(open, close, 0.0)),
    'high': printf('%.6f', coalesce(high, close, 0.0)),
    'low': printf('%.6f', coalesce(low, close, 0.0)),
    'close': printf('%.6f', coalesce(close, 0.0)),
    'volume': printf('%.6f', coalesce(CAST(volume AS DOUBLE), 0.0)),
    'value': '0.000000', 'trades': '0.000000'}
  ORDER BY date_time, close NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST,
           volume NULLS FIRST) AS data
FROM b GROUP BY security_code
"""


def forward_fill_grid(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                      days: int = 90, leading: bool = False) -> DataFrame:
    """Daily close grid over all dates and stocks of a window, gaps filled forward."""
    r = ts_lit(as_of)
    bars = (Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
            .filter(raw_window_superset("date_time", as_of, days)))
    closes = daily_closes(bars, skip_zero=False)
    day_ts = F.col("day").cast("timestamp_ntz")
    closes = closes.filter((day_ts > days_before(r, days)) & (day_ts <= r))
    return filled_grid(closes, "security_code", "day", "close", leading=leading).select(
        "security_code", "day", "close")


def forward_back_fill(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                      days: int = 90) -> DataFrame:
    """As forward_fill_grid; leading gaps take the stock's first close in the window."""
    return forward_fill_grid(spark, root, as_of, days, leading=True)


_GRID_SQL = """
WITH c AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2),
w AS (SELECT * FROM c WHERE CAST(day AS TIMESTAMP) > TIMESTAMP '2026-11-14 00:00:00' - INTERVAL 90 DAY
        AND CAST(day AS TIMESTAMP) <= TIMESTAMP '2026-11-14 00:00:00'),
g AS (SELECT k.security_code, d.day FROM (SELECT DISTINCT security_code FROM w) k,
                                        (SELECT DISTINCT day FROM w) d),
f AS (SELECT g.security_code, g.day,
        last_value(w.close IGNORE NULLS) OVER (PARTITION BY g.security_code ORDER BY g.day
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
        first_value(w.close IGNORE NULLS) OVER (PARTITION BY g.security_code ORDER BY g.day
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fb
      FROM g LEFT JOIN w USING (security_code, day))
"""

FORWARD_FILL_GRID_SQL = _GRID_SQL + "SELECT security_code, day, ff AS close FROM f"
FORWARD_BACK_FILL_SQL = _GRID_SQL + "SELECT security_code, day, coalesce(ff, fb) AS close FROM f"


def benchmark_alignment(spark: SparkSession, root: str, benchmark: str = "999901") -> DataFrame:
    """Each stock's daily close paired with the benchmark's close of the same local day.

    The benchmark series has one row per trading day of its history, a
    calendar-bounded size, and is broadcast to the stock rows.
    """
    t = Tables(spark, root)
    stocks = daily_closes(t("equity_bars_1d", "security_code", "date_time", "close"))
    bench = daily_closes(t("index_bars_1d", "security_code", "date_time", "close")
                         .filter(F.col("security_code") == benchmark))
    return stocks.join(F.broadcast(bench.select("day", F.col("close").alias("benchmark_close"))),
                       "day").select("security_code", "day", "close", "benchmark_close")


_CLOSES_SQL = """
sc AS (SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
       FROM equity_bars_1d WHERE close IS NOT NULL AND close <> 0 GROUP BY 1, 2),
bc AS (SELECT CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
       FROM index_bars_1d WHERE security_code = '999901' AND close IS NOT NULL AND close <> 0
       GROUP BY 1)
"""

BENCHMARK_ALIGNMENT_SQL = "WITH " + _CLOSES_SQL + """
SELECT sc.security_code, sc.day, sc.close, bc.close AS benchmark_close FROM sc JOIN bc USING (day)
"""


def index_series(spark: SparkSession, root: str, benchmark: str = "999901",
                 as_of: str = "2026-11-14 00:00:00", days: int = 365) -> DataFrame:
    """The benchmark's daily closes in the window as two-decimal text, in date order."""
    r = ts_lit(as_of)
    bars = (Tables(spark, root)("index_bars_1d", "security_code", "date_time", "close")
            .filter((F.col("security_code") == benchmark)
                    & raw_window_superset("date_time", as_of, days)))
    closes = daily_closes(bars)
    day_ts = F.col("day").cast("timestamp_ntz")
    closes = closes.filter((day_ts > days_before(r, days)) & (day_ts <= r))
    pts = F.sort_array(F.collect_list(F.struct("day", "close")))
    return closes.agg(pts.alias("_p")).select(
        F.lit(benchmark).alias("benchmark"),
        F.transform("_p", lambda p: F.format_string("%.2f", p["close"])).alias("indexdata"),
        F.size("_p").alias("points"))


INDEX_SERIES_SQL = "WITH " + _CLOSES_SQL + """
SELECT '999901' AS benchmark, list(printf('%.2f', close) ORDER BY day) AS indexdata,
       CAST(count(*) AS INT) AS points
FROM bc WHERE CAST(day AS TIMESTAMP) > TIMESTAMP '2026-11-14 00:00:00' - INTERVAL 365 DAY
  AND CAST(day AS TIMESTAMP) <= TIMESTAMP '2026-11-14 00:00:00'
"""
