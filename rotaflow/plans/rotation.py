"""Relative-rotation jobs: daily, intraday, weekly and monthly trails.

All four follow one plan: closes per security and time bucket (a map-side
combined aggregate), a time grid over the lookback window, forward fill,
then the rolling ratio and momentum windows per security (see
``rotaflow.operators.rotation`` for the definition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rotaflow.functions.times import (days_before, on_five_minute_mark, raw_window_superset,
                                      ts_lit, usable_close)
from rotaflow.operators.bars import daily_closes, latest_row
from rotaflow.operators.rotation import rotation_by_group, rotation_in_segments, rotation_on_grid
from rotaflow.plans.daily import PERIODS, _period_cols
from rotaflow.sources.tables import Tables

DEFAULT_BENCHMARK_CODE = "999901"
DEFAULT_BENCHMARK_TOKEN = 900001
DAILY_AS_OF = "2026-11-14 00:00:00"
INTRADAY_AS_OF = "2026-11-13 15:30:00"


def _in_window(col, as_of: str, days: int):
    r = ts_lit(as_of)
    c = F.col(col).cast("timestamp_ntz")
    return (c > days_before(r, days)) & (c <= r)


def windowed_daily_closes(spark: SparkSession, root: str, benchmark: str, as_of: str,
                          days: int) -> tuple[DataFrame, DataFrame]:
    """Stock and benchmark daily closes (null and zero ignored) inside the window."""
    t = Tables(spark, root)
    scan = raw_window_superset("date_time", as_of, days)
    stocks = daily_closes(t("equity_bars_1d", "security_code", "date_time", "close").filter(scan))
    bench = daily_closes(t("index_bars_1d", "security_code", "date_time", "close")
                         .filter((F.col("security_code") == benchmark) & scan))
    return (stocks.filter(_in_window("day", as_of, days)),
            bench.filter(_in_window("day", as_of, days)).select("day", "close"))


def rotation_daily(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK_CODE,
                   as_of: str = DAILY_AS_OF, days: int = 365, n: int = 10) -> DataFrame:
    """Ratio, momentum and quadrant of every stock against the benchmark, per trading day."""
    stocks, bench = windowed_daily_closes(spark, root, benchmark, as_of, days)
    return rotation_on_grid(stocks, bench, "security_code", "day", n=n)


def windowed_samples(spark: SparkSession, root: str, benchmark: int, as_of: str,
                     days: int) -> tuple[DataFrame, DataFrame]:
    """Stock and benchmark 5-minute samples inside the window."""
    t = Tables(spark, root)
    cols = ["security_token", "date_time", "close", "ingested_at"]

    def samples(df: DataFrame) -> DataFrame:
        df = df.filter(raw_window_superset("date_time", as_of, days)
                       & on_five_minute_mark("date_time") & usable_close("close"))
        df = df.withColumn("sample_time", F.date_trunc("minute", "date_time").cast("timestamp_ntz"))
        df = df.filter(_in_window("sample_time", as_of, days))
        return latest_row(df, ["security_token", "sample_time"],
                          ["date_time", "ingested_at", "close"], ["close"])

    stocks = samples(t("equity_bars_1min", *cols))
    bench = samples(t("index_bars_1min", *cols).filter(F.col("security_token") == benchmark))
    return stocks, bench.select("sample_time", "close")


def rotation_intraday(spark: SparkSession, root: str, benchmark: int = DEFAULT_BENCHMARK_TOKEN,
                      as_of: str = INTRADAY_AS_OF, days: int = 5, n: int = 10) -> DataFrame:
    """Rotation of every stock token against the benchmark index on 5-minute samples."""
    stocks, bench = windowed_samples(spark, root, benchmark, as_of, days)
    return rotation_on_grid(stocks, bench, "security_token", "sample_time", n=n)


def intraday_rotation_history(spark: SparkSession, root: str, benchmark: int = DEFAULT_BENCHMARK_TOKEN,
                              as_of: str = INTRADAY_AS_OF, days: int = 140, n: int = 10) -> DataFrame:
    """Intraday rotation over all days that the intraday store keeps, for tests of intraday signals."""
    stocks, bench = windowed_samples(spark, root, benchmark, as_of, days)
    return rotation_in_segments(stocks, bench, "security_token", "sample_time", n=n)


def _rotation_resampled(spark: SparkSession, root: str, period: str, start_col: str,
                        benchmark: str, as_of: str, days: int, n: int,
                        min_points: int) -> DataFrame:
    stocks, bench = windowed_daily_closes(spark, root, benchmark, as_of, days)
    both = (stocks.withColumn("_bench", F.lit(False))
            .unionByName(bench.withColumn("security_code", F.lit(benchmark))
                         .withColumn("_bench", F.lit(True))))
    keys = _period_cols(period)
    both = both.select("*", *PERIODS[period](F.col("day")))
    starts = both.groupBy(*keys).agg(F.min("day").alias(start_col))
    bars = latest_row(both, ["_bench", "security_code", *keys], ["day"], ["close"])
    bars = bars.join(F.broadcast(starts), keys).select("_bench", "security_code", start_col, "close")
    stock_bars = bars.filter(~F.col("_bench"))
    stock_bars = (stock_bars.withColumn("_points", F.count(F.lit(1)).over(
        Window.partitionBy("security_code"))).filter(F.col("_points") >= min_points))
    bench_bars = bars.filter(F.col("_bench")).select(start_col, "close")
    return rotation_on_grid(stock_bars.select("security_code", start_col, "close"), bench_bars,
                            "security_code", start_col, n=n)


def rotation_weekly(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK_CODE,
                    as_of: str = DAILY_AS_OF, days: int = 2025, n: int = 10,
                    min_points: int = 141) -> DataFrame:
    """Rotation on weekly closing bars; stocks need ``min_points`` weekly bars."""
    return _rotation_resampled(spark, root, "week", "week_start", benchmark, as_of, days, n,
                               min_points)


def rotation_monthly(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK_CODE,
                     as_of: str = DAILY_AS_OF, days: int = 2025, n: int = 10,
                     min_points: int = 1) -> DataFrame:
    """Rotation on monthly closing bars built from daily closes."""
    return _rotation_resampled(spark, root, "month", "month_start", benchmark, as_of, days, n,
                               min_points)


def _rotation_tail_sql(key: str, time: str) -> str:
    """SQL tail: grid over ``sw``/``bw`` closes, fill, ratio, momentum, quadrant."""
    return f"""
d AS (SELECT {time} FROM sw UNION SELECT {time} FROM bw),
g AS (SELECT k.{key}, d.{time} FROM (SELECT DISTINCT {key} FROM sw) k, d),
f AS (SELECT g.{key}, g.{time}, last_value(sw.close IGNORE NULLS) OVER (PARTITION BY g.{key}
        ORDER BY g.{time} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
      FROM g LEFT JOIN sw USING ({key}, {time})),
bf AS (SELECT d.{time}, last_value(bw.close IGNORE NULLS) OVER (ORDER BY d.{time}
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM d LEFT JOIN bw USING ({time})),
r AS (SELECT f.*, bf.b, 100 * (c / b) AS rs FROM f JOIN bf USING ({time})),
z AS (SELECT *, CASE WHEN count(rs) OVER w = 10 AND stddev_samp(rs) OVER w > 1e-9
        THEN 100 + (rs - avg(rs) OVER w) / stddev_samp(rs) OVER w END AS ratio
      FROM r WINDOW w AS (PARTITION BY {key} ORDER BY {time}
        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
m AS (SELECT *, 100 * (ratio / lag(ratio) OVER (PARTITION BY {key} ORDER BY {time}) - 1) AS roc
      FROM z),
q AS (SELECT *, CASE WHEN count(roc) OVER w = 10 AND stddev_samp(roc) OVER w > 1e-9
        THEN 100 + (roc - avg(roc) OVER w) / stddev_samp(roc) OVER w END AS momentum
      FROM m WINDOW w AS (PARTITION BY {key} ORDER BY {time}
        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT {key}, {time}, c AS close, b AS benchmark_close, ratio, momentum,
  CASE WHEN ratio IS NULL OR momentum IS NULL THEN NULL
       WHEN ratio >= 100 AND momentum >= 100 THEN 'leading'
       WHEN ratio >= 100 THEN 'weakening'
       WHEN momentum < 100 THEN 'lagging' ELSE 'improving' END AS quadrant
FROM q
"""


def _daily_closes_sql(days: int, as_of: str = '2026-11-14', benchmark: str = '999901') -> str:
    return f"""
sc AS (SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
       FROM equity_bars_1d WHERE close IS NOT NULL AND close <> 0 GROUP BY 1, 2),
bc AS (SELECT CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
       FROM index_bars_1d WHERE security_code = '{benchmark}' AND close IS NOT NULL AND close <> 0
       GROUP BY 1),
sd AS (SELECT * FROM sc WHERE CAST(day AS TIMESTAMP) > TIMESTAMP '{as_of}' - INTERVAL {days} DAY
         AND CAST(day AS TIMESTAMP) <= TIMESTAMP '{as_of}'),
bd AS (SELECT * FROM bc WHERE CAST(day AS TIMESTAMP) > TIMESTAMP '{as_of}' - INTERVAL {days} DAY
         AND CAST(day AS TIMESTAMP) <= TIMESTAMP '{as_of}'),
"""


def daily_rotation_sql(as_of: str = "2026-11-14", days: int = 365, benchmark: str = "999901") -> str:
    """SQL of the daily rotation against one benchmark for a window."""
    return ("WITH " + _daily_closes_sql(days, as_of, benchmark)
            + "sw AS (SELECT * FROM sd), bw AS (SELECT * FROM bd),"
            + _rotation_tail_sql("security_code", "day"))


ROTATION_DAILY_SQL = daily_rotation_sql()

ROTATION_INTRADAY_SQL = """
WITH s AS (
  SELECT security_token, date_trunc('minute', date_time) AS sample_time,
         first(close ORDER BY date_time DESC, ingested_at DESC, close DESC) AS close
  FROM equity_bars_1min
  WHERE minute(date_time) % 5 = 0 AND close IS NOT NULL AND close <> 0
    AND date_trunc('minute', date_time) > TIMESTAMP '2026-11-13 15:30:00' - INTERVAL 5 DAY
    AND date_trunc('minute', date_time) <= TIMESTAMP '2026-11-13 15:30:00'
  GROUP BY 1, 2),
sw AS (SELECT * FROM s),
bw AS (
  SELECT date_trunc('minute', date_time) AS sample_time,
         first(close ORDER BY date_time DESC, ingested_at DESC, close DESC) AS close
  FROM index_bars_1min
  WHERE security_token = 900001 AND minute(date_time) % 5 = 0 AND close IS NOT NULL
    AND close <> 0
    AND date_trunc('minute', date_time) > TIMESTAMP '2026-11-13 15:30:00' - INTERVAL 5 DAY
    AND date_trunc('minute', date_time) <= TIMESTAMP '2026-11-13 15:30:00'
  GROUP BY 1),
""" + _rotation_tail_sql("security_token", "sample_time")


def _resampled_sql(period_expr: str, start: str, min_points: int) -> str:
    return ("WITH " + _daily_closes_sql(2025) + f"""
al AS (SELECT security_code, day, close, false AS is_b FROM sd
       UNION ALL SELECT '999901', day, close, true FROM bd),
p AS (SELECT *, {period_expr} AS per FROM al),
st AS (SELECT per, min(day) AS {start} FROM p GROUP BY per),
bars AS (SELECT is_b, security_code, any_value(st.{start}) AS {start},
                first(close ORDER BY day DESC) AS close
         FROM p JOIN st USING (per) GROUP BY is_b, security_code, per),
sw AS (SELECT security_code, {start}, close FROM bars WHERE NOT is_b
       QUALIFY count(*) OVER (PARTITION BY security_code) >= {min_points}),
bw AS (SELECT {start}, close FROM bars WHERE is_b),
""" + _rotation_tail_sql("security_code", start))


ROTATION_WEEKLY_SQL = _resampled_sql("strftime(day, '%Y-%W')", "week_start", 141)
ROTATION_MONTHLY_SQL = _resampled_sql("strftime(day, '%Y-%m')", "month_start", 1)




def sector_rotation(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK_CODE,
                    as_of: str = DAILY_AS_OF, days: int = 365, n: int = 10) -> DataFrame:
    """Rotation of every other index (the sectors) against the broad benchmark, per day.

    Shows which sectors lead or lag the market; the same plan as the stock
    rotation with index closes on the security side.
    """
    t = Tables(spark, root)
    scan = raw_window_superset("date_time", as_of, days)
    closes = (daily_closes(t("index_bars_1d", "security_code", "date_time", "close").filter(scan))
              .filter(_in_window("day", as_of, days)))
    sectors = closes.filter(F.col("security_code") != benchmark)
    bench = closes.filter(F.col("security_code") == benchmark).select("day", "close")
    return rotation_on_grid(sectors, bench, "security_code", "day", n=n)


SECTOR_ROTATION_SQL = ("WITH " + """
ic AS (SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
       FROM index_bars_1d WHERE close IS NOT NULL AND close <> 0 GROUP BY 1, 2),
iw AS (SELECT * FROM ic WHERE CAST(day AS TIMESTAMP) > TIMESTAMP '2026-11-14' - INTERVAL 365 DAY
         AND CAST(day AS TIMESTAMP) <= TIMESTAMP '2026-11-14'),
sw AS (SELECT * FROM iw WHERE security_code <> '999901'),
bw AS (SELECT day, close FROM iw WHERE security_code = '999901'),
""" + _rotation_tail_sql("security_code", "day"))


def hourly_rotation(spark: SparkSession, root: str, benchmark: int = DEFAULT_BENCHMARK_TOKEN,
                    as_of: str = INTRADAY_AS_OF, days: int = 30, n: int = 10) -> DataFrame:
    """Rotation of every stock token on hourly bars built from the 5-minute samples.

    An hour's bar closes at its last usable 5-minute sample (latest time,
    then latest arrival, then larger close); hours are stamped with their
    start. Suits hour timeframes, where 5-minute points are too fine.
    """
    t = Tables(spark, root)
    cols = ["security_token", "date_time", "close", "ingested_at"]

    def hourly(df: DataFrame) -> DataFrame:
        df = df.filter(raw_window_superset("date_time", as_of, days)
                       & on_five_minute_mark("date_time") & usable_close("close"))
        df = df.withColumn("hour", F.date_trunc("hour", "date_time").cast("timestamp_ntz"))
        df = df.filter(_in_window("hour", as_of, days))
        return latest_row(df, ["security_token", "hour"], ["date_time", "ingested_at", "close"],
                          ["close"])

    stocks = hourly(t("equity_bars_1min", *cols))
    bench = hourly(t("index_bars_1min", *cols).filter(F.col("security_token") == benchmark))
    return rotation_on_grid(stocks, bench.select("hour", "close"), "security_token", "hour", n=n)


HOURLY_ROTATION_SQL = """
WITH s AS (
  SELECT security_token, date_trunc('hour', date_time) AS hour,
         first(close ORDER BY date_time DESC, ingested_at DESC, close DESC) AS close
  FROM equity_bars_1min
  WHERE minute(date_time) % 5 = 0 AND close IS NOT NULL AND close <> 0
    AND date_trunc('hour', date_time) > TIMESTAMP '2026-11-13 15:30:00' - INTERVAL 30 DAY
    AND date_trunc('hour', date_time) <= TIMESTAMP '2026-11-13 15:30:00'
  GROUP BY 1, 2),
sw AS (SELECT * FROM s),
bw AS (
  SELECT date_trunc('hour', date_time) AS hour,
         first(close ORDER BY date_time DESC, ingested_at DESC, close DESC) AS close
  FROM index_bars_1min
  WHERE security_token = 900001 AND minute(date_time) % 5 = 0 AND close IS NOT NULL
    AND close <> 0
    AND date_trunc('hour', date_time) > TIMESTAMP '2026-11-13 15:30:00' - INTERVAL 30 DAY
    AND date_trunc('hour', date_time) <= TIMESTAMP '2026-11-13 15:30:00'
  GROUP BY 1),
""" + _rotation_tail_sql("security_token", "hour")


# The broad benchmark indices compared side by side.
BROAD_BENCHMARKS = ["999901", "999902", "999903"]


def benchmark_switch(spark: SparkSession, root: str, benchmarks: list[str] | None = None,
                     as_of: str = DAILY_AS_OF, days: int = 365, n: int = 10) -> DataFrame:
    """Every stock's daily rotation against each broad benchmark, side by side.

    Shows how the choice of benchmark moves a stock's quadrant. Each
    benchmark is a group of its own (its own time grid, as in
    rotation_daily); every stock close is repeated once per benchmark, a
    fan-out fixed by the benchmark list.
    """
    codes = list(benchmarks or BROAD_BENCHMARKS)
    t = Tables(spark, root)
    scan = raw_window_superset("date_time", as_of, days)
    stocks = (daily_closes(t("equity_bars_1d", "security_code", "date_time", "close").filter(scan))
              .filter(_in_window("day", as_of, days)))
    bench = (daily_closes(t("index_bars_1d", "security_code", "date_time", "close")
                          .filter(F.col("security_code").isin(codes) & scan))
             .filter(_in_window("day", as_of, days))
             .select(F.col("security_code").alias("benchmark"), "day", "close"))
    per_benchmark = stocks.select("*", F.explode(F.array(*[F.lit(c) for c in codes]))
                                  .alias("benchmark"))
    rot = rotation_by_group(per_benchmark, bench, ["benchmark"], "security_code", "day", n=n)
    return rot.select("benchmark", "security_code", "day", "close", "benchmark_close", "ratio",
                      "momentum", "quadrant")


BENCHMARK_SWITCH_SQL = " UNION ALL ".join(
    f"SELECT '{b}' AS benchmark, * FROM ({daily_rotation_sql(benchmark=b)})"
    for b in BROAD_BENCHMARKS)
