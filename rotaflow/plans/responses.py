"""Jobs that shape rotation results for responses and compare result sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rotaflow.functions.text import quick_slug
from rotaflow.functions.times import ts_lit
from rotaflow.operators.bars import latest_row
from rotaflow.plans.daily import daily_changes, index_series
from rotaflow.plans.rotation import (DEFAULT_BENCHMARK_CODE, ROTATION_DAILY_SQL,
                                     ROTATION_INTRADAY_SQL, daily_rotation_sql, rotation_daily,
                                     rotation_intraday)
from rotaflow.sources.tables import Tables

# Width of a response trail point: date, ratio, momentum, then '0' padding.
POINT_WIDTH = 9
# Security type sent when a trail has no type of its own.
DEFAULT_TYPE_CODE = "26.0"


def complete_points(trails: DataFrame) -> DataFrame:
    """Trail rows that have both a ratio and a momentum."""
    return trails.filter(F.col("ratio").isNotNull() & F.col("momentum").isNotNull())


def merge_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Rotation trail points joined with that day's percent change and close."""
    trails = complete_points(rotation_daily(spark, root)).select(
        "security_code", "day", "ratio", "momentum")
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
    changes = (daily_changes(bars).filter(F.col("change").isNotNull())
               .select("security_code", "day", (F.col("change") * 100).alias("change_percentage"),
                       F.col("close").alias("close_price")))
    return trails.join(changes, ["security_code", "day"]).select(
        "security_code",
        F.date_format(F.col("day").cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss").alias("created_at"),
        "ratio", "momentum", "change_percentage", "close_price")


def trails_by_security(points: DataFrame, time_col: str, label_format: str) -> DataFrame:
    """Per security, its points in time order as fixed-width text lists.

    Each group holds one security's points of a lookback window, so its
    size is bounded by the window length.
    """
    pad = [F.lit("0")] * (POINT_WIDTH - 3)
    point = F.array(F.date_format(time_col, label_format), F.format_string("%.6f", "ratio"),
                    F.format_string("%.6f", "momentum"), *pad)
    return (points.groupBy("security_code")
            .agg(F.sort_array(F.collect_list(F.struct(F.col(time_col).alias("t"),
                                                      point.alias("p")))).alias("_pts"))
            .select("security_code", F.transform("_pts", lambda x: x["p"]).alias("data")))


def shape_trails(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK_CODE) -> DataFrame:
    """Response trails: nine-wide text points per stock with default identity fields."""
    trails = trails_by_security(complete_points(rotation_daily(spark, root, benchmark)),
                                "day", "yyyy-MM-dd")
    tickers = (Tables(spark, root)("stock_listing", "security_code", "ticker")
               .groupBy("security_code").agg(F.max("ticker").alias("_ticker")))
    ticker = F.coalesce("_ticker", "security_code")
    return (trails.join(tickers, "security_code", "left")
            .select("security_code", F.lit(benchmark).alias("benchmark"), "data",
                    ticker.alias("ticker"), quick_slug(ticker).alias("slug"),
                    F.lit(DEFAULT_TYPE_CODE).alias("security_type_code")))


def trail_points(spark: SparkSession, root: str) -> DataFrame:
    """Trail points as flat rows: code, date label, momentum and ratio."""
    pts = complete_points(rotation_daily(spark, root))
    return pts.select(F.col("security_code").alias("code"),
                      F.date_format("day", "yyyy-MM-dd").alias("date"), "momentum", "ratio")


def diff_results(first: DataFrame, second: DataFrame, key: str, time_col: str,
                 decimals: int = 2) -> DataFrame:
    """Compare two rotation result sets per security.

    status: 'missing' (first only), 'extra' (second only) or 'both'; point
    counts of each side; number of shared times whose ratio or momentum
    differ after rounding to ``decimals``. Each side has one row per security
    and time, and is computed once.
    """
    def side(points: DataFrame, name: str) -> DataFrame:
        return points.select(key, time_col, F.struct(
            F.round("ratio", decimals), F.round("momentum", decimals)).alias(name))

    matched = side(first, "a").join(side(second, "b"), [key, time_col], "full_outer")
    counts = matched.groupBy(key).agg(
        F.count("a").alias("points_first"), F.count("b").alias("points_second"),
        F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()
                   & (F.col("a") != F.col("b"))).alias("differing"))
    status = (F.when(F.col("points_second") == 0, "missing")
              .when(F.col("points_first") == 0, "extra").otherwise("both"))
    return counts.select(key, status.alias("status"), "points_first", "points_second", "differing")


def result_diff(spark: SparkSession, root: str, first_as_of: str = "2026-11-14 00:00:00",
                second_as_of: str = "2026-11-07 00:00:00") -> DataFrame:
    """Compare rotation results as of two dates: missing, extra and differing points."""
    first = rotation_daily(spark, root, as_of=first_as_of).filter(F.col("ratio").isNotNull())
    second = rotation_daily(spark, root, as_of=second_as_of).filter(F.col("ratio").isNotNull())
    return diff_results(first, second, "security_code", "day")


def _with_rotation(tail: str, rotation_sql: str = ROTATION_DAILY_SQL) -> str:
    """Wrap the daily rotation SQL as a view ``rot`` and append ``tail``."""
    return "WITH rot AS (" + rotation_sql + ")" + tail


_CHANGES_SQL = """,
c AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2),
ch AS (SELECT security_code, day, close,
         100 * (close / nullif(lag(close) OVER (PARTITION BY security_code ORDER BY day), 0) - 1)
           AS change_percentage FROM c)
"""

MERGE_MOMENTUM_SQL = _with_rotation(_CHANGES_SQL + """
SELECT r.security_code, strftime(CAST(r.day AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') AS created_at,
       r.ratio, r.momentum, ch.change_percentage, ch.close AS close_price
FROM rot r JOIN ch USING (security_code, day)
WHERE r.ratio IS NOT NULL AND r.momentum IS NOT NULL AND ch.change_percentage IS NOT NULL
""")

TRAIL_POINTS_SQL = _with_rotation("""
SELECT security_code AS code, strftime(day, '%Y-%m-%d') AS date, momentum, ratio FROM rot
WHERE ratio IS NOT NULL AND momentum IS NOT NULL
""")

SHAPE_TRAILS_SQL = _with_rotation(""",
t AS (SELECT security_code, max(ticker) AS ticker FROM stock_listing GROUP BY 1),
p AS (SELECT security_code, list([strftime(day, '%Y-%m-%d'), printf('%.6f', ratio),
             printf('%.6f', momentum), '0', '0', '0', '0', '0', '0'] ORDER BY day) AS data
      FROM rot WHERE ratio IS NOT NULL AND momentum IS NOT NULL GROUP BY 1)
SELECT p.security_code, '999901' AS benchmark, p.data,
       coalesce(t.ticker, p.security_code) AS ticker,
       regexp_replace(lower(coalesce(t.ticker, p.security_code)), ' ', '-') AS slug,
       '26.0' AS security_type_code
FROM p LEFT JOIN t USING (security_code)
""")

RESULT_DIFF_SQL = ("WITH a AS (" + daily_rotation_sql("2026-11-14") + "), b AS ("
                   + daily_rotation_sql("2026-11-07") + """),
fa AS (SELECT security_code, day, round(ratio, 2) AS r, round(momentum, 2) AS m FROM a
       WHERE ratio IS NOT NULL),
fb AS (SELECT security_code, day, round(ratio, 2) AS r, round(momentum, 2) AS m FROM b
       WHERE ratio IS NOT NULL),
ca AS (SELECT security_code, count(*) AS n FROM fa GROUP BY 1),
cb AS (SELECT security_code, count(*) AS n FROM fb GROUP BY 1),
df AS (SELECT security_code, count(*) AS n FROM fa JOIN fb USING (security_code, day)
       WHERE fa.r IS DISTINCT FROM fb.r OR fa.m IS DISTINCT FROM fb.m GROUP BY 1)
SELECT coalesce(ca.security_code, cb.security_code) AS security_code,
       CASE WHEN cb.n IS NULL THEN 'missing' WHEN ca.n IS NULL THEN 'extra' ELSE 'both' END
         AS status,
       coalesce(ca.n, 0) AS points_first, coalesce(cb.n, 0) AS points_second,
       coalesce(df.n, 0) AS differing
FROM ca FULL OUTER JOIN cb USING (security_code)
LEFT JOIN df ON df.security_code = coalesce(ca.security_code, cb.security_code)
""")


def rotation_snapshot(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK_CODE) -> DataFrame:
    """Latest complete rotation point of every stock: the view a dashboard reads."""
    pts = complete_points(rotation_daily(spark, root, benchmark))
    return latest_row(pts, ["security_code"], ["day"], ["day", "ratio", "momentum", "quadrant"])


ROTATION_SNAPSHOT_SQL = _with_rotation("""
SELECT security_code, day, ratio, momentum, quadrant FROM rot
WHERE ratio IS NOT NULL AND momentum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY day DESC) = 1
""")


def quadrant_transitions(spark: SparkSession, root: str,
                         benchmark: str = DEFAULT_BENCHMARK_CODE) -> DataFrame:
    """Days on which a stock's quadrant differs from its previous complete point.

    Moves into leading or lagging are what rotation alerts watch for.
    """
    pts = complete_points(rotation_daily(spark, root, benchmark)).select(
        "security_code", "day", "quadrant")
    prev = F.lag("quadrant").over(Window.partitionBy("security_code").orderBy("day"))
    return (pts.withColumn("from_quadrant", prev)
            .filter(F.col("from_quadrant").isNotNull() & (F.col("from_quadrant") != F.col("quadrant")))
            .select("security_code", "day", "from_quadrant", F.col("quadrant").alias("to_quadrant")))


QUADRANT_TRANSITIONS_SQL = _with_rotation(""",
p AS (SELECT security_code, day, quadrant,
        lag(quadrant) OVER (PARTITION BY security_code ORDER BY day) AS from_quadrant
      FROM rot WHERE ratio IS NOT NULL AND momentum IS NOT NULL)
SELECT security_code, day, from_quadrant, quadrant AS to_quadrant FROM p
WHERE from_quadrant IS NOT NULL AND from_quadrant <> quadrant
""")


def rotation_tails(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK_CODE,
                   length: int = 10) -> DataFrame:
    """The last ``length`` complete points of every stock, oldest first: a chart's tails.

    Points are numbered from the newest per stock with a window and only the
    tail rows are collected, so each list holds at most ``length`` points.
    """
    pts = complete_points(rotation_daily(spark, root, benchmark))
    newest_first = Window.partitionBy("security_code").orderBy(F.col("day").desc())
    tail = pts.withColumn("_age", F.row_number().over(newest_first)).filter(F.col("_age") <= length)
    point = F.struct("day", "ratio", "momentum", "quadrant")
    return (tail.groupBy("security_code")
            .agg(F.sort_array(F.collect_list(point)).alias("tail"))
            .select("security_code", "tail", F.size("tail").alias("points")))


ROTATION_TAILS_SQL = _with_rotation(""",
p AS (SELECT * FROM rot WHERE ratio IS NOT NULL AND momentum IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY day DESC) <= 10)
SELECT security_code,
       list({'day': day, 'ratio': ratio, 'momentum': momentum, 'quadrant': quadrant} ORDER BY day)
         AS tail,
       CAST(count(*) AS INT) AS points
FROM p GROUP BY security_code
""")


def rotation_dispersion(spark: SparkSession, root: str,
                        benchmark: str = DEFAULT_BENCHMARK_CODE) -> DataFrame:
    """Market breadth per day: spread of the stocks' ratios and how many sit in each quadrant.

    A plain aggregate per day over the complete points (combined map-side),
    so no day's stocks are gathered into one list.
    """
    pts = complete_points(rotation_daily(spark, root, benchmark))
    count_of = lambda q: F.count_if(F.col("quadrant") == q).alias(q)
    return pts.groupBy("day").agg(
        F.count(F.lit(1)).alias("stocks"), F.avg("ratio").alias("mean_ratio"),
        F.stddev_samp("ratio").alias("ratio_sd"), F.avg("momentum").alias("mean_momentum"),
        count_of("leading"), count_of("weakening"), count_of("lagging"), count_of("improving"))


ROTATION_DISPERSION_SQL = _with_rotation("""
SELECT day, count(*) AS stocks, avg(ratio) AS mean_ratio, stddev_samp(ratio) AS ratio_sd,
       avg(momentum) AS mean_momentum,
       count(*) FILTER (WHERE quadrant = 'leading') AS leading,
       count(*) FILTER (WHERE quadrant = 'weakening') AS weakening,
       count(*) FILTER (WHERE quadrant = 'lagging') AS lagging,
       count(*) FILTER (WHERE quadrant = 'improving') AS improving
FROM rot WHERE ratio IS NOT NULL AND momentum IS NOT NULL GROUP BY day
""")


def intraday_trail_points(spark: SparkSession, root: str) -> DataFrame:
    """Trail points of the intraday rotation as flat rows, with the full time in their label.

    A token listed several times takes its smallest code, an unlisted one has none.
    """
    codes = (Tables(spark, root)("stock_listing", "security_token", "security_code")
             .groupBy("security_token").agg(F.min("security_code").alias("code")))
    return (complete_points(rotation_intraday(spark, root)).join(codes, "security_token", "left")
            .select("security_token", "code",
                    F.date_format("sample_time", "yyyy-MM-dd HH:mm:ss").alias("date"), "momentum", "ratio"))


INTRADAY_TRAIL_POINTS_SQL = _with_rotation(""",
c AS (SELECT security_token, min(security_code) AS code FROM stock_listing GROUP BY 1)
SELECT security_token, code, strftime(sample_time, '%Y-%m-%d %H:%M:%S') AS date, momentum, ratio
FROM rot LEFT JOIN c USING (security_token) WHERE ratio IS NOT NULL AND momentum IS NOT NULL
""", ROTATION_INTRADAY_SQL)


def answer_items(spark: SparkSession, root: str, benchmark: str, as_of: str) -> DataFrame:
    """What an answer holds besides its trails, one value per item.

    ``indexdata`` has the benchmark's closes by position, ``change_data`` the latest change per stock.
    """
    series = index_series(spark, root, benchmark, as_of).select(
        F.lit("indexdata").alias("part"), F.posexplode("indexdata").alias("item", "value"))
    bars = Tables(spark, root)("equity_bars_1d", "security_code", "date_time", "close")
    known = daily_changes(bars).filter(F.col("day").cast("timestamp_ntz") <= ts_lit(as_of))
    changes = latest_row(known, ["security_code"], ["day"], ["change"]).filter("change IS NOT NULL")
    return series.select("part", F.col("item").cast("string"), F.col("value").cast("double")).unionByName(
        changes.select(F.lit("change_data").alias("part"), F.col("security_code").alias("item"),
                       F.round(F.col("change") * 100, 4).alias("value")))


def diff_answers(first: DataFrame, second: DataFrame) -> DataFrame:
    """Items that only one of two answers has, or that differ in value."""
    matched = first.select("part", "item", F.struct("value").alias("a")).join(
        second.select("part", "item", F.struct("value").alias("b")), ["part", "item"], "full_outer")
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("differs")
    return matched.filter(~F.col("a").eqNullSafe(F.col("b"))).select(
        "part", "item", status.alias("status"), F.col("a.value").alias("first_value"),
        F.col("b.value").alias("second_value"))


def answer_diff(spark: SparkSession, root: str, first: tuple[str, str] = (DEFAULT_BENCHMARK_CODE, "2026-11-14"),
                second: tuple[str, str] = (DEFAULT_BENCHMARK_CODE, "2026-11-07")) -> DataFrame:
    """Compare two answers, each given by benchmark and date, beyond their trails."""
    found = diff_answers(answer_items(spark, root, *first), answer_items(spark, root, *second))
    if first[0] == second[0]:
        return found
    none = F.lit(None).cast("double")
    return found.unionByName(spark.range(1).select(
        F.lit("benchmark").alias("part"), F.lit("benchmark").alias("item"), F.lit("differs").alias("status"),
        none.alias("first_value"), none.alias("second_value")))


def _answer_items_sql(as_of: str) -> str:
    return f"""
SELECT 'indexdata' AS part, CAST(row_number() OVER (ORDER BY day) - 1 AS VARCHAR) AS item,
       CAST(printf('%.2f', close) AS DOUBLE) AS value
FROM (SELECT CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
             first(close ORDER BY date_time DESC, close DESC) AS close
      FROM index_bars_1d WHERE security_code = '999901' AND close IS NOT NULL AND close <> 0 GROUP BY 1)
WHERE day > DATE '{as_of}' - INTERVAL 365 DAY AND day <= DATE '{as_of}'
UNION ALL
SELECT 'change_data', security_code, round(100 * change, 4) FROM (
  SELECT security_code, day, close / nullif(lag(close) OVER (PARTITION BY security_code ORDER BY day), 0) - 1
           AS change
  FROM (SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
               first(close ORDER BY date_time DESC, close DESC) AS close
        FROM equity_bars_1d WHERE close IS NOT NULL GROUP BY 1, 2) WHERE day <= DATE '{as_of}'
  QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY day DESC) = 1)
WHERE change IS NOT NULL
"""


ANSWER_DIFF_SQL = (f"WITH a AS ({_answer_items_sql('2026-11-14')}), b AS ({_answer_items_sql('2026-11-07')})"
                   + """
SELECT part, item, CASE WHEN b.part IS NULL THEN 'missing' WHEN a.part IS NULL THEN 'extra' ELSE 'differs' END
         AS status, a.value AS first_value, b.value AS second_value
FROM a FULL OUTER JOIN b USING (part, item) WHERE a.value IS DISTINCT FROM b.value
""")
