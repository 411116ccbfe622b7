"""Tests of the rotation signal against what prices did afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rotaflow.plans.rotation import daily_rotation_sql, rotation_daily

HISTORY_DAYS = 4380
HORIZONS = [5, 21, 63]  # trading days: a week, a month and a quarter


def excess_returns(rotation: DataFrame, horizons: list[int]) -> DataFrame:
    """Per point and horizon, a stock's return less the benchmark's over the dates that follow.

    All horizons look ahead on one window, so each stock's history is sorted once.
    """
    ahead = Window.partitionBy("security_code").orderBy("day")

    def excess(days: int):
        growth = [F.lead(c, days).over(ahead) / F.col(c) for c in ("close", "benchmark_close")]
        return 100 * (growth[0] - growth[1])

    columns = [excess(days).alias(f"_{days}") for days in horizons]
    looked = rotation.select("security_code", "day", "quadrant", *columns).filter("quadrant IS NOT NULL")
    each = F.array(*[F.struct(F.lit(days).alias("horizon"), F.col(f"_{days}").alias("excess"))
                     for days in horizons])
    return looked.select("security_code", "day", "quadrant", F.inline(each)).filter("excess IS NOT NULL")


def quadrant_returns(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                     days: int = HISTORY_DAYS) -> DataFrame:
    """How stocks fare against the benchmark after a day in each quadrant, and after any day."""
    ahead = excess_returns(rotation_daily(spark, root, as_of=as_of, days=days), HORIZONS)
    totals = ahead.groupingSets([["quadrant", "horizon"], ["horizon"]], "quadrant", "horizon").agg(
        F.count("excess").alias("points"), F.avg("excess").alias("mean_excess"),
        F.avg((F.col("excess") > 0).cast("double")).alias("share_ahead"))
    return totals.select(F.coalesce("quadrant", F.lit("all")).alias("quadrant"), "horizon", "points",
                         "mean_excess", "share_ahead")


QUADRANT_RETURNS_SQL = "WITH r AS (" + daily_rotation_sql(days=HISTORY_DAYS) + "), h AS (" + " UNION ALL ".join(
    f"""SELECT quadrant, {h} AS horizon, 100 * (lead(close, {h}) OVER w / close
          - lead(benchmark_close, {h}) OVER w / benchmark_close) AS excess
        FROM r WINDOW w AS (PARTITION BY security_code ORDER BY day)""" for h in HORIZONS) + """)
SELECT coalesce(quadrant, 'all') AS quadrant, horizon, count(*) AS points, avg(excess) AS mean_excess,
       avg(CASE WHEN excess > 0 THEN 1.0 ELSE 0 END) AS share_ahead
FROM h WHERE quadrant IS NOT NULL AND excess IS NOT NULL
GROUP BY GROUPING SETS ((quadrant, horizon), (horizon))
"""


def weekly_portfolio(rotation: DataFrame) -> DataFrame:
    """Worth of a portfolio that holds the leading stocks in equal parts and is renewed every week.

    It is renewed on the last trading day of each week, from the first one with a leading stock on.
    Without leading stocks it is held in cash. Trading costs nothing.
    """
    history = Window.partitionBy("security_code").orderBy("day")
    week = F.date_trunc("week", "day")
    last_of_week = ~F.date_trunc("week", F.lead("day").over(history)).eqNullSafe(week)
    leading = F.coalesce(F.col("quadrant") == "leading", F.lit(False))
    renewals = rotation.select("*", leading.alias("held"), last_of_week.alias("renewal")).filter("renewal")
    held_before = F.coalesce(F.lag("held").over(history), F.lit(False))
    stocks = renewals.select("day", "benchmark_close", "held", held_before.alias("held_before"),
                             (F.col("close") / F.lag("close").over(history)).alias("growth"))
    weeks = stocks.groupBy("day").agg(
        F.count_if("held").alias("holdings"), F.count_if(F.expr("held AND NOT held_before")).alias("bought"),
        F.count_if(F.expr("held_before AND NOT held")).alias("sold"),
        F.coalesce(F.avg(F.when(F.col("held_before"), F.col("growth"))), F.lit(1.0)).alias("growth"),
        F.max("benchmark_close").alias("benchmark_close"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a week
    started = weeks.withColumn("started", F.max(F.col("holdings") > 0).over(so_far)).filter("started")
    worth = started.withColumn("value", F.product("growth").over(so_far)).withColumn(
        "benchmark_value", F.col("benchmark_close") / F.first("benchmark_close").over(so_far))
    return worth.select("day", "holdings", "bought", "sold", "value", "benchmark_value",
                        (F.col("value") / F.max("value").over(so_far) - 1).alias("drawdown"))


def leading_portfolio(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                      days: int = HISTORY_DAYS) -> DataFrame:
    """What holding the leading stocks would have earned and lost, beside the benchmark."""
    return weekly_portfolio(rotation_daily(spark, root, as_of=as_of, days=days))


LEADING_PORTFOLIO_SQL = "WITH r AS (" + daily_rotation_sql(days=HISTORY_DAYS) + """),
d AS (SELECT max(day) AS day FROM r GROUP BY date_trunc('week', day)),
s AS (SELECT r.day, coalesce(quadrant = 'leading', false) AS held, benchmark_close,
        lag(coalesce(quadrant = 'leading', false), 1, false) OVER w AS before, close / lag(close) OVER w AS growth
      FROM r JOIN d USING (day) WINDOW w AS (PARTITION BY security_code ORDER BY r.day)),
k AS (SELECT day, count(*) FILTER (held) AS holdings, count(*) FILTER (held AND NOT before) AS bought,
        count(*) FILTER (before AND NOT held) AS sold, coalesce(avg(growth) FILTER (before), 1) AS growth,
        max(benchmark_close) AS b FROM s GROUP BY day),
v AS (SELECT *, exp(sum(ln(growth)) OVER (ORDER BY day)) AS value, b / first(b) OVER (ORDER BY day) AS benchmark_value
      FROM k WHERE day >= (SELECT min(day) FROM k WHERE holdings > 0))
SELECT day, holdings, bought, sold, value, benchmark_value, value / max(value) OVER (ORDER BY day) - 1 AS drawdown FROM v
"""
