"""Forecast of the quadrant a stock will be in a week later, learned from its market's past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rotaflow.plans.rotation import rotation_daily
from rotaflow.plans.signals import HISTORY_DAYS
from rotaflow.session import scratch_path

QUADRANTS = ["leading", "weakening", "lagging", "improving"]
AHEAD = 5  # trading days
TEST_DAYS = 125
PRIOR_POINTS = 20  # how many points the overall shares count for beside those of a situation
# Bounds between the situations that are told apart: where the price stands against its last five
# days, in standard deviations, and how strong the stock was four days ago.
STANDING_BOUNDS = [-1.0, -0.5, -0.2, 0.2, 0.5, 1.0]
STRENGTH_BOUNDS = [99.0, 99.5, 100.0, 100.5, 101.0]


def _bin(value: Column, bounds: list[float]) -> Column:
    """How many of the bounds the value reaches; -1 if it is missing."""
    reached = sum(((value >= b).cast("int") for b in bounds[1:]), (value >= bounds[0]).cast("int"))
    return F.coalesce(reached, F.lit(-1))


def situations(rotation: DataFrame) -> DataFrame:
    """Every complete rotation point with its situation, its outcome and the days left after it.

    Half of the ten days that will decide the later quadrant are known already, so the situation
    says how these days look. It uses nothing after the point's own day.
    """
    history = Window.partitionBy("security_code").orderBy("day")
    relative = rotation.withColumn("_rs", F.try_divide("close", "benchmark_close"))
    standing = F.try_divide(F.col("_rs") - F.avg("_rs").over(history.rowsBetween(-4, 0)),
                            F.stddev_samp("_rs").over(history.rowsBetween(-9, 0)))
    days_left = F.count("*").over(Window.partitionBy("security_code")) - F.row_number().over(history)
    return relative.select(
        "security_code", "day", "quadrant", F.lead("quadrant", AHEAD).over(history).alias("outcome"),
        _bin(standing, STANDING_BOUNDS).alias("standing"),
        _bin(F.lag("ratio", 4).over(history), STRENGTH_BOUNDS).alias("strength"),
        days_left.alias("days_left")).filter("quadrant IS NOT NULL")


def learn(points: DataFrame) -> DataFrame:
    """Outcomes counted per situation: one row for each, 56 at most."""
    return points.filter("outcome IS NOT NULL").groupBy("standing", "strength").agg(
        *[F.count_if(F.col("outcome") == q).alias(q) for q in QUADRANTS])


def forecast(points: DataFrame, learned: DataFrame) -> DataFrame:
    """Add the probability of each quadrant: its share in the situation, drawn towards its overall share."""
    totals = learned.select(F.struct(*[F.coalesce(F.sum(q), F.lit(0)).alias(q) for q in QUADRANTS])).scalar()
    joined = points.withColumn("_all", totals).join(F.broadcast(learned), ["standing", "strength"], "left")
    seen = sum((F.coalesce(q, F.lit(0)) for q in QUADRANTS[1:]), F.coalesce(QUADRANTS[0], F.lit(0)))
    total = sum((F.col("_all")[q] for q in QUADRANTS[1:]), F.col("_all")[QUADRANTS[0]])

    def probability(q: str) -> Column:
        overall = (F.col("_all")[q] + 1) / (total + len(QUADRANTS))
        return (F.coalesce(q, F.lit(0)) + PRIOR_POINTS * overall) / (seen + PRIOR_POINTS)

    return joined.select("security_code", "day", "quadrant",
                         *[probability(q).alias(f"p_{q}") for q in QUADRANTS], "outcome")


def quadrant_forecast(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                      days: int = HISTORY_DAYS) -> DataFrame:
    """Forecasts for the latest half year, learned only from outcomes known before it."""
    path = scratch_path(spark, "situations")
    situations(rotation_daily(spark, root, as_of=as_of, days=days)).write.parquet(path)
    points = spark.read.parquet(path)
    known_before = F.col("days_left") >= TEST_DAYS + AHEAD
    return forecast(points.filter(F.col("days_left") < TEST_DAYS), learn(points.filter(known_before)))
