"""Column functions on small frames built here, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rotaflow.functions import times


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_week_of_year_matches_c_library(spark):
    start = dt.date(2022, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(times.week_of_year_monday("d")).collect()]
    assert got == [int(d.strftime("%W")) for d in days]


def test_parse_lenient_time(spark):
    values = ["2026-06-17T06:25:47+05:30", "2026-06-19 22:04:00+00:00", "n/a", None,
              "2026-06-19 22:04:00.123", "2026-06-19 22:04:00+01:00"]
    got = [r[0] for r in one_col(spark, values).select(times.parse_lenient_time("x")).collect()]
    assert got == [dt.datetime(2026, 6, 17, 6, 25, 47), dt.datetime(2026, 6, 19, 22, 4), None,
                   None, None, None]


@pytest.mark.parametrize("at,expected", [
    ("2026-11-13 16:00:00", "2026-11-14 09:21:59"),   # Friday evening gives Saturday
    ("2026-11-14 10:00:00", "2026-11-16 09:21:59"),   # Saturday
    ("2026-11-15 10:00:00", "2026-11-16 09:21:59"),   # Sunday
    ("2026-11-16 09:20:00", "2026-11-16 09:21:59"),   # before the session
    ("2026-11-16 12:20:30", "2026-11-16 12:20:59"),   # on a multiple of ten
    ("2026-11-16 12:23:10", "2026-11-16 12:30:59"),
    ("2026-11-16 12:57:00", "2026-11-16 13:00:59"),
    ("2026-11-16 15:30:00", "2026-11-16 15:30:59"),
])
def test_session_refresh_at(spark, at, expected):
    df = spark.createDataFrame([(at,)], "x string").select(F.col("x").cast("timestamp_ntz").alias("t"))
    assert df.select(times.session_refresh_at("t", 10)).first()[0] == dt.datetime.fromisoformat(expected)


def test_whole_seconds_truncate_toward_zero(spark):
    df = spark.createDataFrame([("2026-01-01 00:00:10.9", "2026-01-01 00:00:00"),
                                ("2026-01-01 00:00:00", "2026-01-01 00:00:10.9")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    got = [r[0] for r in df.select(times.whole_seconds_between(F.col("a"), F.col("b"))).collect()]
    assert got == [10, -10]


def test_time_arithmetic_ignores_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-08 01:30:00", "2026-03-08 03:30:00")], "a string, b string")
        df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        assert df.select(times.whole_seconds_between(F.col("b"), F.col("a"))).first()[0] == 7200
        gap = one_col(spark, ["2026-03-08T02:30:00+05:30", "2026-02-30 10:00:00"])
        assert [r[0] for r in gap.select(times.parse_lenient_time("x")).collect()] == [
            dt.datetime(2026, 3, 8, 2, 30), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_session_refresh_counts_fractions_after_the_close(spark):
    after = dt.datetime(2026, 11, 12, 15, 30, 0, 500_000)
    df = spark.createDataFrame([(after,)], "t timestamp_ntz")
    assert df.select(times.session_refresh_at("t")).first()[0] == dt.datetime(2026, 11, 13, 9, 21, 59)
