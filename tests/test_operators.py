"""Operators checked against brute-force versions on small frames built here."""

import datetime as dt
import random

from pyspark.sql import Window, functions as F

from rotaflow.operators.bars import daily_closes, segmented_lag
from rotaflow.operators.grid import filled_grid
from rotaflow.operators.ranking import global_position
from rotaflow.operators.reference import append_missing_names, constituent_pairs
from rotaflow.operators.rotation import rotation_by_group, rotation_on_grid
from tests.compare import assert_same_rows


def test_segmented_lag_equals_plain_lag(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        token = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)   # one hot token
        t = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        rows.append((token, t, float(rnd.randint(1, 50))))
    rows += rows[:40]                                           # exact repeats
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v double")
    got = segmented_lag(df, "k", ["t", "v"], "v", F.date_trunc("hour", "t"), out="p")
    expected = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("t", "v")))
    assert_same_rows([tuple(r) for r in got.select("k", "t", "v", "p").collect()],
                     [tuple(r) for r in expected.collect()])


def test_global_position_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(f"c{i:05d}", float(rnd.randint(-50, 50))) for i in range(5000)]
    df = spark.createDataFrame(rows, "code string, v double")
    got = global_position(df, "v", ["code"], descending=True, out="rank", buckets=16)
    expected = df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("v").desc(), "code")).cast("int"))
    assert_same_rows([tuple(r) for r in got.select("code", "v", "rank").collect()],
                     [tuple(r) for r in expected.collect()])


def test_daily_closes_pick_latest_then_larger(spark):
    rows = [("A", dt.datetime(2026, 1, 5, 10, 0), 10.0), ("A", dt.datetime(2026, 1, 5, 10, 0), 12.0),
            ("A", dt.datetime(2026, 1, 4, 18, 30), 99.0),   # local midnight: next local day
            ("A", dt.datetime(2026, 1, 6, 10, 0), None), ("A", dt.datetime(2026, 1, 6, 9, 0), 0.0),
            ("B", dt.datetime(2026, 1, 5, 10, 0), 5.0)]
    df = spark.createDataFrame(rows, "security_code string, date_time timestamp_ntz, close double")
    got = sorted(tuple(r) for r in daily_closes(df).collect())
    assert got == [("A", dt.date(2026, 1, 5), 12.0), ("B", dt.date(2026, 1, 5), 5.0)]
    with_zero = sorted(tuple(r) for r in daily_closes(df, skip_zero=False).collect())
    assert ("A", dt.date(2026, 1, 6), 0.0) in with_zero


def test_filled_grid_gaps(spark):
    d = [dt.date(2026, 1, i) for i in range(1, 6)]
    rows = [("A", d[1], 1.0), ("A", d[3], 3.0), ("B", d[0], 7.0), ("B", d[4], 8.0)]
    df = spark.createDataFrame(rows, "code string, day date, close double")
    got = sorted(tuple(r) for r in filled_grid(df, "code", "day").select("code", "day", "close").collect())
    # d[2] has no close for any code, so it is not a grid date.
    assert got == [("A", d[0], None), ("A", d[1], 1.0), ("A", d[3], 3.0), ("A", d[4], 3.0),
                   ("B", d[0], 7.0), ("B", d[1], 7.0), ("B", d[3], 7.0), ("B", d[4], 8.0)]
    back = sorted(tuple(r) for r in filled_grid(df, "code", "day", leading=True)
                  .select("code", "day", "close").collect())
    assert back[0] == ("A", d[0], 1.0)


def test_rotation_zero_variance_and_short_history(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(15)]
    stocks = spark.createDataFrame([("S", d, 100.0 + i % 3) for i, d in enumerate(days)]
                                   + [("FLAT", d, 50.0) for d in days]
                                   + [("SHORT", days[-1], 10.0)],
                                   "code string, day date, close double")
    bench = spark.createDataFrame([(d, 100.0) for d in days], "day date, close double")
    out = {(r.code, r.day): r for r in rotation_on_grid(stocks, bench, "code", "day").collect()}
    assert all(out[("FLAT", d)].ratio is None for d in days)       # constant: no deviation
    assert all(out[("SHORT", d)].ratio is None for d in days)      # fewer than ten rows
    assert out[("S", days[8])].ratio is None and out[("S", days[9])].ratio is not None
    assert out[("S", days[14])].quadrant in {"leading", "weakening", "lagging", "improving", None}


def test_rotation_by_group_equals_single_grid(spark):
    rnd = random.Random(11)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(c, d, 100 + rnd.random() * 10) for c in ["A", "B", "C"] for d in days if rnd.random() > 0.2]
    stocks = spark.createDataFrame(rows, "code string, day date, close double")
    bench = spark.createDataFrame([(d, 50 + rnd.random()) for d in days if rnd.random() > 0.1],
                                  "day date, close double")
    single = rotation_on_grid(stocks, bench, "code", "day")
    grouped = rotation_by_group(stocks.withColumn("g", F.lit(1)), bench.withColumn("g", F.lit(1)),
                                ["g"], "code", "day").drop("g")
    cols = ["code", "day", "close", "benchmark_close", "ratio", "momentum", "quadrant"]
    assert_same_rows([tuple(r) for r in grouped.select(*cols).collect()],
                     [tuple(r) for r in single.select(*cols).collect()])


def test_append_missing_names_second_run_adds_nothing(spark):
    companies = spark.createDataFrame([("Acme",), (None,), ("Acme",)], "company_name string")
    indices = spark.createDataFrame([("Index One",), ("Acme",), ("Index One",)], "company_name string")
    first = append_missing_names(companies, indices)
    assert sorted((r.name or "", r["from"]) for r in first.collect()) == [
        ("", "company"), ("Acme", "company"), ("Acme", "company"), ("Index One", "index")]
    again = append_missing_names(first.select(F.col("name").alias("company_name")), indices)
    assert again.filter(F.col("from") == "index").count() == 0


def test_constituent_pairs_unequal_and_null_lists(spark):
    df = spark.createDataFrame([(["A", "B", "C"], ["1", "2"]), (None, None), ([], []), (["X"], None)],
                               "stocks array<string>, security_codes array<string>")
    got = sorted(tuple(r) for r in constituent_pairs(df).collect())
    assert got == [("A", "1"), ("B", "2"), ("C", None), ("X", None)]


def test_default_identity_fills_only_missing(spark):
    from rotaflow.operators.reference import with_default_identity
    df = spark.createDataFrame([("ABC Corp", "X1")], "symbol string, security_code string")
    row = with_default_identity(df).first()
    assert (row.security_code, row.ticker, row.name, row.slug) == ("X1", "ABC Corp", "ABC Corp", "abc-corp")
