"""Price quarantine, daily gaps, peers, forecasts, suggestions and the cache replay, on rows made for the tests."""

import datetime as dt
import math
import random
import statistics
from collections import Counter

from pyspark.sql import functions as F

from rotaflow.operators.bars import surrounding_values
from rotaflow.operators.rotation import rotation_in_segments, rotation_on_grid
from rotaflow.plans import cache, forecast, peers, quarantine, repairs, signals, suggestions
from rotaflow.plans.rotation import rotation_daily
from rotaflow.session import scratch_path
from rotaflow.sources.tables import Tables
from tests.conftest import data_dir


def test_surrounding_values_cross_any_number_of_segments(spark):
    random.seed(3)
    rows = [(k, t // 7, t, float(t * t)) for k in "ab" for t in sorted(
        random.sample(range(90), 40))]
    rows += [("c", 1, 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, seg int, t int, v double")
    found = {(r["k"], r["t"]): r["around"] for r in surrounding_values(df, ["k"], "seg", "t", "v", 2).collect()}
    for key in "abc":
        times = [t for k, _, t, _ in rows if k == key]
        for i, t in enumerate(times):
            assert found[key, t] == [float(x * x) for x in times[max(0, i - 2):i + 3]]
    assert len(found) == len(rows)


def test_rotation_in_segments_equals_one_window_per_security(spark):
    random.seed(7)
    start = dt.datetime(2026, 6, 15)
    rows = [(k, start + dt.timedelta(minutes=5 * i), 100 + random.gauss(0, 1)) for k in range(4) for i in range(200)
            if random.random() < (0.9 if k else 0.03)]  # the first one has gaps longer than a segment
    closes = spark.createDataFrame(rows, "token int, at timestamp_ntz, close double")
    bench = closes.filter("token = 3").select("at", "close").filter(F.minute("at") != 10)
    expected = sorted(rotation_on_grid(closes, bench, "token", "at").collect(), key=lambda r: r[:2])
    for size in (20, 37, 5000):
        found = rotation_in_segments(closes, bench, "token", "at", segment_rows=size)
        assert sorted(found.collect(), key=lambda r: r[:2]) == expected
    assert rotation_in_segments(closes.limit(0), bench, "token", "at").count() == 0


def _bars(spark, closes):
    start = dt.datetime(2026, 6, 15, 15, 28)  # runs into the next day after two minutes
    times = [start + dt.timedelta(minutes=i if i < 2 else i + 1080) for i in range(len(closes))]
    return spark.createDataFrame([(7, t, c, 5, t) for t, c in zip(times, closes)],
                                 "security_token long, date_time timestamp_ntz, close double, volume long, "
                                 "ingested_at timestamp_ntz")


def test_jumps_that_come_back_are_quarantined_and_splits_are_not(spark):
    bars = _bars(spark, [100.0, 101.0, 900.0, 102.0, None, 0.0, 101.0, 50.0, 50.5, 51.0, 50.0])
    bars = bars.unionByName(bars)  # repeated bars change nothing
    wrong = quarantine.wrong_prices(quarantine.prices_of(bars, "equity_bars_1min"))
    assert [(r["close"], r["typical"]) for r in wrong.collect()] == [(900.0, 101.0)]
    path = scratch_path(spark, "t-split")
    quarantine.split_bars(bars, "equity_bars_1min", wrong, path)
    clean, kept_out = spark.read.parquet(f"{path}/wrong=false"), spark.read.parquet(f"{path}/wrong=true")
    assert clean.columns == bars.columns
    assert [r["close"] for r in kept_out.collect()] == [900.0, 900.0]
    assert clean.count() == bars.count() - 2
    assert clean.exceptAll(bars).count() == 0


def test_no_gap_is_filled_twice(spark):
    t, store = Tables(spark, data_dir("odd")), scratch_path(spark, "t-history")
    repairs.daily_history(t).write.parquet(store)
    minutes = repairs.closes_from_minutes(t)
    gaps = repairs.daily_gaps(spark.read.parquet(store), minutes).checkpoint()
    first = Counter(r["action"] for r in gaps.collect())
    assert first["fill"] > 0
    repairs.add_filled_bars(gaps, store)
    second = Counter(r["action"] for r in repairs.daily_gaps(spark.read.parquet(store), minutes).collect())
    assert second["fill"] == 0 and second["request"] >= first["request"]


def test_peers_do_not_depend_on_the_blocks(spark):
    random.seed(5)
    rows = [(f"s{s:02}", dt.date(2026, 1, 1) + dt.timedelta(d), None if random.random() < 0.1 else
             100.0 if s == 3 else 100 + random.gauss(0, 1)) for s in range(23) for d in range(80)]
    df = spark.createDataFrame(rows, "security_code string, day date, ratio double")
    whole = peers.closest_peers(df, least_days=50).collect()
    assert sorted(whole) == sorted(peers.closest_peers(df, least_days=50, block=4).collect())
    assert not any("s03" in (r["security_code"], r["peer_code"]) for r in whole)  # never moves: undefined
    series = {}
    for code, day, ratio in rows:
        series.setdefault(code, {})[day] = ratio
    for r in whole:
        pairs = [(a, series[r["peer_code"]][d]) for d, a in series[r["security_code"]].items()
                 if a is not None and series[r["peer_code"]][d] is not None]
        assert r["days"] == len(pairs)
        assert abs(r["correlation"] - statistics.correlation(*zip(*pairs))) < 1e-6
    assert peers.closest_peers(df.limit(0)).count() == 0


def test_forecasts_beat_the_overall_shares(spark):
    points = forecast.situations(rotation_daily(spark, data_dir("sf0.01"), days=signals.HISTORY_DAYS))
    before = points.filter(F.col("days_left") >= forecast.TEST_DAYS + forecast.AHEAD).filter("outcome IS NOT NULL")
    shares = {r["outcome"]: r["count"] for r in before.groupBy("outcome").count().collect()}
    total = sum(shares.values())
    assert total >= 5000
    rows = forecast.quadrant_forecast(spark, data_dir("sf0.01")).collect()
    assert len({r["day"] for r in rows}) == forecast.TEST_DAYS
    assert all(abs(sum(r[f"p_{q}"] for q in forecast.QUADRANTS) - 1) < 1e-9 for r in rows)
    known = [r for r in rows if r["outcome"]]
    loss = statistics.mean(-math.log(r[f"p_{r['outcome']}"]) for r in known)
    assert loss < statistics.mean(-math.log(shares[r["outcome"]] / total) for r in known) - 0.02


def test_forecasts_without_a_past_are_even(spark):
    rows = forecast.quadrant_forecast(spark, data_dir("sf0.01"), days=120).collect()
    assert rows and {r[f"p_{q}"] for r in rows for q in forecast.QUADRANTS} == {0.25}


def test_suggestions_follow_the_first_rule_that_finds_a_symbol(spark):
    listed = spark.createDataFrame([("1", "ABCD"), ("1", "ABCD"), ("2", "ABCE"), ("3", "Zed"), ("4", "É1")],
                                   "security_code string, symbol string")
    versions = spark.createDataFrame([("3", "OLDNAME"), ("3", "oldname"), ("9", "GONE"), ("1", None)],
                                     "security_code string, ticker string")
    expected = {"abcd": ("case", "ABCD"), "OldName": ("ticker", "Zed"), "ABC": ("typo", "ABCD"),
                "ABXCE": ("typo", "ABCE"), "BACD": ("typo", "ABCD"), "ABCX": ("typo", "ABCD"),
                "ZDE": ("typo", "Zed"), "é1": ("typo", "É1"), "BADC": (None, None), "GONE": (None, None),
                "ABDCE": ("typo", "ABCE"), "D": (None, None), "ACBE": ("typo", "ABCE")}
    unknown = spark.createDataFrame([(s,) for s in expected], "symbol string")
    found = suggestions.suggest(unknown, listed, versions).collect()
    assert {r["symbol"]: (r["reason"], r["suggestion"]) for r in found} == expected


def test_cache_replay_equals_one_pass_over_all_requests(spark):
    random.seed(11)
    start = dt.datetime(2026, 6, 11, 6)  # a Thursday; requests run over a weekend
    rows = [(i, start + dt.timedelta(seconds=random.choice([60, 3600, 90000]) * 4 * random.random()),
             random.choice(["NIFTY", " NIFTY", "nifty"]), "daily", None, False, random.choice([None, False, False, True]))
            for i in range(3000)]
    rows += [(3000 + i, dt.datetime(2026, 6, 12, 9) + dt.timedelta(seconds=7 * i + i % 3 / 2), "BANK", "5m", None,
              False, i % 97 == 0) for i in range(40000)]
    schema = ("request_id long, received_at timestamp_ntz, index_symbol string, timeframe string, "
              "date_range string, is_custom_index boolean, skip_cache boolean")
    df = spark.createDataFrame(rows, schema)
    refresh = {r[0]: r[1] for r in df.select(
        "request_id", cache.session_refresh_at("received_at", cache.REFRESH_MINUTES)).collect()}
    stored, expected = {}, {}
    for request, at, index, _, _, _, skip in sorted(rows, key=lambda r: (r[1], r[0])):
        last = stored.get(index.strip())
        hit = not skip and last and at < refresh[last[0]]
        if not hit:
            last = stored[index.strip()] = (request, at)
        expected[request] = ("hit" if hit else "skipped" if skip else "miss", last[0],
                             int((at - last[1]).total_seconds()))
    assert {r[0]: tuple(r[1:]) for r in cache.replay(df).collect()} == expected
    assert cache.replay(df.limit(0)).count() == 0
