"""The intraday store after a repair equals one that is built from all bars."""

import datetime as dt

from pyspark.sql import functions as F

from rotaflow.plans import repairs
from rotaflow.session import scratch_path
from rotaflow.sources.tables import Tables
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select(*repairs.STORED).collect())


def _store(spark, samples):
    store = scratch_path(spark, "t-samples")
    repairs.write_days(repairs.with_previous_close(samples.filter("old_close IS NOT NULL").select(
        *repairs.SAMPLE_KEYS, F.col("old_close").alias("close"))), store)
    return store


def test_repaired_store_equals_one_built_from_all_bars(spark):
    samples = repairs.samples_then_and_now(Tables(spark, data_dir("sf0.001")), 10).cache()
    found = repairs.repairs_of(samples)
    store = _store(spark, samples)
    assert repairs.repair_store(spark, store, found) > found.count() / 2 > 0
    whole = {}
    for r in samples.orderBy("sample_time").collect():
        whole.setdefault((r["kind"], r["security_token"]), []).append((r["sample_time"], r["new_close"]))
    expected = sorted((*key, time, close, before) for key, rows in whole.items()
                      for (time, close), before in zip(rows, [None, *[c for _, c in rows]]))
    assert _rows(spark.read.parquet(store)) == expected
    assert repairs.repair_store(spark, store, found) == 0


def test_only_touched_days_are_written(spark):
    def at(day, minute):
        return dt.datetime(2026, 6, day, 10, minute)

    rows = [("stock", 1, at(15, 0), 10.0, 10.0), ("stock", 1, at(15, 5), None, 11.0),
            ("stock", 1, at(17, 0), 12.0, 12.0), ("stock", 1, at(18, 0), 13.0, 13.0),
            ("index", 1, at(16, 0), 5.0, 5.0)]
    samples = spark.createDataFrame(rows, "kind string, security_token long, sample_time timestamp_ntz, "
                                          "old_close double, new_close double")
    store = _store(spark, samples)
    files = set(spark.read.parquet(store).inputFiles())
    assert repairs.repair_store(spark, store, repairs.repairs_of(samples)) == 2
    kept = files & set(spark.read.parquet(store).inputFiles())
    assert sorted(f.split("day=")[1][:10] for f in kept) == ["2026-06-16", "2026-06-18"]
    assert [r[3:] for r in _rows(spark.read.parquet(store)) if r[0] == "stock"] == [
        (10.0, None), (11.0, 10.0), (12.0, 11.0), (13.0, 12.0)]
