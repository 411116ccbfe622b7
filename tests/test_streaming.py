"""Stream jobs on small files written here: batch equality, restarts, late rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rotaflow.streaming import bars, dedup, state
from rotaflow.streaming.common import bar_stream
from tests.compare import assert_same_rows

SCHEMA = ("security_token long, date_time timestamp_ntz, open double, high double, low double, "
          "close double, volume long, ingested_at timestamp_ntz")
T0 = dt.datetime(2026, 11, 2, 9, 15)


def bar(token, minute, close, arrive_minute, second=0):
    t = T0 + dt.timedelta(minutes=minute, seconds=second)
    return (token, t, close, close, close, close, 10, T0 + dt.timedelta(minutes=arrive_minute))


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_bars_late_rows_and_restart(spark):
    base = tempfile.mkdtemp(prefix="bars-")
    src, store, ckpt = (os.path.join(base, x) for x in ("src", "store", "ckpt"))
    first = [bar(1, 0, 10.0, 1), bar(1, 3, 11.0, 4, second=30), bar(2, 5, 20.0, 6),
             bar(1, 6, None, 7), bar(1, 7, 0.0, 8)]
    second = [bar(1, 10, 12.0, 11), bar(1, 3, 11.0, 4, second=30)]     # a repeated row
    add_file(spark, src, first)
    add_file(spark, src, second)
    schema = spark.createDataFrame([], SCHEMA).schema
    bars.start_bars_5min(bar_stream(spark, src, schema, 1), store, ckpt)
    # A late row for the first window arrives after later windows; the job restarts.
    add_file(spark, src, [bar(1, 4, 13.0, 500)])
    bars.start_bars_5min(bar_stream(spark, src, schema, 1), store, ckpt)
    bars.start_bars_5min(bar_stream(spark, src, schema, 1), store, ckpt)    # nothing new
    got = sorted(tuple(r) for r in bars.read_bars_5min(spark, store).collect())
    assert got == [(1, T0, 13.0, 4), (1, T0 + dt.timedelta(minutes=10), 12.0, 1),
                   (2, T0 + dt.timedelta(minutes=5), 20.0, 1)]


def test_dedup_keeps_first_arrival_across_batches(spark):
    base = tempfile.mkdtemp(prefix="dedup-")
    src, store, ckpt = (os.path.join(base, x) for x in ("src", "store", "ckpt"))
    add_file(spark, src, [bar(1, 0, 10.0, 1), bar(1, 0, 10.0, 1), bar(1, 5, 7.0, 6)])
    add_file(spark, src, [bar(1, 0, 10.5, 30), bar(2, 0, 3.0, 31)])       # a re-send, dropped
    schema = spark.createDataFrame([], SCHEMA).schema
    dedup.start_dedup(bar_stream(spark, src, schema, 1), store, ckpt)
    dedup.start_dedup(bar_stream(spark, src, schema, 1), store, ckpt)
    got = sorted((r.security_token, r.date_time, r.close) for r in spark.read.parquet(store).collect())
    assert got == [(1, T0, 10.0), (1, T0 + dt.timedelta(minutes=5), 7.0), (2, T0, 3.0)]


def test_previous_close_state_crosses_batches(spark):
    base = tempfile.mkdtemp(prefix="prev-")
    src, sink, ckpt = (os.path.join(base, x) for x in ("src", "sink", "ckpt"))
    add_file(spark, src, [bar(1, 0, 10.0, 1), bar(1, 5, 11.0, 6), bar(1, 3, 99.0, 7)])
    add_file(spark, src, [bar(1, 10, 12.0, 11), bar(2, 10, 5.0, 12)])
    schema = spark.createDataFrame([], SCHEMA).schema
    state.start_previous_close(bar_stream(spark, src, schema, 1), sink, ckpt)
    add_file(spark, src, [bar(1, 15, 13.0, 16)])
    state.start_previous_close(bar_stream(spark, src, schema, 1), sink, ckpt)   # restart
    got = sorted((r.date_time, r.close, r.previous_close)
                 for r in spark.read.parquet(sink).filter(F.col("security_token") == 1).collect())
    assert got == [(T0, 10.0, None), (T0 + dt.timedelta(minutes=5), 11.0, 10.0),
                   (T0 + dt.timedelta(minutes=10), 12.0, 11.0),
                   (T0 + dt.timedelta(minutes=15), 13.0, 12.0)]


def test_first_arrivals_matches_brute_force(spark):
    rows = [bar(1, 0, 10.0, 5), bar(1, 0, 12.0, 5), bar(1, 0, 9.0, 2), bar(1, 5, None, 1),
            bar(1, 5, 4.0, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = dedup.first_arrivals(df, ["security_token", "date_time"], ["ingested_at", "close"])
    assert_same_rows([tuple(r) for r in got.collect()],
                     [(1, T0, T0 + dt.timedelta(minutes=2), 9.0),
                      (1, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=1), 4.0)])


def test_bars_compaction_keeps_the_answer(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src, store, ckpt = (os.path.join(base, x) for x in ("src", "store", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for i in range(5):
        add_file(spark, src, [bar(1, 5 * i, 10.0 + i, 5 * i + 1), bar(2, 0, 1.0 + i, 30 + i)])
    bars.start_bars_5min(bar_stream(spark, src, schema, 1), store, ckpt, compact_every=2)
    before = sorted(tuple(r) for r in bars.read_bars_5min(spark, store).collect())
    assert bars.compact_bars_5min(spark, store) == 4
    add_file(spark, src, [bar(1, 0, 99.0, 900, second=59)])                  # late row after compaction
    bars.start_bars_5min(bar_stream(spark, src, schema, 1), store, ckpt, compact_every=2)
    after = sorted(tuple(r) for r in bars.read_bars_5min(spark, store).collect())
    assert (2, T0, 5.0, 5) in before and (1, T0, 99.0, 2) in after
    assert len(after) == len(before)
