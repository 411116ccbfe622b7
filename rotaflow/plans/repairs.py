"""Repairs of the stores: intraday samples that late bars add or correct, and missing daily bars.

The timed sync looks at new bars only, so a bar that arrives long after its time is never loaded.
The repair compares what the sync could know with what is known now, and rewrites just the days of
the store that differ. Days without a daily bar are rebuilt from the minute bars, where there are any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rotaflow.functions.times import local_date, micros_between, on_five_minute_mark, usable_close
from rotaflow.operators.bars import segmented_lag
from rotaflow.operators.grid import time_axis
from rotaflow.session import scratch_path
from rotaflow.sources.tables import Tables

SAMPLE_KEYS = ["kind", "security_token", "sample_time"]
STORED = [*SAMPLE_KEYS, "close", "previous_close"]


def samples_then_and_now(t: Tables, minutes: int) -> DataFrame:
    """Close of every 5-minute sample from bars in time (``old_close``) and from all bars."""
    cols = ["security_token", "date_time", "close", "ingested_at"]
    bars = t("equity_bars_1min", *cols).withColumn("kind", F.lit("stock")).unionByName(
        t("index_bars_1min", *cols).withColumn("kind", F.lit("index")))
    bars = bars.filter(on_five_minute_mark("date_time") & usable_close("close"))
    rank = F.struct("date_time", "ingested_at", "close")
    in_time = micros_between(F.col("ingested_at"), F.col("date_time")) <= minutes * 60_000_000
    sample = F.date_trunc("minute", "date_time").cast("timestamp_ntz").alias("sample_time")
    return bars.groupBy("kind", "security_token", sample).agg(
        F.max(F.when(in_time, rank))["close"].alias("old_close"), F.max(rank)["close"].alias("new_close"))


def repairs_of(samples: DataFrame) -> DataFrame:
    """The samples to insert or to correct."""
    return samples.filter(~F.col("old_close").eqNullSafe(F.col("new_close"))).select(
        *SAMPLE_KEYS, F.when(F.col("old_close").isNull(), "insert").otherwise("correct").alias("action"),
        "old_close", "new_close")


def with_previous_close(samples: DataFrame) -> DataFrame:
    """Samples with the close before them, as the store keeps them; days are lagged on their own."""
    security = F.concat_ws(":", "kind", "security_token")
    lagged = segmented_lag(samples.withColumn("_security", security), "_security", ["sample_time"],
                           "close", F.to_date("sample_time"), out="previous_close")
    return lagged.select(*STORED)


def write_days(samples: DataFrame, store: str) -> None:
    """Put whole days into the store in place of the stored ones; other days are not touched."""
    days = samples.withColumn("day", F.to_date("sample_time"))
    days.hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def repair_store(spark: SparkSession, store: str, repairs: DataFrame) -> int:
    """Apply repairs to the stored samples; returns how many stored rows changed.

    The close of a repaired sample is also the previous close of the sample that follows, which can
    lie on a later day. Only days with a changed row are written, from a copy staged beforehand, so
    a run that was stopped can be repeated, and a second run changes nothing.
    """
    stored = spark.read.parquet(store).select(*STORED)
    new = repairs.select(*SAMPLE_KEYS, "new_close")
    merged = stored.select(*SAMPLE_KEYS, "close").join(new, SAMPLE_KEYS, "full_outer").select(
        *SAMPLE_KEYS, F.coalesce("new_close", "close").alias("close"))
    staged = scratch_path(spark, "repaired")
    before = stored.select(*SAMPLE_KEYS, F.struct("close", "previous_close").alias("before"))

    def is_new(row: Column) -> Column:
        return ~row.eqNullSafe(F.struct("close", "previous_close"))

    with_previous_close(merged).join(before, SAMPLE_KEYS, "left").withColumn(
        "changed", is_new(F.col("before"))).drop("before").write.parquet(staged)
    repaired = spark.read.parquet(staged)
    day = F.to_date("sample_time")
    changed = repaired.filter("changed").groupBy(day.alias("day")).count()
    days = {r["day"]: r["count"] for r in changed.collect()}  # one number for each day
    if days:
        write_days(repaired.filter(day.isin(list(days))).select(*STORED), store)
    return sum(days.values())


def late_bar_repair(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Samples that the timed sync missed or holds with an outdated price because bars came late.

    A bar was loaded in time if it arrived within ``minutes``. The store starts with what those bars
    gave, and the repairs are applied to it.
    """
    path = scratch_path(spark, "late_bars")
    samples_then_and_now(Tables(spark, root), minutes).write.parquet(f"{path}/samples")
    samples = spark.read.parquet(f"{path}/samples")
    write_days(with_previous_close(samples.filter("old_close IS NOT NULL").select(
        *SAMPLE_KEYS, F.col("old_close").alias("close"))), f"{path}/store")
    repairs = repairs_of(samples)
    repair_store(spark, f"{path}/store", repairs)
    return repairs


LATE_BAR_REPAIR_SQL = """
WITH b AS (SELECT 'stock' AS kind, security_token, date_time, close, ingested_at FROM equity_bars_1min
           UNION ALL SELECT 'index', security_token, date_time, close, ingested_at FROM index_bars_1min),
s AS (SELECT kind, security_token, date_trunc('minute', date_time) AS sample_time,
        first(close ORDER BY date_time DESC, ingested_at DESC, close DESC)
          FILTER (WHERE ingested_at - date_time <= INTERVAL 10 MINUTE) AS old_close,
        first(close ORDER BY date_time DESC, ingested_at DESC, close DESC) AS new_close
      FROM b WHERE minute(date_time) % 5 = 0 AND close IS NOT NULL AND close <> 0 GROUP BY 1, 2, 3)
SELECT kind, security_token, sample_time,
       CASE WHEN old_close IS NULL THEN 'insert' ELSE 'correct' END AS action, old_close, new_close
FROM s WHERE old_close IS DISTINCT FROM new_close
"""


# Kind of security with its daily, minute and listing tables.
HISTORIES = [("stock", "equity_bars_1d", "equity_bars_1min", "stock_listing"),
             ("index", "index_bars_1d", "index_bars_1min", "index_listing")]
CODE_DAY = ["kind", "security_code", "day"]


def daily_history(t: Tables) -> DataFrame:
    """Usable daily bars of stocks and indices in one table."""
    stocks, indices = [t(daily, "security_code", "date_time", "close").filter(usable_close("close"))
                       .select(F.lit(kind).alias("kind"), "*") for kind, daily, _, _ in HISTORIES]
    return stocks.unionByName(indices)


def closes_from_minutes(t: Tables) -> DataFrame:
    """Last usable minute close per kind, security code and day, over all tokens of the code."""
    def closes(kind: str, minutes: str, listing: str) -> DataFrame:
        last = F.max(F.struct("date_time", "ingested_at", "close")).alias("last")
        bars = t(minutes, "security_token", "date_time", "ingested_at", "close").filter(usable_close("close"))
        per_token = bars.groupBy("security_token", F.to_date("date_time").alias("day")).agg(last)
        codes = t(listing, "security_token", "security_code").distinct()
        return per_token.join(codes, "security_token").groupBy("security_code", "day").agg(
            F.max("last")["close"].alias("close")).select(F.lit(kind).alias("kind"), "*")

    stocks, indices = [closes(kind, minutes, listing) for kind, _, minutes, listing in HISTORIES]
    return stocks.unionByName(indices)


def daily_gaps(history: DataFrame, from_minutes: DataFrame) -> DataFrame:
    """Days without a daily bar: to ``fill`` from minute bars, or to ``request`` from the source.

    A day is expected between a code's first and last daily bar if anything traded on it. Expected
    days, days with minute bars and days with daily bars are stacked and reduced together, which
    takes one shuffle and no join.
    """
    daily = history.select("kind", "security_code", local_date("date_time").alias("day")).distinct()
    none, stored = F.lit(None).cast("double").alias("close"), F.lit(True).alias("stored")
    trading_days = time_axis(daily, "day")
    spans = daily.groupBy("kind", "security_code").agg(F.min("day").alias("_from"), F.max("day").alias("_to"))
    inside = F.filter("_days", lambda d: (d > F.col("_from")) & (d < F.col("_to")))
    expected = spans.withColumn("_days", trading_days).select(
        "kind", "security_code", F.explode(inside).alias("day"), none, F.lit(False).alias("stored"))
    rows = daily.select("*", none, stored).unionByName(expected).unionByName(
        from_minutes.withColumn("stored", F.lit(False)))
    found = rows.groupBy(*CODE_DAY).agg(F.max("close").alias("close"), F.max("stored").alias("stored"))
    action = F.when(F.col("close").isNull(), "request").otherwise("fill").alias("action")
    return found.filter(~F.col("stored")).select(*CODE_DAY, action, "close")


def add_filled_bars(gaps: DataFrame, store: str) -> None:
    """Append the filled bars to the stored daily bars, stamped with the session's end in UTC."""
    session_end = F.timestamp_add("HOUR", F.lit(10), F.col("day").cast("timestamp_ntz"))
    gaps.filter("action = 'fill'").select("kind", "security_code", session_end.alias("date_time"),
                                          "close").write.mode("append").parquet(store)


def eod_gap_repair(spark: SparkSession, root: str) -> DataFrame:
    """Missing daily bars; those found in minute bars are stored, the other days listed for a request."""
    t, path = Tables(spark, root), scratch_path(spark, "eod_gaps")
    daily_history(t).write.parquet(f"{path}/store")
    daily_gaps(spark.read.parquet(f"{path}/store"), closes_from_minutes(t)).write.parquet(f"{path}/gaps")
    gaps = spark.read.parquet(f"{path}/gaps")
    add_filled_bars(gaps, f"{path}/store")
    gaps.filter("action = 'request'").select(*CODE_DAY).write.parquet(f"{path}/requests")
    return gaps


EOD_GAP_REPAIR_SQL = """
WITH d AS (SELECT DISTINCT kind, security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day FROM (
  SELECT 'stock' AS kind, security_code, date_time, close FROM equity_bars_1d
  UNION ALL SELECT 'index', security_code, date_time, close FROM index_bars_1d)
  WHERE close IS NOT NULL AND close <> 0),
m AS (SELECT kind, security_code, CAST(date_time AS DATE) AS day,
        first(close ORDER BY date_time DESC, ingested_at DESC, close DESC) AS close FROM (
  SELECT 'stock' AS kind, l.security_code, b.date_time, b.ingested_at, b.close
  FROM equity_bars_1min b JOIN stock_listing l USING (security_token)
  UNION ALL SELECT 'index', l.security_code, b.date_time, b.ingested_at, b.close
  FROM index_bars_1min b JOIN index_listing l USING (security_token))
  WHERE close IS NOT NULL AND close <> 0 GROUP BY 1, 2, 3),
e AS (SELECT s.kind, s.security_code, t.day
      FROM (SELECT kind, security_code, min(day) AS a, max(day) AS z FROM d GROUP BY 1, 2) s
      JOIN (SELECT DISTINCT day FROM d) t ON t.day BETWEEN s.a AND s.z
      UNION SELECT kind, security_code, day FROM m)
SELECT e.*, CASE WHEN m.close IS NULL THEN 'request' ELSE 'fill' END AS action, m.close
FROM e LEFT JOIN m USING (kind, security_code, day) ANTI JOIN d USING (kind, security_code, day)
"""
