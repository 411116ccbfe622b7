"""Replay of stored requests through an answer cache, to judge whether it is worth switching on."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rotaflow.functions.requests import lookback_days, timeframe_bucket
from rotaflow.functions.times import micros_between, session_refresh_at, ts_lit
from rotaflow.plans.requests import strip_space
from rotaflow.sources.tables import Tables

REFRESH_MINUTES = 10
REPLAYED = "request_id long, outcome string, computed_by long, age_seconds long"


def independent_stretch(received: Column) -> Column:
    """A stretch of time whose cached answers never serve a later stretch.

    In session every answer expires by second 59 of a full hour, so the hours from 10:00:59 to
    15:00:59 stand alone; what follows belongs together until 10:00:59 of the next working day.
    Holds for every refresh interval that divides an hour.
    """
    shifted = F.timestamp_add("SECOND", F.lit(-(10 * 3600 + 59)), received)
    day, hour = F.to_date(shifted), F.hour(shifted)
    weekend = F.greatest(F.weekday(day) - 4, F.lit(0))  # days since Friday
    return F.concat_ws(" ", F.date_sub(day, weekend), F.when((weekend == 0) & (hour < 5), hour).otherwise(5))


def replay_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Outcome of requests that come sorted by rotation and time; only the last stored answer is kept."""
    rotation, stored_by, stored_at, valid_until = None, None, None, None
    for batch in batches:
        rows = []
        for key, request, at, refresh, skip in batch.itertuples(index=False):
            if key != rotation:
                rotation, valid_until = key, None
            if not skip and valid_until is not None and at < valid_until:
                outcome = "hit"
            else:
                outcome = "skipped" if skip else "miss"
                stored_by, stored_at, valid_until = request, at, refresh
            rows.append((request, outcome, stored_by, (at - stored_at) // 1_000_000))
        yield pd.DataFrame(rows, columns=["request_id", "outcome", "computed_by", "age_seconds"])


def replay(requests: DataFrame) -> DataFrame:
    """Per request, whether a cached rotation serves it, whose it is and how old.

    Requests for one rotation are dealt out by independent stretches of time and read in order, so
    neither a popular rotation nor a long history has to fit into one task's memory.
    """
    def micros(c: Column) -> Column:
        return micros_between(c, ts_lit("1970-01-01 00:00:00"))

    received = F.col("received_at")
    rotation = F.to_json(F.struct(
        strip_space("index_symbol").alias("index"), timeframe_bucket("timeframe").alias("bucket"),
        lookback_days(F.coalesce("date_range", "timeframe")).alias("days"), "is_custom_index",
        independent_stretch(received).alias("stretch")))
    rows = requests.select(
        rotation.alias("rotation"), "request_id", micros(received).alias("at"),
        micros(session_refresh_at(received, REFRESH_MINUTES)).alias("refresh"),
        F.coalesce("skip_cache", F.lit(False)).alias("skip"))
    return rows.repartition("rotation").sortWithinPartitions("rotation", "at", "request_id").mapInPandas(
        replay_sorted, REPLAYED)


def cache_replay(spark: SparkSession, root: str) -> DataFrame:
    """How many rotations the answer cache would have saved, and how old its answers would have been."""
    return replay(Tables(spark, root)("rotation_requests", "request_id", "received_at", "index_symbol",
                                      "timeframe", "date_range", "is_custom_index", "skip_cache"))
