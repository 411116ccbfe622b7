"""Reading price history from a SQL database in parallel time slices.

A long history is split into half-open time slices ``(start, end]``; each
slice becomes one JDBC partition, so executors read the slices in
parallel instead of one connection streaming everything. The slices are
predicates that the database applies itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def time_slices(end: dt.datetime, days_per_slice: int, slices: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """(start_exclusive, end_inclusive) pairs, newest first, each ``days_per_slice`` long."""
    out = []
    for k in range(1, slices + 1):
        out.append((end - dt.timedelta(days=days_per_slice * k),
                    end - dt.timedelta(days=days_per_slice * (k - 1))))
    return out


def slice_predicates(column: str, slices: list[tuple[dt.datetime, dt.datetime]]) -> list[str]:
    """SQL predicates, one per slice: ``column > start AND column <= end``."""
    fmt = "%Y-%m-%d %H:%M:%S"
    return [f"{column} > '{a.strftime(fmt)}' AND {column} <= '{b.strftime(fmt)}'" for a, b in slices]


def read_sliced(spark: SparkSession, url: str, table: str, column: str, end: dt.datetime,
                days_per_slice: int = 730, slices: int = 6,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over ``slices`` time slices ending at ``end``, one partition per slice."""
    predicates = slice_predicates(column, time_slices(end, days_per_slice, slices))
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def read_query(spark: SparkSession, url: str, query: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """Rows of a SQL query run by the database (filters and projections in the query)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
