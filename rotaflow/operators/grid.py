"""Dense time grids and forward filling in long form.

A wide ``time x symbol`` matrix forces a fill window with no partition key,
so the whole matrix would go through one task. These operators keep the
long form ``(key, time, value)``, partitioned by key, and build the grid by
exploding a bounded list of times (the distinct times of a lookback window)
onto each key and stacking the key's own values onto those rows - no join
of two large sides, no all-pairs product, linear work per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def time_axis(times: DataFrame, time_col: str):
    """Sorted array of the distinct times, as a scalar subquery column.

    The array is bounded by the lookback window (one entry per trading day
    or per 5-minute sample inside it), never by the number of rows.
    """
    return times.select(F.sort_array(F.collect_set(time_col))).scalar()


def forward_fill(df: DataFrame, key: str, order: str, col: str, out: str | None = None,
                 leading: bool = False) -> DataFrame:
    """Fill nulls of ``col`` with the key's last earlier value in ``order``.

    With ``leading``, values still missing before the first value take the
    key's first value.
    """
    out = out or col
    w = Window.partitionBy(key).orderBy(order)
    filled = F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    if leading:
        first = F.first(col, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        filled = F.coalesce(filled, first)
    return df.withColumn(out, filled)


def grid_by_key(values: DataFrame, key: str, time_col: str, axis,
                value: str = "close") -> DataFrame:
    """Every key of ``values`` on every time of ``axis``, with the key's value or null.

    ``axis`` is an array column, the same times for every key. Grid rows and
    value rows are stacked and reduced per (key, time), which costs linear
    work per key; with both sides partitioned by key, grid, fill and later
    windows per key share one shuffle. Every time of ``values`` must lie on
    the axis.
    """
    vals = values.select(key, time_col, value).repartition(key)
    grid = vals.select(key).distinct().select(key, F.explode(axis).alias(time_col))
    empty = grid.withColumn(value, F.lit(None).cast(vals.schema[value].dataType))
    return (empty.unionByName(vals).groupBy(key, time_col)
            .agg(F.max(value).alias(value)))


def filled_grid(closes: DataFrame, key: str, time_col: str, value: str = "close",
                leading: bool = False) -> DataFrame:
    """Grid of every key of ``closes`` times every time of ``closes``, filled."""
    grid = grid_by_key(closes, key, time_col, time_axis(closes, time_col), value)
    return forward_fill(grid, key, time_col, value, leading=leading)
