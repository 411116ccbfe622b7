"""Operators on price bars: sampling, closes per period, latest rows, lags.

Aggregations pick "the row with the latest time" with ``max_by`` over a
struct of the ordering columns instead of a ranking window. ``max_by`` is a
declarative aggregate, so Spark combines it map-side before the shuffle:
a very active token sends one partial row per partition, not all its bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rotaflow.functions.times import local_date, on_five_minute_mark, usable_close


def five_minute_samples(bars: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Bars on 5-minute marks whose close is present and not zero."""
    return bars.filter(on_five_minute_mark(time_col) & usable_close("close"))


def daily_closes(bars: DataFrame, key: str = "security_code", *, skip_zero: bool = True,
                 day_col: str = "day") -> DataFrame:
    """Close per (key, exchange-local date): the latest bar of the day.

    Ties on time take the larger close. Null closes are ignored, and zero
    closes too when ``skip_zero``. Returns ``key, day, close``.
    """
    valid = F.col("close").isNotNull()
    if skip_zero:
        valid = valid & (F.col("close") != 0)
    return (bars.filter(valid)
            .groupBy(key, local_date("date_time").alias(day_col))
            .agg(F.max_by("close", F.struct("date_time", "close")).alias("close")))


def latest_row(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that is last in ``order``.

    Ties on the whole order are broken by the values themselves, so the
    result is repeatable.
    """
    pick = F.max_by(F.struct(*values), F.struct(*order, *values)).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values])


def segmented_lag(df: DataFrame, key: str, order: list[str], value: str, segment: Column,
                  out: str = "previous") -> DataFrame:
    """``lag(value)`` per ``key`` in ``order``, safe for very large keys.

    A plain window puts every row of a key into one task. Here rows are
    windowed per (key, segment), where ``segment`` is a coarse function of
    the leading order column (an hour or a day). The first row of each
    segment takes the last value of the key's previous non-empty segment,
    found from a small per-segment aggregate. ``order`` must end in columns
    that make rows with equal order also equal in ``value`` (for example by
    ending with ``value`` itself).
    """
    seg = "_segment"
    data = df.withColumn(seg, segment)
    within = Window.partitionBy(key, seg).orderBy(*order)
    data = (data.withColumn("_prev_in", F.lag(value).over(within))
            .withColumn("_pos", F.row_number().over(within)))
    tails = (df.withColumn(seg, segment).groupBy(key, seg)
             .agg(F.max_by(F.col(value), F.struct(*order)).alias("_tail")))
    carried = tails.select(key, seg, F.lag("_tail").over(
        Window.partitionBy(key).orderBy(seg)).alias("_prev_seg"))
    joined = data.join(carried, [key, seg], "left")
    return (joined.withColumn(out, F.when(F.col("_pos") == 1, F.col("_prev_seg"))
                              .otherwise(F.col("_prev_in")))
            .drop(seg, "_prev_in", "_pos", "_prev_seg"))


def surrounding_values(df: DataFrame, keys: list[str], segment: str, order: str, value: str,
                       reach: int) -> DataFrame:
    """Add ``around``: each row's value with the ``reach`` values before and after it, in order.

    A key's history may span many tasks: rows are windowed per segment (a stretch of the order
    column), and only the outermost values of each segment are passed on to its neighbours. Rows at
    either end of a key's history get fewer values. ``order`` must be unique per key.
    """
    part = [*keys, segment]
    within = Window.partitionBy(*part).orderBy(order)
    whole = Window.partitionBy(*part)
    rows = (df.withColumn("_pos", F.row_number().over(within)).withColumn("_rows", F.count("*").over(whole))
            .withColumn("_inner", F.collect_list(value).over(within.rowsBetween(-reach, reach))))
    to_end = F.col("_rows") - F.col("_pos")

    def edge(near: Column) -> Column:
        values = F.sort_array(F.collect_list(F.when(near, F.struct("_pos", F.col(value).alias("v")))))
        return F.transform(values, lambda x: x["v"])

    edges = rows.groupBy(*part).agg(edge(F.col("_pos") <= reach).alias("_first"),
                                    edge(to_end < reach).alias("_last"))
    along = Window.partitionBy(*keys).orderBy(segment)
    carried = edges.select(
        *part, F.flatten(F.collect_list("_last").over(along.rowsBetween(-reach, -1))).alias("_before"),
        F.flatten(F.collect_list("_first").over(along.rowsBetween(1, reach))).alias("_after"))
    missing_before = F.greatest(F.lit(0), reach + 1 - F.col("_pos"))
    missing_after = F.greatest(F.lit(0), reach - to_end).cast("int")
    taken = F.least(missing_before, F.size("_before"))
    before = F.slice("_before", F.size("_before") - taken + 1, taken)
    around = F.concat(before, "_inner", F.slice("_after", F.lit(1), missing_after))
    # Dealt by segment like the rows, so that the join doesn't bring a key's whole history together.
    return rows.join(carried.repartition(*part), part).select(*df.columns, around.alias("around"))


def period_first_seen(df: DataFrame, period_cols: list[str], time_col: str,
                      out: str) -> DataFrame:
    """Earliest ``time_col`` of every period over all securities.

    The result has one row per period (weeks, months or years of the data),
    so it is small and bounded by the calendar span, not by the data volume.
    """
    return df.groupBy(*period_cols).agg(F.min(time_col).alias(out))
