"""Relative rotation: strength of a security against a benchmark over time.

With ``c`` the security's close and ``b`` the benchmark's close at the same
time, both forward-filled on a shared time grid, and ``n`` the window
(default 10 rows), per security in time order:

    rs        = 100 * (c / b)
    z_n(x)    = 100 + (x - mean_n(x)) / sd_n(x)   when the current and n-1
                earlier rows are all present and the sample deviation > 1e-9
    ratio     = z_n(rs)
    roc       = 100 * (ratio / previous ratio - 1)
    momentum  = z_n(roc)
    quadrant  = leading (ratio >= 100, momentum >= 100), weakening (>= 100, < 100),
                lagging (< 100, < 100), improving (< 100, >= 100)

Both windows share one partitioning and sort per security, so the whole
calculation costs a single shuffle of the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rotaflow.operators.grid import forward_fill, grid_by_key, time_axis

MIN_DEVIATION = 1e-9
SEGMENT_ROWS = 1500  # about a month of 5-minute samples


def _lags(x: str, w, n: int, out: str) -> list:
    """The current value of ``x`` and its n-1 predecessors on window spec ``w``."""
    return [(F.col(x) if i == 0 else F.lag(x, i).over(w)).alias(f"_{out}_{i}") for i in range(n)]


def _zscore(x: str, n: int, out: str):
    """100 + (x - mean) / sample sd of the lag columns made by ``_lags``.

    A two-pass deviation over the n values, so a constant run stays below
    the 1e-9 floor. Null when any of the n values is missing.
    """
    vals = [F.col(f"_{out}_{i}") for i in range(n)]
    mean = sum(vals[1:], vals[0]) / n
    sd = F.sqrt(sum(((v - mean) * (v - mean) for v in vals[1:]),
                    (vals[0] - mean) * (vals[0] - mean)) / (n - 1))
    return F.when(sd > MIN_DEVIATION, F.lit(100.0) + (F.col(x) - mean) / sd)


def _normalised(df: DataFrame, x: str, w, n: int, out: str) -> DataFrame:
    """Add ``out`` = 100 + (x - mean) / sample sd over the current and n-1 earlier rows.

    The n values are read with ``lag`` (constant work per row, all on one
    window spec) and the mean and deviation are plain arithmetic on them.
    Null when any of the n values is missing or fewer than n rows exist.
    """
    keep = df.columns
    with_lags = df.select("*", *_lags(x, w, n, out))
    return with_lags.select(*keep, _zscore(x, n, out).alias(out))


def quadrant(ratio: Column, momentum: Column) -> Column:
    return (F.when(ratio.isNull() | momentum.isNull(), F.lit(None).cast("string"))
            .when((ratio >= 100) & (momentum >= 100), "leading")
            .when(ratio >= 100, "weakening")
            .when(momentum < 100, "lagging")
            .otherwise("improving"))


def rotation_metrics(grid: DataFrame, key: str, order: str, c: str = "close",
                     b: str = "benchmark_close", n: int = 10) -> DataFrame:
    """Add ``ratio``, ``momentum`` and ``quadrant`` to a filled grid."""
    w = Window.partitionBy(key).orderBy(order)
    step = grid.withColumn("_rs", F.lit(100.0) * F.try_divide(F.col(c), F.col(b)))
    step = _normalised(step, "_rs", w, n, "ratio")
    step = step.withColumn("_roc", F.lit(100.0) * (
        F.try_divide(F.col("ratio"), F.lag("ratio").over(w)) - 1))
    step = _normalised(step, "_roc", w, n, "momentum")
    return (step.withColumn("quadrant", quadrant(F.col("ratio"), F.col("momentum")))
            .drop("_rs", "_roc"))


def rotation_on_grid(closes: DataFrame, bench: DataFrame, key: str, time_col: str,
                     n: int = 10) -> DataFrame:
    """Rotation of every key of ``closes`` against one benchmark series.

    ``closes``: key, time, close (securities). ``bench``: time, close of the
    benchmark. The time grid is every time on which any security or the
    benchmark has a close; each security spans the whole grid. The
    benchmark is filled on the same grid as a partition of its own and then
    broadcast by time: its filled series has one row per grid time, a size
    bounded by the lookback window, not by the number of securities.
    Returns key, time, close, benchmark_close, ratio, momentum, quadrant.
    """
    axis = time_axis(closes.select(time_col).unionByName(bench.select(time_col)), time_col)
    stocks = forward_fill(grid_by_key(closes.select(key, time_col, "close"), key, time_col, axis),
                          key, time_col, "close")
    bench_values = bench.select(F.lit(1).alias("_bk"), time_col, F.col("close").alias("_bclose"))
    bgrid = forward_fill(grid_by_key(bench_values, "_bk", time_col, axis, "_bclose"),
                         "_bk", time_col, "_bclose", out="benchmark_close")
    joined = stocks.join(F.broadcast(bgrid.select(time_col, "benchmark_close")), [time_col], "left")
    return rotation_metrics(joined, key, time_col, n=n).select(
        key, time_col, "close", "benchmark_close", "ratio", "momentum", "quadrant")


def rotation_in_segments(closes: DataFrame, bench: DataFrame, key: str, time_col: str, n: int = 10,
                         segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """The rows of ``rotation_on_grid``, with each security's history spread over many tasks.

    The time grid is cut into segments of ``segment_rows`` times. A momentum depends on the 2n - 1
    rows before it, so each segment starts that many rows early, and with the last close known by
    then; these extra rows are dropped in the end.
    """
    early = 2 * n - 1
    if segment_rows <= early:
        raise ValueError(f"segment_rows must be above {early}")
    axis = time_axis(closes.select(time_col).unionByName(bench.select(time_col)), time_col)
    bench_values = bench.select(F.lit(1).alias("_bk"), time_col, F.col("close").alias("_bclose"))
    bench_grid = forward_fill(grid_by_key(bench_values, "_bk", time_col, axis, "_bclose"),
                              "_bk", time_col, "_bclose", out="benchmark_close")
    times = bench_grid.select(time_col, "benchmark_close", (F.row_number().over(
        Window.partitionBy("_bk").orderBy(time_col)) - 1).alias("_at"))  # one row per grid time

    def segment(at: Column) -> Column:
        return F.floor(at / segment_rows).cast("int")

    last = segment(F.size(axis) - 1)
    placed = closes.select(key, time_col, "close").join(F.broadcast(times.select(time_col, "_at")), time_col)
    reaches = segment(F.col("_at") + early)  # the last segment that has this time among its rows
    known = placed.groupBy(key, (reaches + 1).alias("_from")).agg(F.max_by("close", "_at").alias("close"))
    keys = known.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_from", "close"))).alias("_known"))
    before = F.filter("_known", lambda k: k["_from"] <= F.col("_segment"))
    starts = keys.withColumn("_last", last).select(
        key, "_known", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("_segment")).select(
        key, "_segment", F.try_element_at(before, F.lit(-1))["close"].alias("_start"))
    first_row = F.greatest(F.col("_segment") * segment_rows - early, F.lit(0))
    rows = F.slice("_axis", first_row + 1, (F.col("_segment") + 1) * segment_rows - first_row)
    part = [key, "_segment"]
    none = F.lit(None).cast("double")
    grid = starts.repartition(*part).withColumn("_axis", axis).select(
        *part, F.explode(rows).alias(time_col), none.alias("close"), "_start")
    values = placed.select(key, F.explode(F.array_distinct(F.array(segment(F.col("_at")), reaches)))
                           .alias("_segment"), time_col, "close", none.alias("_start"))
    # The last times reach into a segment beyond the grid, which doesn't exist.
    values = values.withColumn("_last", last).filter("_segment <= _last").drop("_last").repartition(*part)
    stacked = grid.unionByName(values).groupBy(*part, time_col).agg(
        F.max("close").alias("close"), F.max("_start").alias("_start"))
    filled = forward_fill(stacked, part, time_col, "close").withColumn("close", F.coalesce("close", "_start"))
    points = rotation_metrics(filled.join(F.broadcast(times), time_col), part, time_col, n=n)
    return points.filter(segment(F.col("_at")) == F.col("_segment")).select(
        key, time_col, "close", "benchmark_close", "ratio", "momentum", "quadrant")


def rotation_by_group(closes: DataFrame, bench: DataFrame, group: list[str], key: str,
                      time_col: str, n: int = 10) -> DataFrame:
    """Rotation computed separately inside each ``group`` (for example one request set-up).

    ``closes``: group, key, time, close. ``bench``: group, time, close. Each
    group gets its own time axis (times where any of its securities or its
    benchmark has a close) with the benchmark filled along it: one array per
    group, bounded by the group's lookback window. Every (group, key) unfolds
    its group's axis and is stacked with its own closes, so the grid is
    shuffled once, for the reduction, the fill and the rolling windows alike.
    """
    keys = [*group, key]
    none = F.lit(None).cast("double")
    axis = (closes.select(*group, time_col, none.alias("_b"))
            .unionByName(bench.select(*group, time_col, F.col("close").alias("_b")))
            .groupBy(*group, time_col).agg(F.max("_b").alias("_b")))
    filled = F.last("_b", ignorenulls=True).over(
        Window.partitionBy(*group).orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0))
    axes = (axis.select(*group, time_col, filled.alias("benchmark_close")).groupBy(*group)
            .agg(F.collect_list(F.struct(time_col, "benchmark_close")).alias("_axis")))
    grid = closes.select(*keys).distinct().join(axes, group).select(*keys, F.inline("_axis"))
    stocks = (grid.withColumn("close", none)
              .unionByName(closes.select(*keys, time_col, none.alias("benchmark_close"), "close"))
              .repartition(*keys).groupBy(*keys, time_col)
              .agg(F.max("close").alias("close"), F.max("benchmark_close").alias("benchmark_close")))
    return rotation_metrics(forward_fill(stocks, keys, time_col, "close"), keys, time_col, n=n)
