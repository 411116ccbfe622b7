"""Global positions (1, 2, 3, ...) without funnelling all rows into one task.

A ``row_number()`` window with no partition key sorts every row in a
single task. Here rows are first cut into value buckets by approximate
quantiles, numbered inside their bucket in parallel, and shifted by the
row count of all earlier buckets (a table with one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def global_position(df: DataFrame, value: str, tie_cols: list[str], *, descending: bool = True,
                    out: str = "rank", buckets: int = 64) -> DataFrame:
    """Position of each row when sorted by ``value`` then ``tie_cols`` ascending.

    ``value`` must be non-null. Equal values always share a bucket, so the
    order inside a bucket plus the bucket offsets give the exact position.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.percentile_approx(value, fractions, 10000)).scalar()
    # Bucket = number of bounds strictly ahead of the value in the sort order:
    # the first position of the value in the sorted bounds-plus-value array.
    with_value = F.sort_array(F.concat(bounds, F.array(F.col(value))), asc=not descending)
    bucket = F.array_position(with_value, F.col(value)) - 1
    inner = [F.col(value).desc() if descending else F.col(value).asc()]
    data = df.withColumn("_bucket", bucket)
    counts = data.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*inner, *[F.col(c).asc() for c in tie_cols])
    return (data.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("int"))
            .drop("_bucket", "_offset"))
