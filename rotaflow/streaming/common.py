"""Helpers shared by the streaming jobs: sources, store paths, running to completion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def bar_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """A stream of Parquet files of minute bars arriving in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def five_minute_window_start(c: str = "date_time"):
    """Start of the 5-minute tumbling window [start, start + 5 min) holding ``c``."""
    return F.timestamp_add("MINUTE", -(F.minute(c) % 5), F.date_trunc("minute", c)).cast(
        "timestamp_ntz")


def run_to_end(writer, checkpoint: str):
    """Start a stream writer that processes all available input, then wait for it."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def touched_days(batch: DataFrame, day_col: str = "day") -> list:
    """Distinct days of one micro-batch, used to prune the store partitions it touches.

    A micro-batch spans a bounded stretch of arrival time, so the list is short.
    """
    return [r[0] for r in batch.select(day_col).distinct().collect()]


def _complete_dirs(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Sub-folders ``<prefix>N-<id>`` of ``folder`` whose write completed, by their number N."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out[int(name[len(prefix):].split("-")[0])] = f"{folder}/{name}"
    return out


def read_partials(spark: SparkSession, store: str, merge) -> DataFrame | None:
    """Merged view of a partial store: latest compacted version plus later batch partials.

    Partials live in ``<store>/batch_id=N``; compactions in
    ``<store>_compacted/upto=N-<id>``. ``merge`` folds rows of either kind into
    the final rows. Returns None before the first batch.
    """
    compacted = _complete_dirs(spark, f"{store}_compacted", "upto=")
    upto = max(compacted) if compacted else -1
    parts = None
    if path_exists(spark, store):
        parts = spark.read.parquet(store).filter(F.col("batch_id") > upto).drop("batch_id")
    if upto >= 0:
        base = spark.read.parquet(compacted[upto])
        parts = base if parts is None else base.unionByName(parts)
    return None if parts is None else merge(parts)


def compact_partials(spark: SparkSession, store: str, fold) -> int | None:
    """Fold all partials into a new compacted version; returns the last batch id it covers.

    ``fold`` maps partial rows to partial rows (same columns). Nothing is
    deleted: readers switch to the new version once its write has completed,
    and the partials it covers are no longer read.
    """
    if not path_exists(spark, store):
        return None
    upto = spark.read.parquet(store).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    done = _complete_dirs(spark, f"{store}_compacted", "upto=")
    base = max(done) if done else -1
    if base >= upto:
        return base
    rows = (spark.read.parquet(store)
            .filter((F.col("batch_id") > base) & (F.col("batch_id") <= upto)).drop("batch_id"))
    if base >= 0:
        rows = spark.read.parquet(done[base]).unionByName(rows)
    # A name of its own for every attempt: what a stopped run left behind is never read.
    fold(rows).write.parquet(f"{store}_compacted/upto={upto}-{uuid.uuid4().hex[:8]}")
    return upto
