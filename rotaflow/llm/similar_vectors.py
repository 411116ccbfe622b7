"""Near duplicates among embeddings by counting collisions of one-dimensional projections.

Vectors that share a cell in one of many tables, and most bits of a sketch, belong to one candidate
group. A cell is a short string of axes: of some random directions, the one that a vector lies
closest to, or opposite to. The sketch has the signs of 64 projections; without it, chance meetings
would join ever more groups as a table grows.
Within a group, projections count how often two vectors lie within a window of each other. Pairs
whose count a linked pair would reach with near certainty are verified by their cosine in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.components import connected_components
from rotaflow.llm.grouped import consecutive_groups, whole_groups
from rotaflow.llm.word_hashes import mixed
from rotaflow.session import scratch_path

SPARE_BITS = 8  # cells for each vector, as a power of two: few unrelated vectors share one
AXIS_BITS = 6  # at most, of one axis in a cell
CELLS_AT_ONCE = 1 << 20  # entries of cells that are matched together
FULL_CELL = 16  # vectors; larger cells form a group as they are
PROJECTIONS = 64
GROUP_VECTORS = 4096  # larger candidate groups are compared in parts of about this size
PAIRS_AT_ONCE = 1 << 18


@lru_cache(512)
def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count), np.float32)


def closest_axes(places: np.ndarray) -> np.ndarray:
    """Number of the axis with the largest projection along the last dimension, with its sign."""
    axis = np.abs(places).argmax(-1)
    return 2 * axis + (np.take_along_axis(places, axis[..., None], -1)[..., 0] > 0)


@lru_cache
def tables_needed(cosine: float, length: int, axes: int, recall: float) -> int:
    """Tables with which a pair at the threshold shares a cell with the given probability.

    A cell has ``length`` axes, each one of ``axes``. How often a pair agrees on one is simulated.
    """
    rng = np.random.default_rng(0)
    one, other = rng.standard_normal((2, 100_000, axes), np.float32)
    other = cosine * one + sqrt(max(0.0, 1 - cosine * cosine)) * other
    same_cell = (closest_axes(one) == closest_axes(other)).mean() ** length
    return 1 if same_cell >= recall else ceil(log(1 - recall) / log(1 - same_cell))


def likely_count(p: float, recall: float) -> int:
    """The count that events of probability ``p``, one per projection, reach with ``recall``."""
    missed = 0.0
    for count in range(PROJECTIONS + 1):
        missed += comb(PROJECTIONS, count) * p ** count * (1 - p) ** (PROJECTIONS - count)
        if missed > 1 - recall:
            return count
    return PROJECTIONS


def linked_vectors(vectors: np.ndarray, ends: np.ndarray, side: np.ndarray, cosine: float,
                   half: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector how many others it links with, and the first one it is connected to.

    Vectors are compared with those after them up to the place in ``ends``, where their group ends.
    Of these, only the ones of a different side count, or all if the side is negative.
    """
    places = vectors.astype(np.float32) @ _directions(vectors.shape[1], PROJECTIONS, 2)
    links = np.zeros(len(vectors), np.int64)
    root = np.arange(len(vectors))
    later = ends - np.arange(len(vectors)) - 1
    before = np.concatenate([[0], np.cumsum(later)])
    first = 0
    while first < len(vectors):
        end = max(first + 1, int(np.searchsorted(before, before[first] + PAIRS_AT_ONCE, "right")) - 1)
        query = np.repeat(np.arange(first, end), later[first:end])
        other = query + 1 + np.arange(len(query)) - (before[query] - before[first])
        apart = (side[query] < 0) | (side[query] != side[other])
        query, other = query[apart], other[apart]
        hits = np.zeros(len(query), np.uint8)
        for at in places.T:
            at = np.ascontiguousarray(at)
            hits += np.abs(at[query] - at[other]) <= half
        query, other = query[hits >= count], other[hits >= count]
        close = np.einsum("ij,ij->i", vectors[query], vectors[other]) >= cosine
        query, other = query[close], other[close]
        links += np.bincount(query, minlength=len(links)) + np.bincount(other, minlength=len(links))
        while (root[query] != root[other]).any():
            least = np.minimum(root[query], root[other])
            np.minimum.at(root, root[query], least)
            np.minimum.at(root, root[other], least)
            while (root[root] != root).any():
                root = root[root]
        first = end
    return links, root


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    cosine: float = 0.95, recall: float = 0.99) -> DataFrame:
    """One row per vector: its id, ``n_links`` and ``component_id``.

    Vectors link if their cosine is at least ``cosine``. A pair at that very threshold is missed
    with a probability of ``1 - recall`` at most, closer pairs far less often, and members of
    larger groups find each other through any other member. ``component_id`` is the smallest id
    reachable by links, the vector's own included. Null, empty and zero vectors, and those with
    null or infinite components, link with nothing; nor do vectors of different lengths or with a
    null id. Rows that repeat an id are vectors of their own.
    """
    spark = vectors.sparkSession
    single = vectors.select(vectors[f"`{vector}`"]).dtypes[0][1] == "array<float>"
    values = vectors.select(
        vectors[f"`{key}`"].cast("long").alias("id"),
        vectors[f"`{vector}`"].cast("array<float>" if single else "array<double>").alias("vector"))
    values = values.withColumn("row", F.xxhash64("id", "vector"))
    usable = values.where((F.size("vector") > 0) & F.col("id").isNotNull())
    total = max(2, usable.count())
    bits = min(62, log2(total) + SPARE_BITS)
    length = ceil(bits / AXIS_BITS)
    axes = ceil(2 ** (bits / length) / 2)
    tables = tables_needed(cosine, length, axes, recall)
    shares = ceil(total * tables / CELLS_AT_ONCE)
    half = sqrt(2 - 2 * cosine)  # one standard deviation of the pair's distance in a projection
    count = likely_count(erf(1 / sqrt(2)), 0.9999)
    alike = likely_count(1 - acos(cosine) / pi, 0.9999)

    def unit_rows(rows: np.ndarray) -> np.ndarray:
        rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps the squares in range
        return rows / np.sqrt((rows * rows).sum(1, keepdims=True))

    def by_length(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
        """Rows whose vectors are equally long and have a direction, with these as a matrix."""
        sizes = rows.column("vector").combine_chunks().value_lengths().to_numpy()
        for size in np.unique(sizes):
            some = rows.filter(pa.array(sizes == size))
            matrix = some.column("vector").combine_chunks().flatten().to_numpy(
                zero_copy_only=False).astype(np.float64).reshape(len(some), size)
            good = np.isfinite(matrix).all(1) & matrix.any(1)  # a null component reads as NaN
            if good.any():
                yield some.filter(pa.array(good)), unit_rows(matrix[good])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, units in by_length(pa.Table.from_batches([batch])):
                units, size = units.astype(np.float32), units.shape[1]
                keys = np.empty((len(some), tables), np.uint64)
                for table in range(tables):
                    places = units @ _directions(size, length * axes, 1000 + table)
                    found = closest_axes(places.reshape(-1, length, axes)).astype(np.uint64)
                    cell = found @ (np.uint64(2 * axes) ** np.arange(length, dtype=np.uint64))
                    keys[:, table] = mixed(mixed(cell) + np.uint64(table * 65536 + size))
                share = (keys % np.uint64(shares)).astype(np.int32).ravel()
                order = np.argsort(share, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(share, minlength=shares))])
                ends = pa.array(ends.astype(np.int32))
                signs = units @ _directions(size, PROJECTIONS, 3) > 0
                sketches = np.packbits(signs, axis=1).view(np.int64)[:, 0]
                rows, sketches = (np.repeat(column, tables)[order]
                                  for column in (some.column("row").to_numpy(), sketches))
                keys = (keys >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(shares, dtype=np.int32)),
                     *(pa.ListArray.from_arrays(ends, c) for c in (rows, keys, sketches))],
                    ["share", "rows", "cells", "sketches"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of rows that share a cell and enough of their sketches."""
        for group in consecutive_groups(batches, "share"):
            keys, rows, sketches = (group.column(name).combine_chunks().flatten().to_numpy()
                                    for name in ("cells", "rows", "sketches"))
            order = np.argsort(keys)
            keys, rows, sketches = keys[order], rows[order], sketches[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            full = np.repeat(sizes > FULL_CELL, sizes)
            one, other = [rows[full]], [np.repeat(rows[starts], sizes)[full]]
            for step in range(1, min(FULL_CELL, sizes.max())):
                first = np.flatnonzero((keys[step:] == keys[:-step]) & ~full[step:])
                differ = np.bitwise_count((sketches[first] ^ sketches[first + step]).view(np.uint64))
                first = first[differ <= PROJECTIONS - alike]
                one.append(rows[first])
                other.append(rows[first + step])
            one, other = np.concatenate(one), np.concatenate(other)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(one, other)), pa.array(np.minimum(one, other))], ["a", "b"])

    path = scratch_path(spark, "met")
    usable.select("row", "vector").mapInArrow(
        cells, "share int, rows array<long>, cells array<int>, sketches array<long>").where(
            F.size("rows") > 0).repartition("share").sortWithinPartitions("share").mapInArrow(
                meet, "a long, b long").distinct().write.parquet(path)
    met = spark.read.parquet(path)
    groups = connected_components(met)
    groups = groups.select(F.col("node").alias("row"), F.col("component").alias("group")).checkpoint()
    # Repeated rows may meet only each other; they form a group without a link between rows.
    alone = met.where("a = b").select(F.col("a").alias("row"), F.col("b").alias("group"))
    groups = groups.union(alone.join(groups, "row", "left_anti"))
    members = usable.join(groups, "row")
    sizes = members.groupBy("group").agg(
        F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("parts")).checkpoint()
    part = F.pmod(F.xxhash64("row", F.lit(1)), F.col("parts")).cast("int")
    tasks = members.join(sizes, "group").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    task = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))
    # A part that meets itself has no sides; two parts have two, even if one is empty.
    side = F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches, "task"):
            for some, units in by_length(groups):
                row, ident, task, side = (some.column(name).to_numpy()
                                          for name in ("row", "id", "task", "side"))
                ends = np.searchsorted(task, task, "right")
                links, root = linked_vectors(units, ends, side, cosine, half, count)
                order = np.lexsort((row, task))
                once = order[np.concatenate([[True], (np.diff(row[order]) != 0)
                                             | (np.diff(task[order]) != 0)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[once]), pa.array(ident[once]), pa.array(links[once]),
                     pa.array(ident[root][once])], ["row", "id", "links", "linked"])

    path = scratch_path(spark, "links")
    tasks.select("row", "id", "vector", side.alias("side"), task.alias("task")).repartition("task") \
        .sortWithinPartitions("task", "id").mapInArrow(
            compare, "row long, id long, links long, linked long").write.parquet(path)
    found = spark.read.parquet(path)
    components = connected_components(found.select(F.col("id").alias("a"),
                                                   F.col("linked").alias("b")))
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    return values.select("row", "id").join(links, "row", "left").join(
        components, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return similar_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
