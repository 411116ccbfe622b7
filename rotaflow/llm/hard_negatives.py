"""Hard negatives for contrastive training: other labels that score nearly as high as a positive.

Vectors are scaled to integers and every anchor is scored against all rows. The scores are exact
inner products, found by table look-up: for each group of eight dimensions an anchor block has the
sums of all 256 subsets of its components, and a candidate's bits of equal weight in these
dimensions form the byte that picks one of them. Adding the sums up and doubling the total from one
bit to the next gives the inner product without a multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotaflow.session import checkpoint_root

ANCHORS_AT_ONCE = 256
ROWS_AT_ONCE = 256  # their sums stay in the processor's cache
BLOCK_ROWS = 4096  # anchors, and candidates, that one task compares
BEYOND = (1 << 63) - 1  # stands for every score that is this high or higher


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight dimensions, as (group, subset, anchor)."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 256, len(anchors)), anchors.dtype)
    for bit in range(8):  # packed bytes hold the first dimension in their highest bit
        half = 1 << bit
        sums[:, half:2 * half] = sums[:, :half] + groups[:, :, 7 - bit].T[:, None]
    return sums


def bit_planes(candidates: np.ndarray) -> list[np.ndarray]:
    """Bits of equal weight packed into one byte for eight dimensions, the sign bits first."""
    largest = max(int(candidates.max(initial=0)), -int(candidates.min(initial=0)))
    return [np.packbits(candidates >> bit & 1 == 1, axis=1).astype(np.intp)
            for bit in range(min(63, largest.bit_length()), -1, -1)]


def inner_products(sums: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Exact inner products as (candidate, anchor), in the integer type of the sums."""
    total = np.zeros((len(planes[0]), sums.shape[2]), sums.dtype)
    picked = np.empty((ROWS_AT_ONCE, sums.shape[2]), sums.dtype)
    for first in range(0, len(total), ROWS_AT_ONCE):
        some = total[first:first + ROWS_AT_ONCE]
        for number, plane in enumerate(planes):
            some += some
            for group, places in enumerate(plane[first:first + ROWS_AT_ONCE].T):
                # A mode other than "raise" lets numpy write to ``out`` without a copy.
                found = np.take(sums[group], places, axis=0, out=picked[:len(some)], mode="clip")
                if number:
                    some += found
                else:  # the sign bit counts negative
                    some -= found
    return total


def _matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows.column("vector").combine_chunks()
    return np.floor(vectors.flatten().to_numpy()).reshape(
        len(rows), -1 if len(vectors.flatten()) else 0)


def wrapped(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers of any size as 64-bit integers, less a multiple of 2**64."""
    rest = np.fmod(numbers, 2.0 ** 64)
    rest = np.where(rest >= 2.0 ** 63, rest - 2.0 ** 64, rest)
    return np.where(rest < -2.0 ** 63, rest + 2.0 ** 64, rest).astype(np.int64)


def all_scores(anchors: np.ndarray, candidates: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Inner products of whole numbers; ones beyond 64 bits become ``BEYOND`` or ``-BEYOND``."""
    highest = np.abs(anchors).sum(1).max(initial=0) * np.abs(candidates).max(initial=0)
    numbers = np.int32 if highest < 2.0 ** 31 else np.int64
    scores = inner_products(subset_sums(wrapped(anchors).astype(numbers)), planes).astype(np.int64)
    if highest >= 2.0 ** 62:  # sums may have left the range: a rounded product tells how far
        turns = np.rint((candidates @ anchors.T - scores) / 2.0 ** 64)
        scores = np.where(turns > 0, BEYOND, np.where(turns < 0, -BEYOND, scores))
    return scores


def _scored(anchors: pa.Table, candidates: pa.Table):
    """Each anchor's row number with the scores of all candidates."""
    others = _matrix(candidates)
    planes = bit_planes(wrapped(others))
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = _matrix(anchors.slice(first, ANCHORS_AT_ONCE))
        yield from enumerate(all_scores(some, others, planes).T, first)


def _values(rows: pa.Table, name: str) -> np.ndarray:
    return rows.column(name).combine_chunks().to_numpy(zero_copy_only=False)


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, in order; equal ones stay as they are."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        places = np.flatnonzero(scores >= least)
        return places[np.argsort(-scores[places], kind="stable")[:count]]
    return np.argsort(-scores, kind="stable")


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label", positives: int = 5,
                   negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    An anchor's positives are the ``positives`` other rows of its label with the highest score.
    For each of them, the ``negatives`` rows of another label follow that score highest among those
    with ``least`` to ``most`` percent of the positive's score. Equal scores are ordered by key.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores; an
    anchor without positives or negatives has no rows, and an empty table gives an empty result.

    Components are scaled and rounded down to integers. Rows with a null key, label, vector or
    component take no part, nor do those with a component that isn't finite. Vectors of different
    lengths are not compared. A key given to several rows counts once, with the smallest label and
    vector. A positive whose score exceeds 64 bits keeps its place, but gets no negatives.

    Rows are dealt into blocks by a hash of their key, so that no label makes a task larger, and
    each block of anchors meets each block of rows in a task of its own.
    """
    checkpoint_root(vectors.sparkSession)
    scaled = vectors.select(
        vectors[f"`{key}`"].alias("id"), vectors[f"`{label}`"].alias("label"),
        vectors[f"`{vector}`"].cast("array<double>").alias("x"), is_anchor.alias("is_anchor"))
    fits = F.forall("x", lambda x: F.coalesce(F.abs(x * scale) < float("inf"), F.lit(False)))
    usable = scaled.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fits).select(
        "id", "label", "is_anchor", F.transform("x", lambda x: x * scale).alias("vector"))
    rows = usable.groupBy("id").agg(
        F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select(
            "id", "row.*", F.size("row.vector").alias("length")).checkpoint()
    anchors = rows.where("is_anchor").drop("is_anchor")
    blocks, anchor_blocks = (max(1, -(-frame.count() // BLOCK_ROWS)) for frame in (rows, anchors))

    def block(count: int) -> Column:
        # An integer as in each(): Spark sends equal numbers of different types to different tasks.
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    task = ["length", "anchor_block", "block"]
    # New names let Spark tell the rows from the anchors among them.
    dealt = rows.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "length")],
                        block(blocks).alias("block"),
                        each(anchor_blocks).alias("anchor_block")).groupBy(*task)

    def meet(asking: DataFrame, compare, schema: str) -> DataFrame:
        return asking.withColumn("anchor_block", block(anchor_blocks)).withColumn(
            "block", each(blocks)).groupBy(*task).cogroup(dealt).applyInArrow(compare, schema)

    def same_label(asking: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        others = others.sort_by("id")
        ids, labels = _values(others, "id"), _values(others, "label")
        anchor_ids, anchor_labels = _values(asking, "id"), _values(asking, "label")
        for at, scores in _scored(asking, others) if len(others) and len(asking) else ():
            alike = np.flatnonzero((labels == anchor_labels[at]) & (ids != anchor_ids[at]))
            for place in alike[_best(scores[alike], positives)]:
                found.append((anchor_ids[at], ids[place], scores[place]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"], others)

    def other_labels(asking: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        others = others.sort_by("id")
        ids, labels = _values(others, "id"), _values(others, "label")
        anchor_ids, anchor_labels = _values(asking, "id"), _values(asking, "label")
        wanted = asking.column("positives").to_pylist()
        for at, scores in _scored(asking, others) if len(others) and len(asking) else ():
            unlike = np.flatnonzero(labels != anchor_labels[at])
            others_scores = scores[unlike]
            for positive in wanted[at]:
                score = positive["positive_score"]
                if abs(score) == BEYOND:
                    continue
                lowest, highest = -(-least * score // 100), most * score // 100
                fit = unlike[(others_scores >= lowest) & (others_scores <= highest)]
                for place in fit[_best(scores[fit], negatives)]:
                    found.append((anchor_ids[at], positive["positive_id"], ids[place], score,
                                  scores[place]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score",
                              "negative_score"], others)

    id_type = rows.schema["id"].dataType.simpleString()
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = meet(anchors, same_label,
                  f"anchor_id {id_type}, positive_id {id_type}, positive_score long").withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(chosen, "id"), other_labels,
                 f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, "
                 "positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id",
                                           "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str], others: pa.Table) -> pa.Table:
    """Found rows as a table; keys have the type that they have in ``others``."""
    key = others.schema.field("id").type
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({name: pa.array(list(values), pa.int64() if name.endswith("score") else key)
                     for name, values in zip(names, columns)})


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with the labels of every seventh one moved on."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
