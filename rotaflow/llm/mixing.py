"""Mix sources to target weights by temperature.

Each source's share of the tokens is raised to one exponent and the results are normalised to
weights: 1 keeps the natural mixture and 0 gives every source the same weight. The exponent is
found by bisection, for a wanted entropy of the weights or a limit on repetition. The weights are
then realised block by block: a block is one permutation of a source's documents, and the last
block of a source ends where its token budget does.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotaflow.llm.text import whole_text, words
from rotaflow.session import checkpoint_root

SLICE_BITS = 12
HALVINGS_PER_PASS = 4
PASSES = 6


class _Mixture(NamedTuple):
    """What one exponent makes of the sources."""

    exponent: float
    total: float  # sum of the shares raised to the exponent
    entropy: float  # of the weights, as a part of the greatest possible one
    spread: float  # repetition of the most repeated source against the least repeated one


def _mixtures(sources: DataFrame, exponents: list[float]) -> list[_Mixture]:
    share, log_share = F.col("share"), F.log("share")
    sums = [F.count("*"), F.min("share"), F.max("share")]
    for e in exponents:
        sums += [F.sum(F.pow(share, F.lit(e))), F.sum(F.pow(share, F.lit(e)) * log_share)]
    count, least, most, *rest = sources.select("share").agg(
        *[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
    found = []
    for e, total, weighted in zip(exponents, rest[::2], rest[1::2], strict=True):
        entropy = math.log(total) - e * weighted / total
        found.append(_Mixture(e, total, entropy / math.log(count) if count > 1 else 1.0,
                              (most / least) ** abs(1 - e)))
    return found


def find_exponent(sources: DataFrame, entropy: float | None = None,
                  max_repeats: float | None = None) -> _Mixture:
    """The exponent from 0 to 1 that meets the target.

    For an entropy it is the largest one, next to the natural mixture; for a limit on repetition
    it is the smallest one, next to equal weights. ``sources`` has one row with a positive
    ``share`` for each source. One pass over it measures the exponents of several halvings at
    once, so the driver only ever sees sums.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")

    def too_flat(m: _Mixture) -> bool:
        return m.entropy >= entropy if entropy is not None else m.spread > max_repeats

    low, high, parts = 0.0, 1.0, 2 ** HALVINGS_PER_PASS
    for _ in range(PASSES):
        step = (high - low) / parts
        tried = _mixtures(sources, [low + step * i for i in range(parts + 1)])
        flat = sum(map(too_flat, tried))  # the first ones: entropy falls as the exponent grows
        low, high = low + step * max(0, flat - 1), low + step * min(flat, parts)
        ends = tried[max(0, flat - 1)], tried[min(flat, parts)]
    return ends[0] if entropy is not None else ends[1]


def _running(total: str, *order: str) -> Column:
    window = Window.partitionBy("source", *order[:-1]).orderBy(order[-1]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return F.sum(total).over(window)


def mix_sources(documents: DataFrame, source: str = "source", text: str = "text",
                entropy: float | None = None, max_repeats: float | None = None,
                tokens: int | None = None, seed: int = 0) -> DataFrame:
    """One row for every time a document is to be read, with its columns, ``block`` and ``position``.

    Give either ``entropy`` (0 to 1, of the greatest possible) or ``max_repeats`` (how often the
    most repeated source may be read for each time the least repeated one is). ``tokens`` is the
    size of the mixture in words; without it, it is the least size at which every source is read
    at least once in full, so that no document is lost. ``position`` (0 to 1) is the place in the
    training stream; ordered by it, every part of the stream has the target weights.

    A null source is a source of its own. Sources without a single word are read once. Repeated
    rows count each time they occur. Columns named ``block`` or ``position`` are replaced.

    Only sums over sources reach the driver. A hot source is cut into slices of a hash, whose sums
    find where its budget ends; its rows never have to meet in one task.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    columns = [c for c in documents.columns if c.lower() not in ("block", "position")]
    row = F.struct(*[documents[f"`{c}`"] for c in columns])
    name = F.struct(documents[f"`{source}`"].alias("name"))
    order = F.xxhash64(F.lit(seed), row)
    # A shift that keeps the sign, so that slices are in the order of the hash.
    measured = documents.select(
        name.alias("source"), F.size(words(whole_text(documents[f"`{text}`"]))).alias("n"),
        order.alias("hash"), F.shiftright(order, 64 - SLICE_BITS).alias("slice"))
    slices = measured.groupBy("source", "slice").agg(F.sum("n").alias("n")).checkpoint()
    sizes = slices.groupBy("source").agg(F.sum("n").alias("size"))
    whole = sizes.agg(F.sum("size")).first()[0] or 0
    sizes = sizes.withColumn("share", F.col("size") / F.lit(max(whole, 1)))
    read = sizes.where("size > 0")
    if whole:
        mixture = find_exponent(read, entropy, max_repeats)
        weight = F.pow("share", F.lit(mixture.exponent)) / F.lit(mixture.total)
        repeats = weight / F.col("share")
        if tokens is None:
            repeats = repeats / F.lit(read.agg(F.min(repeats)).first()[0])
        else:
            repeats = repeats * F.lit(tokens / whole)
    else:
        repeats = F.lit(1.0)
    # Rounding keeps a source that is read once from ending a word short of it.
    plan = sizes.select("source", F.when(F.col("size") > 0, F.round(repeats, 9)).otherwise(1.0)
                        .alias("repeats"), "size")
    plan = plan.select("source", "repeats", F.floor("repeats").alias("full"),
                       ((F.col("repeats") - F.floor("repeats")) * F.col("size")).alias("budget"))
    # The slice in which the budget of the last block ends, then the last hash within it.
    ends = slices.withColumn("upto", _running("n", "slice")).join(plan, "source").where(
        (F.col("upto") >= F.col("budget")) & (F.col("upto") - F.col("n") < F.col("budget")))
    ends = ends.groupBy("source").agg(
        F.min("slice").alias("slice"), F.min(F.col("upto") - F.col("n")).alias("before"),
        F.first("budget").alias("budget"))
    last = (measured.join(ends, ["source", "slice"])
            .withColumn("upto", F.col("before") + _running("n", "slice", "hash"))
            .where(F.col("upto") - F.col("n") / 2 <= F.col("budget"))
            .groupBy("source").agg(F.max("hash").alias("last")))
    first_of = ends.select("source", F.shiftleft(F.col("slice").cast("long"), 64 - SLICE_BITS)
                           .alias("from"))
    plan = plan.join(first_of, "source", "left").join(last, "source", "left").select(
        "source", "repeats", "full", "from", "last").checkpoint()
    placed = documents.select(row.alias("row"), name.alias("source"), order.alias("hash")).join(
        plan, "source")
    in_last = F.coalesce((F.col("hash") < F.col("from")) | (F.col("hash") <= F.col("last")),
                         F.lit(False))
    blocks = F.col("full") + F.when(in_last, 1).otherwise(0)
    # Each block has an order of its own; the last one may be a part of a block.
    fraction = F.xxhash64("hash", "block") / F.lit(2.0 ** 64) + 0.5
    length = F.least(F.lit(1.0), F.col("repeats") - F.col("block"))
    return placed.where(blocks > 0).withColumn(
        "block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))).select(
        "row.*", "block",
        F.least(F.lit(1.0), (F.col("block") + fraction * length) / F.col("repeats")).alias("position"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training order of all documents with small sources read up to twice as often."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", "text")
    return mix_sources(documents, max_repeats=2.0).select("doc_id", "source", "block", "position")
