"""Shards of nearly equal size that keep equal texts together.

Documents are ordered by a hash of their text and cut into contiguous shards. The cuts follow the
minimax contiguous partition: the smallest shard capacity for which a greedy walk over the ordered
group sizes needs no more shards than there are.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotaflow.llm.text import whole_text

GROUP_BITS = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which contiguous groups of these sizes fill at most ``shards``."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first begins in the sequence of group sizes.

    No shard exceeds the smallest capacity. Within what that leaves open, each cut lies as near as
    possible to an equal share of the rest, so that the last shards do not run short.
    """
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    earliest, at = [], len(sizes)
    for _ in range(shards - 1):  # the rest of the sequence must fit into the shards that are left
        at = bisect_left(ends, ends[at] - capacity)
        earliest.append(at)
    cuts, at = [], 0
    for left, least in zip(range(shards, 1, -1), reversed(earliest), strict=True):
        most = bisect_right(ends, ends[at] + capacity) - 1
        share = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, share)
        if near > 0 and share - ends[near - 1] < ends[min(near, len(sizes))] - share:
            near -= 1
        at = min(max(near, least, at), most)
        cuts.append(at)
    return cuts


def shard_of_groups(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards of their own for oversized groups, and the first group of each further shard.

    A group with more than an equal share of what is left would only leave its neighbours short,
    so it is taken out of the sequence first.
    """
    alone: dict[int, int] = {}
    rest = sum(sizes.values())
    for group in sorted(sizes, key=lambda g: (-sizes[g], g)):
        if len(alone) >= shards - 1 or sizes[group] * (shards - len(alone)) <= rest:
            break
        alone[group] = len(alone)
        rest -= sizes[group]
    others = sorted(g for g in sizes if g not in alone)
    cuts = cut_points([sizes[g] for g in others], shards - len(alone))
    return alone, [others[at] if at < len(others) else 1 << GROUP_BITS for at in cuts]


def text_bytes(text: Column) -> Column:
    """Size of a text in a shard: its UTF-8 bytes and a separator."""
    return F.octet_length(whole_text(text)).cast("long") + 1


def shard_documents(documents: DataFrame, shards: int, text: str = "text",
                    slices: int = 1024) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every document.

    Shards are nearly equal in bytes and equal texts share one; null counts as an empty text. A
    shard that consists of copies of one text can be larger, as they stay together. Repeated rows
    get slots of their own, an empty table stays empty, and columns named ``shard`` or ``slot`` are
    replaced.

    The driver sees one size for each of 65,536 ranges of the hash, whatever the input. Slots are
    counted in ``slices`` parts of each shard, so neither a shard nor a group of copies has to fit
    one task.
    """
    body = whole_text(documents[f"`{text}`"])
    group = F.shiftrightunsigned(F.xxhash64(body), 64 - GROUP_BITS).cast("int")
    sizes = {r["at"]: r["size"] for r in documents.groupBy(group.alias("at")).agg(
        F.sum(text_bytes(body)).alias("size")).collect()}
    alone, firsts = shard_of_groups(sizes, shards)
    shard = F.lit(len(alone))
    for first in firsts:
        shard = shard + F.when(group >= first, 1).otherwise(0)
    for own, number in alone.items():
        shard = F.when(group == own, number).otherwise(shard)
    columns = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*[documents[f"`{c}`"] for c in columns])
    spread = F.pmod(F.xxhash64(row), F.lit(slices)).cast("int")
    placed = documents.select(row.alias("row"), shard.alias("shard"), spread.alias("slice"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("row")
    return placed.join(starts, ["shard", "slice"]).select(
        "row.*", "shard", (F.col("start") + F.row_number().over(within) - 1).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in eight shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", text_bytes(F.col("text")).alias("size"),
        F.crc32(whole_text(F.col("text"))).alias("text_crc32"))
    placed = shard_documents(documents, 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         F.col("shard").cast("int"), F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))
