"""Merkle manifest of a dataset: one root digest, and for each row a witness that it belongs.

Rows become leaves in order. They are appended to the tree one by one, and each of them carries a
partial witness: the siblings it has met so far. When a run of siblings is complete, the witnesses
of everything below are extended by it. Tasks append aligned blocks of leaves on their own, and the
root of a block is a further append one storey up, until a single node remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotaflow.llm.grouped import consecutive_groups
from rotaflow.llm.text import lower_ascii
from rotaflow.session import scratch_path

WIDTH = 8  # nodes that are hashed into one
BLOCK_LEVELS = 3  # levels that one task builds, so a block has WIDTH ** BLOCK_LEVELS nodes

WITNESS = "array<struct<place: int, siblings: binary>>"


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 byte count, a colon and its text, null as ``-``."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
        for value in values]), 256)


def node_digest(nodes: list[bytes]) -> bytes:
    """Digest of sibling nodes; digests enter it as lower-case hexadecimal text."""
    return sha256(b"".join(nodes).hex().encode()).digest()


def append_block(leaves: list[bytes], levels: int) -> tuple[bytes, list[list[tuple[int, bytes]]]]:
    """Append leaves to an empty subtree of ``levels``; its root, and the witness of each leaf.

    A witness has one entry for each level: the place among the siblings, and the siblings' digests.
    """
    witnesses: list[list[tuple[int, bytes]]] = [[] for _ in leaves]
    opened: list[list[tuple[bytes, range]]] = [[] for _ in range(levels + 1)]

    def complete(level: int) -> None:
        """Hash the open run of a level and extend the witnesses of all leaves below it."""
        run = opened[level]
        digests = [digest for digest, _ in run]
        for place, (_, below) in enumerate(run):
            siblings = b"".join(digests[:place] + digests[place + 1:])
            for leaf in below:
                witnesses[leaf].append((place, siblings))
        opened[level + 1].append((node_digest(digests), range(run[0][1].start, run[-1][1].stop)))
        run.clear()

    for number, leaf in enumerate(leaves):
        opened[0].append((leaf, range(number, number + 1)))
        for level in range(levels):
            if len(opened[level]) < WIDTH:
                break
            complete(level)
    for level in range(levels):  # the last runs may stay short
        if opened[level]:
            complete(level)
    return opened[levels][0][0], witnesses


def _append_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in consecutive_groups(batches, "task"):
        leaves = block.column("digest").to_pylist()
        root, witnesses = append_block(leaves, block.column("levels")[0].as_py())
        entries = [entry for witness in witnesses for entry in witness]
        ends = np.cumsum([0, *map(len, witnesses)]).astype(np.int32)
        values = pa.StructArray.from_arrays(
            [pa.array([place for place, _ in entries], pa.int32()),
             pa.array([siblings for _, siblings in entries], pa.binary())], ["place", "siblings"])
        yield from block.append_column("witness", pa.ListArray.from_arrays(
            ends, values)).append_column("root", pa.array([root] * len(leaves), pa.binary())
                                         ).to_batches()


def _written(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again, so that Spark knows their size."""
    path = scratch_path(rows.sparkSession, "manifest")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add the ``position`` of each row in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted in parts by ranges of tree and order, so no tree has to fit one task.
    """
    placed = _written(rows.repartitionByRange("tree", *order).sortWithinPartitions(
        "tree", *order).withColumn("_at", F.monotonically_increasing_id())).withColumn(
            "_part", F.shiftright("_at", 33))
    parts = placed.groupBy("tree", "_part").agg(
        F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = _written(parts.select("tree", "_part", F.sum("_n").over(tree).alias("size"), (
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return placed.join(parts, ["tree", "_part"]).withColumn(
        "position", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def witnesses(nodes: DataFrame) -> DataFrame:
    """Append the nodes of each tree; adds the ``witness`` of every node and the tree's ``root``.

    ``nodes`` has ``tree``, ``position`` from 0 without gaps, ``size`` of the tree and ``digest``;
    further columns are kept.
    """
    spark = nodes.sparkSession
    block_size = WIDTH ** BLOCK_LEVELS
    block = F.floor(F.col("position") / block_size)
    levels = F.lit(BLOCK_LEVELS)
    for level in reversed(range(BLOCK_LEVELS)):  # a tree that fits one block stops at its root
        levels = F.when(F.col("size") <= WIDTH ** level, level).otherwise(levels)
    dealt = nodes.withColumn("levels", levels).withColumn("task", F.xxhash64("tree", block))
    schema = T.StructType([*dealt.schema.fields, *T.StructType.fromDDL(
        f"witness {WITNESS}, root binary").fields])
    appended = _written(dealt.repartition("task").sortWithinPartitions(
        "task", "tree", "position").mapInArrow(_append_blocks, schema).drop("levels", "task"))
    above = appended.where(F.col("position") % block_size == 0).select(
        "tree", block.alias("position"), F.ceil(F.col("size") / block_size).alias("size"),
        F.col("root").alias("digest"))
    if not above.where("position > 0").head(1):
        return appended
    higher = _written(witnesses(above).select(
        "tree", F.col("position").alias("block"), F.col("witness").alias("later"),
        F.col("root").alias("top")))
    return appended.withColumn("block", block).join(higher, ["tree", "block"]).select(
        *nodes.columns, F.concat("witness", "later").alias("witness"), F.col("top").alias("root"))


def folded_root(leaf: Column, witness: Column) -> Column:
    """Root that a leaf (hexadecimal digest) leads to with its witness."""
    def fold(digest: Column, entry: Column) -> Column:
        siblings = F.lower(F.hex(entry["siblings"]))
        before = entry["place"] * 64
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), before), digest,
                               F.substring(siblings, before + 1, F.length(siblings))), 256)
    return F.aggregate(witness, leaf, fold)


def manifest(rows: DataFrame, columns: list[str], key: str, group: str,
             keep: list[str] | None = None) -> DataFrame:
    """Leaf, subroot, root and witness of every row of a dataset.

    A row's leaf is the digest of ``columns``. The leaves of each ``group`` value, ordered by
    ``key``, form a subtree, and the subtrees, ordered by group, form the tree. Returns ``key``,
    ``leaf``, ``subroot`` and ``root`` as hexadecimal text, ``witness``, with which ``folded_root``
    gets from the leaf back to the root, and the columns named in ``keep``.

    Null groups form a subtree of their own, which comes first, and null keys come first in theirs.
    Rows that repeat a key are leaves of their own, ordered by digest. An empty table has no root
    and gives no rows. Texts are read once and hashed in place; only digests are shuffled.
    """
    # A mark before the value tells null from an empty text and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), rows[f"`{group}`"].cast("string")), F.lit(""))
    leaves = _positions(_written(rows.select(
        tree.alias("tree"), rows[f"`{key}`"].alias("key"),
        F.unhex(row_digest([rows[f"`{c}`"] for c in columns])).alias("digest"),
        F.struct(F.lit(0), *[rows[f"`{c}`"] for c in keep or []]).alias("kept"))), ["key", "digest"])
    inner = witnesses(leaves)
    subroots = _positions(inner.where("position = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("subtree"), F.col("root").alias("digest")),
        ["subtree"])
    outer = _written(witnesses(subroots).select(
        F.col("subtree").alias("tree"), F.col("witness").alias("later"), F.col("root").alias("top")))

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return inner.join(outer, "tree").select(
        F.col("key").alias(key), text("digest").alias("leaf"), text("root").alias("subroot"),
        text("top").alias("root"), F.concat("witness", "later").alias("witness"),
        *[F.col(f"kept.`{c}`") for c in keep or []])


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manifest of all documents by language, and whether it finds the texts that were changed.

    Every document whose id has a checksum that 3 divides is read back with its letters lower-cased.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*columns)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lower_ascii(F.col("text")))
    read_back = row_digest([*map(F.col, columns[:-1]), F.coalesce(changed, "text")])
    found = manifest(documents.withColumn("read_back", read_back), columns, "doc_id", "lang",
                     keep=["read_back"])
    siblings = F.aggregate("witness", F.lit(""), lambda text, entry: F.concat(
        text, F.lower(F.hex(entry["siblings"]))))
    folded = found.withColumn("folded_root", folded_root(F.col("read_back"), F.col("witness")))
    return folded.select("doc_id", "leaf", "subroot", "root",
                         F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
