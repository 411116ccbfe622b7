"""Near duplicates by MinHash with sequential Bayesian verification.

1. Every text becomes a set of word shingles and a banded MinHash signature. Texts with equal sets
   form a class, of which only the smallest id goes on.
2. Classes that share a band belong to one candidate group. Linking each to the smallest id of
   the band is enough to find the groups, so no pairs are written.
3. Within a group, signatures are compared batch by batch. A pair is given up as soon as the
   probability that its similarity reaches the threshold falls below the chosen miss probability.
   What is left is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.components import connected_components
from rotaflow.llm.grouped import consecutive_groups, text_slices
from rotaflow.llm.word_hashes import mixed, sequence_hashes, word_hashes_of_all
from rotaflow.session import scratch_path

BANDS, ROWS = 32, 6  # a pair with similarity 0.8 shares no band with a probability of 6e-5
BATCH = 32  # hashes compared at a time
MISS = 1e-4  # accepted probability of giving up a pair that reaches the threshold
GROUP_SHINGLES = 2_000_000  # larger candidate groups are compared in parts of about this size

# One hash function for each value of a signature: times a factor, plus an offset.
_FACTORS, _OFFSETS = np.random.default_rng(11).integers(0, 1 << 32, (2, BANDS * ROWS), np.uint32)
_FACTORS |= np.uint32(1)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; several times faster than ``np.unique`` for some hundred hashes."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, length: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of all runs of ``length`` words, A-Z in lower case.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    words, counts = word_hashes_of_all(
        [(t or b"").lower() for t in texts.cast(pa.binary()).to_pylist()])
    shingles = sequence_hashes(words, length)
    sets = []
    for first, count in zip((np.cumsum(counts) - counts).tolist(), counts.tolist()):
        if 0 < count < length:
            sets.append(sequence_hashes(words[first:first + count], count) ^ np.uint64(count))
        else:
            sets.append(_distinct(shingles[first:first + max(0, count - length + 1)]))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the hash functions."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for first in range(0, len(short), 512):
        values = short[first:first + 512] * _FACTORS + _OFFSETS
        least = np.minimum(least, values.min(axis=0))
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """A row of band keys for each signature."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for value in np.moveaxis(signatures.reshape(-1, BANDS, ROWS), 2, 0):
        keys = mixed(keys * np.uint64(31) + value)
    return keys


@lru_cache
def least_matches(compared: int, percent: int) -> int:
    """Fewest equal hashes of ``compared`` that leave a chance of MISS to reach the threshold.

    With nothing known beforehand, the chance that the similarity is at least t after m matches
    in n is that of at most m successes in n + 1 trials with probability t.
    """
    t, n = percent / 100, compared + 1
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(n, matches) * t ** matches * (1 - t) ** (n - matches)
        if chance >= MISS:
            return matches
    return compared


def linked_parts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected with by links of enough similarity.

    The sets are taken in turn. Each is compared with all that it isn't connected with yet, so
    copies that are close to the first one are settled by a single comparison.
    """
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    ends = np.cumsum(sizes)
    part = np.arange(len(sets))
    core = 0
    for pivot in range(len(sets)):
        if pivot and part[pivot] == core:
            continue  # every set outside the first part has its own turn
        others = np.flatnonzero(part != part[pivot])
        ratio = np.minimum(sizes[others], sizes[pivot]) * 100
        others = others[ratio >= percent * np.maximum(sizes[others], sizes[pivot])]
        matches = np.zeros(len(others), int)
        for first in range(0, BANDS * ROWS, BATCH):
            now = slice(first, first + BATCH)
            matches += (signatures[others, now] == signatures[pivot, now]).sum(1)
            left = matches >= least_matches(first + BATCH, percent)
            others, matches = others[left], matches[left]
        for other in others:
            if part[other] == part[pivot]:
                continue
            theirs = flat[ends[other] - sizes[other]:ends[other]]
            at = np.searchsorted(sets[pivot], theirs)
            at[at == sizes[pivot]] = 0
            common = int((sets[pivot][at] == theirs).sum())
            if 100 * common >= percent * (int(sizes[pivot] + sizes[other]) - common):
                low, high = sorted((part[pivot], part[other]))
                part[part == high] = low
    return part


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``
    in a hundred. ``component_id`` is the smallest id reachable by links, the document's own
    included. Null texts and texts without words have no shingles and no links. Rows that repeat
    an id are joined in its component; a null id stays null and links nothing. An empty table
    gives an empty result.

    Text moves once: to the groups that share a band. A group too large for one task is compared
    in parts, each against each, so that every pair is looked at however large the group is.
    """
    spark = documents.sparkSession

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), shingle)
            bands = _band_keys(np.array([signature(s) for s in sets])).astype(np.int64)
            sums = [np.array([s.sum(dtype=np.uint64) for s in found]).astype(np.int64)
                    for found in (sets, map(mixed, sets))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                 pa.array([b if len(s) else None for b, s in zip(bands, sets)], pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_a", "set_b", "bands"])

    texts = documents.select(documents[f"`{key}`"].cast("long").alias("id"),
                             documents[f"`{text}`"].alias("text"))
    path = scratch_path(spark, "shingles")
    texts.mapInArrow(features, "id long, n_shingles long, set_a long, set_b long, "
                               "bands array<long>").write.parquet(path)
    found = spark.read.parquet(path)
    same = ["n_shingles", "set_a", "set_b"]
    # Written out before it is joined, as are bands and sizes: Spark then splits the other side
    # where one text, band or group has a large part of all rows.
    classes = found.where("n_shingles > 0 and id is not null").groupBy(*same).agg(
        F.min("id").alias("first"), F.max("id").alias("last")).checkpoint()
    # Copies have equal bands, so one of them stands for all.
    banded = found.join(classes.select(F.col("first").alias("id"), *same), ["id", *same]).select(
        "id", "n_shingles", F.explode("bands").alias("band")).distinct()
    bands = banded.groupBy("band").agg(
        F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").checkpoint()
    candidates = banded.join(bands, "band").select(
        F.col("id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(candidates).withColumnRenamed("component", "group")
    sizes = groups.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node").groupBy(
        "group").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts")
                     ).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in consecutive_groups(batches, "task"):
            ids = group.column("id").to_numpy()
            parts = linked_parts(shingle_sets(group.column("text"), shingle), percent)
            linked = np.flatnonzero(parts != np.arange(len(parts)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[parts[linked]])],
                                             ["a", "b"])

    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = (groups.join(sizes, "group").withColumnRenamed("node", "id")
              .withColumn("part", part).withColumn("other", other))
    task = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))
    links = (texts.join(placed.select("id", task.alias("task")), "id")
             .repartition("task").sortWithinPartitions("task", "id")
             .mapInArrow(compare, "a long, b long"))
    copies = found.join(classes.where("first < last"), same).select(
        F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links.union(copies))
    return found.join(components, found["id"] == components["node"], "left").select(
        found["id"].alias(key), "n_shingles",
        F.coalesce("component", "id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                            shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, as it is.

    Of rows that repeat its id one stays: that with the longest text, then with the largest text
    and other columns in their order. Rows with a null id all stay.
    """
    found = near_duplicates(documents, key, text, shingle, percent)
    # Only ids that are dropped or repeated; written out, so that Spark can split a frequent one.
    special = found.where(f"`{key}` is not null").groupBy(F.col(key).alias("_id")).agg(
        F.min("component_id").alias("_component"), F.count("*").alias("_rows")).where(
        "_component < _id or _rows > 1").checkpoint()
    same = documents[f"`{key}`"] == F.col("_id")
    columns = [documents[f"`{c}`"] for c in documents.columns]
    value = documents[f"`{text}`"]
    repeated = documents.join(special.where("_component = _id"), same, "left_semi").select(
        F.struct(documents[f"`{key}`"]).alias("_key"),
        F.struct(F.length(value).alias("length"), value.alias("text"),
                 F.struct(*columns).alias("row")).alias("_row"))
    # Grouped by a struct, rows are dealt anew, each task sending at most one for an id.
    chosen = repeated.groupBy("_key").agg(F.max("_row").alias("_row")).select("_row.row.*")
    return documents.join(special, same, "left_anti").union(chosen)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on sets of four-word shingles."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = near_duplicates(documents, shingle=4)
    return found.select("doc_id", "n_shingles", "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))
