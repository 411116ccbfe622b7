"""Removal of word passages that an earlier document already has.

A window is ``length`` consecutive words. Every window is filed under its anchor, the smallest hash
among the short word sequences inside it. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so a text becomes one row for each run of windows with one anchor.
Only runs whose anchor occurs in several documents can repeat. Of these, equal runs are settled as
a whole; where runs with one anchor differ, their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.grouped import text_slices
from rotaflow.llm.text import whole_text, words
from rotaflow.llm.word_hashes import sequence_hashes, word_hashes_of_all, word_spans
from rotaflow.session import scratch_path

ANCHOR_WORDS = 16


def _sliding_least(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of each run of ``length`` consecutive values."""
    have = 1
    while have < length:
        step = min(have, length - have)
        values = np.minimum(values[:len(values) - step], values[step:])
        have += step
    return values


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of so many members: the group of each member, and its place there from 0 on."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text, anchor, content hash, first window and number of windows of each run of windows."""
    hashes, words = word_hashes_of_all(texts)
    text, at = _numbered(np.maximum(words - length + 1, 0))
    if not len(text):
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    short = min(ANCHOR_WORDS, length)
    place = at + (np.cumsum(words) - words)[text]  # windows that reach into the next text are left out
    anchors = _sliding_least(sequence_hashes(hashes, short), length - short + 1)[place]
    new = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(np.concatenate([[True], new]))
    counts = np.diff(np.append(starts, len(text)))
    windows = sequence_hashes(hashes, length)[place]
    content = np.add.reduceat(windows, starts) * np.uint64(31) + counts.astype(np.uint64)
    return text[starts], anchors[starts], content, at[starts], counts


def cut_words(text: str, length: int, starts: np.ndarray, windows: np.ndarray) -> tuple[str, int]:
    """The text without the words of some windows, and how many words that were.

    ``windows`` is how many windows follow each other from each of ``starts`` on.
    """
    data = text.encode()
    begins, ends = word_spans(data)
    change = np.zeros(len(begins) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + windows - 1 + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    parts, at = [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        parts.append(data[at:begins[first]])
        at = begins[last] if last < len(begins) else ends[-1]
    parts.append(data[at:])
    return b"".join(parts).decode(), int(gone.sum())


def _rows(schema: list[str], make: Callable) -> Callable:
    """A function over record batches from one that makes columns from some of their rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in make(rows)], schema)
    return run


def _texts(rows: pa.RecordBatch) -> list[bytes]:
    return rows.column("text").cast(pa.binary()).to_pylist()


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text",
                             length: int = 50) -> DataFrame:
    """Take out of every text the words covered by a window that an earlier document has too.

    A window counts as repeated if its words, in order and unchanged, also occur in a document with
    a smaller ``key``; this is judged on the input, so of a passage in many documents the first
    one stays. The other words keep their place and the white space before them. ``n_removed`` is
    added, or replaced, with the number of words taken out.

    Null texts stay null. A null key is neither earlier nor later than another: such documents
    stay whole and leave others whole. Rows that repeat a key don't count as earlier than each
    other. An empty table stays empty.
    """
    spark = documents.sparkSession
    columns = [c for c in documents.columns if c.lower() != "n_removed"]
    rows = documents.select(
        F.struct(*[documents[f"`{c}`"] for c in columns]).alias("row"),
        documents[f"`{key}`"].cast("long").alias("id"), documents[f"`{text}`"].alias("text"),
        F.xxhash64(documents[f"`{text}`"]).alias("version"))
    texts = rows.select("id", "version", "text")

    def runs(rows: pa.RecordBatch) -> tuple:
        text, anchors, content, starts, counts = anchored_runs(_texts(rows), length)
        return (anchors.astype(np.int64), content.astype(np.int64), rows.column("id").to_numpy()[text],
                rows.column("version").to_numpy()[text], starts, counts)

    path = scratch_path(spark, "runs")
    texts.where("id is not null and text is not null").mapInArrow(
        _rows(["anchor", "content", "id", "version", "start", "windows"], runs),
        "anchor long, content long, id long, version long, start long, windows long",
    ).write.parquet(path)
    found = spark.read.parquet(path)
    anchors = found.groupBy("anchor").agg(
        F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    shared = found.join(anchors.select("anchor").checkpoint(), "anchor")
    # The first document with each content, which later ones repeat as a whole.
    first = shared.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "version", "start", "windows")).alias("first")).checkpoint()
    whole = shared.join(first, ["anchor", "content"]).where("id > first.id").select(
        "id", "version", F.col("start").alias("at"), "windows")
    mixed = first.groupBy("anchor").count().where("count > 1").select("anchor").checkpoint()
    # That document can hold the same run more than once, and a part of each may be repeated.
    holders = first.join(mixed, "anchor").select("anchor", "content", F.col("first.id").alias("id"))
    pieces = shared.join(holders, ["anchor", "content", "id"]).groupBy("id", "version").agg(
        F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))

    def windows(rows: pa.RecordBatch) -> tuple:
        hashes, words = word_hashes_of_all(_texts(rows))
        hashes = sequence_hashes(hashes, length).astype(np.int64)
        text, _ = _numbered(rows.column("runs").value_lengths().to_numpy())
        anchor, start, counts = (c.to_numpy() for c in rows.column("runs").flatten().flatten())
        run, at = _numbered(counts)
        text, at = text[run], at + start[run]
        return (anchor[run], hashes[at + (np.cumsum(words) - words)[text]],
                rows.column("id").to_numpy()[text], rows.column("version").to_numpy()[text], at)

    path = scratch_path(spark, "windows")
    texts.join(pieces, ["id", "version"]).mapInArrow(
        _rows(["anchor", "window", "id", "version", "at"], windows),
        "anchor long, window long, id long, version long, at long").write.parquet(path)
    single = spark.read.parquet(path)
    earliest = single.groupBy("anchor", "window").agg(
        F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    again = single.join(earliest.checkpoint(), ["anchor", "window"]).where("id > least").select(
        "id", "version", "at", F.lit(1).cast("long").alias("windows"))
    cuts = whole.union(again).groupBy("id", "version").agg(
        F.collect_list(F.struct("at", "windows")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for value, starts in zip(batch.column("text"), batch.column("cuts")):
                value, count = value.as_py(), 0
                if starts.is_valid:
                    value, count = cut_words(value, length, *(c.to_numpy() for c in starts.values.flatten()))
                kept.append(value)
                removed.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()), pa.array(removed, pa.int64())],
                ["row", "kept", "n_removed"])

    others = F.struct(*[F.col(f"row.`{c}`") for c in columns if c != text] or [F.lit(0)])
    joined = rows.join(cuts, ["id", "version"], "left").select(
        others.alias("row"), "text", "cuts")
    schema = joined.select("row").schema["row"].dataType.simpleString()
    result = joined.mapInArrow(cut, f"row {schema}, kept string, n_removed long")
    return result.select(*[F.col("kept").alias(c) if c == text else F.col(f"row.`{c}`")
                           for c in columns], "n_removed")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the rest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(documents)
    left = words(whole_text(kept["text"]))
    return kept.select(
        "doc_id", (F.size(left) + F.col("n_removed")).alias("n_words"), "n_removed",
        F.sha2(F.array_join(left, " "), 256).alias("kept_sha256"))
