"""Token ids of a corpus in Parquet files that can be read in part.

Each document is one row with its ids as a list. Ids are stored through a dictionary, since a
vocabulary is small, and the rising columns (document, offset) as differences. Row groups and pages
are kept small and carry their value ranges, so a reader that asks for some documents, for a stretch
of the corpus or for lengths only skips all other data.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rotaflow.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 64 << 10
SEPARATOR = "\0"  # has one id of its own
WORDS_AT_ONCE = 100
TEXTS_AT_ONCE = 1000
KNOWN_WORDS = 1 << 17  # after so many a worker starts anew
AFTER_LETTERS = r"""([A-Za-z])([!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~])"""

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there is no dictionary
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size": PAGE_BYTES,
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#key": "false",
    "parquet.enable.dictionary#offset": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def _word_ids(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Ids of each word.

    Words are encoded by the hundred, as a text in which a separator follows each of them.
    """
    [separator] = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
    found = []
    for first in range(0, len(words), WORDS_AT_ONCE):
        text = f" {SEPARATOR} ".join([*words[first:first + WORDS_AT_ONCE], ""])
        [encoded] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        found.append(np.array(encoded.ids, np.int32))
    ids = np.concatenate([np.empty(0, np.int32), *found])
    ends = np.flatnonzero(ids == separator) - np.arange(len(words))
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids[ids != separator])


class _Encoder:
    """Encoder of one Python worker, which remembers the words that texts repeat."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._tokenizer = Tokenizer.from_str(model)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids = pa.array([[END_OF_DOCUMENT]], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text, followed by the end of the document.

        No token reaches over white space or from a letter to a sign other than an apostrophe, so
        what lies between is encoded on its own, and once for all texts.
        """
        apart = pc.replace_substring_regex(texts.fill_null(""), AFTER_LETTERS, r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        picked = split.flatten().dictionary_encode()
        words, indices = picked.dictionary.to_pylist(), picked.indices.to_numpy()
        places = np.array([self._places.get(word, -1) for word in words], np.int32)
        new = np.flatnonzero(places < 0)
        joined = [at for at in new if SEPARATOR not in words[at]]
        others = [at for at in new if SEPARATOR in words[at]]
        places[joined + others] = len(self._ids) + np.arange(len(new))
        ids = pa.concat_arrays([
            self._ids, _word_ids(self._tokenizer, [words[at] for at in joined]),
            pa.array([self._tokenizer.encode(words[at], add_special_tokens=False).ids
                      for at in others], self._ids.type)])
        ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
        taken = ids.take(pa.array(np.insert(places[indices], ends, 0)))
        text_ends = taken.offsets.to_numpy()[ends + np.arange(1, len(ends) + 1)]
        self._remember(words, places, np.bincount(indices, minlength=len(words)) > 1, ids)
        return pa.ListArray.from_arrays(np.append(0, text_ends).astype(np.int32), taken.values)

    def _remember(self, words: list[str], places: np.ndarray, repeated: np.ndarray,
                  ids: pa.ListArray) -> None:
        first = len(self._ids)
        if first > KNOWN_WORDS:
            return self._forget()
        kept = np.flatnonzero(repeated & (places >= first))
        self._places.update(zip([words[at] for at in kept], range(first, first + len(kept))))
        self._ids = pa.concat_arrays([self._ids, ids.take(pa.array(places[kept]))])


@lru_cache(maxsize=2)
def _encoder(model: str) -> _Encoder:
    return _Encoder(model)


def _encode(model: str, texts: pa.Array) -> pa.ListArray:
    encoder = _encoder(model)
    return pa.concat_arrays([encoder.encode(texts.slice(first, TEXTS_AT_ONCE))
                             for first in range(0, max(1, len(texts)), TEXTS_AT_ONCE)])


def _read_tokenizer(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def word_encoder(spark: SparkSession, path: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to its token ids with the end of the document.

    The tokenizer file is read once and broadcast; a vocabulary has a fixed size. Null counts as an
    empty text. Names of special tokens in a text are ordinary text.
    """
    model = spark.sparkContext.broadcast(_read_tokenizer(path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(model.value, texts)

    return encode.asNondeterministic()  # or Spark encodes again for every use


def _packed(ids: pa.ListArray, width: int) -> pa.Array:
    """Lists as bytes of ``width`` for each id, the highest first, so that they sort like the ids."""
    offsets = ids.offsets.to_numpy() * np.int32(width)
    values = ids.values.to_numpy().astype(f">u{width}")
    return pa.Array.from_buffers(pa.binary(), len(ids), [
        None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _unpacked(packed: pa.Array, width: int) -> pa.ListArray:
    ids = [np.frombuffer(some.as_buffer(), f">u{width}") for some in packed]
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0), *ids]).astype(np.int32))


def write_tokens(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 tokenizer_path: str | None = None) -> None:
    """Encode all texts and write their ids below ``path`` in ascending order of ``key``.

    Null keys come first. Rows that repeat a key are documents of their own, the shorter ones first.
    An empty table gives files without rows. The folder ``parts`` tells where each file of ``ids``
    begins in the corpus.
    """
    spark = documents.sparkSession
    tokenizer = _read_tokenizer(tokenizer_path)
    model = spark.sparkContext.broadcast(tokenizer)
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _packed(_encode(model.value, texts), width)

    def with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add to each document the number of ids that precede it in its file."""
        total = 0
        for batch in batches:
            ids = _unpacked(batch.column("ids"), width)
            ends = ids.offsets.to_numpy().astype(np.int64) + total
            total = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("part"), pa.array(ends[:-1]),
                 pa.array(np.diff(ends)), ids], ["key", "part", "offset", "n_tokens", "token_ids"])

    staged = scratch_path(spark, "token-ids")
    documents.select(documents[f"`{key}`"].alias("key"), encode(documents[f"`{text}`"]).alias(
        "ids")).write.option("parquet.enable.dictionary", "false").parquet(staged)
    encoded = spark.read.parquet(staged)
    order = ["key", F.octet_length("ids")]
    placed = encoded.repartitionByRange(*order).sortWithinPartitions(*order, "ids").select(
        "key", F.spark_partition_id().alias("part"), "ids")
    schema = T.StructType([encoded.schema["key"], *T.StructType.fromDDL(
        "part int, offset long, n_tokens long, token_ids array<int>").fields])
    placed.mapInArrow(with_offsets, schema).write.options(**FILE_OPTIONS).parquet(f"{path}/ids")
    parts = spark.read.parquet(f"{path}/ids").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"),
                 "n").coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``.

    Columns that are not used are not read, and a filter on ``key`` skips the pages without it.
    """
    parts = F.broadcast(spark.read.parquet(f"{path}/parts").drop("n"))  # one row for each file
    return spark.read.parquet(f"{path}/ids").join(parts, "part").select(
        "key", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens", "token_ids")


def read_stretch(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """The ids at the places ``first`` to ``end`` (exclusive) of the corpus, by document.

    Only the files that hold the stretch are read.
    """
    parts = spark.read.parquet(f"{path}/parts").where(
        (F.col("part_start") < end) & (F.col("part_start") + F.col("n") > first))
    files = parts.agg(F.min("part"), F.max("part")).first()
    near = spark.read.parquet(f"{path}/ids").where(
        F.col("part").between(*(-1 if part is None else part for part in files)))
    start = F.col("part_start") + F.col("offset")
    skipped = F.greatest(first - start, F.lit(0))
    taken = F.least(end - start, F.col("n_tokens")) - skipped
    return near.join(F.broadcast(parts), "part").where(taken > 0).select(
        "key", (start + skipped).alias("start"),
        F.slice("token_ids", (skipped + 1).cast("int"), taken.cast("int")).alias("token_ids"))


@F.arrow_udf(returnType=T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of ids as unsigned 32-bit integers in little-endian order."""
    return pa.array([zlib.crc32(some.values.to_numpy().astype("<u4")) for some in ids], pa.int64())


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents and tell from the files where each one's ids are."""
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_tokens(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens",
                                           ids_crc32("token_ids").alias("ids_crc32"))
