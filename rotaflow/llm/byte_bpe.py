"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# How a text is split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Its one look-ahead leaves the last sign of a run of white space to the word after it. Cutting the
# text there beforehand gives the same pieces without the look-ahead, which takes half of the time
# and runs out of stack in very long runs.
_WITHOUT_LOOK_AHEAD = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
# Characters with the Unicode property White_Space, which \s means in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP = re.compile(f"[{_SPACE}]{{2}}")
_SAFE_CUT = re.compile(f"(?<=[{_SPACE}])(?=[{_SPACE}][^{_SPACE}])")

_DECODED_AT_ONCE = 1 << 20


class _Codec:
    """Encoder and decoder of one Python worker."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines())}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=_WITHOUT_LOOK_AHEAD,
                                           mergeable_ranks=ranks, special_tokens={})
        by_rank = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_rank[rank] = token
        self._bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self._lengths = np.array([len(token) for token in by_rank], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def encode(self, text: str) -> list[int]:
        if not _LONG_GAP.search(text):
            return self._encoding.encode_ordinary(text)
        return [rank for part in _SAFE_CUT.split(text)
                for rank in self._encoding.encode_ordinary(part)]

    def decode(self, ids: np.ndarray) -> bytes:
        parts = []
        for first in range(0, len(ids), _DECODED_AT_ONCE):
            some = ids[first:first + _DECODED_AT_ONCE]
            lengths = self._lengths[some]
            ends = np.cumsum(lengths)
            at = np.repeat(self._starts[some] - ends + lengths, lengths)
            parts.append(self._bytes[at + np.arange(len(at))].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> _Codec:
    return _Codec(rank_file)


def _rank_file(rank_path: str | None) -> bytes:
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        return file.read()


def encoder(spark: SparkSession, rank_path: str | None = None) -> Callable[[Column], Column]:
    """A function from a text column to its token ids, an array of int.

    The rank file is read once and broadcast; a vocabulary has a fixed size of about a megabyte.
    Null and empty texts have no ids.
    """
    ranks = spark.sparkContext.broadcast(_rank_file(rank_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        ids = [np.array(codec.encode(text.as_py() or ""), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    # Spark computes a deterministic function again for every use of its result.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, rank_path: str | None = None) -> Callable[[Column], Column]:
    """A function from a column of token ids to the raw bytes they stand for.

    The bytes need not be valid UTF-8 when the ids are a part of a longer text.
    """
    ranks = spark.sparkContext.broadcast(_rank_file(rank_path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        none = np.empty(0, np.int32)
        return pa.array([codec.decode(x.values.to_numpy() if x.is_valid else none) for x in ids],
                        pa.binary())

    return decode


def encode_documents(documents: DataFrame, text: str = "text",
                     rank_path: str | None = None) -> DataFrame:
    """Add the token ids of every whole text as column ``token_ids``, replacing one of that name.

    One narrow pass over the rows: nothing is shuffled, so neither repeated rows nor a hot source
    make a task larger than its part of the input. An empty table stays empty.
    """
    encode = encoder(documents.sparkSession, rank_path)
    return documents.withColumn("token_ids", encode(documents[f"`{text}`"]))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents).select("doc_id", "token_ids")
    decoded = encoded.withColumn("decoded", decoder(spark)(F.col("token_ids")))
    id_list = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(id_list, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
