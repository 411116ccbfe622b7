"""Token files: ids against the tokenizers library, places, partial reads and file layout."""

import glob
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotaflow.llm import token_files
from tests.llm.samples import DOCUMENT, documents, texts


def _ids(rows):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    whole.encode_special_tokens = True
    return [e.ids + [1] for e in whole.encode_batch([t or "" for t in rows], add_special_tokens=False)]


def test_ids_equal_those_of_whole_texts(spark):
    signs = ["a", "É", "Σ", "'s", "'", " ", "  ", "\n", "\t", "　", "\x1c", "\x85", "12", "#",
             "́", "̸", "<", "a,", "Z.", "İ", "中", "각", "ᆨ", "😀", "<|endoftext|>"]
    rng = random.Random(0)
    rows = texts() + ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(2000)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string")
    found = dict(frame.select("i", token_files.word_encoder(spark)("text")).collect())
    assert [found[i] for i in range(len(rows))] == _ids(rows)


def test_files_hold_every_document_in_order(spark, tmp_path):
    rows = [(i * 7 % 400, t, None, None, None) for i, t in enumerate(texts() * 20)]
    spark.createDataFrame(rows, DOCUMENT).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rows, ids = zip(*sorted(zip(rows, _ids([r[1] for r in rows])),
                            key=lambda pair: (pair[0][0], len(pair[1]), pair[1])))
    starts = accumulate(map(len, ids), initial=0)
    expected = [(r[0], start, len(some), zlib.crc32(np.array(some, "<u4").tobytes()))
                for r, start, some in zip(rows, starts, ids)]
    found = token_files.document_token_files(spark, str(tmp_path))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_partial_reads(spark, tmp_path):
    frame = documents(spark).withColumn("key", F.lit("x")).withColumn("part", F.lit("y"))
    token_files.write_tokens(frame, f"{tmp_path}/t")
    rows = token_files.read_tokens(spark, f"{tmp_path}/t").orderBy("start").collect()
    corpus = [i for r in rows for i in r["token_ids"]]
    assert [r["key"] is None for r in rows] == [True] + [False] * (frame.count() - 1)
    assert [r["start"] for r in rows] == list(accumulate([r["n_tokens"] for r in rows[:-1]], initial=0))
    for first, end in ((0, 1), (5, 900), (700, 701), (0, len(corpus)), (len(corpus) - 3, 1 << 40), (9, 9)):
        some = token_files.read_stretch(spark, f"{tmp_path}/t", first, end).orderBy("start").collect()
        assert [i for r in some for i in r["token_ids"]] == corpus[first:end]
        assert not some or some[0]["start"] == first
    token_files.write_tokens(frame.limit(0), f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0
    assert token_files.read_stretch(spark, f"{tmp_path}/none", 0, 9).count() == 0


def test_layout_allows_skipping(spark, tmp_path):
    frame = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", *[F.hex(F.xxhash64("id", F.lit(i))) for i in range(4)]).alias("text"))
    token_files.write_tokens(frame.coalesce(1), f"{tmp_path}/t")
    for file in glob.glob(f"{tmp_path}/t/ids/*.parquet"):
        layout = pq.read_metadata(file)
        group = layout.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert all(c.has_offset_index for c in columns.values()) and columns["key"].has_column_index
        assert "DELTA_BINARY_PACKED" in columns["key"].encodings
        assert "DELTA_BINARY_PACKED" in columns["offset"].encodings
        assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    lengths = token_files.read_tokens(spark, f"{tmp_path}/t").where("key = 77").select("n_tokens")
    plan = lengths._jdf.queryExecution().toString()
    assert "EqualTo(key,77)" in plan and "token_ids" not in plan.split("ReadSchema")[1]


def test_remembered_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)) as file:
        encoder = token_files._Encoder(file.read())
    rng = random.Random(2)
    for _ in range(30):
        rows = [" ".join(rng.choices("the The of a, b.c don't x\0y \0 naïve 12".split(" "), k=20)) + str(
            rng.random()) for _ in range(5)] + [None, ""]
        assert encoder.encode(pa.array(rows, pa.string())).to_pylist() == _ids(rows)
