"""Manifest digests against a plain tree that is built level by level."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from rotaflow.llm import dataset_manifest as merkle
from tests.llm.samples import DOCUMENT, texts

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, columns=COLUMNS):
    return _h("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}"
                      for c in columns))


def _climb(nodes):
    """Root of the nodes, and for each one its siblings and places from level to level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, n in zip(paths, at):
            run = runs[n // 8]
            path.append((n % 8, run[:n % 8] + run[n % 8 + 1:]))
        nodes, at = [_h("".join(run)) for run in runs], [n // 8 for n in at]
    return nodes[0], paths


def _fold(node, path):
    for place, others in path:
        node = _h("".join(others[:place]) + node + "".join(others[place:]))
    return node


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {}
    for lang in order:
        members = sorted(groups[lang], key=lambda r: r["doc_id"])
        inner[lang] = members, *_climb([_leaf(r) for r in members])
    root, outer = _climb([inner[lang][1] for lang in order])
    for lang, above in zip(order, outer):
        members, subroot, paths = inner[lang]
        for row, path in zip(members, paths):
            path = path + above
            read = dict(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and row["text"] is not None:
                read["text"] = "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])
            folded = _fold(_leaf(read), path)
            yield (row["doc_id"], _leaf(row), subroot, root,
                   _h("".join("".join(others) for _, others in path)), folded, folded == root)


def _rows(sizes):
    rng, bodies = random.Random(5), texts()
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rng.shuffle(langs)
    return [dict(zip(["doc_id", "text", "lang", "source", "n_chars"],
                     (i * 3, rng.choice([*bodies, f"Text {i}", f"text {i}"]), lang,
                      rng.choice([None, "", "é", "web"]), rng.choice([None, i]))))
            for i, lang in enumerate(langs)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "é": 8, "z": 65},
                                   {"en": 700, None: 513, **{f"l{i}": 2 for i in range(9)}}])
def test_manifest_equals_a_tree_built_level_by_level(spark, tmp_path, sizes):
    rows = _rows(sizes)
    spark.createDataFrame([tuple(r.values()) for r in rows], DOCUMENT).repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == sorted(_expected(rows))


def test_odd_tables(spark):
    names = "id string, root string, witness int, digest string"
    frame = spark.createDataFrame([(None, "a", 1, None), ("x", "a", 1, None), ("x", "a", 1, None),
                                   ("x", None, None, "b")], names)
    found = merkle.manifest(frame, frame.columns, "id", "root", keep=["digest"])
    assert found.columns == ["id", "leaf", "subroot", "root", "witness", "digest"]
    assert sorted(map(str, found.select("digest").toPandas()["digest"])) == ["None"] * 3 + ["b"]
    assert found.where(merkle.folded_root(F.col("leaf"), F.col("witness")) != F.col("root")).count() == 0
    assert found.select("root").distinct().count() == 1
    assert merkle.manifest(frame.limit(0), frame.columns, "id", "root").count() == 0
