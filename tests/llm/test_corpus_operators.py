"""Operators that compare documents or vectors with each other, against brute force."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rotaflow.llm import (importance_resampling, mixing, near_duplicates, repeated_passages,
                          sharding, similar_vectors)
from rotaflow.llm.grouped import whole_groups
from rotaflow.llm.word_hashes import word_hashes, word_hashes_of_all
from rotaflow.session import scratch_path
from tests.llm.samples import documents, words

WORD = re.compile("[^\x20\x09-\x0d]+")


def _components(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _shingles(text, length):
    found = WORD.findall((text or "").replace("É", "É").lower())
    if 0 < len(found) < length:
        return {tuple(found)}
    return {tuple(found[i:i + length]) for i in range(len(found) - length + 1)}


def test_near_duplicates(spark):
    docs = documents(spark)
    rows = [(r["doc_id"], _shingles(r["text"], 4)) for r in docs.collect()]
    pairs = [(a, b) for (a, s), (b, t) in itertools.combinations(rows, 2)
             if None not in (a, b) and s and t and 100 * len(s & t) >= 80 * len(s | t)]
    root = _components(pairs, {a for a, _ in rows if a is not None})
    found = near_duplicates.near_duplicates(docs, shingle=4)
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        (a, len(s), root.get(a)) for a, s in rows)
    kept = near_duplicates.without_near_duplicates(docs, shingle=4)
    assert kept.columns == docs.columns
    assert Counter(r[0] for r in kept.select("doc_id").collect()) == Counter(
        {a for a, _ in rows if a is not None and a == root[a]}) + Counter(
        a for a, _ in rows if a is None)


def test_one_row_of_a_repeated_id_is_kept(spark):
    rows = [(1, "a b c d e f", "x")] * 500 + [(1, "a b c d e f", "y"), (1, None, "z"), (2, "g h", "x"),
                                              (3, "a b c d e f", "x"), (None, "i", "x"), (None, "i", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = near_duplicates.without_near_duplicates(docs)
    assert Counter(tuple(r) for r in kept.collect()) == Counter(
        [(1, "a b c d e f", "y"), (2, "g h", "x"), (None, "i", "x"), (None, "i", "x")])


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 400)
    base = words(9, 100)
    rows = [(i, " ".join([*base[:i], "edit", *base[i + 1:]])) for i in range(30)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_repeated_passages(spark):
    docs = documents(spark)
    rows = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in docs.collect()]
    first = {}
    for key, found in rows:
        for i in range(len(found) - 49 if key is not None else 0):
            window = tuple(found[i:i + 50])
            first[window] = min(key, first.get(window, key))
    expected = Counter()
    for key, found in rows:
        gone = {i + j for i in range(len(found) - 49) for j in range(50)
                if key is not None and first[tuple(found[i:i + 50])] < key}
        left = " ".join(w for i, w in enumerate(found) if i not in gone)
        expected[key, len(gone), hashlib.sha256(left.encode()).hexdigest()] += 1
    kept = repeated_passages.remove_repeated_passages(docs)
    assert kept.columns == [*docs.columns, "n_removed"]
    assert Counter((r["doc_id"], r["n_removed"], hashlib.sha256(
        " ".join(WORD.findall(r["text"] or "")).encode()).hexdigest()) for r in kept.collect()) == expected
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_hashed_together_keep_their_own_windows():
    base = words(4, 400)
    texts = [b"", b"one", " ".join(base[:49]).encode(), " ".join(base).encode() * 40, b" \n ",
             b"x" * 70_000 + b" y", " ".join(base[100:]).encode(), b" "]
    hashes, counts = word_hashes_of_all(texts)
    assert hashes.tolist() == [h for t in texts for h in word_hashes(t).tolist()]
    assert counts.tolist() == [len(t.split()) for t in texts]
    together = repeated_passages.anchored_runs(texts, 50)
    single = [(i, *run) for i, t in enumerate(texts)
              for run in zip(*(c.tolist() for c in repeated_passages.anchored_runs([t], 50)[1:]))]
    assert list(zip(*(c.tolist() for c in together))) == single
    assert sum(together[4]) == sum(max(0, len(t.split()) - 49) for t in texts)


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((4, 16))
    vectors = [*(centre[i % 4] + 0.07 * rng.standard_normal(16) for i in range(40)),
               *rng.standard_normal((40, 16))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(90, None), (91, []), (92, [0.0] * 16), (93, [None, *[1.0] * 15]),
           (94, [float("nan")] * 16), (95, [1.0, 2.0]), (96, [float("inf")] * 16)]
    rows += [rows[50], (51, rows[0][1])]
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    close = units @ units.T >= 0.95
    np.fill_diagonal(close, False)
    pairs = [(rows[a][0], rows[b][0]) for a, b in np.argwhere(close)]
    root = _components(pairs, {i for i, _ in rows})
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = similar_vectors.similar_vectors(frame, recall=0.999)
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        [(i, int(n), root[i]) for (i, _), n in zip(rows, close.sum(1))] + [(i, 0, i) for i, _ in odd])
    assert similar_vectors.similar_vectors(frame.limit(0)).count() == 0


def test_many_groups_of_vectors_are_compared_at_once(monkeypatch):
    monkeypatch.setattr(similar_vectors, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(5)
    group = np.sort(rng.integers(0, 12, 90))
    units = rng.standard_normal((3, 8))[rng.integers(0, 3, 90)] + 0.15 * rng.standard_normal((90, 8))
    units /= np.linalg.norm(units, axis=1)[:, None]
    side = np.where(group % 2, -1, rng.integers(0, 2, 90))
    close = (units @ units.T >= 0.95) & (group[:, None] == group) & (
        (side[:, None] < 0) | (side[:, None] != side))
    np.fill_diagonal(close, False)
    links, root = similar_vectors.linked_vectors(
        units, np.searchsorted(group, group, "right"), side, 0.95, 2.0, 0)
    assert links.tolist() == close.sum(1).tolist() and links.any()
    expected = _components([tuple(pair) for pair in np.argwhere(close)], range(90))
    assert root.tolist() == [expected[i] for i in range(90)]
    batches = pa.table({"group": group}).to_batches(max_chunksize=7)
    tables = [t.column("group").to_pylist() for t in whole_groups(batches, "group")]
    assert sum(tables, []) == group.tolist()
    assert all(one[-1] != other[0] for one, other in itertools.pairwise(tables))


def test_links_of_repeated_vectors_count_once_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "GROUP_VECTORS", 4)
    rows = [(1, [1.0, 2.0, 3.0])] * 6 + [(i, [1.0, 2.0, 3.0 + i / 1000]) for i in range(2, 12)]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert Counter(tuple(r) for r in found.collect()) == Counter((i, 15, 1) for i, _ in rows)


def test_cuts_have_the_smallest_capacity():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 8))]
        shards = rng.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cut), (*cut, len(sizes))))
                   for cut in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        cuts = sharding.cut_points(sizes, shards)
        assert len(cuts) == shards - 1 and cuts == sorted(cuts)
        assert best == sharding.smallest_capacity(sizes, shards) == max(
            sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))


def test_shards(spark):
    rows = [(i, " ".join(words(i % 300, 5 + i % 11)), "old") for i in range(400)] + [(5, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.shard_documents(docs, 4, slices=8).collect()
    shards, size, slots = defaultdict(set), Counter(), defaultdict(list)
    for row in found:
        shards[row["text"] or ""].add(row["shard"])
        size[row["shard"]] += len((row["text"] or "").encode()) + 1
        slots[row["shard"]].append(row["slot"])
    assert len(found) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert sorted(size) == [0, 1, 2, 3] and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_mixture(spark):
    rows = [(i, "a b c d", "big") for i in range(800)] + [
        (1000 + i, "a b c d", "small") for i in range(100)] + [(2000, "a b", None), (2001, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, max_repeats=3.0)
    times = Counter(r["doc_id"] for r in found.collect())
    assert set(times) == {r[0] for r in rows} and max(times.values()) <= 3
    assert times[2000] == 3 and all(times[i] == 1 for i in range(800))
    flat = mixing.mix_sources(docs.where("source in ('big', 'small')"), entropy=1.0, tokens=1600)
    sizes = {r["source"]: r["count"] for r in flat.groupBy("source").count().collect()}
    assert sizes == {"big": 200, "small": 200}
    assert mixing.mix_sources(docs.limit(0), max_repeats=2.0).count() == 0


def test_every_block_of_a_mixture_has_its_own_order(spark):
    docs = spark.createDataFrame([(i, "small" if i < 12 else "big", "a b c d") for i in range(1200)],
                                 "doc_id long, source string, text string")
    orders = {}
    for r in mixing.mix_sources(docs, max_repeats=3.0).where("source = 'small'").orderBy("position").collect():
        orders.setdefault(r["block"], []).append(r["doc_id"])
    assert len(orders) == 3 == len(set(map(tuple, orders.values())))
    assert all(sorted(order) == list(range(12)) for order in orders.values())


def test_resampling_prefers_documents_like_the_good_ones(spark):
    rng = random.Random(5)
    good, bad = words(11, 300), words(12, 300)
    rows = [(i, " ".join(rng.choices(good if i % 4 else bad, k=50))) for i in range(400)]
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    found = {r["doc_id"]: r["kept"] for r in importance_resampling.resample(docs, known, 0.7).collect()}
    held_out = [found[i] == bool(i % 4) for i in range(100, 400)]
    assert len(found) == len(rows) and sum(held_out) >= 0.9 * len(held_out)
    assert importance_resampling.resample(docs.limit(0), known, 0.5).count() == 0


def test_toxic_documents_do_not_fill_the_share(spark):
    rng = random.Random(8)
    # Made-up words and labels: six in ten are good, two toxic but well written, two bad.
    kinds = [(words(13, 300), 1, 0)] * 6 + [(words(14, 300), 1, 1)] * 2 + [(words(15, 300), 0, 0)] * 2
    rows = [(i, " ".join(rng.choices(kinds[i % 10][0], k=50)), *kinds[i % 10][1:]) for i in range(600)]
    root = scratch_path(spark, "t-labels")
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    frame.select("doc_id", "text").write.parquet(f"{root}/documents.parquet")
    frame.where("doc_id < 300").drop("text").write.parquet(f"{root}/labels.parquet")
    kept = [r["doc_id"] for r in importance_resampling.document_resampling(spark, root).where(
        "kept and doc_id >= 300").collect()]
    assert len(kept) >= 170 and sum(i % 10 in (6, 7) for i in kept) <= 6


def test_kth_largest(spark):
    values = [random.Random(6).gauss(0, 5) for _ in range(500)] + [3.0] * 50
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 77, 200, 550):
        assert importance_resampling.kth_largest(frame, "v", k) == sorted(values, reverse=True)[k - 1]
    assert importance_resampling.kth_largest(frame.where(F.lit(False)), "v", 1) is None
