"""Hard negatives against a plain double loop over all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from rotaflow.llm import hard_negatives as mining

VECTORS = "vec_id long, embedding array<float>, label int, row string"


def _expected(rows, positives=5, negatives=3):
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, v) in known.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other)
                        for i, (other, w) in known.items() if i != anchor and len(w) == len(v))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found.update((anchor, positive, rank, i, -score, -s)
                         for rank, (s, i, _) in enumerate(fit[:negatives], 1))
    return found


def _rows():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in centres[i % 4]], rng.randrange(3), "x")
            for i in range(300)]
    rows += [(300 + i, rows[i][1], rows[i + 1][2], "copy") for i in range(40)]  # ties
    return [(i, v and [float(np.float32(x)) for x in v], label, r) for i, v, label, r in rows] + [
        (400, None, 1, None), (401, [0.5] * 19 + [None], 1, None), (405, [0.5] * 20, None, None),
        (406, [float("nan")] * 20, 1, None), (410, [float("inf")] * 20, 1, None),
        (None, [0.5] * 20, 1, None), (415, [0.5] * 3, 1, None), (416, [0.5] * 3, 1, None),
        (417, [0.4] * 3, 2, None), (420, [], 1, None), (425, [0.0] * 20, 2, None)]


def test_negatives_equal_those_of_a_double_loop(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 50)
    rows = _rows()
    frame = spark.createDataFrame([*rows, rows[0], rows[5]], VECTORS)
    found = mining.hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                             "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows)
    assert mining.hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_blocks_meet_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK_ROWS", 50)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        found = mining.hard_negatives(spark.createDataFrame(_rows(), VECTORS), F.col("vec_id") % 5 == 0)
        assert {tuple(r) for r in found.collect()} == _expected(_rows())
    finally:
        spark.conf.set(merging, before)


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for width, top in ((1, 1), (8, 300), (13, 40_000), (64, 1 << 22)):
        rows = rng.integers(-top, top + 1, (60, width))
        found = mining.inner_products(mining.subset_sums(rows[:9]), mining.bit_planes(rows))
        assert (found == rows @ rows[:9].T).all()


def test_registered_parameters(spark, tmp_path):
    rows = [(i, [float(np.float32(math.sin(i * k))) for k in range(1, 9)], i % 3, "x")
            for i in range(160)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {tuple(r) for r in mining.embedding_hard_negatives(spark, str(tmp_path)).collect()}
    moved = [(i, v, (label + 1) % 10 if i % 7 == 0 else label, r) for i, v, label, r in rows]
    assert found == {r for r in _expected(moved) if r[0] % 50 == 0} and found


def test_large_components_take_part(spark):
    rng = random.Random(8)
    sizes = [1, 1, 1, 300, 70_000, 2e6]
    rows = [(i, [float(np.float32(rng.gauss(0.3, 1) * sizes[i % 6])) for _ in range(12)],
             rng.randrange(3), "x") for i in range(120)]
    found = mining.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == _expected(rows)


def test_scores_beyond_64_bits_stay_in_order():
    anchors = np.array([[2.0 ** 70, 3.0], [1.0, -5.0]])
    rows = np.array([[2.0 ** 70, 1.0], [-2.0 ** 40, 0.0], [0.0, 7.0], [2.0 ** 62, 2.0 ** 60]])
    found = mining.all_scores(anchors, rows, mining.bit_planes(mining.wrapped(rows)))
    exact = [[sum(int(x) * int(y) for x, y in zip(a, b)) for a in anchors] for b in rows]
    assert found.tolist() == [[max(-mining.BEYOND, min(mining.BEYOND, x)) for x in r] for r in exact]
