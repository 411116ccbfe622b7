"""Looking ahead from rotation points, comparing answers and judging joins, against plain Python."""

from collections import Counter

from rotaflow.plans import audits, responses, signals
from rotaflow.plans.rotation import rotation_daily
from tests.conftest import data_dir


def test_excess_returns_equal_a_plain_loop(spark):
    rotation = rotation_daily(spark, data_dir("sf0.001"), days=200)
    stocks = {}
    for r in rotation.orderBy("day").collect():
        stocks.setdefault(r["security_code"], []).append(r)
    expected = {(code, now["day"], h): 100 * (later["close"] / now["close"]
                                              - later["benchmark_close"] / now["benchmark_close"])
                for code, rows in stocks.items() for h in (2, 21) for now, later in zip(rows, rows[h:])
                if now["quadrant"]}
    found = signals.excess_returns(rotation, [2, 21]).collect()
    assert len(found) == len(expected)
    assert all(abs(expected[r["security_code"], r["day"], r["horizon"]] - r["excess"]) < 1e-9 for r in found)


def test_join_audit_equals_a_plain_count(spark):
    left = [1, 1, 1, 2, 3, 3, None, 5]
    right = Counter([1, 1, 3, 4, None])
    frames = [spark.createDataFrame([(k,) for k in rows], "k int") for rows in (left, right.elements())]
    assert tuple(audits.audit_join(*frames, "k", "x").first()) == ("x", 8, 3, 3, 3)
    assert tuple(audits.audit_join(frames[0].limit(0), frames[1], "k", "x").first()) == ("x", 0, 0, 0, 0)


def test_answers_are_compared_by_item(spark):
    def answer(series, changes):
        rows = [("indexdata", str(i), v) for i, v in enumerate(series)]
        return spark.createDataFrame(rows + [("change_data", c, v) for c, v in changes.items()],
                                     "part string, item string, value double")

    first, second = answer([1.0, 2.0, 3.0], {"a": 1.0, "b": 2.0}), answer([1.0, 2.5], {"b": 2.0, "c": 4.0})
    assert responses.diff_answers(first, first).count() == 0
    assert {tuple(r) for r in responses.diff_answers(first, second).collect()} == {
        ("indexdata", "1", "differs", 2.0, 2.5), ("indexdata", "2", "missing", 3.0, None),
        ("change_data", "a", "missing", 1.0, None), ("change_data", "c", "extra", None, 4.0)}
    other = responses.answer_diff(spark, data_dir("sf0.001"), second=("999902", "2026-11-14"))
    assert tuple(other.filter("part = 'benchmark'").first()) == ("benchmark", "benchmark", "differs", None, None)
