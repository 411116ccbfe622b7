"""Export jobs checked against their table twins: JSON body, files written, matrix shape."""

import json

from rotaflow.plans import daily, exports
from tests.conftest import data_dir


def test_movers_json_lists_top_movers_in_rank_order(spark):
    root = data_dir("sf0.01")
    body = json.loads(daily.movers_json(spark, root).first()["json"])
    ranked = sorted((r["rank"], r["security_code"], r["change_pct"])
                    for r in daily.top_movers(spark, root).collect())
    assert [(i["security_code"], i["change_pct"]) for i in body] == [(c, v) for _, c, v in ranked]
    values = [i["change_pct"] for i in body]
    assert values == sorted(values, reverse=True)


def test_wide_matrix_lines_have_equal_fields(spark):
    lines = [r["line"] for r in exports.wide_matrix_export(spark, data_dir("odd")).orderBy("line_no").collect()]
    width = len(lines[0].split(","))
    assert lines[0].startswith("Date,999901,")
    assert all(len(line.split(",")) == width for line in lines)
    dates = [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates)


def test_per_symbol_export_round_trip(spark):
    df = exports.per_symbol_export(spark, data_dir("sf0.01"))
    assert df.count() > 0
    assert all(len(point) == 9 for r in df.collect() for point in r["data"])


def test_matrix_file_round_trip(spark):
    from pyspark.sql import functions as F

    from rotaflow.session import scratch_path
    from rotaflow.sources.sinks import read_matrix, write_lines
    lines = exports.matrix_lines(spark, data_dir("sf0.01"))
    path = scratch_path(spark, "matrix")
    write_lines(lines, path)
    back = read_matrix(spark, path)
    cells = [r for line in lines.filter("line_no > 0").collect()
             for r in [line["line"].split(",")]]
    codes = lines.filter("line_no = 0").first()["line"].split(",")[1:]
    expected = [(code, c[0], float(v) if v else None)
                for c in cells for code, v in zip(codes, c[1:])]
    got = [(r.security_code, r.time.strftime("%Y-%m-%d %H:%M:%S"), r.close)
           for r in back.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert back.filter(F.col("security_code").isNull()).count() == 0


def test_jdbc_slices_cover_the_window_without_overlap():
    import datetime as dt

    from rotaflow.sources.jdbc import slice_predicates, time_slices
    end = dt.datetime(2026, 11, 14)
    slices = time_slices(end, 730, 6)
    assert slices[0][1] == end and slices[-1][0] == end - dt.timedelta(days=4380)
    assert all(a[0] == b[1] for a, b in zip(slices, slices[1:]))
    assert slice_predicates("date_time", slices[:1]) == [
        "date_time > '2024-11-14 00:00:00' AND date_time <= '2026-11-14 00:00:00'"]


def test_price_store_rows_are_positive_metadata_prices_in_window(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from rotaflow.plans import reference
    root = data_dir("odd")
    store = exports.price_store_load(spark, root)
    assert store.filter(F.col("close_price") <= 0).count() == 0
    earliest = dt.datetime(2026, 11, 14) - dt.timedelta(days=3650)
    assert store.filter(F.col("created_at") < F.lit(earliest)).count() == 0
    symbols = {r[0] for r in reference.market_metadata(spark, root).select("symbol").collect()}
    got = {r[0] for r in store.select("symbol").distinct().collect()}
    assert got and got <= symbols
    assert {r[0] for r in store.select("source").distinct().collect()} == {"intraday", "eod"}
