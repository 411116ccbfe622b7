"""Export jobs: metadata header, wide matrix file, per-security files, price store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.functions.text import plain_decimal
from rotaflow.functions.times import days_before, raw_window_superset, to_local_time, ts_lit
from rotaflow.operators.bars import daily_closes
from rotaflow.operators.grid import forward_fill
from rotaflow.operators.ranking import global_position
from rotaflow.operators.reference import market_metadata_rows
from rotaflow.plans.loads import eod_backfill_rows, intraday_backfill_rows
from rotaflow.plans.reference import DEFAULT_URL_BASE, MARKET_METADATA_SQL
from rotaflow.plans.responses import complete_points, trails_by_security
from rotaflow.plans.rotation import rotation_daily
from rotaflow.session import scratch_path
from rotaflow.sources import sinks
from rotaflow.sources.tables import Tables


def _members(t: Tables, index_code: str) -> DataFrame:
    """Distinct non-null constituent codes of one index."""
    return (t("index_listing", "security_code", "security_codes")
            .filter(F.col("security_code") == index_code)
            .select(F.explode("security_codes").alias("security_code"))
            .filter(F.col("security_code").isNotNull()).distinct())


def metadata_header(spark: SparkSession, root: str, index_code: str = "999901",
                    base_url: str = DEFAULT_URL_BASE) -> DataFrame:
    """Transposed header of an index universe: Ticker, Name and URL per symbol.

    The index's own symbol comes first (position 0), then its constituent
    symbols in code-point order. The symbol list comes from the index's
    own list column, so it is bounded by the index definition.
    """
    t = Tables(spark, root)
    idx = t("index_listing", "security_code", "symbol", "company_name", "stocks").filter(
        F.col("security_code") == index_code)
    own_symbol = idx.select(F.min("symbol")).scalar()
    index_name = idx.select(F.max("company_name")).scalar()
    members = (idx.select(F.explode("stocks").alias("symbol")).filter(F.col("symbol").isNotNull())
               .distinct())
    axis = members.select(F.sort_array(F.collect_list("symbol"))).scalar()
    stocks = (members.select("symbol", F.array_position(axis, F.col("symbol")).cast("int")
                             .alias("position"))
              .unionByName(spark.range(1).select(own_symbol.alias("symbol"), F.lit(0).alias("position"))
                           .filter(F.col("symbol").isNotNull())))
    names = t("stock_listing", "symbol", "company_name").groupBy("symbol").agg(
        F.max("company_name").alias("sname"), F.lit(True).alias("listed"))
    rows = stocks.join(names, "symbol", "left").withColumn("iname", index_name)
    # A listed stock without a name has none; only symbols without a listing show the index's.
    name = F.when(F.col("listed"), F.col("sname")).otherwise(F.col("iname"))
    fields = F.array(
        F.struct(F.lit("Ticker").alias("field"), F.col("symbol").alias("value")),
        F.struct(F.lit("Name").alias("field"), name.alias("value")),
        F.struct(F.lit("URL").alias("field"), F.concat(F.lit(base_url), "symbol").alias("value")))
    return rows.select("position", "symbol", F.explode(fields).alias("f")).select(
        "position", "symbol", "f.field", "f.value")


def matrix_lines(spark: SparkSession, root: str, index_code: str = "999901",
                 as_of: str = "2026-11-14 00:00:00", days: int = 365) -> DataFrame:
    """Lines of the date-by-security close matrix of an index universe.

    Columns: the index, then its constituents in code-point order. Closes
    are filled forward in long form, partitioned by security; a line is
    assembled per date from that date's cells (one per column).
    """
    t = Tables(spark, root)
    r = ts_lit(as_of)
    members = _members(t, index_code)
    axis = members.select(F.sort_array(F.collect_list("security_code"))).scalar()
    columns = (members.select("security_code",
                              F.array_position(axis, F.col("security_code")).cast("int").alias("col"))
               .unionByName(spark.range(1).select(F.lit(index_code).alias("security_code"),
                                                  F.lit(0).alias("col"))))
    scan = raw_window_superset("date_time", as_of, days)
    stock_closes = daily_closes(
        t("equity_bars_1d", "security_code", "date_time", "close").filter(scan)
        .join(members, "security_code", "left_semi"), skip_zero=False)
    index_closes = daily_closes(t("index_bars_1d", "security_code", "date_time", "close")
                                .filter((F.col("security_code") == index_code) & scan),
                                skip_zero=False)
    day_ts = F.col("day").cast("timestamp_ntz")
    closes = (stock_closes.unionByName(index_closes)
              .filter((day_ts > days_before(r, days)) & (day_ts <= r)))
    dates = closes.select("day").distinct()
    date_axis = dates.select(F.sort_array(F.collect_list("day"))).scalar()
    grid = (columns.select("security_code", "col", F.explode(date_axis).alias("day"))
            .join(closes, ["security_code", "day"], "left"))
    grid = forward_fill(grid, "security_code", "day", "close")
    cells = grid.select("day", "col", F.coalesce(plain_decimal("close"), F.lit("")).alias("v"))
    body = cells.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("col", "v"))).alias("_c"))
    body = body.select("day", F.concat_ws(",", F.date_format(F.col("day").cast("timestamp_ntz"),
                                                             "yyyy-MM-dd HH:mm:ss"),
                                          F.transform("_c", lambda c: c["v"])).alias("line"))
    numbered = global_position(body.withColumn("_d", F.unix_date("day")), "_d", [],
                               descending=False, out="line_no")
    header = spark.range(1).select(F.lit(0).alias("line_no"), F.concat_ws(
        ",", F.array_insert(F.concat(F.array(F.lit(index_code)), axis), 1, F.lit("Date")))
        .alias("line"))
    return header.unionByName(numbered.select("line_no", "line"))


def wide_matrix_export(spark: SparkSession, root: str, index_code: str = "999901",
                       as_of: str = "2026-11-14 00:00:00", days: int = 365) -> DataFrame:
    """Write the forward-filled close matrix of an index universe as one CSV text file.

    Fails when the matrix has no dates or the index has no close in the
    window, and when any line has a different number of fields.
    """
    # Checked, written and returned: computed once, kept in the checkpoint folder.
    lines = matrix_lines(spark, root, index_code, as_of, days).checkpoint()
    check = lines.agg(F.count(F.lit(1)).alias("n"),
                      F.min(F.size(F.split("line", ",", -1))).alias("lo"),
                      F.max(F.size(F.split("line", ",", -1))).alias("hi"),
                      F.count_if((F.col("line_no") > 0)
                                 & (F.split("line", ",", -1)[1] != "")).alias("bench")).first()
    if check["n"] <= 1:
        raise ValueError("the close matrix is empty")
    if check["bench"] == 0:
        raise ValueError(f"benchmark column {index_code} has no closes")
    if check["lo"] != check["hi"]:
        raise ValueError("matrix lines have different field counts")
    sinks.write_lines(lines, scratch_path(spark, "wide_matrix"))
    return lines


def per_symbol_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each stock's rotation trail to its own folder plus one combined file.

    Returns the combined file read back: one row per stock and its points.
    """
    trails = trails_by_security(complete_points(rotation_daily(spark, root)), "day", "yyyy-MM-dd")
    base = scratch_path(spark, "trails")
    sinks.write_per_key(trails, f"{base}/by_symbol", "security_code")
    sinks.write_document(trails, f"{base}/all")
    return spark.read.schema("security_code string, data array<array<string>>").json(f"{base}/all")


def price_store_load(spark: SparkSession, root: str, as_of: str = "2026-11-14 00:00:00",
                     days: int = 3650, intraday_as_of: str = "2026-11-13 15:30:00") -> DataFrame:
    """Price snapshot: positive prices of metadata symbols from both stores, with names.

    Intraday rows keep their exchange-clock times; end-of-day rows are
    relabelled from UTC to the exchange clock once. Rows older than
    ``days`` before ``as_of`` are left out.
    """
    t = Tables(spark, root)
    intraday = intraday_backfill_rows(t, intraday_as_of).select(
        "symbol", "created_at", F.col("current_price").alias("close_price"),
        F.lit("intraday").alias("source"))
    eod = eod_backfill_rows(t, as_of).select(
        "symbol", to_local_time("created_at").alias("created_at"), "close_price",
        F.lit("eod").alias("source"))
    r = ts_lit(as_of)
    prices = intraday.unionByName(eod).filter(
        (F.col("close_price") > 0) & (F.col("created_at") >= days_before(r, days)))
    meta = market_metadata_rows(t("index_listing"), t("security_master"), t("company_master"))
    names = (meta.filter(F.col("symbol").isNotNull()).groupBy("symbol")
             .agg(F.max(F.struct("name", "security_code", "ticker", "slug")).alias("_m"))
             .select("symbol", "_m.name", "_m.security_code", "_m.ticker", "_m.slug"))
    return prices.join(names, "symbol").select(
        "symbol", "created_at", "close_price", "source", "name", "security_code", "ticker", "slug")


def reference_data_load(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Daily rebuild of the reference tables; returns the market metadata written."""
    from rotaflow.plans.refdata import load_reference_data
    from rotaflow.sources import stores
    target, marks = scratch_path(spark, "reference"), scratch_path(spark, "marks")
    stores.write_version(Tables(spark, root)("sync_marks"), marks)
    load_reference_data(spark, root, target, marks, force=force)
    return stores.read_store(spark, f"{target}/market_metadata")


METADATA_HEADER_SQL = """
WITH i AS (SELECT * FROM index_listing WHERE security_code = '999901'),
m AS (SELECT DISTINCT unnest(stocks) AS symbol FROM i),
s AS (SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) AS INT) AS position FROM m
      WHERE symbol IS NOT NULL
      UNION ALL SELECT min(symbol), 0 FROM i),
n AS (SELECT symbol, max(company_name) AS sname, true AS listed FROM stock_listing GROUP BY 1),
r AS (SELECT s.position, s.symbol, CASE WHEN listed THEN n.sname ELSE (SELECT max(company_name) FROM i) END AS nm
      FROM s LEFT JOIN n USING (symbol))
SELECT position, symbol, 'Ticker' AS field, symbol AS value FROM r
UNION ALL SELECT position, symbol, 'Name', nm FROM r
UNION ALL SELECT position, symbol, 'URL', 'https://example.invalid/stocks/' || symbol FROM r
"""


WIDE_MATRIX_EXPORT_SQL = """
WITH m AS (SELECT DISTINCT c FROM (SELECT unnest(security_codes) AS c FROM index_listing
                                   WHERE security_code = '999901') WHERE c IS NOT NULL),
cols AS (SELECT c AS security_code, CAST(row_number() OVER (ORDER BY c) AS INT) AS col FROM m
         UNION ALL SELECT '999901', 0),
cl AS (
  SELECT security_code, CAST(date_time + INTERVAL 330 MINUTE AS DATE) AS day,
         first(close ORDER BY date_time DESC, close DESC) AS close
  FROM (SELECT security_code, date_time, close FROM equity_bars_1d
        WHERE security_code IN (SELECT c FROM m)
        UNION ALL SELECT security_code, date_time, close FROM index_bars_1d
        WHERE security_code = '999901')
  WHERE close IS NOT NULL GROUP BY 1, 2),
w AS (SELECT * FROM cl WHERE CAST(day AS TIMESTAMP) > TIMESTAMP '2026-11-14' - INTERVAL 365 DAY
        AND CAST(day AS TIMESTAMP) <= TIMESTAMP '2026-11-14'),
d AS (SELECT DISTINCT day FROM w),
g AS (SELECT cols.security_code, cols.col, d.day FROM cols, d),
f AS (SELECT g.*, last_value(w.close IGNORE NULLS) OVER (PARTITION BY g.security_code
        ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
      FROM g LEFT JOIN w USING (security_code, day)),
lines AS (SELECT day, strftime(CAST(day AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') || ',' ||
            string_agg(coalesce(CAST(v AS VARCHAR), ''), ',' ORDER BY col) AS line
          FROM f GROUP BY day)
SELECT 0 AS line_no, 'Date,' || (SELECT string_agg(security_code, ',' ORDER BY col) FROM cols)
  AS line
UNION ALL SELECT CAST(row_number() OVER (ORDER BY day) AS INT), line FROM lines
"""

# The rebuild returns the market metadata table it writes.
REFERENCE_DATA_LOAD_SQL = MARKET_METADATA_SQL
