"""Wrong prices: closes that jump away from their neighbours and come back.

One such price moves twenty rotation points, so bars that carry one are kept out of the stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.functions.times import usable_close
from rotaflow.operators.bars import surrounding_values
from rotaflow.session import scratch_path
from rotaflow.sources.tables import TABLE_COLUMNS, Tables

PRICE_TABLES = ["equity_bars_1d", "index_bars_1d", "equity_bars_1min", "index_bars_1min"]
REACH = 2  # prices on each side that make up the typical price
TOLERANCE = 0.25


def _security(table: str) -> str:
    return TABLE_COLUMNS[table][0]


def prices_of(bars: DataFrame, table: str) -> DataFrame:
    """One price per security and time, with the stretch of time (``segment``) it is judged in.

    A minute table is cut by day and a daily one by year, so that each stretch holds a few hundred
    prices. Of repeated bars the latest arrival counts, then the larger close.
    """
    minutes = "ingested_at" in bars.columns
    arrival = F.col("ingested_at") if minutes else F.lit(None).cast("timestamp_ntz")
    segment = F.date_trunc("day" if minutes else "year", "date_time").cast("timestamp_ntz")
    keyed = bars.filter(usable_close("close")).select(
        F.col(_security(table)).cast("string").alias("security"), segment.alias("segment"), "date_time",
        F.struct(arrival.alias("at"), "close").alias("bar"))
    keys = ["security", "segment"]
    return keyed.repartition(*keys).groupBy(*keys, "date_time").agg(F.max("bar")["close"].alias("close"))


def wrong_prices(prices: DataFrame) -> DataFrame:
    """Prices that differ by more than a quarter from the median of the five around them.

    The first and last two prices of a security have too few neighbours to be judged.
    """
    around = surrounding_values(prices, ["security"], "segment", "date_time", "close", REACH)
    typical = F.when(F.size("around") == 2 * REACH + 1, F.sort_array("around")[REACH])
    return around.withColumn("typical", typical).filter(
        F.abs(F.col("close") - F.col("typical")) > TOLERANCE * F.col("typical")).select(
        "security", "date_time", "close", "typical")


def split_bars(bars: DataFrame, table: str, wrong: DataFrame, path: str) -> None:
    """Write the bars below ``path``: those with a wrong price in ``wrong=true``, others in ``wrong=false``.

    Each folder can be read as a table of its own, with the columns of ``bars``.
    """
    marks = wrong.select(
        F.col("security").alias("_security"), F.col("date_time").alias("_time"),
        F.col("close").alias("_close"), F.lit(True).alias("_wrong"))
    found = ((F.col(_security(table)).cast("string") == F.col("_security"))
             & (F.col("date_time") == F.col("_time")) & (F.col("close") == F.col("_close")))
    bars.join(marks, found, "left").select(
        *bars.columns, F.coalesce("_wrong", F.lit(False)).alias("wrong")).write.partitionBy(
        "wrong").parquet(path)


def price_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Wrong prices of all price tables; their bars go to a quarantine, the others to clean tables."""
    t, path = Tables(spark, root), scratch_path(spark, "quarantine")
    for table in PRICE_TABLES:
        found = wrong_prices(prices_of(t(table), table)).select(F.lit(table).alias("source"), "*")
        found.write.mode("append").parquet(f"{path}/found")
    wrong = spark.read.parquet(f"{path}/found")
    for table in PRICE_TABLES:
        split_bars(t(table), table, wrong.filter(F.col("source") == table), f"{path}/{table}")
    return wrong


PRICE_QUARANTINE_SQL = "WITH b AS (" + " UNION ALL ".join(
    f"""SELECT '{table}' AS source, CAST({_security(table)} AS VARCHAR) AS security, date_time, close,
        {'ingested_at' if table.endswith('1min') else 'NULL'} AS arrival FROM {table}"""
    for table in PRICE_TABLES) + """),
p AS (SELECT source, security, date_time, first(close ORDER BY arrival DESC, close DESC) AS close
      FROM b WHERE close IS NOT NULL AND close <> 0 GROUP BY 1, 2, 3),
m AS (SELECT *, median(close) OVER w AS typical, count(*) OVER w AS n FROM p
      WINDOW w AS (PARTITION BY source, security ORDER BY date_time ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))
SELECT source, security, date_time, close, typical FROM m WHERE n = 5 AND abs(close - typical) > 0.25 * typical
"""
