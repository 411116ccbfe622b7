"""Result sinks: text matrices, ranked TSV, per-security files and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no",
                line_col: str = "line") -> None:
    """Write ordered text lines as one file (a matrix file is one document)."""
    (lines.repartition(1).sortWithinPartitions(order_col).select(line_col)
     .write.mode("errorifexists").text(path))


def write_ranked_tsv(df: DataFrame, path: str, order_col: str, columns: list[str]) -> None:
    """Tab-separated file without header, rows in ``order_col`` order.

    A global sort range-partitions the rows; the part files, read in name
    order, hold the rows in rank order.
    """
    (df.orderBy(order_col).select(*columns).write.mode("errorifexists")
     .option("sep", "\t").option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_per_key(df: DataFrame, path: str, key: str) -> None:
    """One folder of JSON lines per value of ``key``."""
    df.repartition(key).write.mode("errorifexists").partitionBy(key).json(path)


def write_document(df: DataFrame, path: str) -> None:
    """Write ``df`` as a single JSON-lines file; only the writing itself is one task."""
    df.repartition(1).write.mode("errorifexists").json(path)


TRAIL_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("benchmark", T.StringType()),
    T.StructField("indexdata", T.ArrayType(T.StringType())),
    T.StructField("datalists", T.ArrayType(T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType())))]))),
])


def write_trails_document(trails: DataFrame, series: DataFrame, path: str) -> None:
    """Write the nested rotation document: benchmark, index series, per-symbol trails.

    ``trails``: security_code, data (array of text points); ``series``: one row
    of benchmark and indexdata. The document is one JSON object in one file.
    """
    lists = trails.select(F.sort_array(F.collect_list(F.struct(
        F.col("security_code").alias("symbol"), F.col("data"))))).scalar()
    doc = series.select("benchmark", "indexdata", lists.alias("datalists"))
    doc.coalesce(1).write.mode("errorifexists").json(path)


def read_trails(spark: SparkSession, path: str) -> DataFrame:
    """Read a rotation document into one row per trail point.

    The file is one JSON document (UTF-8, optionally with a byte-order
    mark). Returns benchmark, symbol, point (1-based), date, ratio,
    momentum; fails when a document lacks benchmark, series or trails.
    """
    text = spark.read.text(path, wholetext=True)
    body = F.regexp_replace("value", "^﻿", "")
    docs = text.select(F.from_json(body, TRAIL_DOCUMENT_SCHEMA).alias("d")).select("d.*")
    bad = docs.filter(F.col("benchmark").isNull() | F.col("indexdata").isNull()
                      | F.col("datalists").isNull())
    if bad.limit(1).count():
        raise ValueError(f"rotation document at {path} lacks benchmark, indexdata or datalists")
    items = docs.select("benchmark", F.explode("datalists").alias("s"))
    pts = items.select("benchmark", F.col("s.symbol").alias("symbol"),
                       F.posexplode("s.data").alias("pos", "p"))
    return pts.select("benchmark", "symbol", (F.col("pos") + 1).alias("point"),
                      F.col("p")[0].alias("date"), F.col("p")[1].try_cast("double").alias("ratio"),
                      F.col("p")[2].try_cast("double").alias("momentum"))


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide close-matrix text file back into long form.

    The first line names the columns ('Date' then the security codes); each
    further line is a time followed by one close per column, empty where a
    security had no close yet. Returns security_code, time, close.
    """
    lines = spark.read.text(path).select(F.split("value", ",", -1).alias("f"))
    header = lines.filter(F.col("f")[0] == "Date").select(F.col("f").alias("h"))
    codes = header.select(F.slice("h", 2, F.size("h") - 1)).scalar()
    body = lines.filter(F.col("f")[0] != "Date")
    cells = body.select(F.to_timestamp_ntz(F.col("f")[0]).alias("time"),
                        F.posexplode(F.slice("f", 2, F.size("f") - 1)).alias("pos", "v"))
    return cells.select(F.element_at(codes, F.col("pos") + 1).alias("security_code"), "time",
                        F.when(F.col("v") != "", F.col("v").try_cast("double")).alias("close"))
