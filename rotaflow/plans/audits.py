"""Audit of the joins that the loads rely on, without joining a single row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.sources.tables import Tables

# Left table, partner table and the column that joins them.
RELATIONS = [("equity_bars_1min", "stock_listing", "security_token"),
             ("index_bars_1min", "index_listing", "security_token"),
             ("equity_bars_1d", "stock_listing", "security_code"),
             ("index_bars_1d", "index_listing", "security_code"),
             ("index_listing", "security_master", "security_code"),
             ("security_master", "company_master", "company_code")]


def audit_join(left: DataFrame, right: DataFrame, key: str, relation: str) -> DataFrame:
    """One row: how many left rows a join would lose, and how many it would multiply.

    Both sides are reduced to row counts per key, combined before any shuffle, so a key with very
    many rows costs no more than any other.
    """
    rows = left.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    partners = right.groupBy(key).agg(F.count(F.lit(1)).alias("partners"))
    lost = F.col("partners").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    return rows.join(partners, key, "left").agg(
        F.lit(relation).alias("relation"), total(F.lit(True)).alias("rows"), total(lost).alias("lost_rows"),
        F.count_if(lost).alias("lost_keys"), total(F.col("partners") > 1).alias("multiplied_rows"))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per relation: rows that a load loses for want of a partner, or gets several times."""
    t = Tables(spark, root)

    def left(name: str, key: str) -> DataFrame:
        if name != "index_listing":
            return t(name, key)
        codes = t(name, "security_codes").select(F.explode("security_codes").alias(key))
        return codes.filter(F.col(key).isNotNull())

    return reduce(DataFrame.unionByName, [audit_join(left(name, key), t(partner, key), key, name)
                                          for name, partner, key in RELATIONS])


def _audit_sql(name: str, partner: str, key: str) -> str:
    rows = f"SELECT {key} AS k FROM {name}" if name != "index_listing" else (
        "SELECT * FROM (SELECT unnest(security_codes) AS k FROM index_listing) WHERE k IS NOT NULL")
    return f"""
SELECT '{name}' AS relation, count(*) AS rows, count(*) FILTER (WHERE n = 0) AS lost_rows,
       count(DISTINCT k) FILTER (WHERE n = 0) AS lost_keys, count(*) FILTER (WHERE n > 1) AS multiplied_rows
FROM (SELECT l.k, count(p.{key}) AS n FROM (SELECT k, row_number() OVER () AS i FROM ({rows})) l
      LEFT JOIN {partner} p ON p.{key} = l.k GROUP BY l.i, l.k)
"""


LOAD_AUDIT_SQL = " UNION ALL ".join(_audit_sql(*relation) for relation in RELATIONS)
