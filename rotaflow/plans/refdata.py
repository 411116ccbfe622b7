"""The daily rebuild of all reference tables.

Tables are rebuilt in dependency order - indices, companies (slugged, with
index names appended), stocks, index constituents, market metadata - each
as a new store version, and each gets its watermark recorded afterwards.
A table is skipped when it exists and its watermark says it is fresh,
unless forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.functions.text import slugify
from rotaflow.functions.times import ts_lit
from rotaflow.operators.reference import append_missing_names, market_metadata_rows
from rotaflow.sources import stores
from rotaflow.sources.tables import Tables

REFERENCE_TABLES = ["indices", "companies", "stocks", "indices_stocks", "market_metadata"]


def reference_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reference tables built from the listing and master tables."""
    from rotaflow.plans.reference import constituent_codes
    t = Tables(spark, root)
    indices = t("index_listing", "security_code", F.col("company_name").alias("name"), "symbol")
    companies = append_missing_names(t("company_master", "company_name"),
                                     t("index_listing", "company_name")).select("name")
    stocks = t("stock_listing", "company_name", "security_code")
    constituents = constituent_codes(t("index_listing", "security_codes"))
    metadata = market_metadata_rows(t("index_listing"), t("security_master"), t("company_master"))
    return {
        "indices": indices.withColumn("slug", slugify("name")),
        "companies": companies.withColumn("slug", slugify("name")),
        "stocks": stocks,
        "indices_stocks": constituents,
        "market_metadata": metadata,
    }


def needs_rebuild(marks: DataFrame, table: str, force: bool) -> bool:
    mark, flagged = stores.mark_of(marks, table)
    return force or mark is None or bool(flagged)


def load_reference_data(spark: SparkSession, root: str, target: str, marks: str,
                        force: bool = False, load_time: str | None = None) -> list[str]:
    """Rebuild the reference tables below ``target``; returns the tables rebuilt.

    These tables carry no created or updated columns, so each mark is the
    load time with a forced full refresh next time, as the mark rule says.
    """
    current = stores.read_marks(spark, marks)
    rebuilt = []
    for name, df in reference_tables(spark, root).items():
        missing = stores.current_version(spark, f"{target}/{name}") is None
        if not (missing or needs_rebuild(current, name, force)):
            continue
        stores.write_version(df, f"{target}/{name}")
        rebuilt.append(name)
    if rebuilt:
        when = ts_lit(load_time) if load_time else F.current_timestamp().cast("timestamp_ntz")
        new = spark.createDataFrame([(n,) for n in rebuilt], "table_name string").select(
            "table_name", when.alias("updated_at"), F.lit(True).alias("full_refresh_required"))
        stores.upsert_marks(spark, marks, new)
    return rebuilt


def publish_table(spark: SparkSession, df: DataFrame, target: str, marks: str, name: str,
                  load_time: str | None = None) -> DataFrame:
    """Write one reference table as a new version and record its watermark; returns it read back."""
    stores.write_version(df, f"{target}/{name}")
    when = ts_lit(load_time) if load_time else F.current_timestamp().cast("timestamp_ntz")
    stores.upsert_marks(spark, marks, spark.createDataFrame([(name,)], "table_name string").select(
        "table_name", when.alias("updated_at"), F.lit(True).alias("full_refresh_required")))
    return stores.read_store(spark, f"{target}/{name}")
