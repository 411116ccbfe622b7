"""Reference-data operators: current security versions, constituents, metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rotaflow.functions.text import quick_slug

METADATA_COLUMNS = ["name", "security_code", "ticker", "symbol", "security_type_code",
                    "company_code", "meaningful_name"]
# Security type codes kept in market metadata: 5 equity, 26 index.
EQUITY_TYPE = 5
INDEX_TYPE = 26


def readable_type(c) -> Column:
    """Security type text trimmed and read as an integer; null when unreadable."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast("int")


def current_versions(master: DataFrame, key: str = "security_code") -> DataFrame:
    """One row per ``key``: the version with the latest modified_date.

    When several versions share that date the largest (ticker, company_code,
    type) wins, so all values come from one row and the pick is repeatable.
    Exact repeated rows count once by construction.
    """
    fields = [c for c in ["security_code", "ticker", "company_code", "security_type_code"]
              if c != key]
    latest = F.max(F.struct("modified_date", *fields)).alias("_v")
    return master.groupBy(key).agg(latest).select(
        key, "_v.modified_date", *[f"_v.{c}" for c in fields])


def constituent_pairs(indices: DataFrame) -> DataFrame:
    """Every (symbol, security_code) position of the index constituent lists.

    Lists are paired by position; a shorter list leaves nulls for the
    missing partners; a null list counts as empty.
    """
    empty = F.array().cast("array<string>")
    zipped = F.arrays_zip(F.coalesce("stocks", empty).alias("symbol"),
                          F.coalesce("security_codes", empty).alias("security_code"))
    return indices.select(F.explode(zipped).alias("_p")).select(
        F.col("_p.symbol").alias("symbol"), F.col("_p.security_code").alias("security_code"))


def constituent_metadata_rows(indices: DataFrame, master: DataFrame,
                              companies: DataFrame) -> DataFrame:
    pairs = constituent_pairs(indices)
    versions = current_versions(master).select("security_code", "ticker", "company_code",
                                               "security_type_code")
    names = companies.select("company_code", "company_name")
    joined = pairs.join(versions, "security_code", "left").join(names, "company_code", "left")
    return joined.select(F.col("company_name").alias("name"), "security_code", "ticker", "symbol",
                         "security_type_code", "company_code",
                         F.col("company_name").alias("meaningful_name"))


def index_metadata_rows(indices: DataFrame, master: DataFrame) -> DataFrame:
    by_ticker = current_versions(master.filter(F.col("ticker").isNotNull()), key="ticker")
    idx = (indices.filter(F.col("ticker").isNotNull())
           .select(F.trim("ticker").alias("ticker"), F.col("symbol"),
                   F.col("company_name").alias("name")))
    joined = idx.join(by_ticker, "ticker", "inner").filter(
        readable_type("security_type_code").isin(EQUITY_TYPE, INDEX_TYPE))
    return joined.select("name", "security_code", "ticker", "symbol", "security_type_code",
                         "company_code", F.col("name").alias("meaningful_name"))


def filled_fields(cols: list[str]) -> Column:
    """Number of non-null, non-empty text fields among ``cols``."""
    return sum((F.when(F.coalesce(F.col(c), F.lit("")) != "", 1).otherwise(0) for c in cols),
               F.lit(0))


def one_row_per_code(rows: DataFrame) -> DataFrame:
    """Keep one metadata row per security_code, preferring rows with more filled fields."""
    pick = F.max(F.struct(filled_fields(METADATA_COLUMNS).alias("_filled"),
                          *[F.col(c) for c in METADATA_COLUMNS if c != "security_code"],
                          F.col("slug"))).alias("_m")
    return rows.groupBy("security_code").agg(pick).select(
        "_m.name", "security_code", "_m.ticker", "_m.symbol", "_m.security_type_code",
        "_m.company_code", "_m.meaningful_name", "_m.slug")


def market_metadata_rows(indices: DataFrame, master: DataFrame, companies: DataFrame) -> DataFrame:
    stacked = constituent_metadata_rows(indices, master, companies).unionByName(
        index_metadata_rows(indices, master))
    return one_row_per_code(stacked.withColumn("slug", quick_slug("name")))


def append_missing_names(companies: DataFrame, indices: DataFrame) -> DataFrame:
    """Company names plus each distinct index name not already a company name."""
    names = companies.select(F.col("company_name").alias("name"))
    extra = (indices.select(F.col("company_name").alias("name")).distinct()
             .join(names.filter(F.col("name").isNotNull()).distinct(), "name", "left_anti"))
    return (names.withColumn("from", F.lit("company"))
            .unionByName(extra.withColumn("from", F.lit("index"))))


def with_default_identity(df: DataFrame) -> DataFrame:
    """Fill identity columns a price frame lacks from its symbol.

    security_code, ticker and name default to the symbol; slug defaults to
    the quick slug of the name. Columns that exist are kept as they are.
    """
    out = df
    for col in ("security_code", "ticker", "name"):
        if col not in out.columns:
            out = out.withColumn(col, F.col("symbol"))
    if "slug" not in out.columns:
        out = out.withColumn("slug", quick_slug("name"))
    return out
