"""Jobs over reference data: security versions, index lists, metadata, slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rotaflow.functions.text import compact_key, quick_slug as quick_slug_col, slugify
from rotaflow.operators.reference import (EQUITY_TYPE, INDEX_TYPE, constituent_metadata_rows,
                                          current_versions, index_metadata_rows,
                                          market_metadata_rows, readable_type)
from rotaflow.session import scratch_path
from rotaflow.sources import stores
from rotaflow.sources.tables import Tables

DEFAULT_URL_BASE = "https://example.invalid/stocks/"


def latest_security_version(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every security: values at its latest modification time."""
    return current_versions(Tables(spark, root)("security_master")).select(
        "security_code", "modified_date", "ticker", "company_code", "security_type_code")


_VERSIONS_SQL = """
v AS (
  SELECT DISTINCT * FROM security_master
  QUALIFY row_number() OVER (PARTITION BY security_code
     ORDER BY modified_date DESC, ticker DESC NULLS LAST, company_code DESC NULLS LAST,
              security_type_code DESC NULLS LAST) = 1)
"""

LATEST_SECURITY_VERSION_SQL = "WITH " + _VERSIONS_SQL + """
SELECT security_code, modified_date, ticker, company_code, security_type_code FROM v
"""


def type_filter(spark: SparkSession, root: str) -> DataFrame:
    """Securities whose current type reads as 5 (equity) or 26 (index) and have a ticker."""
    v = current_versions(Tables(spark, root)("security_master"))
    typed = v.select("security_code", "ticker",
                     readable_type("security_type_code").alias("security_type_code"))
    return typed.filter(F.col("security_type_code").isin(EQUITY_TYPE, INDEX_TYPE)
                        & F.col("ticker").isNotNull())


TYPE_FILTER_SQL = "WITH " + _VERSIONS_SQL + """
SELECT security_code, ticker, TRY_CAST(trim(security_type_code) AS INTEGER) AS security_type_code
FROM v WHERE TRY_CAST(trim(security_type_code) AS INTEGER) IN (5, 26) AND ticker IS NOT NULL
"""


def constituent_codes(indices: DataFrame) -> DataFrame:
    """Distinct non-null codes of all index constituent lists."""
    return (indices.select(F.explode("security_codes").alias("security_code"))
            .filter(F.col("security_code").isNotNull()).distinct())


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` with its watermark in a fresh folder; return it read back."""
    from rotaflow.plans.refdata import publish_table
    return publish_table(spark, df, scratch_path(spark, "reference"), scratch_path(spark, "marks"),
                         name)


def index_constituents(spark: SparkSession, root: str) -> DataFrame:
    """Distinct constituent security codes over all indices, written as indices_stocks."""
    codes = constituent_codes(Tables(spark, root)("index_listing", "security_codes"))
    return _published(spark, codes, "indices_stocks")


INDEX_CONSTITUENTS_SQL = """
SELECT DISTINCT c AS security_code FROM (SELECT unnest(security_codes) AS c FROM index_listing)
WHERE c IS NOT NULL
"""


def constituent_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata row per index constituent position, joined to its current version and company."""
    t = Tables(spark, root)
    return constituent_metadata_rows(t("index_listing"), t("security_master"), t("company_master"))


_CONSTITUENT_SQL = """
p AS (
  SELECT z[1] AS symbol, z[2] AS security_code
  FROM (SELECT unnest(list_zip(coalesce(stocks, []::VARCHAR[]),
                               coalesce(security_codes, []::VARCHAR[]))) AS z
        FROM index_listing)),
cm AS (SELECT c.company_name AS name, p.security_code, v.ticker, p.symbol, v.security_type_code,
              v.company_code, c.company_name AS meaningful_name
       FROM p LEFT JOIN v USING (security_code) LEFT JOIN company_master c
         ON c.company_code = v.company_code)
"""

CONSTITUENT_METADATA_SQL = "WITH " + _VERSIONS_SQL + "," + _CONSTITUENT_SQL + "SELECT * FROM cm"


def index_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows for indices whose trimmed ticker matches a type 5/26 security record."""
    t = Tables(spark, root)
    return index_metadata_rows(t("index_listing"), t("security_master"))


_INDEX_META_SQL = """
vt AS (
  SELECT DISTINCT * FROM security_master WHERE ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker
     ORDER BY modified_date DESC, security_code DESC NULLS LAST, company_code DESC NULLS LAST,
              security_type_code DESC NULLS LAST) = 1),
im AS (SELECT i.company_name AS name, vt.security_code, trim(i.ticker) AS ticker, i.symbol,
              vt.security_type_code, vt.company_code, i.company_name AS meaningful_name
       FROM index_listing i JOIN vt ON trim(i.ticker) = vt.ticker
       WHERE i.ticker IS NOT NULL AND TRY_CAST(trim(vt.security_type_code) AS INTEGER) IN (5, 26))
"""

INDEX_METADATA_SQL = "WITH " + _INDEX_META_SQL + "SELECT * FROM im"


def market_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Constituent and index metadata stacked, slugged, one row per security code.

    Written as the market_metadata table with its watermark; returned as read back.
    """
    t = Tables(spark, root)
    rows = market_metadata_rows(t("index_listing"), t("security_master"), t("company_master"))
    return _published(spark, rows, "market_metadata")


def insert_index_names(spark: SparkSession, store: str, names: DataFrame) -> int:
    """Insert the index ``names`` that the stored companies lack; returns how many there were.

    Stored rows are not written again, and a second run inserts nothing.
    """
    known = stores.read_store(spark, store).select("name").distinct()
    staged = scratch_path(spark, "index_names")  # read back, or the append would change its own input
    absent = names.filter("name IS NOT NULL").select("name").distinct().join(known, "name", "left_anti")
    absent.withColumn("from", F.lit("index")).write.parquet(staged)
    new = spark.read.parquet(staged)
    count = new.count()
    if count:
        stores.append_to_current(new, store)
    return count


def append_index_names(spark: SparkSession, root: str) -> DataFrame:
    """Companies table plus every index name that is not already a company name."""
    t = Tables(spark, root)
    store = scratch_path(spark, "companies")
    stores.write_version(t("company_master", "company_name").select(
        F.col("company_name").alias("name"), F.lit("company").alias("from")), store)
    insert_index_names(spark, store, t("index_listing", "company_name").withColumnRenamed(
        "company_name", "name"))
    return stores.read_store(spark, store)


APPEND_INDEX_NAMES_SQL = """
SELECT company_name AS name, 'company' AS "from" FROM company_master
UNION ALL
SELECT DISTINCT company_name, 'index' FROM index_listing
WHERE company_name NOT IN (SELECT company_name FROM company_master WHERE company_name IS NOT NULL)
"""


def company_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Web slug of every company name; companies and indices both get it as a column ``slug``."""
    t = Tables(spark, root)
    slug = slugify("company_name")
    _published(spark, t("index_listing").withColumn("slug", slug), "indices")
    companies = _published(spark, t("company_master").withColumn("slug", slug), "companies")
    return companies.select("company_code", "company_name", "slug")


COMPANY_SLUGS_SQL = r"""
SELECT company_code, company_name,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    lower(coalesce(company_name, '')), '\s+', '-', 'g'), '[^\p{L}\p{N}_-]', '', 'g'),
    '-(ltd|pvt)', '', 'g'), '-{2,}', '-', 'g'), '^-+|-+$', '', 'g') AS slug
FROM company_master
"""


def quick_slug(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case company name with only its first space turned into '-'."""
    c = Tables(spark, root)("company_master", "company_code", "company_name")
    return c.select("company_code", "company_name", quick_slug_col("company_name").alias("slug"))


QUICK_SLUG_SQL = """
SELECT company_code, company_name, regexp_replace(lower(company_name), ' ', '-') AS slug
FROM company_master
"""


def compact_slug(spark: SparkSession, root: str) -> DataFrame:
    """Compact symbol key: first space, hyphen and ampersand removed, lower-cased."""
    s = Tables(spark, root)("stock_listing", "security_token", "symbol")
    return s.select("security_token", "symbol", compact_key("symbol").alias("compact"))


COMPACT_SLUG_SQL = """
SELECT security_token, symbol,
       lower(regexp_replace(regexp_replace(regexp_replace(symbol, ' ', ''), '-', ''), '&', ''))
         AS compact
FROM stock_listing
"""


def listing_urls(spark: SparkSession, root: str, base_url: str = DEFAULT_URL_BASE,
                 special_slug: str | None = None) -> DataFrame:
    """Page URL and display name of each listed stock, from its slug or its symbol."""
    s = Tables(spark, root)("stock_listing", "security_token", "symbol", "company_name")
    slug = quick_slug_col("company_name")
    special = slug == F.lit(special_slug) if special_slug is not None else F.lit(False)
    url = F.when(special | slug.isNull(), F.concat(F.lit(base_url), F.col("symbol"))).otherwise(
        F.concat(F.lit(base_url), slug))
    name = F.when(special, F.regexp_replace(F.lower("symbol"), "^([^ ]*) ", "$1_")).otherwise(
        F.col("company_name"))
    return s.select("security_token", "symbol", url.alias("url"), name.alias("display_name"))


LISTING_URLS_SQL = """
SELECT security_token, symbol,
       'https://example.invalid/stocks/' ||
         coalesce(regexp_replace(lower(company_name), ' ', '-'), symbol) AS url,
       company_name AS display_name
FROM stock_listing
"""

MARKET_METADATA_SQL = ("WITH " + _VERSIONS_SQL + "," + _CONSTITUENT_SQL + "," + _INDEX_META_SQL
                       + """,
st AS (SELECT *, regexp_replace(lower(name), ' ', '-') AS slug FROM cm
       UNION ALL SELECT *, regexp_replace(lower(name), ' ', '-') FROM im),
sc AS (SELECT *, (CASE WHEN coalesce(name, '') <> '' THEN 1 ELSE 0 END
   + CASE WHEN coalesce(security_code, '') <> '' THEN 1 ELSE 0 END
   + CASE WHEN coalesce(ticker, '') <> '' THEN 1 ELSE 0 END
   + CASE WHEN coalesce(symbol, '') <> '' THEN 1 ELSE 0 END
   + CASE WHEN coalesce(security_type_code, '') <> '' THEN 1 ELSE 0 END
   + CASE WHEN coalesce(company_code, '') <> '' THEN 1 ELSE 0 END
   + CASE WHEN coalesce(meaningful_name, '') <> '' THEN 1 ELSE 0 END) AS filled FROM st)
SELECT name, security_code, ticker, symbol, security_type_code, company_code, meaningful_name, slug
FROM sc QUALIFY row_number() OVER (PARTITION BY security_code ORDER BY filled DESC,
  name DESC NULLS LAST, ticker DESC NULLS LAST, symbol DESC NULLS LAST,
  security_type_code DESC NULLS LAST, company_code DESC NULLS LAST,
  meaningful_name DESC NULLS LAST, slug DESC NULLS LAST) = 1
""")
