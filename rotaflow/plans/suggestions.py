"""Which listed symbol was probably meant by a symbol that no listing knows."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rotaflow.plans.requests import _REQUEST_SYMBOLS_SQL, request_symbols
from rotaflow.sources.tables import Tables

RULES = ["case", "ticker", "typo"]  # the first rule that finds a listed symbol decides


def fold_case(c: str) -> Column:
    """Text with the letters A to Z in lower case and all others as they are."""
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def _per_position(text: Column, change, last: Column) -> Column:
    """``change(i)`` for every position from 1 to ``last``; no values for shorter texts."""
    return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), change)).otherwise(
        F.array().cast("array<string>"))


def edit_keys(text: Column, listed: bool) -> Column:
    """Keys that an unknown and a listed text share exactly when one edit makes them equal.

    Each kind of edit has its own keys, so equal keys need no further comparison:
    ``=`` a whole text, ``-`` a text that lacks a character, ``n?`` a text without its n-th character.
    """
    length = F.length(text)

    def without(i: Column) -> Column:
        return F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))

    def swapped(i: Column) -> Column:
        return F.concat(F.lit("="), F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, F.lit(1)),
                        F.substr(text, i, F.lit(1)), F.substr(text, i + 2))

    replaced = _per_position(text, lambda i: F.concat(i.cast("string"), F.lit("?"), without(i)), length)
    removed = _per_position(text, lambda i: F.concat(F.lit("-" if listed else "="), without(i)), length)
    whole = F.array(F.concat(F.lit("=" if listed else "-"), text))
    keys = [replaced, removed, whole] + ([] if listed else [_per_position(text, swapped, length - 1)])
    return F.array_distinct(F.concat(*keys))


def suggest(unknown: DataFrame, listed: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``reason`` and ``suggestion`` to every row of ``unknown`` (a unique ``symbol`` each).

    ``listed``: security_code, symbol. ``versions``: security_code, ticker, all versions. Every rule
    is a join on equal keys; of several listed symbols the smallest is suggested.
    """
    asked = unknown.select("symbol", fold_case("symbol").alias("folded"))
    names = listed.select("security_code", F.col("symbol").alias("suggestion"),
                          fold_case("symbol").alias("folded")).distinct()
    tickers = versions.select("security_code", fold_case("ticker").alias("folded")).distinct()
    found = {
        "case": asked.join(names, "folded"),
        "ticker": asked.join(tickers, "folded").join(names.drop("folded"), "security_code"),
        "typo": asked.select("symbol", F.explode(edit_keys(F.col("folded"), False)).alias("key")).join(
            names.select("suggestion", F.explode(edit_keys(F.col("folded"), True)).alias("key")), "key"),
    }
    ranked = [found[rule].select("symbol", F.struct(F.lit(i).alias("rule"), "suggestion").alias("match"))
              for i, rule in enumerate(RULES)]
    best = ranked[0].unionByName(ranked[1]).unionByName(ranked[2]).groupBy("symbol").agg(
        F.min("match").alias("match"))
    reason = F.get(F.array(*map(F.lit, RULES)), F.col("match.rule"))
    return unknown.join(best, "symbol", "left").select(
        *unknown.columns, reason.alias("reason"), F.col("match.suggestion").alias("suggestion"))


def symbol_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Unknown symbols of all requests, how many requests name them, and what was probably meant."""
    t = Tables(spark, root)
    unknown = request_symbols(spark, root).filter(~F.col("known")).groupBy("symbol").agg(
        F.count("*").alias("requests"))
    listed = t("stock_listing", "security_code", "symbol").unionByName(
        t("index_listing", "security_code", "symbol"))
    return suggest(unknown, listed, t("security_master", "security_code", "ticker"))


def _folded_sql(column: str) -> str:
    return f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"


SYMBOL_SUGGESTIONS_SQL = "WITH " + _REQUEST_SYMBOLS_SQL + f""",
l AS (SELECT security_code, symbol FROM stock_listing UNION SELECT security_code, symbol FROM index_listing),
u AS (SELECT symbol, count(*) AS requests FROM rs WHERE symbol NOT IN (SELECT symbol FROM l) GROUP BY 1),
f AS (
  SELECT u.symbol, 1 AS rule, 'case' AS reason, l.symbol AS suggestion
  FROM u JOIN l ON {_folded_sql('u.symbol')} = {_folded_sql('l.symbol')}
  UNION ALL SELECT u.symbol, 2, 'ticker', l.symbol FROM u
  JOIN security_master m ON {_folded_sql('u.symbol')} = {_folded_sql('m.ticker')} JOIN l USING (security_code)
  UNION ALL SELECT u.symbol, 3, 'typo', l.symbol
  FROM u JOIN l ON damerau_levenshtein({_folded_sql('u.symbol')}, {_folded_sql('l.symbol')}) = 1),
b AS (SELECT symbol, first(reason ORDER BY rule, suggestion) AS reason,
        first(suggestion ORDER BY rule, suggestion) AS suggestion FROM f GROUP BY 1)
SELECT u.symbol, u.requests, b.reason, b.suggestion FROM u LEFT JOIN b USING (symbol)
"""
