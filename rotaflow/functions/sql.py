"""The column functions as SQL functions, for users who write Spark SQL.

``register_sql_functions(spark)`` creates temporary SQL functions in the
session. They are SQL-bodied (no Python at run time), so Catalyst inlines
them like any built-in expression. Each body states the same rules as the
Column function of the same name; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name, parameter list, return type, body.
SQL_FUNCTIONS = [
    ("slugify", "name STRING", "STRING",
     r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
       lower(coalesce(name, '')), '(?U)\\s+', '-'), '[^\\p{L}\\p{N}_-]', ''), '-(ltd|pvt)', ''),
       '-{2,}', '-'), '^-+|-+$', '')"""),
    ("quick_slug", "name STRING", "STRING",
     r"""regexp_replace(lower(name), '^([^ ]*) ', '$1-')"""),
    ("compact_key", "symbol STRING", "STRING",
     r"""lower(regexp_replace(regexp_replace(regexp_replace(symbol, '^([^ ]*) ', '$1'),
       '^([^\\-]*)\\-', '$1'), '^([^&]*)&', '$1'))"""),
    ("week_of_year_monday", "d DATE", "INT",
     "CAST(floor((dayofyear(d) + 6 - weekday(d)) / 7) AS INT)"),
    ("exchange_time", "t TIMESTAMP_NTZ", "TIMESTAMP_NTZ",
     "timestampadd(MINUTE, 330, t)"),
    ("exchange_date", "t TIMESTAMP_NTZ", "DATE",
     "to_date(timestampadd(MINUTE, 330, t))"),
]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions in ``spark``; returns their names."""
    for name, params, returns, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} "
                  f"RETURN {body}")
    return [f[0] for f in SQL_FUNCTIONS]
