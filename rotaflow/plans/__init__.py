"""Named jobs over the market tables.

Each job is a function ``(spark, root, **parameters) -> DataFrame`` that
reads the tables below ``root``. Where plain SQL can state the same result,
a module-level ``*_SQL`` constant beside the job holds it; the test suite
runs it on DuckDB over the same Parquet files and compares the answers.
"""
