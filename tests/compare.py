"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(records, digits):
    return [tuple(_norm(v, digits) for v in r) for r in records]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, digits=6, label=""):
    a = sorted(rows_of(actual, digits), key=repr)
    e = sorted(rows_of(expected, digits), key=repr)
    assert len(a) == len(e), f"{label}: {len(a)} rows vs {len(e)} expected"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"
