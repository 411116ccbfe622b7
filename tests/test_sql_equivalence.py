"""Every job that has a ``*_SQL`` twin must return the same rows as DuckDB."""

import importlib
import pkgutil

import pytest

import rotaflow.plans as plans
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"rotaflow.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                name = attr[:-4].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out.append((name, fn, getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, duck_views, dataset, name, fn, sql):
    df = fn(spark, data_dir(dataset))
    expected = duck_rows(duck_views(dataset), sql)
    assert_same_rows(spark_rows(df), expected, label=f"{name}@{dataset}")
