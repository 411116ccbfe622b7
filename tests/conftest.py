import os
import tempfile

import pytest

from rotaflow.session import build_session

TABLES = ["equity_bars_1min", "index_bars_1min", "equity_bars_1d", "index_bars_1d",
          "stock_listing", "index_listing", "security_master", "company_master",
          "rotation_requests", "sync_marks"]


def data_dir(name: str) -> str:
    """Folder of one data set below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="rotaflow-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rotaflow-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_views():
    """DuckDB connections with every table of a data set as a view, per data set."""
    import duckdb

    cons = {}

    def get(name: str):
        if name not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(data_dir(name), f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cons[name] = con
        return cons[name]

    yield get
    for con in cons.values():
        con.close()
