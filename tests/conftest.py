import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cabstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs that write use the shared checkpoint folder; give the tests one when unset.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="cabstat-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cabstat-test-")


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("trips", "zones", "trip_lines", "trip_reports"):
        path = f"{tables}/{name}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        if os.path.exists(path) or "*" in path:
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con
