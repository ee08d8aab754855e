"""Shared fixtures: a local Spark session in UTC and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from daypanel.session import configure

TABLES = (
    "order_records",
    "inventory_products",
    "customer_accounts",
    "api_responses",
    "inventory_snapshots",
    "order_snapshots",
    "customer_snapshots",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="daypanel-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("daypanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = configure(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="daypanel-run-")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in os.listdir(tables_dir):
        if t.endswith(".parquet"):
            name = t[: -len(".parquet")]
            path = os.path.join(tables_dir, t)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")
