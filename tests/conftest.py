"""Shared fixtures: a local Spark session, the table folders and a DuckDB view of them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallyline.session import build_session

TABLES = ["roster", "landed_files", "service_landed", "service", "expenses", "finance", "vehicles",
          "fleet", "facilities", "issues", "reports", "agency_records", "mode_vehicle_types"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "4"}
    session = build_session("tallyline-tests", master="local[4]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tallyline-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_for():
    cache = {}

    def get(data_dir: str) -> duckdb.DuckDBPyConnection:
        if data_dir not in cache:
            cache[data_dir] = duck(data_dir)
        return cache[data_dir]

    return get
