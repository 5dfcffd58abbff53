"""Shared fixtures: a local Spark session and DuckDB views over the stored tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from starflux.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")
ODD = os.path.join(DATA_DIR, "odd")
TABLES = ("curve_points", "upload_files", "koi_catalog", "target_products", "target_pixels",
          "lookup_requests", "detectors")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starflux-tests-")
    session = build_session("local[4]", "starflux-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_views(SF)


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views(ODD)
