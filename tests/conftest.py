"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from oddsmith.schemas import TABLES
from oddsmith.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="oddsmith-tests-")
    session = build_session(
        "local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


def duck_over(folder: str):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duck_over(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    return folder


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = duck_over(odd_dir)
    yield con
    con.close()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="oddsmith-case-")
