"""Shared fixtures: one local Spark session and the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from opinio.session import build_session

TABLES = ["comment_messages", "comment_rows", "scored_comments", "training_comments", "brands",
          "sentiment_classes", "model_terms"]


@pytest.fixture(scope="session")
def spark():
    # A local session; without spark.checkpoint.dir, the work folder helper
    # gives it a fresh temporary folder.
    session = build_session("local[4]", "opinio-tests", 8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    yield con
    con.close()
