"""Shared fixtures: one local session for the test run and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from persona_spark.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="persona-test-ckpt-")
    s = build_session("local[4]", "persona-spark-tests", shuffle_partitions=8,
                      conf={"spark.checkpoint.dir": checkpoints, "spark.sql.warehouse.dir": checkpoints + "/warehouse"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duckdb_views(folder: str, names):
    """A DuckDB connection with each table of the folder registered as a view."""
    import duckdb
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")
    return con
