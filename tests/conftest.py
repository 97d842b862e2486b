"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from courtline.session import build_session
from courtline.sources.tables import SCHEMAS

LEAGUE_TABLES = list(SCHEMAS)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    shared = str(tmp_path_factory.mktemp("shared"))
    session = build_session("local[4]", app="courtline-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": shared, "spark.sql.warehouse.dir": f"{shared}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every league table of ``base`` as a view."""
    con = duckdb.connect()
    for name in LEAGUE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    return v


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal as multisets, floats compared to 6 places."""
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    w = Counter(tuple(_norm(v) for v in r) for r in want)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
