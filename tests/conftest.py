"""Shared fixtures: one local Spark session and helpers to compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from friendgraph.session import RECOMMENDED_CONF

INPUT_TABLES = ["friend_links", "friend_removals", "members", "adjacency_lines", "profile_lines", "pair_requests",
                "saved_results"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="friendgraph-tests-")
    builder = (SparkSession.builder.master("local[4]").appName("friendgraph-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for files one test writes."""
    return tempfile.mkdtemp(prefix="friendgraph-test-")


def _normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return _normalise(value.tolist())
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_normalise(v) for v in row) for row in df.collect()), key=repr)


def rows_of_sql(sql: str, data_dir: str, tables=INPUT_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = sorted((tuple(_normalise(v) for v in row) for row in result.fetchall()), key=repr)
    return columns, rows


def assert_same_rows(df, sql: str, data_dir: str):
    columns, expected = rows_of_sql(sql, data_dir)
    assert df.columns == columns
    actual = rows_of_spark(df)
    assert len(actual) == len(expected)
    assert actual == expected
