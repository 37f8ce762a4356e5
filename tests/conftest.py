"""Shared fixtures: one local Spark session, the table folders and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerlens.session import build_session

TABLES = ["txns", "txn_landing", "experiments", "exp_observations", "exp_looks", "design_grid"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=4, app_name="ledgerlens-tests",
                            extra={"spark.driver.memory": "6g",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Tables with nulls, repeated rows and repeated keys, next to the scale folders."""
    return f"{data_root()}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def canon(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def rows_of(records, digits: int = 6) -> list[tuple]:
    return sorted((tuple(canon(x, digits) for x in r) for r in records), key=repr)


def assert_same_rows(spark_rows, expected_rows, digits: int = 6):
    got, exp = rows_of(spark_rows, digits), rows_of(expected_rows, digits)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if got != exp:
        got_set, exp_set = set(got), set(exp)
        missing = [r for r in exp if r not in got_set][:5]
        extra = [r for r in got if r not in exp_set][:5]
        raise AssertionError(f"missing {missing} extra {extra}")
