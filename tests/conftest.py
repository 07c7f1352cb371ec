"""Shared fixtures: a local Spark session, the test-table folder and a DuckDB comparator."""

from __future__ import annotations

import datetime
import glob
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_root(scale: str) -> str:
    """Folder of one scale of the test tables, e.g. ``sf0.01``."""
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="switchboard-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("switchboard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_query(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table under ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None:
        return "<null>"
    if isinstance(v, float) and math.isnan(v):
        return "<null>"
    if v is pd.NaT or v is pd.NA:
        return "<null>"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return repr(round(float(v), digits) + 0.0)
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_norm_value(x, digits) for x in v) + "]"
    return str(v)


def _normalise(df: pd.DataFrame, columns: list[str], digits: int) -> pd.DataFrame:
    out = pd.DataFrame({c: [_norm_value(v, digits) for v in df[c].astype(object)] for c in columns})
    return out.sort_values(columns).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    """Multiset equality of rows after rounding doubles; column names must match."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    a = _normalise(actual, cols, digits)
    e = _normalise(expected, cols, digits)
    diff = (a != e).any(axis=1)
    assert not diff.any(), pd.concat([a[diff].head(5), e[diff].head(5)], axis=1).to_string()
