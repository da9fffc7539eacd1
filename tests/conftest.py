"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    folder = tempfile.mkdtemp(prefix="kiln-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("kiln-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", folder)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def sf(data_dir: str, scale: str) -> str:
    return os.path.join(data_dir, scale)


def normalise(value, digits: int = 6):
    """A comparable form of one result value: floats rounded to significant digits,
    timestamps without zone, containers element-wise."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return normalise(float(value), digits)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    return value


def rows_of(records, digits: int = 6):
    return sorted((tuple(normalise(v, digits) for v in r) for r in records), key=repr)


def duck_rows(folder: str, sql: str):
    """Run SQL in DuckDB with every table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got_records, want_records, rel: float = 1e-9):
    """Order-insensitive row comparison with a relative tolerance on floats."""
    got = [tuple(normalise(v, 17) for v in r) for r in got_records]
    want = [tuple(normalise(v, 17) for v in r) for r in want_records]
    assert len(got) == len(want)
    def key(r):
        return repr(tuple(normalise(v, 4) if isinstance(v, float) else v for v in r))

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), (g, w)
