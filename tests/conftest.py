"""Shared fixtures: one local Spark session, the data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)

from playlog.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "playlog-tests", shuffle_partitions=8,
                            extra={"spark.sql.session.timeZone": "UTC", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playlog-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="playlog-test-")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable plain values."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def duckdb_rows(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    """Run ``sql`` in an in-process DuckDB with the named tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    try:
        return normalise(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(got, expected, label: str = "") -> None:
    got, expected = normalise(got), normalise(expected)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(expected)} expected; "
                             f"missing e.g. {missing}; unexpected e.g. {extra}")
