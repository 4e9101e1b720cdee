"""Shared fixtures: one local session, the test data folder and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import local_session

TABLES = ("access_log", "flight_feed", "flights", "invoice_lines", "order_lines", "products", "survey_responses")


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, 4, "quarry-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.read_parquet(f"{sf001}/{t}.parquet").create_view(t)
    return con


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quarry-test-")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (2, v.isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    if isinstance(v, int):
        return (1, float(v)) if abs(v) < 2**53 else (1, v)
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (1, round(float(v), 6))
    return (4, str(v))


def same_rows(got, expected) -> bool:
    """Order-insensitive comparison with floats to 6 places."""
    def norm(rows):
        return sorted(tuple(_norm(x) for x in r) for r in rows)

    return norm(got) == norm(expected)
