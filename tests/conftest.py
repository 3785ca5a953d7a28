"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from capledger.session import local_session

TABLES = ("contracts", "contract_deals", "draft_picks", "schedules", "chart_pages", "contract_positions",
          "draft_positions", "draft_teams", "wins_teams")


def data_dir(name: str) -> str:
    """Folder ``name`` (``sf0.01``, ``odd`` ...) under the test data root."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="capledger-tests")
    yield session


@pytest.fixture(scope="session")
def duck_for():
    connections = {}

    def connect(root: str):
        if root not in connections:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(root, f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            connections[root] = con
        return connections[root]

    return connect


def normalize(value):
    """Plain Python value for comparing Spark and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Rows equal as multisets (or lists when ``ordered``), doubles within 1e-9."""
    a = [normalize(tuple(r)) for r in actual]
    e = [normalize(tuple(r)) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i}: {x} != {y}"
