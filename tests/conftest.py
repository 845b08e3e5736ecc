"""Shared fixtures: one local Spark session, and the test-table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from starledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app_name="starledger-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starledger-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, dt.datetime):
        return value
    return value


def normalized(rows) -> list[tuple]:
    """Rows as sortable tuples with floats rounded, for order-insensitive comparison."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
