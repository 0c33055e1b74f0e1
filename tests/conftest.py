"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the sf0.001, sf0.01 and sf0.1 data folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest

from riverbed.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "riverbed-tests", shuffle_partitions=8,
                            conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riverbed-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def normalize(v):
    """A comparable, hashable form of a collected value (structs and maps as sorted items)."""
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _key(row):
    def one(x):
        if x is None:
            return (2, 0.0, "")
        if isinstance(x, (int, float, decimal.Decimal)) and not isinstance(x, bool):
            return (0, float(x), "")
        return (1, 0.0, str(x))
    return tuple(one(x) for x in row)


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples, for order-free comparison."""
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=_key)
