"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pitwall.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "pitwall-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_equal(left, right, tol=1e-6):
    """Compare two row lists as multisets with a float tolerance."""
    a = sorted((tuple(norm(v) for v in r) for r in left), key=sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in right), key=sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                if abs(u - v) > tol * max(1.0, abs(u)):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
