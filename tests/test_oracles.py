"""Each query with a reference SQL statement returns what DuckDB returns on it."""

from __future__ import annotations

import os

import pytest

from pitwall import queries, reference_sql_names
from tests.conftest import rows_equal
from tests.oracle import duck_rows

NAMES = [n for n in reference_sql_names() if hasattr(queries, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    df = getattr(queries, name)(spark, base)
    cols, expected = duck_rows(base, name)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why
