"""Run a query's reference SQL with DuckDB over the same stored tables."""

from __future__ import annotations

import os

import duckdb

from pitwall import reference_sql
from pitwall.sources.tables import SCHEMAS, table_path


def duck_rows(base_dir: str, name: str, sql: str | None = None):
    sql = sql or reference_sql(name)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = table_path(base_dir, table)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]
