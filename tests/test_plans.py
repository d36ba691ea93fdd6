"""Physical plans: filters and columns reach the scan, no Python in SQL-expressible
queries, and no window over a whole fact table in one partition."""

from __future__ import annotations

import pytest

from pitwall import queries, reference_sql_names

SQL_QUERIES = [n for n in reference_sql_names() if hasattr(queries, n)]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lap_filter_and_columns_reach_the_scan(spark, sf_dir):
    text = plan_text(queries.session_summary(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(lap_time_ms), GreaterThan(lap_time_ms,60000)]" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "speed_i1" not in scan and "compound" not in scan


def test_race_sessions_filter_reaches_the_telemetry_scan(spark, sf_dir):
    text = plan_text(queries.lap_telemetry(spark, sf_dir))
    assert "EqualTo(session_type,R)" in text


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_no_python_and_no_single_partition_window(spark, sf_dir, name):
    text = plan_text(getattr(queries, name)(spark, sf_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


SHUFFLE_BUDGET = {
    # query: most hash-partitioned shuffles over the input rows
    "race_features": 3,        # de-duplication, driver windows, team windows
    "qualifying_features": 4,  # de-duplication, session pole, driver windows, team windows
    "clean_laps": 1,
    "fastest_lap": 1,          # straight partial aggregation per session
    "session_drivers": 1,
    "lap_telemetry": 2,        # chosen keys from laps (then broadcast), distinct samples
}


@pytest.mark.parametrize("name", sorted(SHUFFLE_BUDGET))
def test_shuffle_budget(spark, sf_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(getattr(queries, name)(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") <= SHUFFLE_BUDGET[name], text


def test_entry_features_read_the_results_once(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(queries.race_entry_features(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "race_results.parquet" not in text  # they are settled before the plan starts
