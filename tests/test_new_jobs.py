"""Stint pace, lap gaps, result corrections, team odds, back-test and weather jobs on made-up rows."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from pitwall.operators import features, forecast, laps, models
from pitwall.plans import backtest, reports
from pitwall.sources.tables import SCHEMAS

FEW_TREES = models.BoostSettings(trees=3)


def lap(driver, number, ms, stint=1, age=1, compound="SOFT"):
    return (1, 2026, 1, "R", driver, number, ms, compound, age, stint, None, None, None, None, False)


def sample(driver, number, time_ms, distance):
    return (1, 2026, 1, "R", driver, number, time_ms, 200.0, None, 5, 99.0, False, 0, distance)


def test_stint_pace(spark):
    rows = [lap("AAA", 1, None, age=1, compound=None), lap("AAA", 2, 90000, age=2), lap("AAA", 3, 90100, age=3),
            lap("AAA", 4, 90200, age=4), lap("AAA", 4, 90200, age=4), lap("AAA", 5, 60000, age=5, compound="HARD"),
            lap("AAA", 6, 80000, 2, 1, "UNKNOWN"), lap("BBB", 1, None), lap("CCC", 1, 61000, age=3, compound="MED"),
            lap("CCC", 2, 62000, age=3, compound="HARD")]
    got = {(r["driver"], r["stint"]): (r["compound"], r["laps"], r["clean_laps"], r["mean_lap_s"], r["trend_ms_per_lap"])
           for r in laps.stint_pace(spark.createDataFrame(rows, SCHEMAS["laps"])).collect()}
    assert got == {
        ("AAA", 1): ("SOFT", 5, 3, 90.1, 100.0), ("AAA", 2): (None, 1, 1, 80.0, None),
        ("BBB", 1): ("SOFT", 1, 0, None, None), ("CCC", 1): ("HARD", 2, 2, 61.5, None)}


def test_stint_trend_is_the_median_slope(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/laps.parquet")
    clean = laps.clean_laps(table).where("series = 1").collect()
    stints = {}
    for r in clean:
        stints.setdefault((r["year"], r["round"], r["session_type"], r["driver"], r["stint"]), []).append(r)
    checked = 0
    for r in laps.stint_pace(table.where("series = 1")).collect():
        own = stints.get((r["year"], r["round"], r["session_type"], r["driver"], r["stint"]), [])
        slopes = [(b["lap_time_ms"] - a["lap_time_ms"]) / (b["tyre_life"] - a["tyre_life"])
                  for a in own for b in own if b["tyre_life"] > a["tyre_life"]]
        assert r["clean_laps"] == len(own)
        assert r["trend_ms_per_lap"] == (pytest.approx(statistics.median(slopes)) if slopes else None)
        checked += bool(slopes)
    assert checked


def test_lap_time_delta(spark):
    timed = [lap("AAA", 1, 70000), lap("BBB", 1, 69000), lap("BBB", 2, 71000), lap("CCC", 1, 65000)]
    samples = [sample("AAA", 1, t, d) for t, d in ((0, 0.0), (1000, 50.0), (3000, 150.0), (3000, 150.0), (3500, 140.0), (5000, 320.0))]
    samples += [sample("BBB", 2, t, d) for t, d in ((100, 5.0), (2100, 205.0), (2600, 255.0))]
    rows = laps.lap_time_delta(spark.createDataFrame(timed, SCHEMAS["laps"]), spark.createDataFrame(samples, SCHEMAS["telemetry"]))
    got = {(r["driver"], r["distance_m"]): (r["elapsed_ms"], r["gap_ms"]) for r in rows.collect()}
    assert got == {
        ("AAA", 0): (0.0, 0.0), ("AAA", 100): (2000.0, 0.0), ("AAA", 200): (pytest.approx(4000.0), 0.0),
        ("AAA", 300): (pytest.approx(3500 + 160 / 180 * 1500), 0.0),
        ("BBB", 0): (100.0, 100.0), ("BBB", 100): (1050.0, -950.0), ("BBB", 200): (2050.0, pytest.approx(-1950.0))}


def test_constructor_odds_with_one_race_left(spark):
    drivers = [(1, 2026, 1, 1, "AAA", "A", "A", 150.0, 3), (1, 2026, 1, 2, "BBB", "B", "B", 120.0, 0), (1, 2026, 1, 3, None, "C", "B", 100.0, 0)]
    teams = [(1, 2026, 1, 1, "B", 220.0, 0), (1, 2026, 1, 2, "A", 150.0, 3), (1, 2026, 9, 1, "A", 150.0, 3)]
    calendar = [(1, 2026, r, "GP", "Ring", "X", None) for r in (1, 2)]
    rows = forecast.constructor_title_forecast(
        spark.createDataFrame(teams, "series int, year int, round int, position int, constructor string, points double, wins int"),
        spark.createDataFrame(drivers, SCHEMAS["driver_standings"]), spark.createDataFrame(calendar, SCHEMAS["race_calendar"]),
        n=100, sigma=0.0).collect()
    assert {r["constructor"]: (r["wcc_probability"], r["avg_final_points"]) for r in rows} == {"A": (0.0, 176.0), "B": (100.0, 253.0)}


def test_features_before_a_race_ignore_it_and_later_ones(spark, sf_dir):
    results = spark.read.parquet(f"{sf_dir}/race_results.parquet").where("series = 1")
    circuits = spark.read.parquet(f"{sf_dir}/circuits.parquet")
    later = (F.col("year") == 2025) & (F.col("round") >= 5) | (F.col("year") > 2025)
    changed = results.withColumn("position", F.when(later, 21 - F.col("position")).otherwise(F.col("position"))).withColumn(
        "status", F.when(later, F.lit("Engine")).otherwise(F.col("status")))

    def rows(table):
        return sorted(features.features_before_race(table, circuits).where("year = 2025 AND round <= 5").select(
            "round", "driver", *[c for c in features.RACE_FEATURES if c != "round"]).collect(), key=str)

    assert rows(results) == rows(changed) and rows(results)


def test_backtest_counts_hits(spark, sf_dir):
    results = spark.read.parquet(f"{sf_dir}/race_results.parquet").where("series <= 2")
    circuits = spark.read.parquet(f"{sf_dir}/circuits.parquet")
    rows = backtest.podium_backtest(results, circuits, settings=FEW_TREES).collect()
    assert rows and all(0 <= r["model_hits"] <= 3 and 0 <= r["grid_hits"] <= 3 and r["podium_entrants"] <= r["entrants"] for r in rows)
    alone = backtest.podium_backtest(results.where("year = 2026"), circuits).collect()
    assert {r["model_hits"] for r in alone} == {None}
    assert {(r["series"], r["round"]): r["grid_hits"] for r in alone} == {(r["series"], r["round"]): r["grid_hits"] for r in rows}


def test_session_weather_never_multiplies_rows(spark):
    rows = spark.createDataFrame([(1, 2025, r, 0) for r in range(1, 6)], "series int, year int, round int, is_wet int")
    notes = spark.createDataFrame([(1, 1, 2025, 1, " wet "), (1, 1, 2025, 1, " wet "), (2, 1, 2025, 2, "Dry"), (3, 1, 2025, 3, None), (4, 1, 2025, 4, "MIXED")],
                                  SCHEMAS["qualifying_weather"])
    got = {r["round"]: r["is_wet"] for r in reports.with_session_weather(rows, notes).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 1, 5: 0}
