"""Queries on a few made-up rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import entries, features, laps, models, profiles, standings
from pitwall.sources.tables import SCHEMAS
from tests.test_new_jobs import lap, sample


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def result(rnd, driver, team, grid, position, status="Finished", circuit="Ring", year=2026):
    return (1, year, rnd, f"GP{rnd}", circuit, driver, team, grid, position, 0.0, status, 50)


def standing(rnd, position, driver, points, team="T", year=2026):
    return (1, year, rnd, position, driver, f"{driver} Name", team, points, 0)


def entrant(code, order, team="T", rookie=False, new=False):
    return (1, code, f"{code} Full", team, "#000000", order, order, rookie, new, True)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def session_laps(spark):
    return table(spark, "laps", lap("BBB", 1, 70000), lap("BBB", 2, 72000), lap("AAA", 2, 70000), lap("AAA", 2, 70000),
                 lap("AAA", 3, 80000), lap("CCC", 1, None), lap("CCC", 2, 60000))


def test_lap_summaries(session_laps):
    assert rows(laps.session_summary(session_laps), "clean_laps", "drivers", "best_lap_s") == [(4, 2, 70.0)]
    assert rows(laps.session_drivers(session_laps), "driver") == [("AAA",), ("BBB",), ("CCC",)]
    assert rows(laps.fastest_lap(session_laps), "driver", "lap_number", "lap_time_s") == [("AAA", 2, 70.0)]
    assert rows(laps.pace_top10(session_laps), "rank", "driver", "mean_lap_s", "laps") == [(1, "BBB", 71.0, 2), (2, "AAA", 75.0, 2)]
    assert rows(laps.pace_top10(session_laps, top=1), "driver") == [("BBB",)]


def test_telemetry_of_the_fastest_race_lap(spark, session_laps):
    samples = table(spark, "telemetry", sample("BBB", 1, 0, 0.0), sample("BBB", 1, 0, 0.0), sample("BBB", 2, 0, 0.0), sample("CCC", 2, 9, 1.0))
    assert rows(laps.lap_telemetry(session_laps, samples), "driver", "lap_number") == [("BBB", 1), ("CCC", 2)]
    assert rows(laps.lap_telemetry(session_laps, samples, lap_number=2), "driver") == [("BBB",), ("CCC",)]


def test_labels_and_team_and_circuit_means(spark):
    results = table(spark, "race_results", result(1, "AAA", "T", 2, 1), result(1, "AAA", "T", 2, 1), result(1, "BBB", "T", 1, 11),
                    result(2, "AAA", "T", 1, 4, "Engine"), result(2, None, "T", 3, 2), result(2, "CCC", "U", None, 2))
    assert rows(features.result_labels(results), "round", "driver", "won", "podium", "points_scored", "positions_gained", "dnf") == [
        (1, "AAA", 1, 1, 25, 1, 0), (1, "BBB", 0, 0, 0, -10, 0), (2, "AAA", 0, 0, 12, -3, 1)]
    assert rows(features.driver_circuit_avg(results), "round", "driver", "circuit_avg_pos") == [(1, "AAA", 2.5), (1, "BBB", 11.0), (2, "AAA", 2.5)]
    assert rows(features.constructor_race_points(results), "round", "driver", "constructor_avg_points") == [
        (1, "AAA", 12.5), (1, "BBB", 12.5), (2, "AAA", 12.0)]


def test_standings_queries(spark):
    table_ = table(spark, "driver_standings", standing(1, 1, "OLD", 9.0), standing(2, 1, "AAA", 30.5), standing(2, 2, "BBB", 20.0), standing(2, 3, None, 1.0))
    assert rows(standings.gap_to_leader(table_), "round", "driver", "gap", "gap_int") == [
        (1, "OLD", 0.0, 0), (2, "AAA", 0.0, 0), (2, "BBB", 10.5, 10), (2, None, 29.5, 29)]
    assert rows(standings.standings_top(table_, 2), "position", "driver") == [(1, "AAA"), (2, "BBB")]
    roster = table(spark, "roster", entrant("BBB", 1), entrant("CCC", 2), entrant("AAA", 3, rookie=True))
    assert rows(standings.roster_lookup(table_, roster), "driver", "display_name", "is_rookie") == [
        ("AAA", "AAA Full", True), ("BBB", "BBB Full", False)]
    assert rows(standings.starting_grid_from_points(roster, table_), "grid", "code", "points") == [(1, "AAA", 30.5), (2, "BBB", 20.0), (3, "CCC", 0.0)]


def test_season_progress_and_grid_conflicts(spark):
    calendar = table(spark, "race_calendar", *[(1, 2026, r, "GP", "Ring", "X", d) for r, d in
                                               ((1, dt.date(2026, 3, 1)), (2, dt.date(2026, 8, 31)), (3, dt.date(2026, 9, 1)), (4, None))])
    assert rows(standings.season_progress(calendar, dt.date(2026, 8, 31)), "total", "completed", "remaining") == [(4, 2, 2)]
    results = table(spark, "race_results", result(1, "AAA", "T", 1, 1), result(1, "AAA", "T", 1, 1), result(2, "BBB", "T", 5, 1),
                    result(2, "AAA", "T", 5, 2), result(2, "CCC", "T", None, 3), result(2, "DDD", "T", None, 4))
    assert rows(standings.grid_conflicts(results), "round", "grid", "entrants", "drivers") == [(2, 5, 2, ["AAA", "BBB"])]


def test_metrics(spark):
    labelled = spark.createDataFrame([(1, 1, 1), (1, 1, 0), (1, 0, 1), (1, 0, 0), (1, 0, 0), (2, 0, 0)], "series int, label int, predicted int")
    assert rows(models.classification_metrics(labelled), "series", "class", "support", "precision", "recall", "f1", "accuracy") == [
        (1, 0, 3, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(2 / 3), 0.6),
        (1, 1, 2, 0.5, 0.5, 0.5, 0.6), (2, 0, 1, 1.0, 1.0, 1.0, 1.0), (2, 1, 0, 0.0, 0.0, 0.0, 1.0)]
    scored = spark.createDataFrame([(1, 2026, 1, "A", 1, 9.0), (1, 2026, 1, "B", 2, 8.0), (1, 2026, 1, "C", 3, 1.0), (1, 2026, 1, "D", 4, 2.0),
                                    (1, 2026, 2, "A", 1, 1.0), (1, 2026, 2, "B", 5, 9.0), (1, 2026, 2, "C", 6, 8.0), (1, 2026, 2, "D", 7, 7.0)],
                                   "series int, year int, round int, driver string, position int, score double")
    assert rows(models.ranking_metrics(scored), "sessions", "pole_accuracy", "top3_accuracy") == [(2, 0.5, 0.5)]


def test_profile_extremes_take_the_earlier_dimension_on_ties(spark):
    results = [result(r, d, "T", 1, p, circuit="Ring") for d, p in (("AAA", 1), ("BBB", 2)) for r in range(1, 6)]
    got = rows(profiles.profile_extremes(table(spark, "race_results", *results)), "driver", "best_value", "worst_value")
    assert got == [("AAA", 100.0, 50.0), ("BBB", 50.0, 0.0)]


def test_rookies_take_the_field_average(spark):
    form = spark.createDataFrame([(1, 2.0, 1.0), (1, 4.0, None), (1, None, 2.0)],
                                 "series int, driver_5race_avg_quali_pos double, driver_quali_pos_std double")
    roster = table(spark, "roster", entrant("NEW", 1, rookie=True), entrant("OLD", 2))
    assert rows(entries.rookie_fallback(form, roster), "code", "avg_pos_fallback", "pos_std_fallback") == [("NEW", 3.0, 1.5)]
