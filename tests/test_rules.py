"""Hand-computed cases for the rules that are easy to get wrong, on rows built here.

Drivers, teams, circuits and results below are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators import entries, features, laps, profiles, standings

RESULT_SCHEMA = ("series int, year int, round int, gp_name string, circuit string, driver string, "
                 "constructor string, grid int, position int, points double, status string, laps int")
QUALI_SCHEMA = ("series int, year int, round int, gp_name string, circuit string, position int, "
                "driver string, constructor string, q1 string, q2 string, q3 string")
LAP_SCHEMA = ("series int, year int, round int, session_type string, driver string, lap_number int, "
              "lap_time_ms bigint, compound string, tyre_life int, stint int, speed_i1 double, "
              "speed_i2 double, speed_fl double, speed_st double, is_personal_best boolean")


def result(year, rnd, driver, position, grid=5, team="T1", status="Finished", circuit="Ring"):
    return (1, year, rnd, "GP", circuit, driver, team, grid, position, 0.0, status, 50)


def test_position_text_and_lap_text(spark):
    df = spark.createDataFrame([("3",), ("R",), ("",), (None,), ("12",)], "t string")
    got = [r[0] for r in df.select(R.digits_to_int("t")).collect()]
    assert got == [3, None, None, None, 12]
    times = spark.createDataFrame([("1:23.456",), ("59.9",), ("",), ("1:2:3",), ("abc",), ("DNF",),
                                   (None,), ("1:1:234",)], "t string")
    got = [r[0] for r in times.select(R.lap_text_to_seconds("t")).collect()]
    assert got[0] == pytest.approx(83.456) and got[1] == pytest.approx(59.9)
    assert got[2:] == [None] * 6


def test_lap_labels(spark):
    df = spark.createDataFrame([(83456,), (65000,), (125001,)], "ms bigint")
    assert [r[0] for r in df.select(R.lap_label("ms")).collect()] == ["1:23.456", "1:05.000", "2:05.001"]


def test_clean_laps_minute_boundary_and_repeats(spark):
    base = (1, 2024, 1, "R", "AAA")
    rows = [base + (1, None, "SOFT", 1, 1, 1.0, 1.0, 1.0, 1.0, False),
            base + (2, 60000, "SOFT", 2, 1, 1.0, 1.0, 1.0, 1.0, False),
            base + (3, 60001, "SOFT", 3, 1, float("nan"), 1.0, 1.0, 1.0, False),
            base + (3, 60001, "SOFT", 3, 1, float("nan"), 1.0, 1.0, 1.0, False)]
    out = laps.clean_laps(spark.createDataFrame(rows, LAP_SCHEMA)).collect()
    assert [(r.lap_number, r.lap_time_s, r.speed_i1) for r in out] == [(3, 60.001, None)]


def test_dnf_flag(spark):
    df = spark.createDataFrame([("Finished",), ("+1 Lap",), ("Lapped",), ("Engine",), (None,),
                                ("finished",)], "s string")
    assert [r[0] for r in df.select(R.dnf_flag("s")).collect()] == [0, 0, 0, 1, 1, 1]


def test_circuit_classifiers_disagree(spark):
    cal = spark.createDataFrame([(1, 2024, 1, "A", "Hungaroring", "X", None),
                                 (1, 2024, 2, "B", "Nowhere Ring", "X", None),
                                 (1, 2024, 3, "C", "Circuit de Spain", "X", None)],
                                "series int, year int, round int, gp_name string, circuit string, "
                                "country string, race_date date")
    kw = {r.circuit: r.circuit_type for r in features.circuit_type_keywords(cal).collect()}
    assert kw == {"Hungaroring": "technical", "Nowhere Ring": "technical", "Circuit de Spain": "power"}
    circuits = spark.createDataFrame([(1, "Hungaroring", "high_downforce")],
                                     "circuit_id bigint, circuit_name string, layout_class string")
    lk = {r.circuit: (r.circuit_type, r.circuit_type_code)
          for r in features.circuit_type_lookup(cal, circuits).collect()}
    assert lk["Hungaroring"] == ("high_downforce", 0)
    assert lk["Nowhere Ring"] == ("unknown", 4)


def test_driver_form_window(spark):
    rows = [result(2024, 1, "AAA", 1), result(2024, 2, "AAA", 2), result(2025, 1, "AAA", 11),
            result(2024, 1, "BBB", None)]  # no position: not a labelled row
    df = spark.createDataFrame(rows + [rows[0]], RESULT_SCHEMA)  # an exact repeat counts once
    got = [r.rolling_points for r in features.driver_form(df).orderBy("year", "round").collect()]
    assert got == [None, 25.0, 21.5]


def test_constructor_dnf_rate_walks_driver_then_time(spark):
    rows = [result(2024, 1, "A", 1, status="Finished"), result(2024, 2, "A", 2, status="Engine"),
            result(2024, 1, "B", 3, status="Finished"), result(2024, 2, "B", 4, status="Finished")]
    out = features.constructor_dnf_rate(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()
    got = {(r.driver, r["round"]): r.constructor_dnf_rate for r in out}
    assert got[("A", 1)] is None and got[("A", 2)] == 0.0
    assert got[("B", 1)] == 0.5 and got[("B", 2)] == pytest.approx(1 / 3)


def quali(rnd, driver, position, q1, team="T1"):
    return (1, 2024, rnd, "GP", "Ring", position, driver, team, q1, None, None)


def test_gap_to_pole_and_form(spark):
    df = spark.createDataFrame([quali(1, "A", 1, "1:20.000"), quali(1, "B", 2, "1:22.000"),
                                quali(1, "C", 3, "DNF")], QUALI_SCHEMA)
    gaps = {r.driver: r.gap_pct for r in features.gap_to_pole(df).collect()}
    assert gaps == {"A": 0.0, "B": pytest.approx(2.5), "C": 0.0}
    form_rows = [quali(1, "A", 1, "80"), quali(2, "A", 3, "80"), quali(3, "A", 5, "80")]
    form = features.qualifying_form(spark.createDataFrame(form_rows, QUALI_SCHEMA)).orderBy("round").collect()
    assert [r.avg_pos for r in form] == [None, 1.0, 2.0]
    assert form[0].pos_std is None and form[1].pos_std is None
    assert form[2].pos_std == pytest.approx(math.sqrt(2))


def test_team_pace_sees_current_session_for_second_driver(spark):
    # Round 1: both at 1.0% gap; round 2: both at 3.0% (pole set by a third team).
    rows = [quali(1, "P", 1, "100", team="Other"), quali(1, "A", 2, "101"), quali(1, "B", 3, "101"),
            quali(2, "P", 1, "100", team="Other"), quali(2, "A", 2, "103"), quali(2, "B", 3, "103")]
    out = features.constructor_qualifying_pace(spark.createDataFrame(rows, QUALI_SCHEMA)) \
        .where("constructor = 'T1'").collect()
    got = {(r["round"], r.driver): r.pace_score for r in out}
    assert got[(1, "A")] is None and got[(1, "B")] == pytest.approx(1.0)
    assert got[(2, "A")] == pytest.approx(1.0) and got[(2, "B")] == pytest.approx(5 / 3)


def test_profiles_need_five_results_and_flat_series_scores_fifty(spark):
    rows = [result(2024, r, "FOUR", r) for r in range(1, 5)]
    rows += [result(2024, r, "FIVE", r + 1) for r in range(1, 6)]
    prof = profiles.driver_profile(spark.createDataFrame(rows, RESULT_SCHEMA)).collect()
    assert [r.driver for r in prof] == ["FIVE"]
    assert all(prof[0][d] == 50.0 for d in profiles.DIMENSIONS)


def test_midfield_points_is_sixth_best_team(spark):
    teams = [12, 10, 8, 6, 4, 2, 0]
    feats = spark.createDataFrame(
        [(1, f"T{i}", float(v), 0.1, 2024, 1) for i, v in enumerate(teams)],
        "series int, constructor string, constructor_avg_points double, constructor_dnf_rate double, "
        "year int, round int")
    roster = spark.createDataFrame([(1, "NEW", "New Team", True)],
                                   "series int, code string, team string, is_new_team boolean")
    out = entries.constructor_fallback_race(feats, roster).collect()[0]
    assert out.midfield_avg_points == 2.0 and out.uses_fallback and out.races == 0


def test_head_to_head_gap_and_strength(spark):
    st = spark.createDataFrame([(1, 2026, 5, 1, "AAA", "A A", "T", 10.5, 1),
                                (1, 2026, 5, 2, "BBB", "B B", "T", 9.9, 0)],
                               "series int, year int, round int, position int, driver string, "
                               "full_name string, constructor string, points double, wins int")
    assert standings.head_to_head(st).collect()[0].gap == 1
    pts = spark.createDataFrame([(1, 2026, 1, 1, "A", 150.0), (1, 2026, 1, 2, "B", 120.0),
                                 (1, 2026, 1, 3, "C", 0.0), (2, 2026, 1, 1, "D", 0.0)],
                                "series int, year int, round int, position int, driver string, points double")
    got = {r.driver: r.strength for r in standings.driver_strength(pts).collect()}
    assert got == {"A": 1.0, "B": 0.86, "C": 0.3, "D": 0.5}


def test_next_race_is_last_when_season_is_done(spark):
    cal = spark.createDataFrame(
        [(1, 2026, 1, "A", "X", "C", "2026-01-01"), (1, 2026, 2, "B", "Y", "C", "2026-02-01"),
         (2, 2026, 1, "A", "X", "C", "2026-01-01"), (2, 2026, 2, "B", "Y", "C", None)],
        "series int, year int, round int, gp_name string, circuit string, country string, d string"
    ).withColumn("race_date", F.col("d").cast("date")).drop("d")
    circuits = spark.createDataFrame([], "circuit_id bigint, circuit_name string, layout_class string")
    got = {r.series: r["round"] for r in standings.next_race(cal, circuits).collect()}
    assert got == {1: 2, 2: 2}


def test_a_grid_conflict_blocks_scoring_that_series(spark):
    feats = spark.createDataFrame(
        [(1, "A", 2024, 1, 1, 1, 1, 0.0, 0.0, 0.0, 1.0, 10.0, 0.1, 3, 1, "T"),
         (2, "B", 2024, 1, 1, 1, 1, 0.0, 0.0, 0.0, 1.0, 10.0, 0.1, 3, 1, "T")],
        "series int, driver string, year int, round int, position int, grid int, grid_squared int, "
        "driver_rolling_points double, driver_rolling_wins double, driver_rolling_podiums double, "
        "driver_circuit_avg_pos double, constructor_avg_points double, constructor_dnf_rate double, "
        "circuit_type_code int, podium int, constructor string")
    roster = spark.createDataFrame(
        [(1, "A", "T", False), (1, "C", "T", False), (2, "B", "T", False), (2, "D", "T", False)],
        "series int, code string, team string, is_new_team boolean")
    grid = spark.createDataFrame([(1, "A", 1), (1, "C", 1), (2, "B", 1), (2, "D", 2)],
                                 "series int, code string, grid int")
    cal = spark.createDataFrame([(1, 2026, 1, "G", "X", "C", None), (2, 2026, 1, "G", "X", "C", None)],
                                "series int, year int, round int, gp_name string, circuit string, "
                                "country string, race_date date")
    circuits = spark.createDataFrame([], "circuit_id bigint, circuit_name string, layout_class string")
    out = entries.race_entry_features(feats, roster, None, cal, circuits, grid=grid).collect()
    assert sorted((r.series, r.driver, r.grid) for r in out) == [(2, "B", 1), (2, "D", 2)]


def test_signed_fixed_matches_a_correctly_rounding_formatter(spark):
    # Every 4-decimal value from -2 to 2, plus a few larger ones.
    values = [k / 10000 for k in range(-20000, 20001)] + [123.4565, -987.6545, 1234.5675]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(R.signed_fixed("v", 3)).collect()]
    assert got == [f"{v:+.3f}" for v in values]


def test_reverse_roster_lookup_matches_exact_names(spark):
    roster = spark.createDataFrame([(1, "AAA", "Ann Alpha"), (2, "AAA", "Ann Alpha"), (1, "BBB", "Bo Beta")],
                                   "series int, code string, name string")
    names = spark.createDataFrame([(1, "Ann Alpha"), (1, "ann alpha"), (2, "Ann Alpha"), (1, "Cy Gamma")],
                                  "series int, name string")
    got = sorted((r.series, r.name, r.code) for r in standings.roster_code_by_name(names, roster).collect())
    assert got == [(1, "Ann Alpha", "AAA"), (1, "Cy Gamma", None), (1, "ann alpha", None), (2, "Ann Alpha", "AAA")]
