"""Championship forecast: exact cases, tie rules, sums and partition independence.

The standings and calendars below are made up for the test.
"""

from __future__ import annotations

import math

import pytest

from pitwall.operators import forecast

STANDINGS = "series int, year int, round int, position int, driver string, points double"
CALENDAR = "series int, year int, round int"


def calendar(spark, rounds):
    return spark.createDataFrame([(1, 2026, r) for r in range(1, rounds + 1)], CALENDAR)


def test_no_noise_is_exact(spark):
    st = spark.createDataFrame([(1, 2026, 6, 1, "A", 150.0), (1, 2026, 6, 2, "B", 120.0)], STANDINGS)
    out = {r.driver: r for r in forecast.title_forecast(st, calendar(spark, 8), n=500, sigma=0.0).collect()}
    assert (out["A"].avg_final_points, out["B"].avg_final_points) == (202.0, 156.0)
    assert (out["A"].wdc_probability, out["B"].wdc_probability) == (100.0, 0.0)


def test_tie_with_no_races_left_goes_to_standings_order(spark):
    st = spark.createDataFrame([(1, 2026, 8, 2, "B", 100.0), (1, 2026, 8, 1, "A", 100.0)], STANDINGS)
    out = {r.driver: r.wdc_probability for r in forecast.title_forecast(st, calendar(spark, 8), n=100).collect()}
    assert out == {"A": 100.0, "B": 0.0}


def test_even_contest_is_a_coin_flip_and_odds_sum_to_100(spark):
    # Equal strength and points, one race left: whoever wins the race takes the title.
    st = spark.createDataFrame([(1, 2026, 7, 1, "A", 50.0), (1, 2026, 7, 2, "B", 50.0)], STANDINGS)
    out = forecast.title_forecast(st, calendar(spark, 8), n=10000).collect()
    odds = {r.driver: r.wdc_probability for r in out}
    assert abs(odds["A"] - 50.0) <= 1.5 and abs(odds["B"] - 50.0) <= 1.5
    assert sum(odds.values()) == pytest.approx(100.0, abs=0.11)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(s, 2026, r, p, f"D{p}", float(100 - 7 * p)) for s in (1, 2) for r in (3, 4)
            for p in range(1, 9)]
    st = spark.createDataFrame(rows, STANDINGS)
    cal = spark.createDataFrame([(s, 2026, r) for s in (1, 2) for r in range(1, 9)], CALENDAR)
    a = sorted(tuple(r) for r in forecast.title_forecast(st, cal, n=3000, per_block=700).collect())
    b = sorted(tuple(r) for r in forecast.title_forecast(st.repartition(7), cal.repartition(3),
                                                         n=3000, per_block=700).collect())
    assert a == b


def test_unequal_strengths_match_the_closed_form(spark):
    st = spark.createDataFrame([(1, 2026, 7, 1, "A", 100.0), (1, 2026, 7, 2, "B", 86.0)], STANDINGS)
    cal = calendar(spark, 8)
    sigma = 0.15
    # With one race left A can only lose the title by finishing behind B when B
    # wins: B needs 26 - 18 = 8 more points than A, so a 14-point gap is safe.
    out = {r.driver: r for r in forecast.title_forecast(st, cal, n=10000, sigma=sigma).collect()}
    assert out["A"].wdc_probability == 100.0
    strength_b = 0.3 + 0.7 * 0.86
    p_a_wins = 0.5 * (1 + math.erf((1.0 - strength_b) / (sigma * math.sqrt(2)) / math.sqrt(2)))
    expected_a = 100.0 + 26 * p_a_wins + 18 * (1 - p_a_wins)
    assert abs(out["A"].avg_final_points - expected_a) <= 0.01 * expected_a


def test_close_fight_odds_match_the_exact_probability(spark):
    # A 5-point gap and one race left: B takes the title exactly when B beats A
    # (26 + 95 > 18 + 100), so P(B) = Phi((sB - sA) / (sigma * sqrt(2))).
    st = spark.createDataFrame([(1, 2026, 7, 1, "A", 100.0), (1, 2026, 7, 2, "B", 95.0)], STANDINGS)
    sigma = 0.15
    out = {r.driver: r.wdc_probability
           for r in forecast.title_forecast(st, calendar(spark, 8), n=10000, sigma=sigma).collect()}
    strength_b = round(0.3 + 0.7 * 0.95, 4)
    z = (strength_b - 1.0) / (sigma * math.sqrt(2))
    exact_b = 100 * 0.5 * (1 + math.erf(z / math.sqrt(2)))
    assert abs(out["B"] - exact_b) <= 1.5
    assert out["A"] + out["B"] == pytest.approx(100.0, abs=0.11)
