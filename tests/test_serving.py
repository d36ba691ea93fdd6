"""Laws of the model-backed queries: orders, formulas, chains and the retrain job."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from pitwall import queries
from pitwall.operators import explain, models
from pitwall.plans import serving
from pitwall.plans.registry import ModelRegistry
from pitwall.sources.tables import Tables


def by_series(rows):
    out = {}
    for r in rows:
        out.setdefault(r.series, []).append(r)
    return out


def half_even(x: float, places: int) -> float:
    scale = 10 ** places
    return round(x * scale) / scale


def test_predicted_qualifying_order_and_confidence(spark, sf_dir):
    rows = queries.predict_qualifying(spark, sf_dir).collect()
    for rs in by_series(rows).values():
        assert sorted(r.predicted_quali_position for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.predicted_quali_position)
        scores = [r.ranker_score for r in ordered]
        assert scores == sorted(scores, reverse=True)
        lo, hi = min(scores), max(scores)
        for r in rs:
            expected = 50.0 if hi == lo else half_even((r.ranker_score - lo) / (hi - lo) * 100, 1)
            assert r.confidence == pytest.approx(expected, abs=1e-9)


def test_proxy_attribution_formula(spark, sf_dir):
    rows = queries.explain_proxy(spark, sf_dir).collect()
    assert rows
    for r in rows:
        raw = r.importance * r.podium_probability
        value = raw if r.podium_probability > 0.5 else -raw
        assert r.shap_value == pytest.approx(half_even(value, 4), abs=1e-12)
        assert r.direction == ("positive" if r.podium_probability > 0.5 else "negative")


def test_importances_sum_to_one_and_rank_in_order(spark, sf_dir):
    rows = queries.feature_importance(spark, sf_dir).collect()
    for model in ("podium", "qualifying"):
        rs = [r for r in rows if r.model == model]
        assert sum(r.importance for r in rs) == pytest.approx(1.0)
        assert all(r.importance >= 0 for r in rs)
        ordered = sorted(rs, key=lambda r: r.rank)
        assert [r.importance for r in ordered] == sorted((r.importance for r in rs), reverse=True)


def test_qualifying_order_becomes_the_grid(spark, sf_dir):
    rows = queries.qualifying_grid_podium_report(spark, sf_dir).collect()
    roster = {(r.series, r.code): r.roster_order for r in Tables(spark, sf_dir).roster.collect()}
    for series, rs in by_series(rows).items():
        assert sorted(r.grid for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: (r.predicted_quali_position, roster[(series, r.driver)]))
        assert [r.grid for r in ordered] == list(range(1, len(rs) + 1))
        assert sorted(r.predicted_position for r in rs) == list(range(1, len(rs) + 1))


def test_attributions_of_scored_entrants_add_up_to_their_log_odds(spark, sf_dir):
    model = serving.podium_model(spark, sf_dir)
    entries = serving.race_entries(spark, sf_dir)
    long = explain.explain_predictions_long(spark, model, entries).collect()
    table = explain.tree_table(spark, model)
    expected = sum(w * explain.tree_expected_value(t) for t, w in zip(table["trees"], table["weights"])) * 2
    scored = model.transform(models.fill_features(entries, models.RACE_FEATURES)).collect()
    sums = {}
    for r in long:
        sums[(r.series, r.driver)] = sums.get((r.series, r.driver), 0.0) + r.raw_value
    assert len(sums) == len(scored)
    for r in scored:
        log_odds = 2 * r.rawPrediction[1]
        assert math.isclose(expected + sums[(r.series, r.driver)], log_odds, abs_tol=1e-6)
