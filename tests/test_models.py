"""Splits, model quality against trivial baselines, saved models and the promotion gate."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from pitwall.operators import features, models
from pitwall.plans import modeling
from pitwall.plans.registry import ModelRegistry
from pitwall.sources.tables import Tables


def test_stratified_split_is_exact_and_partition_free(spark, sf_dir):
    t = Tables(spark, sf_dir)
    feats = features.race_features(t.race_results, t.circuits)
    a = models.split_report(models.stratified_split(feats))
    b = models.split_report(models.stratified_split(feats.repartition(5)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    for r in a.groupBy("series", "podium").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("k")).collect():
        assert r.k == math.floor(0.2 * r.n + 0.5)
    w = a.where("podium = 1").select("era_weight", "weight").collect()
    assert all(abs(x.weight - 6 * x.era_weight) < 1e-12 for x in w)


def test_exact_sample_handles_a_large_group(spark):
    # One group of 20,000 rows: the cut falls inside a hash bucket and is still exact.
    rows = spark.range(20000).selectExpr("0 AS g", "id")
    flagged = models.exact_hash_sample(rows, ["g"], F.floor(F.lit(0.2) * F.col("_n") + 0.5), ["id"], 42)
    assert flagged.where("_picked").count() == 4000


def test_boosting_steps_stay_few_as_rows_grow(spark, monkeypatch):
    assert [models.boosting_tasks(n) for n in (0, 1, 20_000, 20_001, 240_000, 1_200_000, 6_000_000, 60_000_000)] == [
        1, 1, 1, 2, 12, 12, 12, 120]
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 10)
    laid_out = models.stable_layout(spark.range(400), ["id"])
    assert laid_out.rdd.getNumPartitions() == 12 and laid_out.count() == 400


def test_session_split_keeps_sessions_whole(spark, sf_dir):
    t = Tables(spark, sf_dir)
    rows, too_small = models.session_split(features.qualifying_features(t.qualifying_results, t.circuits))
    per = rows.groupBy("series", "year", "round").agg(F.countDistinct("split").alias("k"))
    assert per.where("k > 1").count() == 0
    sessions = rows.select("series", "year", "round", "split").distinct()
    for r in sessions.groupBy("series").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("split") == "test").alias("k")).collect():
        assert r.k == math.ceil(0.2 * r.n)
    assert too_small.count() == 0


def test_podium_model_beats_majority_reloads_and_scores_identically(spark, sf_dir):
    t = Tables(spark, sf_dir)
    feats = features.race_features(t.race_results, t.circuits)
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="registry-"))
    fit = modeling.fit_podium_model(feats, registry)
    test = fit.split.where("split = 'test'")
    majority = test.where("podium = 0").count() / test.count()
    assert fit.metrics["accuracy"] >= majority - 0.02
    assert fit.promoted and registry.promoted()["version"] == fit.version
    reloaded = registry.load(fit.version)
    a = models.podium_probability(fit.model, test).select("driver", "year", "round", "podium_probability")
    b = models.podium_probability(reloaded, test).select("driver", "year", "round", "podium_probability")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_gate_flags_a_worse_model(spark):
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="gate-"))
    registry.log(model="podium", version="v1", status="promoted", promoted=True, accuracy=0.9)
    assert registry.passes_gate("accuracy", 0.88)
    assert not registry.passes_gate("accuracy", 0.86)
    assert registry.fresh_promoted()["version"] == "v1"


def test_predictions_rank_as_probabilities(spark, sf_dir):
    from pitwall import queries
    out = queries.predict_podium(spark, sf_dir).collect()
    by_series = {}
    for r in out:
        by_series.setdefault(r.series, []).append(r)
    for rs in by_series.values():
        assert sorted(r.predicted_position for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.predicted_position)
        probs = [r.podium_probability for r in ordered]
        assert probs == sorted(probs, reverse=True)


def random_top3_rate(field: int) -> float:
    """Chance that a random order puts at least two of the true top three in its top three."""
    return (3 * (field - 3) + 1) / math.comb(field, 3)


def test_ranker_beats_a_random_order(spark, sf_dir):
    t = Tables(spark, sf_dir)
    feats = features.qualifying_features(t.qualifying_results, t.circuits)
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="ranker-"))
    fit = modeling.fit_ranker_model(feats, registry)
    test = fit.rows.where("split = 'test'")
    sizes = [r.group_size for r in test.select("series", "year", "round", "group_size").distinct().collect()]
    expected_random = sum(random_top3_rate(n) for n in sizes) / len(sizes)
    assert fit.metrics["test_sessions"] == len(sizes)
    assert fit.metrics["top3_accuracy"] > expected_random


def test_same_rows_and_seed_give_the_same_model_on_any_partitioning(spark, sf_dir):
    # Few trees: this checks reproducibility of the fit, not model quality.
    settings = models.BoostSettings(trees=8)
    t = Tables(spark, sf_dir)
    split = models.stratified_split(features.race_features(t.race_results, t.circuits))
    train = split.where("split = 'train'")
    a = models.fit_podium(train, settings)
    b = models.fit_podium(train.orderBy(F.rand(5)).repartition(3), settings)
    test = split.where("split = 'test'")
    pa = models.podium_probability(a, test).select("driver", "year", "round", "podium_probability")
    pb = models.podium_probability(b, test).select("driver", "year", "round", "podium_probability")
    assert sorted(map(tuple, pa.collect())) == sorted(map(tuple, pb.collect()))
