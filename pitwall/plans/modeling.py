"""Training, serving and retraining jobs for the podium and qualifying models.

Each job settles its features, and then its training table, once (a reliable
checkpoint in the session's checkpoint folder), so the split, the fit, the
counts and the evaluation read the same rows, and neither the steps of the
split nor an executor loss computes the feature windows again. Fitted models go to a :class:`ModelRegistry`; scoring uses the
promoted model while it is fresh and fits a new one otherwise.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators import models
from pitwall.operators.features import QUALIFYING_FEATURES, RACE_FEATURES
from pitwall.plans.registry import ModelRegistry, era_weights_text
from pitwall.session import cut_lineage

log = logging.getLogger(__name__)

PODIUM_METRICS_SCHEMA = ("train_rows bigint, test_rows bigint, accuracy double, "
                         "podium_precision double, podium_recall double")
RANKER_METRICS_SCHEMA = ("train_sessions bigint, test_sessions bigint, pole_accuracy double, "
                         "top3_accuracy double")


@dataclass
class PodiumFit:
    model: PipelineModel
    version: str
    metrics: Row
    split: DataFrame
    promoted: bool


@dataclass
class RankerFit:
    model: PipelineModel
    version: str
    metrics: Row
    rows: DataFrame
    promoted: bool


def fit_podium_model(race_features: DataFrame, registry: ModelRegistry,
                     settings: models.BoostSettings = models.BoostSettings(),
                     era_weights: dict[int, float] | None = None, use_era_weights: bool = True,
                     extra_log: dict | None = None) -> PodiumFit:
    """Split, fit, evaluate on held-out rows, save a version, gate and log it."""
    weights = (R.ERA_WEIGHTS if era_weights is None else era_weights) if use_era_weights else {}
    split = cut_lineage(models.stratified_split(cut_lineage(race_features), era_weights=weights))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = models.fit_podium(train, settings)
    counts = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                 F.count_if(F.col("split") == "test").alias("test_rows")).first()
    quality = models.binary_metrics(models.podium_probability(model, test)).first()
    metrics = Row(train_rows=counts["train_rows"], test_rows=counts["test_rows"],
                  accuracy=quality["accuracy"], podium_precision=quality["podium_precision"],
                  podium_recall=quality["podium_recall"])
    version = registry.save(model)
    promoted = registry.passes_gate("accuracy", metrics["accuracy"])
    years = sorted(r["year"] for r in split.select("year").distinct().collect())
    registry.log(model="podium", version=version, status="promoted" if promoted else "flagged",
                 promoted=promoted, years=years, train_rows=metrics["train_rows"],
                 test_rows=metrics["test_rows"], accuracy=round(float(metrics["accuracy"]), 4),
                 era_weights=era_weights_text(weights),
                 **{"rows": metrics["train_rows"] + metrics["test_rows"]} | (extra_log or {}))
    if not promoted:
        log.warning("podium model %s flagged: accuracy %.4f fell more than the tolerance",
                    version, metrics["accuracy"])
    return PodiumFit(model, version, metrics, split, promoted)


def serving_podium_model(race_features: DataFrame, registry: ModelRegistry,
                         settings: models.BoostSettings = models.BoostSettings()) -> PipelineModel:
    """The promoted podium model while fresh; otherwise a new fit."""
    row = registry.fresh_promoted()
    if row is not None:
        return registry.load(row["version"])
    fit = fit_podium_model(race_features, registry, settings)
    if fit.promoted:
        return fit.model
    row = registry.promoted()
    return registry.load(row["version"]) if row is not None else fit.model


def predict_podium(model: PipelineModel, entry_rows: DataFrame) -> DataFrame:
    """Podium probability and predicted order per series for next-race entrants."""
    scored = models.podium_probability(model, entry_rows)
    ranked = models.rank_within_series(scored, "podium_probability", "predicted_position")
    return ranked.select("series", "driver", "podium_probability", "predicted_position")


def fit_ranker_model(qualifying_features: DataFrame, registry: ModelRegistry,
                     settings: models.BoostSettings = models.BoostSettings(),
                     era_weights: dict[int, float] | None = None,
                     extra_log: dict | None = None) -> RankerFit:
    """Whole-session split, fit, evaluate pole and top-three hits, save, gate and log."""
    rows, too_small = models.session_split(cut_lineage(qualifying_features), era_weights=era_weights)
    models.report_small_series(too_small)
    rows = cut_lineage(rows)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = models.fit_ranker(train, settings)
    sessions = rows.select("series", "year", "round", "split").distinct().groupBy().agg(
        F.count_if(F.col("split") == "train").alias("train_sessions"),
        F.count_if(F.col("split") == "test").alias("test_sessions")).first()
    quality = models.overall_ranking_metrics(models.ranker_score(model, test)).first()
    metrics = Row(train_sessions=sessions["train_sessions"], test_sessions=sessions["test_sessions"],
                  pole_accuracy=quality["pole_accuracy"], top3_accuracy=quality["top3_accuracy"])
    version = registry.save(model)
    promoted = registry.passes_gate("top3_accuracy", metrics["top3_accuracy"])
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    registry.log(model="qualifying", version=version, status="promoted" if promoted else "flagged",
                 promoted=promoted, years=years,
                 sessions=metrics["train_sessions"] + metrics["test_sessions"],
                 pole_accuracy=round(float(metrics["pole_accuracy"]), 4),
                 top3_accuracy=round(float(metrics["top3_accuracy"]), 4),
                 era_weights=era_weights_text(R.ERA_WEIGHTS if era_weights is None else era_weights),
                 **{"rows": rows.count()} | (extra_log or {}))
    return RankerFit(model, version, metrics, rows, promoted)


def serving_ranker_model(qualifying_features: DataFrame, registry: ModelRegistry,
                         settings: models.BoostSettings = models.BoostSettings()) -> PipelineModel:
    row = registry.fresh_promoted()
    if row is not None:
        return registry.load(row["version"])
    fit = fit_ranker_model(qualifying_features, registry, settings)
    if fit.promoted:
        return fit.model
    row = registry.promoted()
    return registry.load(row["version"]) if row is not None else fit.model


def predict_qualifying(model: PipelineModel, entry_rows: DataFrame) -> DataFrame:
    """Predicted qualifying order per series with a 0-100 relative confidence."""
    scored = models.ranker_score(model, entry_rows)
    ranked = models.rank_within_series(scored, "ranker_score", "predicted_quali_position")
    bounds = ranked.groupBy("series").agg(F.min("ranker_score").alias("_lo"),
                                          F.max("ranker_score").alias("_hi"))
    rows = ranked.join(bounds, "series")
    conf = F.when(F.col("_hi") == F.col("_lo"), F.lit(50.0)).otherwise(R.round_even(
        F.try_divide(F.col("ranker_score") - F.col("_lo"), F.col("_hi") - F.col("_lo")) * 100, 1))
    return rows.select("series", "driver", "ranker_score", "predicted_quali_position",
                       conf.alias("confidence"))


def importance_table(spark: SparkSession, podium: PipelineModel | None,
                     ranker: PipelineModel | None) -> DataFrame:
    rows = []
    if podium is not None:
        rows += models.feature_importance(podium, RACE_FEATURES, "podium")
    if ranker is not None:
        rows += models.feature_importance(ranker, QUALIFYING_FEATURES, "qualifying")
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")
