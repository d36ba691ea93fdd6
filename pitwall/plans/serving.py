"""Shared building blocks of the model queries: registries, feature tables, models in service.

A registry lives below the session's workspace, keyed by the folder of the
tables a model was trained on, so models trained on different data never
mix and every scoring query of one data set reuses the same promoted fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import entries, features
from pitwall.plans import modeling
from pitwall.plans.registry import ModelRegistry
from pitwall.session import data_key, job_dir
from pitwall.sources.tables import Tables


def model_registry(spark: SparkSession, base_dir: str, name: str) -> ModelRegistry:
    """The registry of model ``name`` trained on the tables of ``base_dir``."""
    return ModelRegistry(spark, job_dir(spark, "models", data_key(base_dir), name))


def race_features(t: Tables) -> DataFrame:
    return features.race_features(t.race_results, t.circuits)


def qualifying_features(t: Tables) -> DataFrame:
    return features.qualifying_features(t.qualifying_results, t.circuits)


def podium_model(spark: SparkSession, base_dir: str):
    """The podium model in service for the tables of ``base_dir``."""
    t = Tables(spark, base_dir)
    return modeling.serving_podium_model(race_features(t), model_registry(spark, base_dir, "podium"))


def ranker_model(spark: SparkSession, base_dir: str):
    """The qualifying ranker in service for the tables of ``base_dir``."""
    t = Tables(spark, base_dir)
    return modeling.serving_ranker_model(qualifying_features(t),
                                         model_registry(spark, base_dir, "qualifying"))


def race_entries(spark: SparkSession, base_dir: str, grid: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return entries.race_entry_features(race_features(t), t.roster, t.driver_standings,
                                       t.race_calendar, t.circuits, grid=grid)


def qualifying_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return entries.qualifying_entry_features(qualifying_features(t), t.roster, t.race_calendar,
                                             t.circuits)
