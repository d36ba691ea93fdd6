"""Whole jobs that write their tables and return a summary.

Every job writes below an output folder it is given, in overwrite mode at
fixed paths, so running it again over the same input rewrites the same
tables and a job stopped halfway is completed by simply running it again.
A table a later step reads is read back from storage, which also cuts the
lineage: the later steps never recompute the de-duplication and windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import entries, explain, features, laps, profiles, standings
from pitwall.plans import modeling
from pitwall.plans.registry import ModelRegistry
from pitwall.session import cut_lineage
from pitwall.sources import store


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ------------------------------------------------------------ race weekend

def race_weekend_analysis(laps_df: DataFrame, telemetry: DataFrame, out_dir: str) -> DataFrame:
    """Clean every session's laps, write lap, tyre, trace and telemetry tables, summarise.

    Writes ``clean_laps`` (partitioned by year), ``tyre_by_lap``,
    ``lap_trace`` and ``fastest_lap_telemetry`` below ``out_dir`` and returns
    one row per session: clean laps, drivers, best lap, fastest driver and
    lap, and the top-ten drivers by mean pace.
    """
    clean = _write(laps.clean_laps(laps_df), os.path.join(out_dir, "clean_laps"), ["year"])
    _write(laps.tyre_by_lap(laps_df, clean=clean), os.path.join(out_dir, "tyre_by_lap"))
    _write(laps.lap_trace(laps_df, clean=clean), os.path.join(out_dir, "lap_trace"))
    _write(laps.lap_telemetry(laps_df, telemetry), os.path.join(out_dir, "fastest_lap_telemetry"),
           ["year"])
    summary = laps.session_summary(laps_df, clean=clean)
    fastest = laps.fastest_lap(laps_df, clean=clean).select(
        *laps.SESSION, F.col("driver").alias("fastest_driver"),
        F.col("lap_number").alias("fastest_lap_number"))
    top = (laps.pace_top10(laps_df, clean=clean).groupBy(*laps.SESSION)
           .agg(F.array_sort(F.collect_list(F.struct("rank", "driver"))).alias("_t"))
           .select(*laps.SESSION, F.transform("_t", lambda s: s["driver"]).alias("top10")))
    return (summary.join(fastest, laps.SESSION, "left").join(top, laps.SESSION, "left")
            .select(*laps.SESSION, "clean_laps", "drivers", "best_lap_s", "fastest_driver",
                    "fastest_lap_number", "top10"))


# ------------------------------------------------------------ profiles

def driver_profile_report(race_results: DataFrame, out_dir: str, year_start: int = 2020,
                          year_end: int = 2026) -> DataFrame:
    """Scaled driver profiles with best and worst dimension, written per series."""
    report = profiles.driver_profile_report(race_results, year_start, year_end)
    return _write(report, os.path.join(out_dir, "driver_profiles"), ["series"])


# ------------------------------------------------------------ podium

def podium_prediction_report(spark: SparkSession, race_results: DataFrame, roster: DataFrame,
                             driver_standings: DataFrame, race_calendar: DataFrame,
                             circuits: DataFrame, registry: ModelRegistry, out_dir: str,
                             as_of=standings.DEFAULT_AS_OF, year_start: int = 2020,
                             year_end: int = 2026) -> DataFrame:
    """History to features, model, next-race scores and explained predictions.

    Uses the registry's promoted model while it is fresh and fits (and
    saves) a new one otherwise; writes the per-entrant attributions.
    """
    history = store.season_history(race_results, year_start, year_end)
    race_features = features.race_features(history, circuits)
    model = modeling.serving_podium_model(race_features, registry)
    entry_rows = entries.race_entry_features(race_features, roster, driver_standings, race_calendar,
                                             circuits, as_of)
    entry_rows = _write(entry_rows, os.path.join(out_dir, "race_entry_features"))
    predicted = modeling.predict_podium(model, entry_rows)
    attributions = _write(explain.explain_predictions_long(spark, model, entry_rows),
                          os.path.join(out_dir, "attributions"))
    top = explain.top_factors(attributions, value="raw_value")
    names = (top.groupBy("series", "driver")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "feature"))).alias("_f"))
             .select("series", "driver", F.transform("_f", lambda s: s["feature"]).alias("factors")))
    lines = explain.helped_hurt(top)
    return (predicted.join(names, ["series", "driver"], "left").join(lines, ["series", "driver"], "left")
            .select("series", "driver", "podium_probability", "predicted_position", "factors",
                    "helped", "hurt"))


def qualifying_grid_podium_report(race_results: DataFrame, qualifying_results: DataFrame,
                                  roster: DataFrame, driver_standings: DataFrame,
                                  race_calendar: DataFrame, circuits: DataFrame,
                                  podium_registry: ModelRegistry, ranker_registry: ModelRegistry,
                                  as_of=standings.DEFAULT_AS_OF, weather: str = "Dry") -> DataFrame:
    """Predicted qualifying order becomes the grid, and the podium is scored from that grid."""
    quali_features = features.qualifying_features(qualifying_results, circuits)
    ranker = modeling.serving_ranker_model(quali_features, ranker_registry)
    quali_entries = entries.qualifying_entry_features(quali_features, roster, race_calendar, circuits,
                                                      as_of, weather)
    quali = modeling.predict_qualifying(ranker, quali_entries)
    grid = standings.starting_grid_from_qualifying(roster, quali, driver_standings)
    race_features = features.race_features(race_results, circuits)
    podium = modeling.serving_podium_model(race_features, podium_registry)
    race_entries = entries.race_entry_features(race_features, roster, driver_standings, race_calendar,
                                               circuits, as_of, grid=grid)
    predicted = modeling.predict_podium(podium, race_entries)
    slots = grid.select("series", F.col("code").alias("driver"), "grid")
    return (quali.select("series", "driver", "predicted_quali_position")
            .join(slots, ["series", "driver"]).join(predicted, ["series", "driver"])
            .select("series", "driver", "predicted_quali_position", "grid", "podium_probability",
                    "predicted_position"))


# ------------------------------------------------------------ weather

def with_session_weather(quali_features: DataFrame, weather: DataFrame) -> DataFrame:
    """Qualifying features with ``is_wet`` from each session's note; dry without one."""
    session = ["series", "year", "round"]
    wet = F.lower(F.trim("weather")).isin([w.lower() for w in entries.WET_WEATHER])
    wet_sessions = weather.where(wet).select(*session, F.lit(1).alias("_wet")).distinct()
    return quali_features.join(wet_sessions, session, "left").withColumn(
        "is_wet", F.coalesce("_wet", F.lit(0))).drop("_wet")


def qualifying_weather_forecast(qualifying_results: DataFrame, weather: DataFrame, roster: DataFrame,
                                race_calendar: DataFrame, circuits: DataFrame, registry: ModelRegistry,
                                as_of=standings.DEFAULT_AS_OF) -> DataFrame:
    """Next qualifying order for a dry and for a wet session, from a ranker that knows past weather."""
    rows = cut_lineage(with_session_weather(features.qualifying_features(qualifying_results, circuits), weather))
    ranker = modeling.serving_ranker_model(rows, registry)

    def order(condition: str, name: str) -> DataFrame:
        scored = modeling.predict_qualifying(ranker, entries.qualifying_entry_features(
            rows, roster, race_calendar, circuits, as_of, condition))
        return scored.select("series", "driver", F.col("predicted_quali_position").alias(name))

    wet = rows.where("is_wet = 1").select("series", "driver", "year", "round").distinct().groupBy(
        "series", "driver").agg(F.count(F.lit(1)).alias("_wet_sessions"))
    return (
        order("Dry", "dry_position").join(order("Wet", "wet_position"), ["series", "driver"])
        .join(wet, ["series", "driver"], "left")
        .select("series", "driver", "dry_position", "wet_position",
                (F.col("dry_position") - F.col("wet_position")).alias("places_gained_wet"),
                F.coalesce("_wet_sessions", F.lit(0)).cast("long").alias("wet_sessions")))
