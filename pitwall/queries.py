"""Every query of the library as a function of (spark, base_dir).

``base_dir`` is the folder holding the stored tables (one Parquet dataset per
table name). Each function reads what it needs, runs the operator with its
default parameters and returns the result DataFrame without collecting it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import entries, explain, features, forecast, laps, models, profiles, standings
from pitwall.plans import backtest, ingest_job, modeling, reports, serving
from pitwall.plans import standings_overview as overview
from pitwall.session import data_key, job_dir, workspace_dir
from pitwall.sources import feed
from pitwall.sources.tables import Tables


def _job_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    return job_dir(spark, "jobs", data_key(base_dir), name)


def result_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race results with win, podium, points, grid terms, places gained and DNF."""
    return features.result_labels(Tables(spark, base_dir).race_results)


def driver_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's form going into each race."""
    return features.driver_form(Tables(spark, base_dir).race_results)


def driver_circuit_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean finish of each driver at each circuit, on every row."""
    return features.driver_circuit_avg(Tables(spark, base_dir).race_results)


def constructor_race_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean points of the driver's team in the same race."""
    return features.constructor_race_points(Tables(spark, base_dir).race_results)


def constructor_dnf_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """A team's recent retirement rate."""
    return features.constructor_dnf_rate(Tables(spark, base_dir).race_results)


def race_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The podium model's training table."""
    t = Tables(spark, base_dir)
    return features.race_features(t.race_results, t.circuits)


def era_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training weight per race by season."""
    return features.era_weights(Tables(spark, base_dir).race_results)


def circuit_type_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circuit type and fixed code per scheduled race."""
    t = Tables(spark, base_dir)
    return features.circuit_type_lookup(t.race_calendar, t.circuits)


def circuit_type_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword circuit classifier over the calendar's circuit names."""
    return features.circuit_type_keywords(Tables(spark, base_dir).race_calendar)


def qualifying_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Qualifying segment times in seconds and each driver's best lap."""
    rows = features.qualifying_times(Tables(spark, base_dir).qualifying_results)
    return rows.select("series", "year", "round", "driver", "constructor", "position",
                       "q1_s", "q2_s", "q3_s", "best_s")


def gap_to_pole(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each qualifier's gap to the session's best lap, in percent."""
    return features.gap_to_pole(Tables(spark, base_dir).qualifying_results)


def qualifying_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and spread of each driver's previous qualifying positions."""
    return features.qualifying_form(Tables(spark, base_dir).qualifying_results)


def constructor_qualifying_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """A team's recent single-lap pace."""
    return features.constructor_qualifying_pace(Tables(spark, base_dir).qualifying_results)


def qualifying_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The qualifying ranker's training table."""
    t = Tables(spark, base_dir)
    return features.qualifying_features(t.qualifying_results, t.circuits)


def clean_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timed laps of every session over one minute, repeats removed."""
    return laps.clean_laps(Tables(spark, base_dir).laps)


def lap_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lap-time traces of the first five driver codes per session."""
    return laps.lap_trace(Tables(spark, base_dir).laps)


def tyre_by_lap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound, stint and tyre age for every clean lap."""
    return laps.tyre_by_lap(Tables(spark, base_dir).laps)


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean laps, drivers and best lap per session."""
    return laps.session_summary(Tables(spark, base_dir).laps)


def session_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers present in each session's lap data."""
    return laps.session_drivers(Tables(spark, base_dir).laps)


def fastest_lap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quickest clean lap of each session."""
    return laps.fastest_lap(Tables(spark, base_dir).laps)


def pace_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten drivers with the lowest mean clean lap per session."""
    return laps.pace_top10(Tables(spark, base_dir).laps)


def lap_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry of each driver's fastest race lap."""
    t = Tables(spark, base_dir)
    return laps.lap_telemetry(t.laps, t.telemetry)


def session_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race classification per event."""
    return laps.session_results(Tables(spark, base_dir).race_results)


def event_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lap-timing event name of every scheduled race."""
    return laps.event_keys(Tables(spark, base_dir).race_calendar)


def season_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Races completed, total and remaining per season as of the default date."""
    return standings.season_progress(Tables(spark, base_dir).race_calendar)


def gap_to_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points gap to the leader in every standings snapshot."""
    return standings.gap_to_leader(Tables(spark, base_dir).driver_standings)


def driver_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative driver strength per snapshot."""
    return standings.driver_strength(Tables(spark, base_dir).driver_standings)


def standings_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten of each season's latest standings."""
    return standings.standings_top(Tables(spark, base_dir).driver_standings)


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """All driver pairs of each season's latest standings with the points gap."""
    return standings.head_to_head(Tables(spark, base_dir).driver_standings)


def next_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next race to predict per season, with its circuit type."""
    t = Tables(spark, base_dir)
    return standings.next_race(t.race_calendar, t.circuits)


def roster_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster details for the drivers of the current standings."""
    t = Tables(spark, base_dir)
    return standings.roster_lookup(t.driver_standings, t.roster)


def grid_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid slots held by more than one entrant."""
    return standings.grid_conflicts(Tables(spark, base_dir).race_results)


def starting_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster numbered into a starting grid by championship points."""
    t = Tables(spark, base_dir)
    return standings.starting_grid_from_points(t.roster, t.driver_standings)


def driver_profile_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscaled six-dimension driver profiles."""
    return profiles.driver_profile_raw(Tables(spark, base_dir).race_results)


def driver_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver profiles scaled 0-100 within each series."""
    return profiles.driver_profile(Tables(spark, base_dir).race_results)


def profile_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's strongest and weakest dimension."""
    return profiles.profile_extremes(Tables(spark, base_dir).race_results)


def ingest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed payload: ok, empty or failed."""
    return feed.ingest_status(Tables(spark, base_dir).feed_payloads)


def ingest_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed schedule from the latest usable schedule payloads."""
    return feed.ingest_schedule(Tables(spark, base_dir).feed_payloads)


def ingest_driver_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed driver standings per snapshot from landed payloads."""
    return feed.ingest_driver_standings(Tables(spark, base_dir).feed_payloads)


def ingest_constructor_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed constructor standings per snapshot from landed payloads."""
    return feed.ingest_constructor_standings(Tables(spark, base_dir).feed_payloads)


def ingest_race_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed race results from each season's latest usable results payload."""
    return feed.ingest_race_results(Tables(spark, base_dir).feed_payloads)


def ingest_qualifying(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed qualifying results from each season's latest usable qualifying payload."""
    return feed.ingest_qualifying(Tables(spark, base_dir).feed_payloads)


def ingest_current_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current entrants per series from the timing feed."""
    return feed.ingest_current_drivers(Tables(spark, base_dir).feed_payloads)


def latest_completed_round(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest round with race results per season in the feed."""
    return feed.latest_completed_round(Tables(spark, base_dir).feed_payloads)


def constructor_standings_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current constructors' table per season from the landed feed."""
    return feed.constructor_standings_latest(Tables(spark, base_dir).feed_payloads)


def roster_code_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster codes that differ from the feed's code for the same name."""
    t = Tables(spark, base_dir)
    return feed.roster_code_mismatches(t.roster, t.feed_payloads)


def constructor_fallback_race(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midfield stand-in for race team features of new or little-raced teams."""
    t = Tables(spark, base_dir)
    return entries.constructor_fallback_race(features.race_features(t.race_results, t.circuits), t.roster)


def constructor_fallback_qualifying(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midfield stand-in for the qualifying pace of new or little-raced teams."""
    t = Tables(spark, base_dir)
    return entries.constructor_fallback_qualifying(
        features.qualifying_features(t.qualifying_results, t.circuits), t.roster)


def rookie_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field-average qualifying form for listed rookies."""
    t = Tables(spark, base_dir)
    return entries.rookie_fallback(features.qualifying_features(t.qualifying_results, t.circuits), t.roster)


def race_entry_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring rows for each series' next race."""
    t = Tables(spark, base_dir)
    return entries.race_entry_features(features.race_features(t.race_results, t.circuits), t.roster,
                                       t.driver_standings, t.race_calendar, t.circuits)


def qualifying_entry_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring rows for each series' next qualifying session."""
    t = Tables(spark, base_dir)
    return entries.qualifying_entry_features(
        features.qualifying_features(t.qualifying_results, t.circuits), t.roster, t.race_calendar,
        t.circuits)


def title_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers' title odds per standings snapshot, 10,000 simulated seasons each."""
    t = Tables(spark, base_dir)
    return forecast.title_forecast(t.driver_standings, t.race_calendar)


def standings_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest standings per season with progress, leader gap and strength."""
    t = Tables(spark, base_dir)
    return overview.standings_overview(t.driver_standings, t.race_calendar)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 80/20 split of the podium model's rows, stratified by podium."""
    return models.split_report(models.stratified_split(serving.race_features(Tables(spark, base_dir))))


def session_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-session 80/20 split of the qualifying ranker's rows."""
    rows, too_small = models.session_split(serving.qualifying_features(Tables(spark, base_dir)))
    models.report_small_series(too_small)
    return models.session_split_report(rows)


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Podium classification quality per series for grid-based stand-in predictions."""
    labels = features.result_labels(Tables(spark, base_dir).race_results)
    rows = labels.select("series", F.col("podium").alias("label"),
                         F.col("grid").between(1, 3).cast("int").alias("predicted"))
    return models.classification_metrics(rows)


def ranking_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pole and top-three hit rates per series for form-based stand-in scores."""
    form = features.qualifying_form(Tables(spark, base_dir).qualifying_results)
    scored = form.withColumn("score", -F.coalesce(F.col("avg_pos"), F.lit(99.0)))
    return models.ranking_metrics(scored)


def train_podium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the podium classifier, save and log it, and report held-out quality."""
    t = Tables(spark, base_dir)
    fit = modeling.fit_podium_model(serving.race_features(t), serving.model_registry(spark, base_dir, "podium"))
    m = fit.metrics
    return spark.createDataFrame([(m["train_rows"], m["test_rows"], float(m["accuracy"]),
                                   float(m["podium_precision"]), float(m["podium_recall"]))],
                                 modeling.PODIUM_METRICS_SCHEMA)


def predict_podium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Podium probability and predicted order of each series' next-race entrants."""
    return modeling.predict_podium(serving.podium_model(spark, base_dir), serving.race_entries(spark, base_dir))


def train_qualifying_ranker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the qualifying ranker on whole sessions and report pole and top-three hit rates."""
    t = Tables(spark, base_dir)
    fit = modeling.fit_ranker_model(serving.qualifying_features(t),
                                    serving.model_registry(spark, base_dir, "qualifying"))
    m = fit.metrics
    return spark.createDataFrame([(m["train_sessions"], m["test_sessions"],
                                   float(m["pole_accuracy"]), float(m["top3_accuracy"]))],
                                 modeling.RANKER_METRICS_SCHEMA)


def predict_qualifying(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted qualifying order of each series' roster for the next session."""
    return modeling.predict_qualifying(serving.ranker_model(spark, base_dir),
                                       serving.qualifying_entries(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature importances of both models in service, largest first.

    Models that have to be fitted first are fitted side by side: a fit is a chain
    of short steps, which leaves most of a cluster idle.
    """
    workspace_dir(spark)
    with ThreadPoolExecutor(2) as pool:
        podium, ranker = [pool.submit(inheritable_thread_target(model), spark, base_dir)
                          for model in (serving.podium_model, serving.ranker_model)]
    return modeling.importance_table(spark, podium.result(), ranker.result())


def explain_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-feature tree attributions of the podium score for every next-race entrant."""
    return explain.explain_predictions(spark, serving.podium_model(spark, base_dir),
                                       serving.race_entries(spark, base_dir))


def explain_proxy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance-times-probability attribution proxy for every next-race entrant."""
    model = serving.podium_model(spark, base_dir)
    predictions = modeling.predict_podium(model, serving.race_entries(spark, base_dir))
    importances = [(f, v) for _, f, v, _ in models.feature_importance(model, features.RACE_FEATURES,
                                                                     "podium")]
    return explain.explain_proxy(predictions, importances)


def top_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six largest stand-in attributions (value minus series mean) per next-race entrant."""
    return explain.top_factors(explain.stand_in_attributions(serving.race_entries(spark, base_dir)))


def helped_hurt(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-line reasoning per entrant: stand-in factors that helped and hurt."""
    factors = explain.top_factors(explain.stand_in_attributions(serving.race_entries(spark, base_dir)))
    return explain.helped_hurt(factors)


def race_weekend_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole race-analysis job: write clean laps, tyres, traces and telemetry; summarise sessions."""
    t = Tables(spark, base_dir)
    return reports.race_weekend_analysis(t.laps, t.telemetry,
                                         _job_dir(spark, base_dir, "race_weekend"))


def driver_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole profile job: scaled six-dimension profiles with best and worst, written per series."""
    return reports.driver_profile_report(Tables(spark, base_dir).race_results,
                                         _job_dir(spark, base_dir, "profiles"))


def podium_prediction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole podium job: features, model, next-race scores and explained predictions."""
    t = Tables(spark, base_dir)
    return reports.podium_prediction_report(
        spark, t.race_results, t.roster, t.driver_standings, t.race_calendar, t.circuits,
        serving.model_registry(spark, base_dir, "podium"), _job_dir(spark, base_dir, "podium_report"))


def qualifying_grid_podium_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted qualifying order as the grid, then the podium scored from that grid."""
    t = Tables(spark, base_dir)
    return reports.qualifying_grid_podium_report(
        t.race_results, t.qualifying_results, t.roster, t.driver_standings, t.race_calendar,
        t.circuits, serving.model_registry(spark, base_dir, "podium"),
        serving.model_registry(spark, base_dir, "qualifying"))


def ingest_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole ingestion job: typed tables and quarantine written, one report row per payload."""
    return ingest_job.ingest_feed(Tables(spark, base_dir).feed_payloads,
                                  _job_dir(spark, base_dir, "typed"))


def stint_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pace and tyre degradation per session, driver and stint."""
    return laps.stint_pace(Tables(spark, base_dir).laps)


def lap_time_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running gap of each driver's best lap to the session's quickest, every 100 metres."""
    t = Tables(spark, base_dir)
    return laps.lap_time_delta(t.laps, t.telemetry)


def constructor_title_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constructors' title odds per standings snapshot, from the drivers' simulated seasons."""
    t = Tables(spark, base_dir)
    return forecast.constructor_title_forecast(
        feed.ingest_constructor_standings(t.feed_payloads), t.driver_standings, t.race_calendar)


def podium_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Podium model trained on past seasons against the grid, race by race of the current one."""
    t = Tables(spark, base_dir)
    return backtest.podium_backtest(t.race_results, t.circuits)


def qualifying_weather_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series' next qualifying order for a dry and for a wet session."""
    t = Tables(spark, base_dir)
    return reports.qualifying_weather_forecast(
        t.qualifying_results, t.qualifying_weather, t.roster, t.race_calendar, t.circuits,
        serving.model_registry(spark, base_dir, "qualifying-weather"))
