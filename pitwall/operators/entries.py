"""Scoring rows for the next race and the next qualifying session.

Each roster entrant takes its latest training row (its form going into its
last race), then the next race's grid slot, circuit type, round and year.
Teams that are new or have raced fewer than three times get a midfield
stand-in for their team features, and listed rookies get the field-average
qualifying form. All stand-ins are per-series aggregates over the small
per-team summaries, joined back by key. The feature table is settled once, as
the latest rows, team counts and stand-ins all read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.features import RACE_FEATURES
from pitwall.operators.standings import (CURRENT_YEAR, DEFAULT_AS_OF, next_race,
                                         starting_grid_from_points)
from pitwall.functions import racing as R
from pitwall.session import cut_lineage

MIDFIELD_RANK = 6
MIN_TEAM_RACES = 3
DEFAULT_MIDFIELD_POINTS = 0.0
DEFAULT_MIDFIELD_DNF = 0.10
DEFAULT_MIDFIELD_PACE = 1.5
WET_WEATHER = ("Wet", "Mixed")


def _roster_teams(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct (series, team) of the roster with its history count and fallback flag."""
    teams = roster.groupBy("series", "team").agg(F.max(F.col("is_new_team").cast("int")).alias("_new"))
    races = (history.select("series", F.col("constructor").alias("team"), "year", "round").distinct()
             .groupBy("series", "team").agg(F.count(F.lit(1)).alias("races")))
    rows = teams.join(races, ["series", "team"], "left").withColumn(
        "races", F.coalesce("races", F.lit(0)).cast("long"))
    return rows.withColumn("uses_fallback", (F.col("_new") == 1) | (F.col("races") < MIN_TEAM_RACES)).drop("_new")


def race_midfield(features: DataFrame) -> DataFrame:
    """Per series: the 6th-best team mean of team points (or the mean of team means
    with fewer teams) and the median team DNF rate."""
    team = features.groupBy("series", "constructor").agg(
        F.avg("constructor_avg_points").alias("_pts"), F.avg("constructor_dnf_rate").alias("_dnf"))
    w = Window.partitionBy("series").orderBy(F.desc_nulls_last("_pts"), "constructor")
    ranked = team.withColumn("_rank", F.row_number().over(w))
    return ranked.groupBy("series").agg(
        F.count(F.lit(1)).alias("_teams"),
        F.max(F.when(F.col("_rank") == MIDFIELD_RANK, F.col("_pts"))).alias("_sixth"),
        F.avg("_pts").alias("_mean_pts"),
        F.median("_dnf").alias("_median_dnf"),
    ).select(
        "series",
        F.when(F.col("_teams") >= MIDFIELD_RANK, F.col("_sixth")).otherwise(F.col("_mean_pts"))
        .alias("midfield_avg_points"),
        F.col("_median_dnf").alias("midfield_dnf_rate"),
    )


def constructor_fallback_race(features: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster team: history size, whether it takes the stand-in, and the stand-in values."""
    teams = _roster_teams(roster, features)
    mid = race_midfield(features)
    rows = teams.join(mid, "series", "left")
    return rows.select(
        "series", "team", "races", "uses_fallback",
        F.coalesce("midfield_avg_points", F.lit(DEFAULT_MIDFIELD_POINTS)).alias("midfield_avg_points"),
        F.coalesce("midfield_dnf_rate", F.lit(DEFAULT_MIDFIELD_DNF)).alias("midfield_dnf_rate"),
    )


def qualifying_midfield(features: DataFrame) -> DataFrame:
    """Per series: the 6th team by mean pace (nulls last), or the mean of team means."""
    team = features.groupBy("series", "constructor").agg(
        F.avg("constructor_quali_pace_score").alias("_pace"))
    w = Window.partitionBy("series").orderBy(F.asc_nulls_last("_pace"), "constructor")
    ranked = team.withColumn("_rank", F.row_number().over(w))
    agg = ranked.groupBy("series").agg(
        F.count(F.lit(1)).alias("_teams"),
        F.max(F.when(F.col("_rank") == MIDFIELD_RANK, F.col("_pace"))).alias("_sixth"),
        F.avg("_pace").alias("_mean"))
    return agg.select("series", F.when(F.col("_teams") >= MIDFIELD_RANK, F.col("_sixth"))
                      .otherwise(F.col("_mean")).alias("midfield_pace"), "_teams")


def constructor_fallback_qualifying(features: DataFrame, roster: DataFrame) -> DataFrame:
    teams = _roster_teams(roster, features)
    rows = teams.join(qualifying_midfield(features), "series", "left")
    pace = F.when(F.col("_teams").isNull(), F.lit(DEFAULT_MIDFIELD_PACE)).otherwise(F.col("midfield_pace"))
    return rows.select("series", "team", "races", "uses_fallback", pace.alias("midfield_pace"))


def rookie_fallback(features: DataFrame, roster: DataFrame) -> DataFrame:
    """Field-average qualifying form per series, for every listed rookie."""
    field = features.groupBy("series").agg(
        F.avg("driver_5race_avg_quali_pos").alias("avg_pos_fallback"),
        F.avg("driver_quali_pos_std").alias("pos_std_fallback"))
    rookies = roster.where(F.col("is_rookie")).select("series", "code").distinct()
    return rookies.join(field, "series", "left")


def _latest_rows(features: DataFrame, columns: list[str]) -> DataFrame:
    """Each (series, driver)'s feature row with the greatest (year, round)."""
    latest = features.groupBy("series", "driver").agg(
        F.max(F.struct("year", "round", "position", *[F.col(c).alias(f"_f_{c}") for c in columns]))
        .alias("_l"))
    return latest.select("series", F.col("driver").alias("code"),
                         *[F.col(f"_l._f_{c}").alias(c) for c in columns])


def _target_race(race_calendar: DataFrame, circuits: DataFrame, as_of, year: int) -> DataFrame:
    nxt = next_race(race_calendar.where(F.col("year") == year), circuits, as_of)
    return nxt.select("series", F.col("round").alias("_t_round"), F.col("year").alias("_t_year"),
                      R.circuit_type_code("circuit_type").alias("_t_code"))


def race_entry_features(features: DataFrame, roster: DataFrame, standings: DataFrame,
                        race_calendar: DataFrame, circuits: DataFrame, as_of=DEFAULT_AS_OF,
                        year: int = CURRENT_YEAR, grid: DataFrame | None = None) -> DataFrame:
    """Scoring rows for each series' next race, one per roster entrant.

    ``grid`` (series, code, grid) overrides the default grid taken from the
    current championship order.
    """
    features = cut_lineage(features)
    base_cols = [c for c in RACE_FEATURES if c not in ("round", "year")]
    ros = roster.dropDuplicates(["series", "code"]).select("series", "code", "team")
    latest = _latest_rows(features, base_cols)
    rows = ros.join(latest, ["series", "code"], "left")
    has_history = F.col("_has")
    rows = rows.withColumn("_has", F.col("grid").isNotNull() | F.col("grid_squared").isNotNull())
    for c in base_cols:
        rows = rows.withColumn(c, F.when(has_history, F.col(c)).otherwise(F.lit(0)).cast(
            "int" if c in ("grid", "grid_squared", "circuit_type_code") else "double"))
    if grid is not None:
        # A grid slot held twice blocks scoring of that series' race.
        clash = (grid.groupBy("series", "grid").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).select("series").distinct())
        rows = rows.join(clash, "series", "left_anti")
    slots = grid if grid is not None else starting_grid_from_points(roster, standings, year)
    rows = rows.drop("grid", "grid_squared").join(
        slots.select("series", "code", "grid"), ["series", "code"], "left")
    rows = rows.join(_target_race(race_calendar, circuits, as_of, year), "series", "left")
    fb = constructor_fallback_race(features, roster).where(F.col("uses_fallback"))
    rows = rows.join(fb.select("series", "team", "midfield_avg_points", "midfield_dnf_rate"),
                     ["series", "team"], "left")
    takes = F.col("midfield_avg_points").isNotNull()
    return rows.select(
        "series", F.col("code").alias("driver"), "team", "grid",
        (F.col("grid") * F.col("grid")).alias("grid_squared"),
        "driver_rolling_points", "driver_rolling_wins", "driver_rolling_podiums",
        "driver_circuit_avg_pos",
        F.when(takes, F.col("midfield_avg_points")).otherwise(F.col("constructor_avg_points"))
        .alias("constructor_avg_points"),
        F.when(takes, F.col("midfield_dnf_rate")).otherwise(F.col("constructor_dnf_rate"))
        .alias("constructor_dnf_rate"),
        F.col("_t_code").alias("circuit_type_code"), F.col("_t_round").alias("round"),
        F.col("_t_year").alias("year"),
    )


def qualifying_entry_features(features: DataFrame, roster: DataFrame, race_calendar: DataFrame,
                              circuits: DataFrame, as_of=DEFAULT_AS_OF, weather: str = "Dry",
                              year: int = CURRENT_YEAR) -> DataFrame:
    """Scoring rows for each series' next qualifying session, one per roster entrant."""
    features = cut_lineage(features)
    base_cols = ["driver_5race_avg_quali_pos", "driver_quali_pos_std", "constructor_quali_pace_score"]
    ros = roster.dropDuplicates(["series", "code"]).select("series", "code", "team", "is_rookie")
    latest = _latest_rows(features, base_cols + ["is_wet"])
    rows = ros.join(latest, ["series", "code"], "left").withColumn("_has", F.col("is_wet").isNotNull())
    for c in base_cols:
        rows = rows.withColumn(c, F.when(F.col("_has"), F.col(c)).otherwise(F.lit(0.0)))
    rows = rows.join(_target_race(race_calendar, circuits, as_of, year), "series", "left")
    fb = constructor_fallback_qualifying(features, roster).where(F.col("uses_fallback"))
    rows = rows.join(fb.select("series", "team", F.lit(True).alias("_fb"), "midfield_pace"),
                     ["series", "team"], "left")
    rk = rookie_fallback(features, roster)
    rows = rows.join(rk.withColumnRenamed("series", "_rs").withColumnRenamed("code", "_rc"),
                     (F.col("series") == F.col("_rs")) & (F.col("code") == F.col("_rc")), "left")
    rookie = F.coalesce(F.col("is_rookie"), F.lit(False))
    is_wet = F.lit(1 if weather in WET_WEATHER else 0)
    return rows.select(
        "series", F.col("code").alias("driver"), "team",
        F.when(rookie, F.col("avg_pos_fallback")).otherwise(F.col("driver_5race_avg_quali_pos"))
        .alias("driver_5race_avg_quali_pos"),
        F.when(rookie, F.col("pos_std_fallback")).otherwise(F.col("driver_quali_pos_std"))
        .alias("driver_quali_pos_std"),
        F.when(F.coalesce(F.col("_fb"), F.lit(False)), F.col("midfield_pace"))
        .otherwise(F.col("constructor_quali_pace_score")).alias("constructor_quali_pace_score"),
        F.col("_t_code").alias("circuit_type_code"), is_wet.alias("is_wet"),
        F.col("_t_round").alias("round"), F.col("_t_year").alias("year"),
    )

