"""Championship tables, season progress, roster matching and grid building.

Standings are ingested, never recomputed from results. A *snapshot* is the
table of one (series, year, round); the *latest* snapshot of a season is the
one with the highest round. Per-group scalars (highest round, leader points,
best points) are computed with partial aggregation and joined back, so a
large group never has to sit in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.features import with_circuit_type

SNAPSHOT = ["series", "year", "round"]
SEASON = ["series", "year"]
DEFAULT_AS_OF = dt.date(2026, 8, 31)
CURRENT_YEAR = 2026


def attach(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Attach per-group aggregates to every row of their group."""
    return df.join(df.groupBy(*keys).agg(*aggs), keys, "left")


def latest_snapshot(standings: DataFrame) -> DataFrame:
    """The rows of each season's highest-round snapshot."""
    last = standings.groupBy(*SEASON).agg(F.max("round").alias("round"))
    return standings.join(last, [*SEASON, "round"], "left_semi")


def as_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def season_progress(race_calendar: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Races completed (date on or before ``as_of``), total and remaining per season."""
    done = F.coalesce(F.col("race_date") <= as_date(as_of), F.lit(False))
    agg = race_calendar.groupBy(*SEASON).agg(F.count(F.lit(1)).alias("total"),
                                             F.count_if(done).alias("completed"))
    return agg.select(*SEASON, "total", "completed",
                      (F.col("total") - F.col("completed")).alias("remaining"))


def gap_to_leader(standings: DataFrame) -> DataFrame:
    """Points gap to the position-1 row of the same snapshot."""
    rows = attach(standings, SNAPSHOT,
                  F.max(F.when(F.col("position") == 1, F.col("points"))).alias("_leader"))
    gap = F.col("_leader") - F.col("points")
    return rows.select(*SNAPSHOT, "position", "driver", "points", gap.alias("gap"),
                       R.trunc_int(gap).alias("gap_int"))


def strength_expr(points: Column, best: Column) -> Column:
    """0.3 + 0.7 * points / best points, 4 places half-even; 0.5 for all when best is 0."""
    return F.when(best == 0, F.lit(0.5)).otherwise(
        R.round_even(F.lit(0.3) + F.lit(0.7) * F.try_divide(points, best), 4))


def driver_strength(standings: DataFrame) -> DataFrame:
    """Relative strength of each driver in each snapshot, the forecast's input."""
    rows = attach(standings, SNAPSHOT, F.max("points").alias("_best"))
    return rows.select(*SNAPSHOT, "position", "driver", "points",
                       strength_expr(F.col("points"), F.col("_best")).alias("strength"))


def standings_top(standings: DataFrame, n: int | None = 10) -> DataFrame:
    """Top ``n`` rows of each season's latest snapshot, as the feed ordered them."""
    rows = latest_snapshot(standings)
    if n is not None:
        rows = rows.where(F.col("position") <= n)
    return rows.select(*SNAPSHOT, "position", "driver", "full_name", "constructor", "points", "wins")


def head_to_head(standings: DataFrame) -> DataFrame:
    """Every pair of coded drivers in each season's latest snapshot, side by side.

    The output is by definition all pairs of one snapshot, bounded by the
    square of the field size (a few hundred rows per season); the self-join
    is on the season key, so no pair crosses seasons.
    """
    rows = latest_snapshot(standings).where(F.col("driver").isNotNull())
    cols = ["driver", "position", "points", "wins", "constructor"]
    a = rows.select(*SEASON, *[F.col(c).alias(f"{c}1") for c in cols])
    b = rows.select(*SEASON, *[F.col(c).alias(f"{c}2") for c in cols])
    pairs = a.join(b, SEASON).where(F.col("driver1") < F.col("driver2"))
    gap = F.abs(R.trunc_int("points1") - R.trunc_int("points2"))
    return pairs.select(*SEASON, "driver1", "driver2", "position1", "position2", "points1",
                        "points2", "wins1", "wins2", "constructor1", "constructor2",
                        gap.alias("gap"))


def next_race(race_calendar: DataFrame, circuits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The race at zero-based index min(completed, total - 1) of each season, by round."""
    done = F.coalesce(F.col("race_date") <= as_date(as_of), F.lit(False)).cast("int")
    season = Window.partitionBy(*SEASON)
    rows = race_calendar.select(
        "*",
        F.row_number().over(season.orderBy("round")).alias("_idx"),
        F.sum(done).over(season).alias("_done"),
        F.count(F.lit(1)).over(season).alias("_total"),
    )
    pick = rows.where(F.col("_idx") == F.least(F.col("_done") + 1, F.col("_total")))
    pick = with_circuit_type(pick, circuits)
    return pick.select(*SNAPSHOT, "gp_name", "circuit", "race_date", "circuit_type")


def roster_lookup(standings: DataFrame, roster: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Roster name, team and rookie flag for the drivers of the latest standings."""
    rows = latest_snapshot(standings.where(F.col("year") == year)).where(F.col("driver").isNotNull())
    ros = roster.select("series", F.col("code").alias("driver"), F.col("name").alias("_name"),
                        F.col("team").alias("roster_team"), "is_rookie")
    joined = rows.join(ros, ["series", "driver"], "left")
    return joined.select("series", "driver", F.coalesce("_name", "driver").alias("display_name"),
                         "roster_team", "is_rookie", F.col("constructor").alias("team"))


def roster_code_by_name(names: DataFrame, roster: DataFrame, name_col: str = "name") -> DataFrame:
    """Reverse roster lookup: the roster code of each (series, name), exact match; NULL if none."""
    ros = roster.select("series", F.col("name").alias("_rname"), F.col("code").alias("code"))
    joined = names.join(ros, (names["series"] == ros["series"]) & (F.col(name_col) == F.col("_rname")),
                        "left")
    return joined.select(names["*"], "code")


def grid_conflicts(race_results: DataFrame) -> DataFrame:
    """Grid slots held by two or more distinct result rows of one race."""
    rows = race_results.dropDuplicates().where(F.col("grid").isNotNull())
    agg = (rows.groupBy(*SNAPSHOT, "grid")
           .agg(F.count(F.lit(1)).alias("entrants"),
                F.array_sort(F.collect_list("driver")).alias("drivers")))
    return agg.where(F.col("entrants") >= 2)


def starting_grid_from_points(roster: DataFrame, standings: DataFrame,
                              year: int = CURRENT_YEAR) -> DataFrame:
    """Number the roster by current points (0 when absent), ties by roster order."""
    latest = latest_snapshot(standings.where(F.col("year") == year))
    pts = (latest.where(F.col("driver").isNotNull())
           .groupBy("series", F.col("driver").alias("code")).agg(F.max("points").alias("_pts")))
    ros = roster.dropDuplicates(["series", "code"])
    rows = ros.join(pts, ["series", "code"], "left").withColumn(
        "points", F.coalesce("_pts", F.lit(0.0)))
    w = Window.partitionBy("series").orderBy(F.desc("points"), "roster_order", "code")
    return rows.select("series", "code", "roster_order", "points",
                       F.row_number().over(w).alias("grid"))


def starting_grid_from_qualifying(roster: DataFrame, predicted: DataFrame,
                                  standings: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Number the roster by predicted qualifying position (99 when missing), ties by roster order.

    ``predicted`` has series, driver and predicted_quali_position.
    """
    latest = latest_snapshot(standings.where(F.col("year") == year))
    pts = (latest.where(F.col("driver").isNotNull())
           .groupBy("series", F.col("driver").alias("code")).agg(F.max("points").alias("_pts")))
    pred = predicted.select("series", F.col("driver").alias("code"),
                            F.col("predicted_quali_position").alias("_q"))
    ros = roster.dropDuplicates(["series", "code"])
    rows = (ros.join(pred, ["series", "code"], "left").join(pts, ["series", "code"], "left")
            .withColumn("points", F.coalesce("_pts", F.lit(0.0))))
    w = Window.partitionBy("series").orderBy(F.coalesce("_q", F.lit(99)), "roster_order", "code")
    return rows.select("series", "code", "roster_order", "points",
                       F.row_number().over(w).alias("grid"))
