"""Lap-timing analytics for every session at once.

The lap table is the second largest input, so each operator keeps the
expensive part a partial aggregation (skew-safe: a busy session or driver is
pre-aggregated on every map task) and only ranks the small per-driver
summaries. Filters on lap time and session type reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R

SESSION = ["series", "year", "round", "session_type"]
# A lap row is identified by its session, driver and lap number: rows sharing
# this key are repeats of one landed row.
LAP_KEY = SESSION + ["driver", "lap_number"]
MIN_CLEAN_LAP_MS = 60000


def clean_laps(laps: DataFrame, min_lap_ms: int = MIN_CLEAN_LAP_MS) -> DataFrame:
    """Distinct timed laps strictly over a minute, with seconds added and NaN speeds as NULL.

    Repeats are removed on the lap key rather than on whole rows: the result
    is the same, the shuffle carries only the key, and a query that needs a
    few lap columns reads only those from storage.
    """
    rows = timed_laps(laps, min_lap_ms).dropDuplicates(LAP_KEY)
    return rows.select(
        *SESSION, "driver", "lap_number", "lap_time_ms",
        (F.col("lap_time_ms") / 1000).alias("lap_time_s"),
        "compound", "tyre_life", "stint",
        *[R.nan_to_null(c).alias(c) for c in ("speed_i1", "speed_i2", "speed_fl", "speed_st")],
        "is_personal_best",
    )


def tyre_by_lap(laps: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Compound, stint and tyre age for every clean lap; no stint aggregation.

    Every lap operator accepts an already cleaned lap table as ``clean``
    (for instance one read back from storage) instead of cleaning ``laps``.
    """
    clean = clean_laps(laps) if clean is None else clean
    return clean.select(*SESSION, "driver", "lap_number", "compound", "stint", "tyre_life")


def lap_trace(laps: DataFrame, drivers: Sequence[str] | None = None, default_count: int = 5,
              clean: DataFrame | None = None) -> DataFrame:
    """Clean-lap times of chosen drivers with an ``m:ss.fff`` label.

    Without ``drivers``, each session shows its ``default_count`` smallest
    driver codes. The choice is made on the small (session, driver) summary
    and joined back, so no window runs over the lap rows themselves.
    """
    clean = clean_laps(laps) if clean is None else clean
    if drivers is not None:
        chosen = clean.where(F.col("driver").isin(list(drivers)))
    else:
        per_session = clean.select(*SESSION, "driver").distinct()
        w = Window.partitionBy(*SESSION).orderBy("driver")
        picked = (per_session.withColumn("_n", F.row_number().over(w))
                  .where(F.col("_n") <= default_count).drop("_n"))
        chosen = clean.join(picked, [*SESSION, "driver"], "left_semi").select(*clean.columns)
    return chosen.select(*SESSION, "driver", "lap_number", "lap_time_s",
                         R.lap_label("lap_time_ms").alias("label"))


def session_summary(laps: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Clean-lap count, drivers with a clean lap and best clean lap per session."""
    clean = clean_laps(laps) if clean is None else clean
    return (clean.groupBy(*SESSION)
            .agg(F.count(F.lit(1)).alias("clean_laps"),
                 F.count_distinct("driver").alias("drivers"),
                 F.min("lap_time_s").alias("best_lap_s")))


def session_drivers(laps: DataFrame) -> DataFrame:
    """Drivers present in each session's lap data, before any filtering."""
    return laps.select(*SESSION, "driver").distinct()


def timed_laps(laps: DataFrame, min_lap_ms: int = MIN_CLEAN_LAP_MS) -> DataFrame:
    """Clean-lap rows before repeats are removed, for aggregates that repeats cannot change."""
    return laps.where(F.col("lap_time_ms").isNotNull() & (F.col("lap_time_ms") > min_lap_ms))


def fastest_lap(laps: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Quickest clean lap per session; ties to the smaller driver code, then lap.

    A minimum is the same with or without exact repeats, so the laps go
    straight into a partial aggregation per session (one small shuffle)
    instead of being de-duplicated first.
    """
    clean = timed_laps(laps) if clean is None else clean
    best = (clean.groupBy(*SESSION)
            .agg(F.min(F.struct("lap_time_ms", "driver", "lap_number")).alias("_b")))
    return best.select(*SESSION, F.col("_b.driver").alias("driver"),
                       F.col("_b.lap_number").alias("lap_number"),
                       (F.col("_b.lap_time_ms") / 1000).alias("lap_time_s"))


def pace_top10(laps: DataFrame, top: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """The ``top`` drivers with the lowest mean clean lap per session."""
    clean = clean_laps(laps) if clean is None else clean
    per_driver = (clean.groupBy(*SESSION, "driver")
                  .agg(F.avg("lap_time_s").alias("mean_lap_s"), F.count(F.lit(1)).alias("laps")))
    w = Window.partitionBy(*SESSION).orderBy("mean_lap_s", "driver")
    ranked = per_driver.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(*SESSION, "rank", "driver", "mean_lap_s", "laps")


def chosen_race_laps(laps: DataFrame) -> DataFrame:
    """(race, driver, lap) whose telemetry is wanted.

    Each driver's fastest timed race lap (no one-minute filter), ties to the
    earlier lap.
    """
    race = laps.where(F.col("session_type") == "R")
    best = (race.where(F.col("lap_time_ms").isNotNull())
            .groupBy("series", "year", "round", "driver")
            .agg(F.min(F.struct("lap_time_ms", "lap_number")).alias("_b")))
    return best.select("series", "year", "round", "driver", F.col("_b.lap_number").alias("lap_number"))


def lap_telemetry(laps: DataFrame, telemetry: DataFrame, lap_number: int | None = None) -> DataFrame:
    """Distinct telemetry samples of each race driver's chosen lap.

    The telemetry table is the largest input: it is filtered to race sessions
    at the scan, semi-joined to the chosen-lap keys (one per race driver), and
    only the surviving samples are de-duplicated. Adaptive execution sends the
    keys to all tasks if they turn out small, and else splits a skewed key (a
    car logging many laps).
    """
    samples = telemetry.where(F.col("session_type") == "R")
    if lap_number is not None:
        return samples.where(F.col("lap_number") == lap_number).dropDuplicates()
    picked = samples.join(chosen_race_laps(laps), ["series", "year", "round", "driver", "lap_number"], "left_semi")
    return picked.select(*telemetry.columns).dropDuplicates()


def session_results(race_results: DataFrame, series: int | None = None, year: int | None = None,
                    gp_name: str | None = None) -> DataFrame:
    """Race classification per event, as stored, for the race analysis view."""
    rows = race_results
    if series is not None:
        rows = rows.where(F.col("series") == series)
    if year is not None:
        rows = rows.where(F.col("year") == year)
    if gp_name is not None:
        rows = rows.where(F.col("gp_name") == gp_name)
    return rows.dropDuplicates().select(
        "series", "year", "round", "gp_name", "driver", F.col("constructor").alias("team_name"),
        "position", "points", F.col("grid").alias("grid_position"), "status")


def event_keys(race_calendar: DataFrame) -> DataFrame:
    """Lap-timing event name of every scheduled race."""
    return race_calendar.select("series", "year", "round", "gp_name",
                                R.event_name("gp_name").alias("event_name"))


def stint_pace(laps: DataFrame, min_lap_ms: int = MIN_CLEAN_LAP_MS) -> DataFrame:
    """Laps, mean clean lap and tyre degradation per session, driver and stint.

    ``trend_ms_per_lap`` is the median slope over all pairs of the stint's
    clean laps with different tyre age, which one slow lap hardly moves. A
    stint has as many laps as one set of tyres lasts, so the pairs stay few.
    """
    key = [*SESSION, "driver", "stint"]
    clean = F.when(F.col("lap_time_ms") > min_lap_ms, F.struct("tyre_life", "lap_time_ms"))
    known = F.when(F.col("compound") != "UNKNOWN", F.col("compound"))
    by_compound = (
        laps.select(*key, "lap_number", "compound", "tyre_life", "lap_time_ms").dropDuplicates(LAP_KEY)
        .groupBy(*key, known.alias("_compound"))
        .agg(F.count(F.lit(1)).alias("_laps"), F.collect_list(clean).alias("_clean")))
    stints = by_compound.groupBy(*key).agg(
        F.min(F.when(F.col("_compound").isNotNull(), F.struct(-F.col("_laps"), F.col("_compound").alias("name")))).alias("_top"),
        F.sum("_laps").alias("laps"), F.flatten(F.collect_list("_clean")).alias("_clean"))

    def slopes(one):
        return F.transform(F.filter("_clean", lambda other: other["tyre_life"] > one["tyre_life"]),
                           lambda other: (other["lap_time_ms"] - one["lap_time_ms"]) / (other["tyre_life"] - one["tyre_life"]))

    ordered = stints.withColumn("_slopes", F.array_sort(F.flatten(F.transform("_clean", slopes))))
    n = F.size("_slopes")
    middle = (F.get("_slopes", F.floor((n - 1) / 2).cast("int")) + F.get("_slopes", F.floor(n / 2).cast("int"))) / 2
    total = F.aggregate("_clean", F.lit(0).cast("long"), lambda acc, lap: acc + lap["lap_time_ms"])
    return ordered.select(
        *key, F.col("_top.name").alias("compound"), "laps", F.size("_clean").cast("long").alias("clean_laps"),
        F.try_divide(total, F.size("_clean") * 1000).alias("mean_lap_s"),
        F.when(n > 0, middle).alias("trend_ms_per_lap"))


def lap_time_delta(laps: DataFrame, telemetry: DataFrame, step_m: int = 100) -> DataFrame:
    """Running time gap to the session's quickest lap, every ``step_m`` metres of each driver's best lap.

    A lap's time at a distance is interpolated between the two samples around
    the point where it first gets that far. Windows run over the samples of one
    lap.
    """
    lap = [*SESSION, "driver", "lap_number"]
    sampled = telemetry.select(*lap).distinct()
    best = (
        clean_laps(laps).join(sampled, lap, "left_semi").groupBy(*SESSION, "driver")
        .agg(F.min(F.struct("lap_time_ms", "lap_number")).alias("_best"))
        .select(*SESSION, "driver", "_best.lap_number", "_best.lap_time_ms"))
    in_order = Window.partitionBy(*lap).orderBy("time_ms", "distance")
    samples = (
        telemetry.select(*lap, "time_ms", "distance").join(best.select(*lap), lap, "left_semi")
        .withColumn("_time_before", F.lag("time_ms").over(in_order))
        .withColumn("_before", F.lag("distance").over(in_order))
        .withColumn("_reached", F.max("distance").over(in_order.rowsBetween(Window.unboundedPreceding, -1))))
    first_step = F.when(F.col("_reached").isNull(), F.lit(0)).otherwise(
        F.greatest(F.floor(F.col("_reached") / step_m) + 1, F.lit(0))).cast("int")
    last_step = F.floor(F.col("distance") / step_m).cast("int")
    share = (F.col("distance_m") - F.col("_before")) / (F.col("distance") - F.col("_before"))
    times = (
        samples.withColumn("_first", first_step).withColumn("_last", last_step).where("_last >= _first")
        .select("*", F.explode(F.sequence("_first", "_last")).alias("_step"))
        .withColumn("distance_m", F.col("_step") * step_m)
        .select(*lap, "distance_m", F.when(F.col("_before").isNull(), F.col("time_ms").cast("double")).otherwise(
            F.col("_time_before") + share * (F.col("time_ms") - F.col("_time_before"))).alias("elapsed_ms")))
    reference = best.groupBy(*SESSION).agg(
        F.min(F.struct("lap_time_ms", "driver", "lap_number")).alias("_r")).select(*SESSION, "_r.driver", "_r.lap_number")
    against = times.join(reference, lap, "left_semi").select(*SESSION, "distance_m", F.col("elapsed_ms").alias("_reference_ms"))
    return times.join(against, [*SESSION, "distance_m"]).select(
        *lap, "distance_m", "elapsed_ms", (F.col("elapsed_ms") - F.col("_reference_ms")).alias("gap_ms"))
