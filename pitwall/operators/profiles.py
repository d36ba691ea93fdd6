"""Six-dimension driver profiles.

Raw dimensions come from one grouped aggregation per (series, driver): mean
points at each keyword circuit type, the spread of finishing positions and
mean places gained. Scaling to 0-100 uses per-series minima and maxima,
computed as one small aggregate and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.features import labelled_results, with_labels

TYPES = ["street", "power", "technical", "high_downforce"]
DIMENSIONS = TYPES + ["consistency", "race_craft"]
MIN_RESULTS = 5
MIN_TYPE_RESULTS = 2
TYPE_FALLBACK_SHARE = 0.7


def driver_profile_raw(race_results: DataFrame) -> DataFrame:
    """Unscaled profile of every driver with at least five labelled results."""
    rows = with_labels(labelled_results(race_results)).withColumn(
        "_type", R.keyword_circuit_type("circuit"))
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg("points_scored").alias("_mean"),
            F.stddev_samp("position").alias("_std"), F.avg("positions_gained").alias("_gain")]
    for t in TYPES:
        aggs.append(F.avg(F.when(F.col("_type") == t, F.col("points_scored"))).alias(f"_m_{t}"))
        aggs.append(F.count_if(F.col("_type") == t).alias(f"_c_{t}"))
    per_driver = rows.groupBy("series", "driver").agg(*aggs).where(F.col("_n") >= MIN_RESULTS)
    out = [F.col("series"), F.col("driver")]
    for t in TYPES:
        value = F.when(F.col(f"_c_{t}") >= MIN_TYPE_RESULTS, F.col(f"_m_{t}")).otherwise(
            F.lit(TYPE_FALLBACK_SHARE) * F.col("_mean"))
        out.append(R.round_even(value, 2).alias(t))
    out.append(R.round_even(F.greatest(F.lit(0.0), F.lit(20.0) - F.col("_std")), 2).alias("consistency"))
    out.append(R.round_even(F.greatest(F.lit(0.0), F.lit(10.0) + F.col("_gain")), 2).alias("race_craft"))
    return per_driver.select(*out)


def scale_profiles(raw: DataFrame) -> DataFrame:
    """Min-max scale each dimension to 0-100 within its series; a flat dimension is 50."""
    bounds = raw.groupBy("series").agg(
        *[F.min(d).alias(f"_lo_{d}") for d in DIMENSIONS],
        *[F.max(d).alias(f"_hi_{d}") for d in DIMENSIONS])
    rows = raw.join(bounds, "series")
    out = [F.col("series"), F.col("driver")]
    for d in DIMENSIONS:
        lo, hi = F.col(f"_lo_{d}"), F.col(f"_hi_{d}")
        scaled = R.round_even(F.try_divide(F.col(d) - lo, hi - lo) * 100, 1)
        out.append(F.when(hi == lo, F.lit(50.0)).otherwise(scaled).alias(d))
    return rows.select(*out)


def driver_profile(race_results: DataFrame) -> DataFrame:
    return scale_profiles(driver_profile_raw(race_results))


def with_extremes(profile: DataFrame) -> DataFrame:
    """Add the strongest and weakest dimension; ties go to the earlier dimension."""
    best = F.greatest(*[F.struct(F.col(d).alias("v"), F.lit(-i).alias("o"), F.lit(d).alias("name"))
                        for i, d in enumerate(DIMENSIONS)])
    worst = F.least(*[F.struct(F.col(d).alias("v"), F.lit(i).alias("o"), F.lit(d).alias("name"))
                      for i, d in enumerate(DIMENSIONS)])
    return profile.select("*", best.alias("_best"), worst.alias("_worst"))


def profile_extremes(race_results: DataFrame) -> DataFrame:
    rows = with_extremes(driver_profile(race_results))
    return rows.select("series", "driver", F.col("_best.name").alias("best"),
                       F.col("_best.v").alias("best_value"), F.col("_worst.name").alias("worst"),
                       F.col("_worst.v").alias("worst_value"))


def driver_profile_report(race_results: DataFrame, year_start: int = 2020,
                          year_end: int = 2026) -> DataFrame:
    """Scaled profiles with strongest and weakest dimension over a range of seasons."""
    history = race_results.where(F.col("year").between(year_start, year_end))
    rows = with_extremes(driver_profile(history))
    return rows.select("series", "driver", *DIMENSIONS, F.col("_best.name").alias("best"),
                       F.col("_worst.name").alias("worst"))
