"""The standings page as one job: latest table, progress, leader gap and strength."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import standings as S


def standings_overview(driver_standings: DataFrame, race_calendar: DataFrame,
                       as_of=S.DEFAULT_AS_OF) -> DataFrame:
    """Each season's latest driver table with points gap, strength and races left."""
    latest = S.latest_snapshot(driver_standings)
    rows = S.attach(latest, S.SNAPSHOT,
                    F.max(F.when(F.col("position") == 1, F.col("points"))).alias("_leader"),
                    F.max("points").alias("_best"))
    progress = S.season_progress(race_calendar, as_of)
    rows = rows.join(progress, S.SEASON, "left")
    return rows.select(
        *S.SNAPSHOT, "position", "driver", "full_name", "constructor", "points", "wins",
        (F.col("_leader") - F.col("points")).alias("gap"),
        S.strength_expr(F.col("points"), F.col("_best")).alias("strength"),
        F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
        F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining"),
    )
