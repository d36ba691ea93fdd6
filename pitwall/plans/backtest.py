"""Back-test of the podium model on a season it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators import features, models
from pitwall.session import cut_lineage

RACE = ["series", "year", "round"]


def podium_backtest(race_results: DataFrame, circuits: DataFrame, test_year: int = 2026,
                    settings: models.BoostSettings = models.BoostSettings()) -> DataFrame:
    """Podium finishers among the model's and the grid's first three, per race of ``test_year``.

    The model learns from earlier years, and every feature of a row comes from
    races before its own. A driver's first race has no record: missing values
    count as 0, in training as in scoring. Without earlier years
    ``model_hits`` is NULL.
    """
    rows = cut_lineage(features.features_before_race(race_results, circuits))
    era = R.era_weight("year")
    past = rows.where(F.col("year") < test_year).withColumn(
        "weight", F.when(F.col("podium") == 1, era * models.PODIUM_CLASS_WEIGHT).otherwise(era))
    tested = rows.where(F.col("year") == test_year)
    if past.isEmpty():
        scored = tested.withColumn("podium_probability", F.lit(None).cast("double"))
    else:
        model = models.fit_podium(models.fill_features(past, features.RACE_FEATURES), settings)
        scored = models.podium_probability(model, tested)
    by_model = Window.partitionBy(*RACE).orderBy(F.desc("podium_probability"), "driver", "position")
    by_grid = Window.partitionBy(*RACE).orderBy(F.col("grid") == 0, "grid", "driver", "position")
    ranked = scored.withColumn("_model", F.row_number().over(by_model)).withColumn("_grid", F.row_number().over(by_grid))
    hits = F.sum(F.when(F.col("_model") <= 3, F.col("podium")).otherwise(0)).cast("int")
    return ranked.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("entrants"), F.count_if(F.col("podium") == 1).alias("podium_entrants"),
        F.when(F.max("podium_probability").isNotNull(), hits).alias("model_hits"),
        F.sum(F.when(F.col("_grid") <= 3, F.col("podium")).otherwise(0)).cast("int").alias("grid_hits"))
