"""Podium classifier, qualifying ranker, their splits, scores and metrics.

Both models are MLlib gradient-boosted trees behind a ``VectorAssembler`` in
one ``Pipeline``, so a saved model carries its own feature order.

* The podium model is a ``GBTClassifier`` with row weights
  ``era_weight * 6`` for podium rows and ``era_weight`` otherwise.
* The qualifying model orders drivers within a session. MLlib has no
  learning-to-rank estimator, and pairing every driver with every other in a
  session multiplies the data by the field size, so it is a pointwise
  ``GBTRegressor`` on the session relevance (higher is better), weighted by
  the session's era weight; a session's order is the order of its scores.

Splits are exact and reproducible without a global sort of a class: each
row gets a seeded hash, per-class counts of hash buckets locate the bucket
holding the cut, and only the rows of that one bucket are ranked exactly.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.features import QUALIFYING_FEATURES, RACE_FEATURES

log = logging.getLogger(__name__)

PODIUM_CLASS_WEIGHT = 6.0
MIN_SESSIONS = 10
HASH_BUCKET_BITS = 12


@dataclass(frozen=True)
class BoostSettings:
    """Tree settings shared by both models."""
    trees: int = 300
    depth: int = 5
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42


# ------------------------------------------------------------------ splits

def complete_rows(rows: DataFrame, features: list[str]) -> DataFrame:
    """Rows with a value for every model feature."""
    cond = None
    for c in features:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.where(cond)


def _seeded_hash(seed: int, cols: list[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def exact_hash_sample(rows: DataFrame, group: list[str], take: Column, key: list[str],
                      seed: int) -> DataFrame:
    """Flag exactly ``take`` rows per group: those with the smallest seeded hash.

    ``take`` is an expression of the group size ``_n``. Ties in the hash go
    by ``key``. Only per-(group, hash bucket) counts and the rows of the one
    bucket holding the cut are ranked, so a group of any size is never
    sorted in one task.
    """
    h = _seeded_hash(seed, key)
    rows = rows.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", 64 - HASH_BUCKET_BITS))
    counts = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("_bucket")
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*group))))
    counts = counts.withColumn("_take", take)
    rows = rows.join(counts.select(*group, "_bucket", "_before", "_c", "_take"), [*group, "_bucket"])
    inside = (F.col("_before") < F.col("_take")) & (F.col("_before") + F.col("_c") > F.col("_take"))
    boundary = rows.where(inside)
    rank = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy("_h", *key))
    boundary = boundary.withColumn("_picked", F.col("_before") + rank <= F.col("_take"))
    rest = rows.where(~inside).withColumn("_picked", F.col("_before") + F.col("_c") <= F.col("_take"))
    return rest.unionByName(boundary).drop("_h", "_bucket", "_before", "_c", "_take")


def stratified_split(race_features: DataFrame, fraction: float = 0.2, seed: int = 42,
                     era_weights: dict[int, float] | None = None) -> DataFrame:
    """Hold out round(fraction * n) rows of every (series, podium) class.

    Keeps every feature column and adds split, era_weight and weight.
    """
    rows = complete_rows(race_features, RACE_FEATURES)
    take = F.floor(F.lit(fraction) * F.col("_n") + F.lit(0.5))
    key = ["series", "year", "round", "driver", "constructor", "circuit", "grid", "position"]
    flagged = exact_hash_sample(rows, ["series", "podium"], take, key, seed)
    era = R.era_weight("year", era_weights)
    weight = F.when(F.col("podium") == 1, era * F.lit(PODIUM_CLASS_WEIGHT)).otherwise(era)
    return (flagged.withColumn("split", F.when(F.col("_picked"), F.lit("test")).otherwise(F.lit("train")))
            .withColumn("era_weight", era).withColumn("weight", weight).drop("_picked"))


def split_report(split: DataFrame) -> DataFrame:
    return split.select("series", "year", "round", "driver", "podium", "split", "era_weight", "weight")


def session_split(qualifying_features: DataFrame, fraction: float = 0.2, seed: int = 42,
                  min_sessions: int = MIN_SESSIONS,
                  era_weights: dict[int, float] | None = None) -> tuple[DataFrame, DataFrame]:
    """Whole-session train/test split of the ranker's rows, and the series left out.

    Returns (rows, too_small): rows carry relevance, group_size, split and
    session_weight; too_small lists series with fewer than ``min_sessions``
    sessions, which get no rows.
    """
    rows = complete_rows(qualifying_features, QUALIFYING_FEATURES)
    sessions = rows.groupBy("series", "year", "round").agg(F.count(F.lit(1)).alias("group_size"))
    per_series = sessions.groupBy("series").agg(F.count(F.lit(1)).alias("sessions"))
    too_small = per_series.where(F.col("sessions") < min_sessions)
    ok_sessions = sessions.join(too_small.select("series"), "series", "left_anti")
    take = F.ceil(F.lit(fraction) * F.col("_n"))
    picked = exact_hash_sample(ok_sessions, ["series"], take, ["series", "year", "round"], seed)
    picked = picked.select("series", "year", "round", "group_size",
                           F.when(F.col("_picked"), F.lit("test")).otherwise(F.lit("train")).alias("split"))
    top = rows.groupBy("series").agg(F.max("position").alias("_top"))
    out = (rows.join(picked, ["series", "year", "round"]).join(top, "series")
           .withColumn("relevance", (F.col("_top") - F.col("position") + 1).cast("int"))
           .withColumn("session_weight", R.era_weight("year", era_weights)).drop("_top"))
    return out, too_small


def report_small_series(too_small: DataFrame, named: int = 20) -> None:
    """Warn about series with too few sessions: how many there are, and the first few by name."""
    count = too_small.count()
    if count:
        first = [f"{r['series']} ({r['sessions']})" for r in too_small.orderBy("series").take(named)]
        log.warning("%d series have too few qualifying sessions and get no rows: %s%s",
                    count, ", ".join(first), ", ..." if count > named else "")


def session_split_report(rows: DataFrame) -> DataFrame:
    return rows.select("series", "year", "round", "driver", "position", "relevance", "group_size",
                       "split", "session_weight")


# ------------------------------------------------------------------ fitting

RACE_ROW_KEY = ["series", "year", "round", "driver", "constructor", "grid", "position"]
QUALIFYING_ROW_KEY = ["series", "year", "round", "driver", "constructor", "position"]

#: Training rows for which a boosting step gets another task, up to ``FEW_TASKS`` tasks.
ROWS_PER_PARTITION = 20_000
#: A fit runs thousands of short steps, so more tasks cost more time and task reports than they save.
FEW_TASKS = 12
#: Most training rows of one task, whatever the number of tasks.
MOST_ROWS_PER_PARTITION = 500_000


def boosting_tasks(rows: int) -> int:
    """Tasks of each boosting step over so many training rows."""
    return max(1, min(-(-rows // ROWS_PER_PARTITION), FEW_TASKS), -(-rows // MOST_ROWS_PER_PARTITION))


def stable_layout(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows in a layout fixed by their own values: hashed on ``key`` into a number
    of partitions that follows from the row count, sorted within each partition.

    Boosting samples rows per partition with the seed, so without this the
    fitted trees would depend on how an upstream plan happened to partition
    the data; with it, the same rows and seed give the same model on a
    cluster of any size.
    """
    return rows.repartition(boosting_tasks(rows.count()), *key).sortWithinPartitions(*key)


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def fit_podium(train_rows: DataFrame, settings: BoostSettings = BoostSettings()) -> PipelineModel:
    gbt = GBTClassifier(
        featuresCol="features", labelCol="podium", weightCol="weight", maxIter=settings.trees,
        maxDepth=settings.depth, stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sampling,
        featureSubsetStrategy=str(settings.feature_sampling), seed=settings.seed)
    data = stable_layout(train_rows, RACE_ROW_KEY).select(
        *RACE_FEATURES, F.col("podium").cast("double").alias("podium"), "weight")
    return Pipeline(stages=[_assembler(RACE_FEATURES), gbt]).fit(data)


def fit_ranker(train_rows: DataFrame, settings: BoostSettings = BoostSettings()) -> PipelineModel:
    gbt = GBTRegressor(
        featuresCol="features", labelCol="relevance", weightCol="session_weight",
        maxIter=settings.trees, maxDepth=settings.depth, stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sampling,
        featureSubsetStrategy=str(settings.feature_sampling), seed=settings.seed)
    data = stable_layout(train_rows, QUALIFYING_ROW_KEY).select(
        *QUALIFYING_FEATURES, F.col("relevance").cast("double").alias("relevance"), "session_weight")
    return Pipeline(stages=[_assembler(QUALIFYING_FEATURES), gbt]).fit(data)


def fill_features(rows: DataFrame, features: list[str]) -> DataFrame:
    """Missing feature values count as 0 when scoring."""
    return rows.fillna(0, subset=features).fillna(0.0, subset=features)


def podium_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``podium_probability`` added (independent per row)."""
    scored = model.transform(fill_features(rows, RACE_FEATURES))
    prob = vector_to_array("probability").getItem(1)
    return scored.withColumn("podium_probability", prob).drop("features", "rawPrediction",
                                                               "probability", "prediction")


def ranker_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(fill_features(rows, QUALIFYING_FEATURES))
    return scored.withColumnRenamed("prediction", "ranker_score").drop("features")


# ------------------------------------------------------------------ metrics

def binary_metrics(scored_test: DataFrame) -> DataFrame:
    """Accuracy, podium precision and podium recall at the 0.5 threshold (unweighted)."""
    pred = (F.col("podium_probability") > 0.5).cast("int")
    agg = scored_test.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(pred == F.col("podium")).alias("_right"),
        F.count_if((pred == 1) & (F.col("podium") == 1)).alias("_tp"),
        F.count_if(pred == 1).alias("_pp"),
        F.count_if(F.col("podium") == 1).alias("_p"))
    return agg.select(
        F.coalesce(F.try_divide("_right", "_n"), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.try_divide("_tp", "_pp"), F.lit(0.0)).alias("podium_precision"),
        F.coalesce(F.try_divide("_tp", "_p"), F.lit(0.0)).alias("podium_recall"))


def classification_metrics(labelled: DataFrame, label: str = "label",
                           predicted: str = "predicted") -> DataFrame:
    """Per series and class (0, 1): support, precision, recall, F1, and series accuracy."""
    lab, pre = F.col(label), F.col(predicted)
    per_series = labelled.groupBy("series").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(lab == pre).alias("_right"),
        *[F.count_if(lab == c).alias(f"_sup{c}") for c in (0, 1)],
        *[F.count_if(pre == c).alias(f"_pred{c}") for c in (0, 1)],
        *[F.count_if((lab == c) & (pre == c)).alias(f"_tp{c}") for c in (0, 1)])
    classes = per_series.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("class"))

    def pick(prefix: str) -> Column:
        return F.when(F.col("class") == 0, F.col(f"{prefix}0")).otherwise(F.col(f"{prefix}1"))

    p = F.coalesce(F.try_divide(pick("_tp"), pick("_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(pick("_tp"), pick("_sup")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return classes.select("series", F.col("class").cast("int").alias("class"),
                          pick("_sup").alias("support"), p.alias("precision"), r.alias("recall"),
                          f1.alias("f1"), F.try_divide("_right", "_n").alias("accuracy"))


def ranking_metrics(scored: DataFrame, score: str = "score") -> DataFrame:
    """Per series: sessions, share with the pole-sitter ranked first, share with
    at least two of the top three ranked in the top three."""
    w = Window.partitionBy("series", "year", "round").orderBy(F.desc(score), "driver")
    ranked = scored.withColumn("_rank", F.row_number().over(w))
    per_session = ranked.groupBy("series", "year", "round").agg(
        F.max(F.when((F.col("_rank") == 1) & (F.col("position") == 1), 1).otherwise(0)).alias("_pole"),
        F.count_if((F.col("_rank") <= 3) & (F.col("position") <= 3)).alias("_top3"))
    return per_session.groupBy("series").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("_pole").cast("double").alias("pole_accuracy"),
        F.avg((F.col("_top3") >= 2).cast("int")).cast("double").alias("top3_accuracy"))


def overall_ranking_metrics(scored: DataFrame, score: str = "ranker_score") -> DataFrame:
    """Pole and top-three hit rates over all sessions of all series; 0.0 for none."""
    w = Window.partitionBy("series", "year", "round").orderBy(F.desc(score), "driver")
    ranked = scored.withColumn("_rank", F.row_number().over(w))
    per_session = ranked.groupBy("series", "year", "round").agg(
        F.max(F.when((F.col("_rank") == 1) & (F.col("position") == 1), 1).otherwise(0)).alias("_pole"),
        F.count_if((F.col("_rank") <= 3) & (F.col("position") <= 3)).alias("_top3"))
    return per_session.agg(
        F.coalesce(F.avg("_pole").cast("double"), F.lit(0.0)).alias("pole_accuracy"),
        F.coalesce(F.avg((F.col("_top3") >= 2).cast("int")).cast("double"), F.lit(0.0))
        .alias("top3_accuracy"))


def feature_importance(model: PipelineModel, features: list[str], name: str) -> list[tuple]:
    """(model, feature, importance, rank) rows, largest first, ties in feature order."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    values = values + [0.0] * (len(features) - len(values))
    order = sorted(range(len(features)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(name, features[i], float(values[i]), rank[i]) for i in range(len(features))]


def rank_within_series(rows: DataFrame, score: str, out: str) -> DataFrame:
    w = Window.partitionBy("series").orderBy(F.desc(score), "driver")
    return rows.withColumn(out, F.row_number().over(w))
