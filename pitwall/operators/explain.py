"""Per-feature attributions of the podium model's score.

``explain_predictions`` computes exact tree Shapley values (the path-dependent
ones of Lundberg, Erion and Lee, arXiv:1802.03888) for every scored row, on the model's log-odds scale. For an MLlib boosted-tree
classifier the margin is the weighted sum of the trees and the log-odds are
twice the margin, so a row's attributions are twice the weighted sum of the
per-tree values, and they add up, with the expected log-odds, to the row's
log-odds.

The tree table (split feature, threshold, children, weighted cover and leaf
value per node) is read from the saved model, collected once and broadcast:
its size is bounded by trees x 2^depth nodes and does not grow with the
data. Rows are explained a batch at a time, leaf by leaf, with ``mapInPandas``.

``explain_proxy`` is the cheap alternative: importance times probability,
signed by the predicted class. ``top_factors`` and ``helped_hurt`` turn any
long attribution table into the per-entrant summary shown to users.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import racing as R
from pitwall.operators.features import RACE_FEATURES
from pitwall.operators.models import fill_features
from pitwall.session import job_dir, ship_package

LONG_SCHEMA = "series int, driver string, feature string, shap_value double, raw_value double"


# ------------------------------------------------------------ tree tables

_TABLES: dict[str, dict] = {}


def tree_table(spark: SparkSession, model: PipelineModel) -> dict:
    """Node arrays of every tree of the pipeline's boosted-tree stage, and the tree weights.

    Built once per fitted model (by its uid) in this process.
    """
    gbt = model.stages[-1]
    if gbt.uid in _TABLES:
        return _TABLES[gbt.uid]
    path = job_dir(spark, "tmp", f"trees-{uuid.uuid4().hex}")
    gbt.write().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction",
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold")).toPandas()
    trees = []
    for _, t in nodes.groupby("treeID", sort=True):
        ids = t["id"].to_numpy()
        size = int(ids.max()) + 1
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        feature = np.full(size, -1, dtype=np.int64)
        threshold = np.zeros(size)
        value = np.zeros(size)
        cover = np.zeros(size)
        left[ids] = t["leftChild"].to_numpy()
        right[ids] = t["rightChild"].to_numpy()
        value[ids] = t["prediction"].to_numpy()
        cover[ids] = t["cover"].to_numpy(dtype=float)
        inner = left[ids] >= 0
        feature[ids[inner]] = t["featureIndex"].to_numpy()[inner]
        threshold[ids[inner]] = t["threshold"].to_numpy(dtype=float)[inner]
        trees.append({"feature": feature, "threshold": threshold, "left": left, "right": right,
                      "value": value, "cover": cover})
    table = {"trees": trees, "weights": [float(w) for w in gbt.treeWeights], "root": 0, "scale": 2.0}
    _TABLES[gbt.uid] = table
    return table


# ------------------------------------------------------------ Shapley values

@dataclass(frozen=True)
class Leaves:
    """The leaves of a tree; the last axis of the 2-d arrays runs over the features on a leaf's path.

    A row agrees with a path in a feature when its value is above ``low`` and
    not above ``high``. ``share`` is the share of training rows that did, among
    those that met the splits on the feature. Short paths are filled up with
    features that every row agrees with.
    """
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def tree_leaves(tree: dict) -> Leaves:
    paths, stack = [], [(0, {})]
    while stack:
        node, path = stack.pop()
        if tree["left"][node] < 0:
            paths.append((path, tree["value"][node]))
            continue
        f, t = int(tree["feature"][node]), tree["threshold"][node]
        low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
        for child, bounds in ((tree["left"][node], (low, min(high, t))), (tree["right"][node], (max(low, t), high))):
            stack.append((child, path | {f: (*bounds, share * tree["cover"][child] / tree["cover"][node])}))
    longest = max(1, *(len(path) for path, _ in paths))
    filled = [[(f, *path[f]) for f in path] + [(0, -np.inf, np.inf, 1.0)] * (longest - len(path)) for path, _ in paths]
    table = np.array(filled, dtype=float)
    return Leaves(table[:, :, 0].astype(int), table[:, :, 1], table[:, :, 2], table[:, :, 3], np.array([v for _, v in paths]))


def leaf_shap(x: np.ndarray, leaves: Leaves) -> np.ndarray:
    """Exact Shapley values of one tree for all rows of ``x`` at once.

    A leaf is a game of its own: a set of known features contributes the leaf's
    value if the row agrees in all of them, times the shares of the others. Sets
    of equal size weigh the same, so they are summed as the coefficients of a
    product over the other features.
    """
    at = x[:, leaves.feature]
    agrees = (~(at <= leaves.low) & ((at <= leaves.high) | np.isinf(leaves.high))).astype(float)
    n_path = leaves.feature.shape[1]
    phi = np.zeros_like(x)
    for j in range(n_path):
        by_size = [np.ones(agrees.shape[:2])]
        for k in (k for k in range(n_path) if k != j):
            without, known = [c * leaves.share[:, k] for c in by_size], [c * agrees[:, :, k] for c in by_size]
            by_size = [a + b for a, b in zip([*without, 0.0], [0.0, *known])]
        mean = sum(c / (n_path * comb(n_path - 1, size)) for size, c in enumerate(by_size))
        gain = leaves.value * (agrees[:, :, j] - leaves.share[:, j]) * mean
        phi += gain @ (leaves.feature[:, j, None] == np.arange(x.shape[1]))
    return phi


def tree_expected_value(tree: dict) -> float:
    """Cover-weighted mean leaf value of one tree."""
    leaves = tree["left"] < 0
    return float((tree["value"][leaves] * tree["cover"][leaves]).sum() / tree["cover"][0])


# ------------------------------------------------------------ operators

def explain_predictions_long(spark: SparkSession, model: PipelineModel, rows: DataFrame,
                             features: list[str] = RACE_FEATURES) -> DataFrame:
    """One row per (series, driver, feature): rounded and unrounded attribution."""
    table = spark.sparkContext.broadcast(tree_table(spark, model))
    data = fill_features(rows, features).select(
        "series", "driver", *[F.col(c).cast("double").alias(c) for c in features])

    def explain(batches):
        t = table.value
        trees = [(w * t["scale"], tree_leaves(tree)) for w, tree in zip(t["weights"], t["trees"])]
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            values = sum(w * leaf_shap(x, leaves) for w, leaves in trees).ravel()
            each = pdf.index.repeat(len(features))
            yield pd.DataFrame({
                "series": pdf["series"][each].to_numpy(), "driver": pdf["driver"][each].to_numpy(),
                "feature": features * len(pdf), "shap_value": np.rint(values * 1e4) / 1e4, "raw_value": values})

    ship_package(spark)
    return data.mapInPandas(explain, LONG_SCHEMA)


def explain_predictions(spark: SparkSession, model: PipelineModel, rows: DataFrame) -> DataFrame:
    long = explain_predictions_long(spark, model, rows)
    return long.select("series", "driver", "feature", "shap_value",
                       F.when(F.col("raw_value") > 0, F.lit("positive")).otherwise(F.lit("negative"))
                       .alias("direction"))


def explain_proxy(predictions: DataFrame, importances: list[tuple[str, float]]) -> DataFrame:
    """importance x probability per (entrant, feature), negated unless a podium is predicted.

    ``importances`` is the model's (feature, importance) list: one entry per
    model feature, so it travels as a literal array and every prediction row
    is expanded with ``explode``, without a join.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(float(v)).alias("importance"))
                      for f, v in importances])
    rows = predictions.select("series", "driver", "podium_probability", F.explode(pairs).alias("_i"))
    podium = F.col("podium_probability") > 0.5
    raw = F.col("_i.importance") * F.col("podium_probability")
    value = F.when(podium, raw).otherwise(-raw)
    return rows.select("series", "driver", F.col("_i.feature").alias("feature"), "podium_probability",
                       F.col("_i.importance").alias("importance"),
                       R.round_even(value, 4).alias("shap_value"),
                       F.when(podium, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"))


def feature_order(features: list[str] = RACE_FEATURES):
    return F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])


def top_factors(attributions: DataFrame, top_n: int = 6, value: str = "value",
                features: list[str] = RACE_FEATURES) -> DataFrame:
    """The ``top_n`` largest absolute attributions per entrant; ties in feature order."""
    order = F.try_element_at(feature_order(features), F.col("feature"))
    w = Window.partitionBy("series", "driver").orderBy(F.desc(F.abs(F.col(value))), order)
    ranked = attributions.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return ranked.select("series", "driver", "rank", "feature", F.col(value).alias("value"))


def stand_in_attributions(entry_rows: DataFrame, features: list[str] = RACE_FEATURES) -> DataFrame:
    """Feature value minus its series mean, 4 places: a model-free attribution for reports."""
    means = entry_rows.groupBy("series").agg(*[F.avg(c).alias(f"_m_{c}") for c in features])
    rows = entry_rows.join(means, "series")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 R.round_even(F.col(c).cast("double") - F.col(f"_m_{c}"), 4).alias("value"))
        for c in features]))
    return rows.select("series", "driver", stacked.alias("_a")).select(
        "series", "driver", "_a.feature", "_a.value")


def helped_hurt(factors: DataFrame, helped_n: int = 3, hurt_n: int = 2) -> DataFrame:
    """One line per entrant: the first positive and the first negative factors, in rank order."""
    label = F.format_string("%s (%s)", F.col("feature"), R.signed_fixed("value", 3))
    sign = F.when(F.col("value") > 0, 1).when(F.col("value") < 0, -1).otherwise(0)
    w = Window.partitionBy("series", "driver", "_sign").orderBy("rank")
    rows = factors.withColumn("_sign", sign).withColumn("_n", F.row_number().over(w))
    keep = ((F.col("_sign") == 1) & (F.col("_n") <= helped_n)) | ((F.col("_sign") == -1) & (F.col("_n") <= hurt_n))
    per = rows.groupBy("series", "driver").agg(
        F.array_sort(F.collect_list(F.when(keep & (F.col("_sign") == 1), F.struct("rank", label.alias("t")))))
        .alias("_h"),
        F.array_sort(F.collect_list(F.when(keep & (F.col("_sign") == -1), F.struct("rank", label.alias("t")))))
        .alias("_u"))
    return per.select("series", "driver",
                      F.array_join(F.transform("_h", lambda s: s["t"]), ", ").alias("helped"),
                      F.array_join(F.transform("_u", lambda s: s["t"]), ", ").alias("hurt"))
