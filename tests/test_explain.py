"""Tree attributions: exact against brute force, additive on a fitted model.

The tree and the training rows below are made up for the test.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from pitwall.operators import explain


def small_tree():
    # node 0: x0 <= 0.5 ? 1 : 2 ; node 1: x1 <= 0.5 ? 3 : 4 ; node 2: x2 <= 0.5 ? 5 : 6
    # node 4: x0 <= 0.2 (feature used twice on a path) ? 7 : 8
    feature = np.array([0, 1, 2, -1, 0, -1, -1, -1, -1])
    threshold = np.array([0.5, 0.5, 0.5, 0, 0.2, 0, 0, 0, 0])
    left = np.array([1, 3, 5, -1, 7, -1, -1, -1, -1])
    right = np.array([2, 4, 6, -1, 8, -1, -1, -1, -1])
    value = np.array([0, 0, 0, 1.0, 0, 3.0, -2.0, 5.0, 0.5])
    cover = np.array([100, 60, 40, 25, 35, 10, 30, 20, 15], dtype=float)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right,
            "value": value, "cover": cover}


def conditional_expectation(tree, x, subset, node=0):
    if tree["left"][node] < 0:
        return tree["value"][node]
    f = tree["feature"][node]
    left, right = tree["left"][node], tree["right"][node]
    if f in subset:
        nxt = left if x[f] <= tree["threshold"][node] else right
        return conditional_expectation(tree, x, subset, nxt)
    c = tree["cover"][node]
    return (tree["cover"][left] / c * conditional_expectation(tree, x, subset, left)
            + tree["cover"][right] / c * conditional_expectation(tree, x, subset, right))


def brute_force_shapley(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (conditional_expectation(tree, x, set(s) | {i})
                               - conditional_expectation(tree, x, set(s)))
    return phi


@pytest.mark.parametrize("x", [[0.1, 0.1, 0.9], [0.1, 0.9, 0.1], [0.3, 0.9, 0.9], [0.9, 0.0, 0.0]])
def test_tree_shap_equals_brute_force(x):
    tree = small_tree()
    x = np.array(x)
    phi = explain.leaf_shap(np.stack([x, 1 - x]), explain.tree_leaves(tree))[0]
    assert np.allclose(phi, brute_force_shapley(tree, x, 3), atol=1e-12)
    total = explain.tree_expected_value(tree) + phi.sum()
    assert math.isclose(total, conditional_expectation(tree, x, {0, 1, 2}), abs_tol=1e-12)


def test_attributions_add_up_to_model_log_odds(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        a, b, c = rng.normal(size=3)
        rows.append((float(a), float(b), float(c), float(a + 0.5 * b > 0.2)))
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="features"),
                             GBTClassifier(labelCol="label", maxIter=8, maxDepth=3, seed=1)]).fit(df)
    table = explain.tree_table(spark, model)
    scored = model.transform(df.limit(20)).select("a", "b", "c", "rawPrediction").collect()
    for r in scored:
        x = np.array([[r.a, r.b, r.c]])
        parts = [w * (explain.tree_expected_value(t) + explain.leaf_shap(x, explain.tree_leaves(t)).sum())
                 for w, t in zip(table["weights"], table["trees"])]
        assert math.isclose(2 * sum(parts), 2 * r.rawPrediction[1], abs_tol=1e-6)
