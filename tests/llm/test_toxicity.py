"""Toxicity scores on documents whose labels were held out."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pitwall.llm.toxicity import fit_logistic, fit_toxicity
from tests.llm.corpus import documents, odd_texts, sentence


def made_up(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Made-up texts; toxic ones have a few words with invented stems and endings."""
    rng = random.Random(seed)
    texts, toxic = [], []
    for i in range(n):
        words = sentence(rng, rng.randint(10, 200)).split()
        if i % 5 == 0:
            for _ in range(1 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(["gruzzok", "fibbuw"]) + rng.choice(["", "en", "as", "ik"]))
        texts.append(" ".join(words))
        toxic.append(int(i % 5 == 0))
    return texts, toxic


def test_separates_held_out_texts(spark):
    texts, toxic = made_up(900, 3)
    df = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 600] + [(None, 1), (700, None)], "doc_id long, toxic int")
    model = fit_toxicity(df, labels)
    rows = model.scores(df).select("row.doc_id", "score").collect()
    held_out = [(r["score"] >= 0.5) == toxic[r["doc_id"]] for r in rows if 600 <= r["doc_id"] < 900]
    assert np.mean(held_out) > 0.97
    assert all(0 <= r["score"] < 0.5 for r in rows if r["doc_id"] >= 900)
    assert model.scores(df.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_many_sequences_a_task_holds(spark):
    texts, toxic = made_up(300, 4)
    df = documents(spark, texts + texts[:20] + odd_texts())
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    whole, parts = fit_toxicity(df, labels), fit_toxicity(df, labels, common_sequences=300)
    assert whole.rare is None and parts.rare.count() > 300
    expected = {r[0]: r[1] for r in whole.differences(df).select("row.doc_id", "difference").collect()}
    found = {r[0]: r[1] for r in parts.differences(df).select("row.doc_id", "difference").collect()}
    assert len(found) == df.count() and found == pytest.approx(expected, abs=1e-5)


def test_without_examples_nothing_is_toxic(spark):
    df = documents(spark, ["some words here", None])
    model = fit_toxicity(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < 0.5 for r in model.scores(df).select("score").collect())


def test_logistic_curve_crosses_at_the_boundary():
    x = np.linspace(-1, 1, 400)
    slope, middle = fit_logistic(x, (x > 0.3).astype(float))
    assert slope > 0 and abs(middle - 0.3) < 0.05
