"""Mixing: targets by weight, whole epochs, then a weighted sample up to the budget."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitwall.llm.mixing import key_range, mix_documents, mixed_corpus, prose_share, sampling_key, source_targets
from tests.llm.corpus import documents, odd_texts, sentence


def brute_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    open_, target, rest = set(names), {}, share * sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else weight[s] * level
            rest -= target[s] if full else 0
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 1000, "é": 30, None: 70, "z": 0}, {"only": 9}])
def test_targets_match_resharing_step_by_step(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = brute_targets(sizes)
    assert {r["source"]: pytest.approx(r["target"]) for r in rows} == expected


def test_taken_words_come_near_the_targets_and_are_reproducible(spark):
    rng = random.Random(1)
    df = documents(spark, [sentence(rng, rng.randint(1, 60)) for _ in range(900)], ["a", "b", "b", "b", None])
    rows = mix_documents(df).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= 31
        whole = int(own[0]["target"] // own[0]["source_size"])
        assert {r["copies"] for r in own} <= {whole, whole + 1} and whole <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mix_documents(df.repartition(5)).collect()))


@pytest.mark.parametrize("others", [0, 40])
def test_copies_of_one_row_stay_near_the_target(spark, others):
    rng = random.Random(4)
    one = spark.createDataFrame([(7, "eight words that one row repeats many times", "a")] * 400, "doc_id long, text string, source string")
    rest = documents(spark, [sentence(rng, 9) for _ in range(others + 100)], ["a"] * others + ["b"] * 100)
    df = one.unionByName(rest.select("doc_id", "text", "source")).repartition(7)
    rows = mix_documents(df).collect()
    for source in ("a", "b"):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 9
    assert sorted(map(str, rows)) == sorted(map(str, mix_documents(df.repartition(3)).collect()))
    assert mixed_corpus(df).count() == sum(r["copies"] for r in rows)


def test_corpus_repeats_rows_as_planned(spark):
    df = documents(spark, [f"{'word ' * (i % 7)}" for i in range(60)], ["x", "y"]).withColumn("size", F.lit("mine"))
    copies = {r["doc_id"]: r["copies"] for r in mix_documents(df).collect() if r["copies"]}
    mixed = mixed_corpus(df)
    assert mixed.columns == df.columns
    assert {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies


def test_clean_prose_weighs_alike_in_all_scripts(spark):
    prose = ["The weather was fine and we went to the sea.", "今天天气很好，我们去海边散步。", "今日は天気が良いので海へ行きました。",
             "كان الطقس جميلا وذهبنا إلى البحر.", "मौसम अच्छा था और हम समुद्र गए।", "วันนี้อากาศดีเราจึงไปทะเล"]
    share = [r[0] for r in documents(spark, prose).orderBy("doc_id").select(prose_share(F.col("text"))).collect()]
    assert min(share) > 0.7
    assert max(r[0] for r in documents(spark, ["BUY NOW 50% OFF!!!", "0123 4567 | 89", None]).select(prose_share(F.col("text"))).collect()) < 0.1


@pytest.mark.parametrize("weight", [0.01, 0.1, 1.0])
def test_no_key_range_holds_much_of_a_source(spark, weight):
    keys = spark.range(100_000).select(sampling_key([F.col("id")], F.lit(weight)).alias("key"))
    sizes = keys.groupBy(key_range(F.col("key")).alias("range")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
    rows = sizes.orderBy("range").collect()
    assert max(r["n"] for r in rows) < 200
    assert all(a["high"] < b["low"] for a, b in zip(rows, rows[1:]))


def test_odd_rows(spark):
    df = documents(spark, odd_texts() * 2, [None, "a"])
    assert mix_documents(df).count() == df.count()
    assert mix_documents(df.limit(0)).count() == 0
    assert mix_documents(documents(spark, [None, ""])).agg(F.sum("size")).first()[0] == 0
