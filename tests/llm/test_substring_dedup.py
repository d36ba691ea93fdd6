"""Removed passages against a plain search for repeated windows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitwall.llm.substring_dedup import remove_repeats
from tests.llm.corpus import documents, odd_texts, sentence


def brute(texts) -> dict:
    first, out = {}, {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), i)
    for i, words in enumerate(split):
        gone = {at + j for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < i for j in range(13)}
        out[i] = (len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode())
    return out


def test_removes_what_a_plain_search_finds(spark):
    rng = random.Random(8)
    passages = [sentence(rng, n) for n in (12, 13, 14, 60)]
    texts = odd_texts() + [f"{sentence(rng, rng.randint(0, 30))} {rng.choice(passages)}\n{sentence(rng, 9)} {rng.choice(passages)}" for _ in range(60)]
    texts += [texts[8], "w " * 40, "w " * 30, passages[3], passages[3]]
    for sketch_bits in (12, 24):  # an overfull sketch finds the same
        rows = remove_repeats(documents(spark, texts).repartition(5), sketch_bits=sketch_bits).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows} == brute(texts)


def test_empty_table_and_rows_without_id(spark):
    text = " ".join(map(str, range(20)))
    df = documents(spark, [text]).withColumn("starts", F.lit(1)).withColumn("repeats_of", F.lit(1))
    assert remove_repeats(df.limit(0), sketch_bits=12).count() == 0
    nameless = df.withColumn("doc_id", F.lit(None).cast("long"))
    assert [r["n_removed"] for r in remove_repeats(df.union(nameless), sketch_bits=12).collect()] == [0, 0]


def test_texts_under_one_id_keep_their_words(spark):
    passage = " ".join(map(str, range(20)))
    df = documents(spark, [passage, f"{passage} end", "short", passage, "x " * 14]).selectExpr("if(doc_id IN (1, 2), 1, doc_id) AS doc_id", "text")
    got = sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in remove_repeats(df, sketch_bits=12).collect())
    assert got == [(0, 20, 0), (1, 1, 0), (1, 21, 0), (3, 20, 20), (4, 14, 0)]
