"""Benchmark items in texts against the full dynamic-programming table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pitwall.llm.decontamination import best_match, find_leaks
from tests.llm.corpus import documents, odd_texts, sentence


def table_distance(item: str, text: str) -> int:
    column = list(range(len(item) + 1))
    best = column[-1]
    for char in text:
        above, column[0] = column[0], 0
        for i, own in enumerate(item, 1):
            above, column[i] = column[i], min(column[i] + 1, column[i - 1] + 1, above + (own != char))
        best = min(best, column[-1])
    return best


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1:]
    return text


def test_bit_parallel_distance_is_the_edit_distance():
    rng = random.Random(9)
    for _ in range(150):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 90)))
        text = edited(rng, item, rng.randint(0, 6)) if rng.random() < 0.7 else "".join(rng.choices("abc ", k=rng.randint(0, 90)))
        assert best_match(item, "cab" + text + "bca")[0] == table_distance(item, "cab" + text + "bca")


def test_finds_items_within_their_edit_budget(spark):
    rng = random.Random(10)
    items = [sentence(rng, 30) for _ in range(8)]
    texts, expected = odd_texts(), {}
    for n, item in enumerate(items):
        budget = int(len(item) * 0.05)
        for edits in (0, 1, budget, 4 * budget + 12):
            part = edited(rng, item, edits)
            text = f"{sentence(rng, 25)}\n{part.upper()}  {sentence(rng, 25)}"
            expected[len(texts)] = table_distance(item, " ".join(text.lower().split())) <= budget
            texts.append(text)
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "  ")], "item_id long, text string")
    df = documents(spark, texts).withColumn("leaks", F.lit("mine"))
    for block_chars in (10_000, 300):  # in one pass, and in several
        rows = find_leaks(df, benchmark, block_chars=block_chars).select("row.*", F.col("leaks").alias("found")).collect()
        got = {r["doc_id"]: {x["item_id"] for x in r["found"]} for r in rows}
        assert {i for i, found in got.items() if found} == {i for i, leak in expected.items() if leak}
        assert all(got[i] <= {(i - 9) // 4} for i in expected)
    assert find_leaks(df.limit(0), benchmark).count() == 0
    assert all(not r["leaks"] for r in find_leaks(df, benchmark.limit(0)).collect())
