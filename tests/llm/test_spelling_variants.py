"""Spelling variants against all pairs of words; every word is made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitwall.llm import spelling_variants
from pitwall.llm.spelling_variants import count_words, group_variants, near_pairs, near_words
from pitwall.llm.tables import written
from tests.llm.corpus import documents, odd_texts


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(n: int) -> dict[str, int]:
    rng = random.Random(6)
    words = {"".join(rng.choices("abcdé÷", k=rng.randint(1, 7))): rng.choice([1, 5, 6, 25, 30, 200]) for _ in range(n)}
    return words | {"stem": 1000, "stems": 200, "stemms": 40, "stemmss": 8, "stemmsss": 1, "": 3}


def expected_rows(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    forms = {w: b for w, b in best.items() if words[b] >= 5 * words[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("parts", [3, 6])
def test_variants_equal_those_of_all_pairs(spark, parts):
    words = made_up_words(400)
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    got = group_variants(df.selectExpr("word", "n", "'x' AS form", "1 AS near"), parts=parts)
    assert {tuple(r) for r in got.collect()} == expected_rows(words) and got.count() == len(words)


def test_no_words_have_no_variants(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert group_variants(none).count() == near_words(none.select("word")).count() == 0


def test_signatures_are_not_sent_through_the_driver(spark):
    words = written(spark.createDataFrame([(w,) for w in made_up_words(400)], "word string"))
    plan = near_pairs(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    texts = [*odd_texts(), "Über ÜBER über uber's a1b", "a÷b ẞa"]
    expected = Counter()
    for text in texts:
        expected.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    for held in (spelling_variants.HELD_WORDS, 10):
        monkeypatch.setattr(spelling_variants, "HELD_WORDS", held)
        assert {r["word"]: r["n"] for r in count_words(documents(spark, texts)).collect()} == dict(expected)
    assert count_words(documents(spark, [None])).count() == 0
