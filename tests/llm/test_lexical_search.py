"""Lexical search against scoring every document for every item; texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pitwall.llm import lexical_search
from pitwall.llm.lexical_search import search
from tests.llm.corpus import documents, odd_texts, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected_ranking(texts: list[str | None], items: list[str | None], top: int) -> set[tuple]:
    docs = [counted(t) for t in texts]
    n_docs, n_all = sum(map(bool, docs)), sum(d.total() for d in docs)
    out = set()
    for item, text in enumerate(items):
        scores = []
        for i, doc in enumerate(docs):
            score = 0
            for term in counted(text).elements():
                if doc[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in d for d in docs) + 1)))
                    measure = 75 + 25 * doc.total() * n_docs // n_all
                    score += weight * (10**9 * doc[term] // (1000 * doc[term] + 12 * measure))
            scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1)}
    return out


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 10])
def test_ranking_equals_that_of_all_scores(spark, block_terms):
    rng = random.Random(8)
    texts = odd_texts() + [sentence(rng, rng.randint(1, 40)) for _ in range(150)]
    texts += texts[20:40] * 2  # equal scores
    items = [sentence(rng, 12) + " " + texts[30], "ka KA Ka lo", None, "", " .,", "unheard-of words", "É 漢字 É_ß", texts[8]]
    table = spark.createDataFrame([*enumerate(items), (1, items[1])], "item_id int, text string").selectExpr("*", "1 AS doc_id", "'x' AS rank")
    for top in (3, 20):
        got = search(documents(spark, texts).repartition(5), table, top, block_terms).collect()
        assert {tuple(r) for r in got} == expected_ranking(texts, items, top) and len(got) == len(set(got))


def test_empty_tables_and_missing_ids(spark):
    docs, items = documents(spark, ["ka lo", "ka mi"]), spark.createDataFrame([(7, "ka lo")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
    twin = docs.selectExpr("if(doc_id = 0, null, 5) AS doc_id", "'ka' AS text")
    assert [(r["rank"], r["doc_id"]) for r in search(twin, items).orderBy("rank").collect()] == [(1, 5), (2, None)]
    assert search(docs.selectExpr("doc_id", "cast(null AS string) AS text"), items).count() == 0
