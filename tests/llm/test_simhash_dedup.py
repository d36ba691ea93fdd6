"""SimHash groups against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from pitwall.llm.components import connected_components
from pitwall.llm.simhash_dedup import fingerprint, near_duplicates, one_of_each, segment_keys
from tests.llm.corpus import documents, odd_texts, sentence


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(ids, linked) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def test_keys_find_every_pair_within_three_bits():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 4000, dtype=np.int64)
    other = base.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            other[i] ^= np.int64(np.uint64(1 << int(bit)).astype(np.int64))
    one, _ = segment_keys(base)
    _, many = segment_keys(other)
    assert all(set(a) & set(b) for a, b in zip(one.tolist(), many.tolist()))


def test_groups_match_all_pairs(spark):
    rng = random.Random(6)
    texts = odd_texts()
    for _ in range(12):
        words = sentence(rng, 400).split()
        texts.append(" ".join(words))
        for _ in range(6):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += texts[-3:]
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert all(fingerprint(t and t.encode()) % (1 << 64) == prints[i] for i, t in enumerate(texts))
    expected = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    random.Random(1).shuffle(chain)
    links = chain + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (5, None), (1, 0)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_empty_table_and_rows_without_id(spark):
    df = documents(spark, ["a b c", "a b c"])
    assert near_duplicates(df.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a b c", None, None, None)], df.schema)
    assert {r["component_id"] for r in near_duplicates(df.union(nameless)).collect()} == {0}


def test_one_row_of_each_group_stays(spark):
    """Copies under other ids, under the same id and without one; all texts are made up."""
    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(5, a), (3, a), (3, a), (None, a), (7, b), (7, c), (None, d), (None, d), (9, None), (8, ""), (None, None)]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, content int")
    kept = one_of_each(df)
    assert kept.columns == df.columns and one_of_each(df.limit(0)).count() == 0
    got = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(got) == 5 and set(got) == {(3, a), (7, b), (7, c), (None, d), (8, "")}
