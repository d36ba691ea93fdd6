"""The queries on stored tables return what their operators decide, checked on small made-up tables."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from pitwall.llm import queries
from tests.llm.corpus import documents, odd_texts, sentence


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with odd texts, labels, and pages whose urls name documents."""
    rng = random.Random(8)
    texts = odd_texts() + [sentence(rng, rng.randint(15, 60)) for _ in range(90)] + [sentence(rng, 5) for _ in range(6)]
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, texts, ["a", "b", None]).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    urls = [f"https://{'www.' * (i % 2)}{'bad' if i % 3 == 0 else 'good'}.example.com/en/{i}.html" for i in range(60)]
    urls += ["https://a.net/x", "http://EXAMPLE.net/en/1?x", "https://my.example.com/de/3", "no url", None, "https://w.org/fr/2#t"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path, texts, labels, urls


def test_shards_hold_every_document_once_and_differ_by_one(spark, folder):
    path, texts, _, _ = folder
    rows = queries.shard_documents(spark, path).collect()
    size = {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) <= set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in sorted(counts) for i in range(counts[s])]
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("rows", None)}


def test_mix_takes_whole_documents_near_the_targets(spark, folder):
    path, texts, _, _ = folder
    rows = queries.mix_sources(spark, path).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    for source in range(3):  # documents are dealt to three sources in turn
        own = [r for r in rows if r["doc_id"] % 3 == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
    assert math.isclose(sum({r["doc_id"] % 3: r["target"] for r in rows}.values()), 1.5 * sum(size.values()))


def test_urls_are_judged_by_listed_rules_then_by_mined_ones(spark, folder):
    path, _, labels, urls = folder
    rows = {r["page_id"]: r for r in queries.filter_urls(spark, path).collect()}
    assert len(rows) == len(urls)
    listed = {60: ("net/", "block"), 61: ("example.net/en/", "allow"), 62: ("example.com/de/", "block"), 65: ("org/fr/", "allow")}
    assert {i: (r["rule"], r["verdict"]) for i, r in rows.items() if r["rule"]} == listed
    assert rows[61]["host"] == "example.net" and rows[61]["path"] == "/en/1"
    assert (rows[64]["host"], rows[64]["path"], rows[64]["verdict"]) == ("", "", "allow")
    # All documents from pages of the one site are labelled poor, few of the other's are.
    bad = {i for i, quality, toxic in labels if quality == 0 or toxic}
    assert {i for i in range(60) if i % 3 == 0} <= bad
    assert {i for i in range(60) if rows[i]["verdict"] == "block"} == {i for i in range(60) if i % 3 == 0}


def test_quality_of_documents_and_their_hosts(spark, folder):
    path, texts, _, _ = folder
    rows = {r["doc_id"]: r for r in queries.judge_quality(spark, path).collect()}
    assert len(rows) == len(texts)
    assert rows[9]["host"] == "bad.example.com" and rows[11]["host"] == "good.example.com" and rows[90]["host"] == "a"
    assert all(not r["kept"] for r in rows.values() if r["base_failed"]) and rows[8]["n_words"] == 30_000


def test_toxicity_holds_out_a_fifth_of_the_labels(spark, folder):
    path, texts, _, _ = folder
    rows = queries.score_toxicity(spark, path).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)
