"""The corpus pipeline over made-up documents with planted cases."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import documents, odd_texts, sentence

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with planted toxic (an invented word), copied and leaked documents."""
    base = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(12)
    texts = [sentence(rng, 120) for _ in range(400)]
    for i in range(0, 400, 4):
        texts[i] += " gruzzok gruzzoken gruzzokas"
    item = sentence(rng, 25)
    texts += [texts[1], texts[1] + " end", f"{texts[2][:300]} {item} {texts[3][:300]}", *odd_texts()]
    documents(spark, texts, ["a", "b", None]).withColumnsRenamed({"n_chars": "slot"}).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        kept.append([r["doc_id"] for r in docs.collect()])
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    toxic, copies, leaks, mixed, sharded = kept
    assert not [i for i in toxic if i < 400 and i % 4 == 0] and len([i for i in toxic if i < 400]) >= 297
    assert 1 in copies and not {400, 401} & set(copies)
    assert 402 in copies and set(copies) - set(leaks) == {402}
    assert set(mixed) <= set(leaks) and len(mixed) > len(leaks)
    assert sorted(sharded) == sorted(mixed)


def test_run_and_empty_corpus(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() > 400
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
