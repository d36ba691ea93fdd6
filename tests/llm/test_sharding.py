"""Sharding: a reproducible permutation with equal shards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.llm.sharding import permuted, shard_rows
from tests.llm.corpus import documents, odd_texts


@pytest.mark.parametrize("total", [1, 2, 3, 7, 16, 100, 1009])
def test_permutation_takes_every_number_once(spark, total):
    places = spark.range(total).select(permuted(F.col("id"), F.lit(total).cast("long"), 3).alias("p")).toPandas()["p"]
    assert sorted(places) == list(range(total))
    if total > 50:
        assert sum(p == i for i, p in enumerate(places)) < 10


def placed(df, n_shards=4):
    return shard_rows(df, [F.col("doc_id"), F.col("text")], n_shards).select("row.*", "shard", "slot")


def test_shards_are_equal_gapless_and_independent_of_partitions(spark):
    df = documents(spark, [f"text {i}" for i in range(333)])
    rows = {r["doc_id"]: (r["shard"], r["slot"]) for r in placed(df).collect()}
    again = {r["doc_id"]: (r["shard"], r["slot"]) for r in placed(df.orderBy(F.desc("text")).repartition(7)).collect()}
    assert rows == again
    for shard in range(4):
        slots = sorted(slot for s, slot in rows.values() if s == shard)
        assert slots == list(range(len(slots))) and len(slots) in (83, 84)


def test_odd_rows_get_places_of_their_own(spark):
    df = documents(spark, odd_texts())
    df = df.union(df).union(spark.createDataFrame([(None, None, None, None, None)], df.schema))
    rows = placed(df.withColumn("row_number", F.lit(1)).withColumn("bucket", F.lit(2))).collect()
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows) == df.count()
    assert placed(df.limit(0)).count() == 0
