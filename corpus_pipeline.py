"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, base_dir), works on all documents that the stage
before it kept, and returns a DataFrame. ``run`` writes every stage's result
as Parquet below the session's workspace and reads it back for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, mixing, sharding, simhash_dedup, toxicity
from pitwall.session import job_dir

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
N_SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return model.scores(docs).filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.one_of_each(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.filter(F.size("leaks") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks."""
    return mixing.mixed_corpus(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document with its shard and its slot there; older columns of these names give way."""
    placed = sharding.shard_rows(docs, [F.col("doc_id"), F.xxhash64("text")], N_SHARDS)
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the sharded corpus."""
    folder = job_dir(spark, "pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
