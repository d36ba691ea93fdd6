"""Token counts of texts, with a cache of counts by content.

A text's count depends only on its characters and the tokenizer file. Both are
named by digest, and counts are stored under these names: a run encodes each
distinct text that the cache lacks once, adds its count, and reads all counts
from the cache.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import ship_package

CACHE_SCHEMA = "digest binary, n_tokens long"


@lru_cache(maxsize=4)
def _counter(kind: str, model: bytes):
    """A function from texts to token counts: no added tokens, truncation or padding."""
    if kind == ".model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(processor.encode(text)) for text in texts]
    if kind == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    raise ValueError(f"no tokenizer library reads *{kind} files")


def content_digest(text: Column) -> Column:
    """SHA-256 of the text as UTF-8; null counts as empty.

    Nothing else is normalised: tokenizers treat other white space or another
    Unicode form as other tokens.
    """
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text.

    ``tokenizer_path`` is a sentencepiece .model or a tokenizers .json file on
    the driver, whose content travels with the tasks. ``cache_dir`` is a shared
    folder; it gets one table per tokenizer content. A stopped run leaves the
    cache as it was or longer, and counts written twice are read once. Null and
    empty texts have no tokens.
    """
    spark = documents.sparkSession
    ship_package(spark)
    kind, model = Path(tokenizer_path).suffix, Path(tokenizer_path).read_bytes()
    path = os.path.join(cache_dir, hashlib.sha256(kind.encode() + model).hexdigest())
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(path)

    def cached() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)

    text = F.coalesce(F.col("text"), F.lit(""))
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(kind, shared.value)(texts.to_pylist()), pa.int64())

    digests = documents.select(content_digest(text).alias("digest")).distinct()
    missing = digests.join(cached(), "digest", "left_anti")
    if not missing.isEmpty():
        distinct = documents.select(content_digest(text).alias("digest"), text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
        distinct.join(cached(), "digest", "left_anti").select("digest", tokens("text").alias("n_tokens")).write.mode("append").parquet(path)

    counts = cached().groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))
    sized = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content_digest(text).alias("digest"))
    return sized.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
