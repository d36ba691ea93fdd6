"""The corpus operators applied to stored tables, each a function of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (byte_pairs, decontamination, html_extraction, lexical_search, mixing, quality_rules,
                         sharding, simhash_dedup, substring_dedup, token_counts, toxicity, url_filter)
from pitwall.session import data_key, job_dir

N_SHARDS = 16
TOKENIZER = "piece_bpe_32k.model"
MAX_TOKENS = 4096
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _document_of(url: Column) -> Column:
    """The number that ends a url's path: it names the document made from that page."""
    path = url_filter.host_and_path(url)[1]
    return F.regexp_extract(path, r"/(\d{1,18})(?:\.\w+)?/?$", 1).try_cast("bigint")


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out to test it."""
    documents = _table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.fit_toxicity(documents, _table(spark, base_dir, "labels").filter(~held_out))
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return model.scores(rows).select("row.doc_id", "row.held_out", "score").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def extract_html(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, base_dir, "pages")
    return pages.select("page_id", "url", html_extraction.extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equally many rows per shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard_rows(sized, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], N_SHARDS)
    return placed.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training context."""
    counted = token_counts.count_tokens(
        _table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
        job_dir(spark, "token_counts", data_key(base_dir)))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def filter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed and mined rules applied to every page's url.

    The labels of the document made from a page say whether its url led to a
    toxic or a poor text.
    """
    pages = _table(spark, base_dir, "pages")
    labels = _table(spark, base_dir, "labels").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    named = pages.select("url", _document_of(F.col("url")).alias("doc_id"))
    return url_filter.judge_urls(pages, named.join(labels, "doc_id").select("url", "bad"), URL_RULES)


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that each document contains, up to a few edits."""
    found = decontamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "row.doc_id", (F.size("leaks") > 0).alias("contaminated"), F.col("leaks.item_id").alias("item_ids"), "leaks")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash_dedup.near_duplicates(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document left after passages of earlier documents are removed."""
    return substring_dedup.remove_repeats(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules for every document, and for every host by how many of its documents fail.

    A document's host is the site of the page it was made from, or its source if no page is known.
    """
    site = url_filter.site_of(url_filter.host_and_path(F.col("url"))[0])
    sites = _table(spark, base_dir, "pages").select(_document_of(F.col("url")).alias("doc_id"), site.alias("site"))
    return quality_rules.judge_documents(_table(spark, base_dir, "documents"), F.col("source"), sites)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a corpus mixed to target weights takes."""
    return mixing.mix_documents(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as byte-pair token ids and decoded again; of both only digests are returned."""
    documents = _table(spark, base_dir, "documents")
    codec = byte_pairs.BytePairCodec(documents, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_RANKS))
    encoded = documents.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"))


def search_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that share most terms with each benchmark item."""
    return lexical_search.search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
