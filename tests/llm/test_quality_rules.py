"""Quality rules against a plain count per text, and verdicts on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pitwall.llm.quality_rules import judge_documents
from tests.llm.corpus import documents, odd_texts, sentence


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def measures(rows):
    return {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in rows}


def test_measures_match_a_plain_count(spark):
    rng = random.Random(2)
    part = sentence(rng, 12)
    texts = odd_texts() + [
        "w " * 8, "w " * 7, "w " * 9, f"{part}\n{part}", f"{part} {sentence(rng, 40)} {part}", f" {part}\n\n{part}\n x",
        sentence(rng, 20), "a b c d e f g h a b c d e f g h a", "# # $ |\n# # $ |"]
    rows = judge_documents(documents(spark, texts), F.col("source")).collect()
    assert measures(rows) == {i: brute(t) for i, t in enumerate(texts)}


def test_a_bad_host_goes_and_one_failure_does_not_condemn(spark):
    rng = random.Random(3)
    good, bad = [sentence(rng, 40) for _ in range(60)], ["short"] * 60
    hosts = ["good"] * 60 + ["bad"] * 60 + ["new", None]
    texts = good + bad[:55] + good[:5] + ["short", good[0]]
    df = documents(spark, texts, hosts)
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(df, F.col("source")).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 121)) and kept[121]
    assert judge_documents(df.limit(0), F.col("source")).count() == 0


def test_documents_are_judged_with_the_site_they_were_found_on(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 40) for _ in range(50)] + ["short"] * 45
    df = documents(spark, texts).withColumn("site", F.lit("mine")).withColumn("host", F.lit("mine"))
    found = [(i, "good.org" if i < 45 else "spam.net") for i in range(94)] + [(0, "zoo.org"), (0, "good.org"), (None, "spam.net"), (94, "")]
    sites = spark.createDataFrame(found, "doc_id long, site string")
    rows = {r["doc_id"]: r for r in judge_documents(df, F.col("source"), sites).collect()}
    assert len(rows) == len(texts)
    assert {i for i, r in rows.items() if r["kept"]} == set(range(45))
    assert rows[0]["host"] == "good.org" and rows[49]["host"] == "spam.net" and rows[94]["host"] == "a"
    # By source alone, the five whole texts of the bad site would stay.
    assert {r["doc_id"] for r in judge_documents(df, F.col("source")).collect() if r["kept"]} == set(range(50))
