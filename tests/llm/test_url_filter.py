"""Listed rules, and rules mined from made-up urls."""

from __future__ import annotations

import pytest

from pitwall.llm.url_filter import Rule, judge_urls

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("org", "/fr/", "allow"))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(f"https://win-{i % 40}.example.com/en/{i}", True) for i in range(200)]
    rows += [(f"https://news-{i % 40}.example.com/en/{i}", False) for i in range(400)]
    return spark.createDataFrame(rows + [(None, True), ("nowhere", None)], "url string, bad boolean")


def judged(spark, labelled, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, labelled, RULES).collect()}


def test_rules_come_first_and_mined_ones_decide_the_rest(spark, labelled):
    urls = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.org/fr/?q=/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://win-77.example.com/en/9": ("win-77.example.com", "/en/9", None, "block"),
        "http://news-3.example.com/en/9": ("news-3.example.com", "/en/9", None, "allow"),
        "a://b?c://d/e": ("b", "", None, "allow"),
        "x/y": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, labelled, urls) == dict(enumerate(urls.values()))


def test_without_labels_or_pages(spark, labelled):
    assert judged(spark, labelled.limit(0), ["http://win-1.example.com/en/1", None])[0][3] == "allow"
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, labelled, RULES).count() == 0


def test_as_many_bad_urls_make_a_rule_in_a_small_and_a_large_table(spark):
    bad = [f"http://pills.example.com/{i}" for i in range(5)] + [f"http://slots.example.com/{i}" for i in range(4)]
    for n_good in (20, 6000):
        rows = [(url, True) for url in bad] + [(f"http://site{i % 500}.example.com/{i}", False) for i in range(n_good)]
        labelled = spark.createDataFrame(rows, "url string, bad boolean")
        found = judged(spark, labelled, ["http://pills.example.com/x", "http://slots.example.com/x", "http://site1.example.com/x"])
        assert [found[i][3] for i in range(3)] == ["block", "allow", "allow"]
    few = spark.createDataFrame([(url, True) for url in bad[:3]], "url string, bad boolean")
    assert judged(spark, few, bad[:1])[0][3] == "allow"


def test_prefixes_of_one_site_count_together(spark):
    rows = [(f"http://{prefix}pills.example.com/{i}", True) for prefix in ("www.", "m.", "blog.", "") for i in range(2)]
    rows += [(f"http://{prefix}site{i}.example.com/{i}", False) for prefix in ("www.", "m.", "blog.", "") for i in range(40)]
    labelled = spark.createDataFrame(rows, "url string, bad boolean")
    found = judged(spark, labelled, ["http://m.pills.example.com/x", "http://pills.example.com/x", "http://m.site1.example.com/x"])
    assert [found[i][3] for i in range(3)] == ["block", "block", "allow"]


def test_a_url_crawled_many_times_counts_once(spark):
    rows = [("http://once.example.com/1", True)] * 50 + [(f"http://site{i}.example.com/{i}", False) for i in range(50)]
    assert judged(spark, spark.createDataFrame(rows, "url string, bad boolean"), ["http://once.example.com/1"])[0][3] == "allow"
