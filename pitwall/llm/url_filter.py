"""Block or allow urls: listed rules first, then rules mined from labelled urls.

The miner turns a url into a small set of tokens (domain, words of the host,
first directory and so on), finds token combinations that labelled urls often
share, and keeps those that nearly always come with the label ``bad``. An
inverted index from one token of each combination to the rule finds the rules
that can match a url without comparing it with all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bad urls that a mined combination must cover, however many urls are labelled.
MIN_BAD_URLS = 5
#: Share of bad urls among those that a mined combination covers.
MIN_CONFIDENCE = 0.6
BAD = "label=bad"
#: First labels of a host that name a view of a site rather than a site.
SITE_PREFIXES = ("www", "m", "blog")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains and for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, or null."""
    fits = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        same_host = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        fits = F.when(same_host & F.startswith(path, F.lit(rule.path)),
                      F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def site_of(host: Column) -> Column:
    """A host without prefixes such as ``www.`` that name a view of the same site."""
    return F.regexp_extract(host, rf"^(?:(?:{'|'.join(SITE_PREFIXES)})\.)*(.+\..+)$", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a url, at most nine, so that combinations stay few.

    Domain, top-level domain, the host without a prefix such as ``www.``, the
    name before the domain, its first and last word, the first directory, the
    file extension and the number of directories.
    """
    name = F.regexp_extract(host, r"^(.*?)\.?[^.]*\.[^.]*$", 1)
    label = F.regexp_extract(name, r"([^.]*)$", 1)
    domain = F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1)
    site = site_of(host)
    parts = {
        "domain": domain,
        "site": F.when(site != domain, site),
        "tld": F.regexp_extract(host, r"\.([^.]*)$", 1),
        "name": name,
        "word": F.regexp_extract(label, r"^([^-]*)-", 1),
        "last": F.regexp_extract(label, r"-([^-]*)$", 1),
        "dir": F.regexp_extract(path, r"^/([^/]*)/", 1),
        "type": F.regexp_extract(path, r"\.([^./]*)$", 1),
        "depth": F.when(path != "", (F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))).cast("string")),
    }
    tokens = F.array(*[F.when(value != "", F.concat(F.lit(kind + "="), value)) for kind, value in parts.items()])
    return F.array_distinct(F.filter(tokens, lambda t: t.isNotNull()))


def mine_rules(labelled: DataFrame, min_bad_urls: int = MIN_BAD_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``tokens``, ``confidence`` and ``support`` of combinations that mark bad urls.

    ``labelled`` has tokens and ``bad`` per url; urls with a null label are left
    out. Each combination covers at least ``min_bad_urls`` bad urls; it is
    dropped when a smaller one inside it is as sure.
    """
    baskets = labelled.filter("bad IS NOT NULL AND size(tokens) > 0").select(
        F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items"))
    # Half a url less than asked for, so that rounding never asks for one more.
    least = (min_bad_urls - 0.5) / max(1, baskets.count())
    rules = (
        FPGrowth(itemsCol="items", minSupport=min(1.0, least), minConfidence=min_confidence).fit(baskets).associationRules
        .filter(F.array_contains("consequent", BAD) & (F.col("support") >= least))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    )
    # A rule's subsets are its rivals; a rule has at most nine tokens.
    rivals = rules.select("tokens", "confidence", F.explode("tokens").alias("left_out")).select(
        "tokens", "confidence", F.array_remove("tokens", F.col("left_out")).alias("part"))
    sure = rules.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    covered = rivals.join(sure, "part").filter("part_confidence >= confidence").select("tokens").distinct()
    return rules.join(covered, "tokens", "left_anti")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The ids (column ``id``) of ``urls`` (id, tokens) that a mined rule matches.

    Each rule is filed under its rarest kind of token, the longest one.
    """
    longest = F.array_max(F.transform("tokens", lambda t: F.struct(F.length(t), t.alias("t"))))["t"]
    index = rules.select(longest.alias("token"), F.col("tokens").alias("needed"))
    return (
        urls.select("id", "tokens", F.explode("tokens").alias("token")).join(index, "token")
        .filter(F.size(F.array_except("needed", "tokens")) == 0).select("id").distinct()
    )


def judge_urls(pages: DataFrame, bad_urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """page_id, host, path, ``rule`` and ``verdict`` (allow or block) per page.

    ``bad_urls`` has url and ``bad``, true or false. The longest listed rule
    decides; other urls are blocked if a mined rule matches, else allowed. A
    null or malformed url has neither host nor path and is allowed. Repeated
    urls count once. Without labelled urls no rule is mined.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    # A url crawled many times is one piece of evidence; it is bad if it was so at least half the time.
    distinct = bad_urls.groupBy(host.alias("host"), path.alias("path")).agg((F.avg(F.col("bad").cast("int")) >= 0.5).alias("bad"))
    mined = mine_rules(distinct.select(url_tokens(F.col("host"), F.col("path")).alias("tokens"), "bad"))
    # Urls that differ only in what the tokens leave out are matched once. Urls
    # with a listed rule stay out of the join, where they would share one key.
    rest = judged.filter("listed IS NULL").withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    tokens = rest.select("tokens").distinct()
    blocked = matching_rules(tokens.select(F.col("tokens").alias("id"), "tokens"), mined).select(F.col("id").alias("bad_tokens"))
    by_rule = judged.filter("listed IS NOT NULL").select("page_id", "host", "path", "listed.name", "listed.verdict")
    by_method = rest.join(blocked, F.col("tokens") == F.col("bad_tokens"), "left").select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("name"),
        F.when(F.col("bad_tokens").isNotNull(), "block").otherwise("allow").alias("verdict"))
    return by_rule.unionByName(by_method).withColumnRenamed("name", "rule")
