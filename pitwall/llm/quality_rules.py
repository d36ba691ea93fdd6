"""Quality rules for documents, judged once more per host.

A document fails by itself when it is too short or repeats itself. A host
whose documents fail too often is dropped as a whole. Its failure rate is
shrunk towards the mean of all hosts by a beta prior fitted to the hosts'
rates, so a host with two documents isn't condemned by one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text import let, words
from pitwall.session import cut_lineage

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A host goes when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.5
SYMBOLS = r"[#*$%&|<>]"


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words in windows of ``window`` words that occur twice or more in ``tokens``.

    Windows are compared by their 64-bit hash. Only texts that do repeat a
    window sort their windows, so the work stays near linear in the text.
    """
    def hashes(token_hashes: Column) -> Column:
        every = F.transform(token_hashes, lambda _, at: F.xxhash64(
            *[F.get(token_hashes, at + i) for i in range(window)]))
        full = F.size(token_hashes) - (window - 1)
        return F.when(full < 1, F.array().cast("array<bigint>")).otherwise(
            F.slice(every, 1, F.greatest(full, F.lit(1))))

    def covered(found: Column) -> Column:
        in_order = F.array_sort(F.transform(found, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

        def starts(pairs: Column) -> Column:
            same = lambda pair, at: pair["h"].eqNullSafe(F.get(pairs, at)["h"])
            twice = F.filter(pairs, lambda pair, at: same(pair, at + 1) | ((at > 0) & same(pair, F.greatest(at - 1, F.lit(0)))))
            return F.array_sort(F.transform(twice, lambda pair: pair["at"]))

        def total(positions: Column) -> Column:
            gaps = F.transform(positions, lambda p, at: F.least(
                F.lit(window), F.coalesce(F.get(positions, at + 1) - p, F.lit(window))))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        return let(let(in_order, starts), total)

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), hashes), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def document_measures(documents: DataFrame, host: Column) -> DataFrame:
    """doc_id, host, the measures of the base rules and ``base_failed`` per document.

    A null text counts as empty, has no words and so fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
    ))
    measured = documents.select(
        "doc_id", host.alias("host"), measures.alias("m"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.select(
        "doc_id", "host", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
    ).withColumn("base_failed", failed)


def host_rates(measured: DataFrame) -> DataFrame:
    """host, n_documents, n_failed and the shrunk ``failure_rate`` of every host.

    The beta prior has the mean and variance of the hosts' own rates. Hosts
    that all fail alike give a narrow prior; its weight stays between one and a
    million documents. A null host is a host of its own.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_documents"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).first()
    mean, variance = prior["mean"] or 0.0, prior["variance"] or 0.0
    strength = min(max(mean * (1 - mean) / variance - 1, 1.0), 1e6) if variance > 0 else 1e6
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_documents") + strength))


def judge_documents(documents: DataFrame, host: Column, sites: DataFrame | None = None,
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The measures of every document and ``kept``: neither it nor its host failed.

    ``sites`` (doc_id, site) says which sites a document was found on. The first
    in code-point order is its host; ``host`` stands in for documents without a
    site, those without an id included. The measures are written once to the
    checkpoint folder, as both the hosts' rates and the result read them.
    """
    measured = document_measures(documents, host)
    if sites is not None:
        found = sites.filter("doc_id IS NOT NULL AND site != ''").groupBy(F.col("doc_id").alias("found_id")).agg(F.min("site").alias("site"))
        measured = (
            measured.join(found, F.col("doc_id") == F.col("found_id"), "left")
            .withColumn("host", F.coalesce("site", "host")).drop("found_id", "site")
        )
    measured = cut_lineage(measured)
    bad = host_rates(measured).filter(F.col("failure_rate") > max_host_rate).select(F.col("host").alias("bad_host"), F.lit(True).alias("bad"))
    return (
        measured.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("bad").isNull())
        .drop("bad_host", "bad")
    )
