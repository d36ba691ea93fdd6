"""Words that differ by one character, and the common form that each rare one stands for.

One inserted, deleted or replaced character changes the multiset of a word's
letters by at most two members. So the letters are dealt into PARTS groups, and
two such words agree in at least PARTS - 2 of them: every choice of so many
groups gives a signature, the word's letters in these groups. Words that share a
signature are compared, all others differ by more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import written
from pitwall.session import cut_lineage, ship_package

#: Groups of letters. More of them make signatures longer, so fewer words share one, but also more numerous.
PARTS = 6
#: Members by which the letters of two near words can differ.
MAX_DIFFERENCE = 2
#: A word's form is at least so many times as frequent.
FORM_RATIO = 5
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000


def count_words(documents: DataFrame) -> DataFrame:
    """word and n, its occurrences, over the whole texts of ``documents``.

    Words are runs of Latin letters, A-Z in lower case. Null and empty texts
    have none.
    """
    shape = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=shape)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                total.update(LETTERS.findall(text.lower().decode()))  # of bytes: A-Z only
            if len(total) > HELD_WORDS:
                yield batch_of(total)
                total = Counter()
        yield batch_of(total)

    ship_package(documents.sparkSession)
    counted = documents.filter("text IS NOT NULL").select(F.col("text").cast("string")).mapInArrow(
        count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_groups(words: DataFrame, parts: int = PARTS) -> list[str]:
    """The characters of ``words``, dealt into groups that occur about equally often."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    groups, sizes = [""] * parts, [0] * parts
    for row in letters.orderBy(F.desc("count"), "letter").collect():  # the alphabet
        least = sizes.index(min(sizes))
        groups[least] += row["letter"]
        sizes[least] += row["count"]
    return groups


def signatures(word: Column, groups: list[str]) -> Column:
    """The word's sorted letters in every choice of all groups but MAX_DIFFERENCE, each with the choice's number."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    return F.array(*[
        F.concat(F.lit(f"{number}:"), F.translate(letters, "".join(left_out), ""))
        for number, left_out in enumerate(combinations(groups, MAX_DIFFERENCE))])


def near_pairs(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """Pairs (word, near) of ``words`` (word, unique) one insertion, deletion or replacement apart, smaller word first.

    The signatures take many times the room of the words, which Spark's
    estimate leaves out: without the hint it would send them all through the
    driver for as long as the words alone are few.
    """
    keyed = words.select("word", F.explode(signatures(F.col("word"), letter_groups(words, parts))).alias("signature"))
    other = keyed.select(F.col("word").alias("near"), F.col("signature").alias("of"))
    return keyed.hint("merge").join(other, (F.col("signature") == F.col("of")) & (F.col("word") < F.col("near"))
                                    & (F.abs(F.length("word") - F.length("near")) <= 1)
                                    & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """The pairs of ``near_pairs`` in both orders."""
    pairs = cut_lineage(near_pairs(words, parts))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and ``root``, the last form reached, for every word of ``forms`` (word, form).

    Every step doubles the distance covered. A form is more frequent than its
    word, so no chain comes back, and few steps are needed.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = written(reached)
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(onward, "root", "left")
        if joined.filter("next IS NOT NULL").isEmpty():
            return reached
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, form_ratio: float = FORM_RATIO, parts: int = PARTS) -> DataFrame:
    """For each word (word, n): form, root, n, n_near and form_n.

    ``n_near`` counts the words one character away. The most frequent of them, by
    code points among equals, is the word's form if it is ``form_ratio`` times as
    frequent. The root is the form's form and so on, the word itself without one.
    """
    words = written(words.select("word", "n"))
    near = near_words(words.select("word"), parts)
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near.join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= F.col("n") * form_ratio
    formed = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")))
    roots = follow_forms(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
