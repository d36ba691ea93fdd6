"""Toxicity scores from two class-conditional language models.

One Kneser-Ney model of character sequences learns from toxic texts, one from
ordinary texts. Both fall back on the same shorter sequences, counted over the
whole corpus, so an expression that neither class has seen speaks for neither.

Most words of a toxic text are ordinary too. So its likelihood takes each word
from the toxic model with a small probability and else from the ordinary one,
and is compared with the likelihood of an ordinary text. The difference of the
two logarithms per word becomes a probability by a logistic curve.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import written
from pitwall.llm.text import unsigned_unit
from pitwall.llm.workers import release_memory
from pitwall.session import cut_lineage, ship_package

#: Characters of the longest counted sequence.
ORDER = 5
DISCOUNT = 0.75
#: Labelled documents used at most; their ids travel to all tasks.
MAX_LABELLED = 400_000
#: One labelled document in so many sets the logistic curve instead of counts.
CURVE_SHARE = 4
#: Ordinary documents used per toxic one; a far larger class would hardly ever fall back.
ORDINARY_PER_TOXIC = 4.0
#: Share of toxic words in a toxic text.
TOXIC_WORDS = 0.02
#: Most frequent sequences whose differences travel to all tasks; texts with others are joined with those.
COMMON_SEQUENCES = 4_000_000
#: Words added to a text's length, so that a few odd words don't decide a short text.
PRIOR_WORDS = 20
#: Distinct words whose sequences a task remembers.
REMEMBERED_WORDS = 400_000
#: Characters of the texts whose words a task looks up at a time.
BLOCK_CHARS = 2_000_000

#: Slope and middle of a curve that calls no text toxic.
NOTHING_TOXIC = (1.0, 1000.0)

WORD = re.compile(r"[^\W\d_]+")


def sequences(word: str) -> Iterator[str]:
    """A word's letters and its end, each with the ORDER - 1 characters before it."""
    padded = " " * (ORDER - 1) + word + " "
    return (padded[i:i + ORDER] for i in range(len(word) + 1))


def count_sequences(texts: DataFrame) -> DataFrame:
    """gram, n, n_toxic and n_ordinary over all ``texts`` (text, toxic 1, 0 or null)."""
    shape = pa.schema([("gram", pa.string()), ("n", pa.int64()), ("n_toxic", pa.int64()), ("n_ordinary", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {1: Counter(), 0: Counter(), None: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words[toxic.as_py()].update(WORD.findall(text.as_py().lower()))
            toxic, ordinary, others = (_sequence_counts(words[kind]) for kind in (1, 0, None))
            grams = list(toxic.keys() | ordinary.keys() | others.keys())
            columns = [np.fromiter(map(counts.__getitem__, grams), np.int64, len(grams)) for counts in (toxic, ordinary, others)]
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), *map(pa.array, (sum(columns), *columns[:2]))], schema=shape)
            del words, toxic, ordinary, others, grams, columns
        batch = None
        release_memory()

    counted = texts.filter("text IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        count, "gram string, n bigint, n_toxic bigint, n_ordinary bigint")
    return counted.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("n", "n_toxic", "n_ordinary")])


def _sequence_counts(words: Counter) -> Counter:
    counts = Counter()
    for word, n in words.items():
        for gram in sequences(word):
            counts[gram] += n
    return counts


def _smoothed(grams: DataFrame, count: str, shorter: DataFrame) -> DataFrame:
    """gram and p: discounted share of ``count`` after its context, rest by ``shorter``."""
    context = F.expr("left(gram, length(gram) - 1)")
    contexts = grams.filter(F.col(count) > 0).groupBy(context.alias("context")).agg(
        F.sum(count).alias("total"), F.count("*").alias("kinds"))
    return (
        grams.withColumn("context", context).withColumn("suffix", F.expr("substring(gram, 2)"))
        .join(contexts, "context", "left")
        .join(shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("backoff")), "suffix")
        .select("gram", F.when(F.col("total").isNull(), F.col("backoff")).otherwise(
            (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("backoff")) / F.col("total")
        ).alias("p"))
    )


def class_differences(counts: DataFrame) -> DataFrame:
    """gram, n and ``difference``: log-likelihood among toxic less that among ordinary texts.

    Shorter sequences count the distinct characters seen before them, as
    Kneser-Ney smoothing asks, over the corpus as a whole.
    """
    levels = [counts.select("gram")]  # the last level is single characters, summed in one task
    for _ in range(ORDER - 1):
        levels.append(cut_lineage(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))))
    shared = levels.pop().withColumn("total", F.sum("n").over(Window.partitionBy())).select("gram", (F.col("n") / F.col("total")).alias("p"))
    while len(levels) > 1:
        shared = _smoothed(levels.pop(), "n", shared)
    shared = cut_lineage(shared)
    toxic = _smoothed(counts, "n_toxic", shared).withColumnRenamed("p", "toxic_p")
    ordinary = _smoothed(counts, "n_ordinary", shared).withColumnRenamed("p", "ordinary_p")
    return counts.join(toxic, "gram").join(ordinary, "gram").select(
        "gram", "n", (F.log("toxic_p") - F.log("ordinary_p")).alias("difference"))


def sequence_key(gram: str) -> int:
    """The number that ``xxhash64`` gives a string, before its sign."""
    return xxhash.xxh64_intdigest(gram, 42)


class WordEvidence:
    """What words say for a toxic text, looked up for many new words at a time and remembered.

    ``known`` has the evidence of words whose sequences are all in the table, or
    of all words if ``all_known``; ``open`` has the others' partial differences
    and missing sequences. Each task has its own, which ends with the task.
    """

    def __init__(self, keys: np.ndarray, differences: np.ndarray, all_known: bool = True):
        self.keys, self.differences, self.all_known = keys, differences, all_known
        self.known: dict[str, float] = {}
        self.open: dict[str, tuple[float, list[str]]] = {}

    def split(self, texts: pa.Array) -> Iterator[list[list[str]]]:
        """The words of each text, a bounded number of texts at a time, after looking up the new ones."""
        block, chars = [], 0
        for value in texts:
            text = value.as_py() or ""
            block.append(WORD.findall(text.lower()))
            chars += len(text)
            if chars > BLOCK_CHARS:
                self._look_up(block)
                yield block
                block, chars = [], 0
        self._look_up(block)
        yield block

    def _look_up(self, block: list[list[str]]) -> None:
        if len(self.known) + len(self.open) > REMEMBERED_WORDS:
            self.known, self.open = {}, {}
        words = list(set().union(*block) - self.known.keys() - self.open.keys())
        if not words:
            return
        grams = [gram for word in words for gram in sequences(word)]
        wanted = np.fromiter(map(sequence_key, grams), np.uint64, len(grams)).view(np.int64)
        place = np.searchsorted(self.keys, wanted)
        found = self.keys[place] == wanted
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        sums = np.add.reduceat(np.where(found, self.differences[place], 0).astype(np.float64), starts[:-1])
        self.known.update(zip(words, word_evidence(sums).tolist()))
        if not self.all_known:
            for i in np.flatnonzero(np.add.reduceat(~found, starts[:-1], dtype=np.int64)).tolist():
                missing = [grams[j] for j in range(starts[i], starts[i + 1]) if not found[j]]
                self.open[words[i]] = float(sums[i]), missing
                del self.known[words[i]]


def word_evidence(difference: np.ndarray) -> np.ndarray:
    """Log-likelihood of words in toxic less that in ordinary texts, as few words of a toxic text are toxic."""
    return np.log1p(TOXIC_WORDS * np.expm1(np.minimum(difference, 50.0)))


class ToxicityModel:
    """Differences by sequence, and the logistic curve from them to a probability.

    Common sequences travel to all tasks. The others, if there are any, are in
    the table ``rare`` (gram, difference) and joined with the texts that hold them.
    """

    def __init__(self, spark: SparkSession, keys: np.ndarray, differences: np.ndarray, rare: DataFrame | None = None):
        order = np.argsort(keys)
        # The last entry is no sequence's, so that every key has a place in the table.
        last = np.iinfo(np.int64).max
        self.common: Broadcast = spark.sparkContext.broadcast((np.append(keys[order], last), np.append(differences[order], np.float32(0))))
        self.rare = rare
        self.slope, self.middle = NOTHING_TOXIC

    def differences(self, documents: DataFrame) -> DataFrame:
        """``row``, the columns of ``documents``, and ``difference``, toxic less ordinary log-likelihood per word.

        A text without words has 0, and a sequence that the model never saw speaks for neither class.
        """
        common = self.common

        @F.arrow_udf("double")
        def per_word(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            evidence = WordEvidence(*common.value)
            for texts in batches:
                yield pa.array([sum(map(evidence.known.__getitem__, words)) / (len(words) + PRIOR_WORDS)
                                for block in evidence.split(texts) for words in block], pa.float64())
            evidence = texts = None
            release_memory()

        rows = documents.select(F.struct("*").alias("row"), "text")
        if self.rare is None:
            return rows.select("row", per_word("text").alias("difference"))
        key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
        totals = written(self._with_rare(documents.select(key.alias("key"), "text")))
        return rows.select("row", key.alias("of")).join(totals, F.col("of") == F.col("key")).select("row", "difference")

    def _with_rare(self, texts: DataFrame) -> DataFrame:
        """key and difference per distinct key of ``texts`` (key, text), with rare sequences joined in."""
        common = self.common
        shape = "struct<known:double,n_words:bigint,open:array<struct<n:bigint,known:double,grams:array<string>>>>"
        open_words = pa.list_(pa.struct([("n", pa.int64()), ("known", pa.float64()), ("grams", pa.list_(pa.string()))]))
        sums = pa.struct([("known", pa.float64()), ("n_words", pa.int64()), ("open", open_words)])

        @F.arrow_udf(shape)
        def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            evidence = WordEvidence(*common.value, all_known=False)
            for texts in batches:
                out = []
                for words in (words for block in evidence.split(texts) for words in block):
                    total, left = 0.0, []
                    for word, n in Counter(words).items():
                        if word in evidence.known:
                            total += n * evidence.known[word]
                        else:
                            difference, grams = evidence.open[word]
                            left.append({"n": n, "known": difference, "grams": grams})
                    out.append({"known": total, "n_words": len(words), "open": left})
                yield pa.array(out, sums)

        split_texts = written(texts.select("key", split("text").alias("sums")).dropDuplicates(["key"]).select("key", "sums.*"))
        grams = split_texts.select("key", F.posexplode("open").alias("place", "word")).select(
            "key", "place", "word.n", "word.known", F.explode("word.grams").alias("gram"))
        words = grams.join(self.rare, "gram", "left").groupBy("key", "place", "n", "known").agg(
            F.sum(F.coalesce("difference", F.lit(0.0))).alias("rest"))
        evidence = F.log1p(TOXIC_WORDS * F.expm1(F.least(F.col("known") + F.col("rest"), F.lit(50.0))))
        opened = words.groupBy("key").agg(F.sum(F.col("n") * evidence).alias("opened"))
        return split_texts.join(opened, "key", "left").select(
            "key", ((F.col("known") + F.coalesce("opened", F.lit(0.0))) / (F.col("n_words") + PRIOR_WORDS)).alias("difference"))

    def scores(self, documents: DataFrame) -> DataFrame:
        """``row``, the columns of ``documents``, and ``score``, the probability that its text is toxic.

        Null and empty texts get the score of no evidence.
        """
        score = 1 / (1 + F.exp(F.lit(-self.slope) * (F.col("difference") - F.lit(self.middle))))
        return self.differences(documents).select("row", score.alias("score"))


def common_level(counts: DataFrame, level: Column, most: int) -> int | None:
    """The lowest ``level`` from which on at most ``most`` rows of ``counts`` lie; null if all do."""
    total = 0
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # a few hundred rows
    for row in sizes:
        total += row["count"]
        if total > most:
            return row["level"] + 1
    return None


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve of y over x, by Newton steps with a small ridge."""
    scale = x.std() or 1.0
    features = np.stack([x / scale, np.ones_like(x)], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - y) + 0.01 * weights
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        weights -= np.clip(np.linalg.solve(hessian, gradient), -5, 5)
    slope = weights[0] / scale
    return (float(slope), float(-weights[1] / slope)) if slope > 0 else NOTHING_TOXIC


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                 common_sequences: int = COMMON_SEQUENCES) -> ToxicityModel:
    """Learn from all texts of ``documents`` and the marks of ``labels`` (doc_id, toxic 0 or 1).

    Shared counts cover every document. Of the labelled rows at most about
    ``max_labelled`` are used, chosen by hash. Rows without a mark or an id
    teach neither class; without examples of both, every text scores near 0.
    ``common_sequences`` bounds what a task holds in memory, not what is scored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("marked_id")).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    draw = F.xxhash64(F.lit(7), F.col("marked_id"))
    marked = cut_lineage(marked.filter(unsigned_unit(draw) < share).withColumn("curve", F.pmod(draw, F.lit(CURVE_SHARE)) == 0))
    n_toxic, n_ordinary = marked.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    used = (F.col("toxic") == 1) | (unsigned_unit(F.xxhash64(F.lit(8), F.col("marked_id"))) < ORDINARY_PER_TOXIC * n_toxic / max(1, n_ordinary))
    texts = documents.select("doc_id", "text").join(F.broadcast(marked), F.col("doc_id") == F.col("marked_id"), "left")
    teaching = texts.select("text", F.when(~F.col("curve") & used, F.col("toxic")).alias("toxic"))
    counts = cut_lineage(count_sequences(teaching))
    differences = class_differences(counts)
    level = F.floor(F.log2("n") * 8)
    lowest = common_level(counts, level, common_sequences)
    rare = None
    if lowest is not None:
        differences = written(differences)
        rare = differences.filter(level < lowest).select("gram", "difference")
        differences = differences.filter(level >= lowest)
    table = differences.select(F.xxhash64("gram").alias("key"), F.col("difference").cast("float")).toArrow()  # common_sequences rows at most
    model = ToxicityModel(spark, table["key"].to_numpy(), table["difference"].to_numpy(), rare)
    # Two numbers for each of max_labelled / CURVE_SHARE rows at most.
    curve = model.differences(texts.filter("curve").select("text", "toxic")).select(F.col("difference").alias("x"), "row.toxic").toArrow()
    y = curve["toxic"].to_numpy().astype(float)
    model.slope, model.middle = fit_logistic(curve["x"].to_numpy(), y) if 0 < y.sum() < len(y) else NOTHING_TOXIC
    return model
