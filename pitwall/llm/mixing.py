"""Mix sources of a corpus to target weights.

Each source gets a budget in words. Whole epochs of the source come first;
the rest of the budget is a weighted sample without replacement after
Efraimidis and Spirakis: every document draws an exponential key divided by
its quality weight, and the documents with the smallest keys are taken until
their summed words reach the budget. The sample is stated as one cut key per
source, so choosing it never moves a text and no source is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import written
from pitwall.llm.text import n_words, unsigned_unit
from pitwall.session import cut_lineage

#: Weights of the sources in code-point order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most epochs of a source.
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
#: Key ranges per factor of e, whose words are summed before single documents are looked at.
KEY_RANGES = 1000


def sampling_key(identity: Sequence[Column], weight: Column, seed: int = 29) -> Column:
    """Exponential draw over ``weight``; a heavier document tends to a smaller key.

    A null or non-positive weight counts as the smallest positive one used, 0.01.
    """
    draw = unsigned_unit(F.xxhash64(F.lit(seed), *identity))
    return -F.log(draw) / F.greatest(F.coalesce(weight, F.lit(0.01)), F.lit(0.01))


def key_range(key: Column) -> Column:
    """Number of the range that holds a key, in key order.

    Ranges grow with the key, so that whatever its documents weigh, no range
    holds more than a small part of a source.
    """
    return F.floor(F.log(F.greatest(key, F.lit(1e-18))) * KEY_RANGES)


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``target`` words per row of ``sizes`` (source, source_size), one row per source.

    The targets are min(weight * level, max_epochs * size), where the one level
    for all sources makes them add up to ``share`` of all words: what sources
    at their limit can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    given = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(given, F.col("rank") % len(weights)))
        .withColumn("most", F.col("source_size") * float(max_epochs))
        .withColumn("ratio", F.col("most") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(by_ratio), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0))
    levels = ranked.withColumn("level", left / open_weight)
    fits = F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "rank", "level"))
    level = F.min(fits).over(everything)["level"]
    return levels.select(
        "source", "source_size",
        F.coalesce(F.least(F.col("most"), F.col("weight") * level), F.col("most")).alias("target"))


def mixing_plan(sized: DataFrame, **targets) -> DataFrame:
    """Per source: source_size, target, whole ``epochs`` and where its sample ends.

    ``sized`` has source, size and key per document. Its words are summed by
    key range; only the range that holds a source's cut is read by document.
    Documents with a key below ``cut`` are in the sample. Of the ``cut_rows``
    documents at the cut, which are repeats of each other, ``cut_taken`` are
    in: those of which more than half fits the budget. A null ``cut`` takes no
    document beyond the epochs.
    """
    ranged = sized.withColumn("range", key_range(F.col("key")))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), **targets)
    sources = (
        sources
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9))
                    .otherwise(F.lit(0)).cast("long"))
        .withColumn("rest", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
    )
    up_to = Window.partitionBy("source").orderBy("range")
    ranges = (
        sums.withColumn("before", F.sum("range_size").over(up_to) - F.col("range_size"))
        .withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")))
        .filter(F.col("before") < F.col("rest"))
        .select("of", "range", "before", "rest", (F.col("before") + F.col("range_size")).alias("after"))
    )
    # Documents near the cut: of the last range that starts within the budget,
    # and of the one before it, where a long document may end the sample early.
    last = Window.partitionBy("of").orderBy(F.desc("range"))
    near = ranges.withColumn("nth", F.row_number().over(last)).filter("nth <= 2")
    up_to_key = Window.partitionBy("of", "range").orderBy("key", "size")
    fitting = (F.col("rest") - F.col("start")) / F.col("size")  # in copies of the document, null if it is empty
    cuts = (
        ranged.join(near.withColumnRenamed("range", "near"),
                    F.col("of").eqNullSafe(F.col("source")) & (F.col("near") == F.col("range")))
        # Repeats have one key and are counted before they meet in a window.
        .groupBy("of", "range", "before", "rest", "key", "size").agg(F.count("*").alias("n"))
        .withColumn("words", F.col("size") * F.col("n"))
        .withColumn("start", F.col("before") + F.sum("words").over(up_to_key) - F.col("words"))
        .withColumn("taken", F.when(F.col("size") > 0, F.least(F.ceil(fitting + 0.5) - 1, F.col("n")))
                    .when(F.col("start") < F.col("rest"), F.col("n")))
        .filter("taken > 0")
        .groupBy("of").agg(F.max(F.struct("key", "taken", "n")).alias("last"))
    )
    return (
        sources.join(cuts, F.col("of").eqNullSafe(F.col("source")), "left")
        .select("source", "source_size", "target", "epochs", F.col("last.key").alias("cut"),
                F.col("last.taken").alias("cut_taken"), F.col("last.n").alias("cut_rows"))
    )


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``nth``, their number from 1 within ``group``, in no particular order.

    A group of any size is numbered by many tasks: each counts on from the
    rows that earlier partitions hold.
    """
    placed = cut_lineage(rows.withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("in_group").orderBy("in_part")
    starts = placed.groupBy(F.col(group).alias("in_group"), F.col("part").alias("in_part")).agg(F.count("*").alias("n")).select(
        "in_group", "in_part", (F.sum("n").over(earlier) - F.col("n")).alias("start"))
    within = Window.partitionBy(group, "part").orderBy("part")
    return (
        placed.withColumn("nth", F.row_number().over(within))
        .join(starts, F.col(group).eqNullSafe(F.col("in_group")) & (F.col("part") == F.col("in_part")))
        .withColumn("nth", F.col("nth") + F.col("start"))
        .drop("part", "in_group", "in_part", "start")
    )


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``from``, their source, and ``key``), their source's plan and ``copies``.

    ``copies`` says how often the mix repeats a row. Only where a sample ends
    among repeats of one document are these numbered, to take some of them.
    """
    planned = rows.join(plan.withColumnRenamed("source", "of"), F.col("from").eqNullSafe(F.col("of"))).drop("of")
    whole = (F.col("epochs") + F.when(F.col("key") <= F.col("cut"), 1).otherwise(0)).cast("long")
    if plan.filter("cut_taken < cut_rows").isEmpty():
        return planned.withColumn("copies", whole)
    divided = F.coalesce((F.col("key") == F.col("cut")) & (F.col("cut_taken") < F.col("cut_rows")), F.lit(False))
    some = numbered(planned.filter(divided), "from").withColumn(
        "copies", (F.col("epochs") + (F.col("nth") <= F.col("cut_taken")).cast("long")).cast("long")).drop("nth")
    return planned.filter(~divided).withColumn("copies", whole).unionByName(some)


def prose_share(text: Column) -> Column:
    """Quality weight of a document: the squared share of letters and blanks, less capitals, in its text.

    Letters of scripts without case and the marks that belong to letters count
    like small ones, so that clean prose weighs alike in all languages.
    """
    text = F.coalesce(text, F.lit(""))
    share = F.regexp_count(text, F.lit(r"[\p{Ll}\p{Lo}\p{Lm}\p{M} ]")) / F.greatest(F.char_length(text), F.lit(1))
    return share * share


def mix_documents(documents: DataFrame, seed: int = 29, **targets) -> DataFrame:
    """doc_id, source, size, source_size, target and ``copies`` per document.

    ``copies`` says how often the mix repeats a document. Null and blank texts
    have size 0; a null source is a source of its own; an empty table gives an
    empty mix. Documents of a source that are equal in id, size and weight
    share their draw: the sample takes all or none of them, or some if it ends there.
    """
    sized = cut_lineage(documents.select("doc_id", "source", *_size_and_key(seed)))
    plan = written(mixing_plan(sized.select("source", "size", "key"), **targets))
    return with_copies(sized.withColumnRenamed("source", "from"), plan).select(
        "doc_id", F.col("from").alias("source"), "size", "source_size", "target", "copies")


def mixed_corpus(documents: DataFrame, seed: int = 29, **targets) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them, with unchanged columns.

    The plan has one row per source, so texts stay where they are while it is small.
    """
    sized = documents.select("source", *_size_and_key(seed))
    plan = written(mixing_plan(cut_lineage(sized), **targets))
    rows = documents.select(F.struct("*").alias("row"), F.col("source").alias("from"), _size_and_key(seed)[1])
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return with_copies(rows, plan).select("row", F.explode(repeats)).select("row.*")


def _size_and_key(seed: int) -> tuple[Column, Column]:
    size = n_words(F.col("text"))
    return size.alias("size"), sampling_key([F.col("doc_id"), size], prose_share(F.col("text")), seed).alias("key")
