"""Reproducible shuffle of a corpus into equal shards.

Every row gets a global row number in key order of hash buckets, and a keyed
Feistel permutation of the numbers 0..N-1 gives its place in the shuffled
corpus. Shard and slot follow from the place by division, so a reader can
compute where any row went without a lookup table, and a rerun over the same
rows gives the same corpus, whatever the files or partitions were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.text import let, whole_quotient

#: Hash buckets that are numbered independently of each other.
BUCKETS = 1 << 14
#: After this many steps a walk has ended: the numbers outside 0..N-1 are fewer
#: than the square root of N, so up to 4,000 rows no walk can be longer, and
#: beyond that one such walk has a probability under 60^-64.
LONGEST_WALK = 64


def with_row_numbers(df: DataFrame, key: Sequence[Column], buckets: int = BUCKETS) -> DataFrame:
    """``row`` (the input row as a struct), ``row_number`` from 0 and ``total`` rows.

    Rows are numbered bucket by bucket and by ``key`` within a bucket. The
    first column of ``key`` decides the bucket and should have few repeats.
    Only one count per bucket crosses a single task; rows equal in the whole
    key are interchangeable.
    """
    bucket = F.pmod(F.xxhash64(key[0]), F.lit(buckets))
    starts = (
        df.select(bucket.alias("bucket")).groupBy("bucket").count()
        .select(
            "bucket",
            (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("start"),
            F.sum("count").over(Window.partitionBy()).alias("total"),
        )
    )
    keys = [k.alias(f"key_{i}") for i, k in enumerate(key)]
    rows = df.select(F.struct("*").alias("row"), bucket.alias("bucket"), *keys)
    within = Window.partitionBy("bucket").orderBy(*[f"key_{i}" for i in range(len(keys))])
    return (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), "bucket")  # at most one row per bucket
        .select("row", (F.col("start") + F.col("rank")).alias("row_number"), "total")
    )


def permuted(number: Column, total: Column, seed: int) -> Column:
    """Where the keyed permutation of 0..total-1 takes ``number``.

    Four Feistel rounds on a pair of digits (left, right) permute 0..a*b-1,
    with a and b near the square root of ``total`` and a*b at least ``total``;
    a result outside the range is permuted again until it falls inside.
    """
    a = F.greatest(F.ceil(F.sqrt(total)), F.lit(1)).cast("long")
    b = F.greatest(F.ceil(total / a), F.lit(1)).cast("long")

    def once(value: Column) -> Column:
        digits = [whole_quotient(value, b), value % b]
        for turn, size in enumerate((a, b, a, b)):
            side = turn % 2
            noise = F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), digits[1 - side]), size)
            digits[side] = (digits[side] + noise) % size
        return digits[0] * b + digits[1]

    def walk(start: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), start,
                           lambda at, _: F.when(at < total, at).otherwise(once(at)))

    return let(once(number), lambda first: F.when(first < total, first).otherwise(walk(first)))


def shard_rows(df: DataFrame, key: Sequence[Column], n_shards: int = 16, seed: int = 17) -> DataFrame:
    """``row``, ``shard`` (0..n_shards-1) and ``slot`` (gapless from 0 within its shard).

    Shards differ by at most one row. A null key sorts first; repeated rows
    take places of their own; an empty table gives an empty result. The input
    row stays whole in the struct ``row``, so its column names can't clash.
    """
    numbered = with_row_numbers(df, key)
    place = numbered.select("row", permuted(F.col("row_number"), F.col("total"), seed).alias("place"))
    return place.select("row", (F.col("place") % n_shards).cast("int").alias("shard"),
                        whole_quotient(F.col("place"), n_shards).alias("slot"))
