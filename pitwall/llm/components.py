"""Connected components of links between documents, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links (a, b).

    Alternates the large-star and small-star steps of Kiveris et al. until the
    links no longer change: each node's larger neighbours, then its smaller
    ones, are hung on the smallest node around it. Steps are aggregates and
    joins, so a node with very many links is split like any other hot key.
    Each step is written to the checkpoint folder. Links with a null or to
    themselves are ignored; nodes without a link are not in the result.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & links["a"].isNotNull()
                & links["b"].isNotNull() & (F.col("a") > F.col("b"))).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, "b > a")
        small = _hang(large, "true").unionByName(_least(large).select(F.col("of").alias("a"), F.col("least").alias("b")))
        edges = cut_lineage(small.filter("a > b").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _least(edges: DataFrame) -> DataFrame:
    """The smallest node among each node and its neighbours."""
    return edges.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _hang(edges: DataFrame, condition: str) -> DataFrame:
    """Hang the neighbours of each node that meet ``condition`` on its smallest node."""
    return (edges.filter(condition).join(_least(edges), F.col("a") == F.col("of"))
            .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum; equal for equal links."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
