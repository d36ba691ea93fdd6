"""The best documents for each of many short texts, ranked by shared terms.

The search runs in reverse. The items to search for are few, so their terms
become an inverted index that travels to all tasks. Each task streams its
documents past the index once and keeps the best few documents of every item in
a heap; the tasks' heaps are merged at the end. No document is ever shuffled.

A rare term counts more, a repeated one less each time, and long documents need
more occurrences. All but the weight of a term is whole-number arithmetic, so
scores are the same however the documents are dealt out.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import cut_lineage, ship_package

TOP = 20
#: Terms of the items that one pass searches for at most, or one item; further items take further passes.
BLOCK_TERMS = 1_000_000
#: Tasks whose heaps are merged at a time.
MERGED_TASKS = 256
#: ASCII letters and digits, in lower case, and all bytes of other characters; the rest is blank.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def term_weight(n_documents: int, n_with_term: int) -> int:
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_with_term + 1)))


def length_measure(n_terms: int, n_documents: int, all_terms: int) -> int:
    """100 for a document of average length, 75 for an empty one."""
    return 75 + 25 * n_terms * n_documents // all_terms


class ItemIndex:
    """Inverted index over the terms of items: which items hold a term, and how often."""

    def __init__(self, items: list[tuple[int, Counter]]):
        self.items = [item for item, _ in items]
        postings = {}
        for place, (_, counts) in enumerate(items):
            for term, n in counts.items():
                postings.setdefault(term, []).append((place, n))
        self.places = {term: np.array([p for p, _ in held], np.int64) for term, held in postings.items()}
        self.counts = {term: np.array([n for _, n in held], np.int64) for term, held in postings.items()}


class BestDocuments:
    """Scores documents against an index and keeps the best of each item."""

    def __init__(self, index: ItemIndex, frequencies: dict[bytes, int], n_documents: int, all_terms: int, top: int):
        self.index, self.top = index, top
        self.n_documents, self.all_terms = n_documents, all_terms
        self.weights = {term: term_weight(n_documents, n) for term, n in frequencies.items()}
        self.heaps = [[] for _ in index.items]
        self.lowest = np.zeros(len(index.items), np.int64)  # what a document must reach to enter each heap

    def add(self, doc_id: int | None, text: bytes) -> None:
        words = terms(text)
        if not words:
            return
        measure = 12 * length_measure(len(words), self.n_documents, self.all_terms)
        counts = Counter(words)
        scores = np.zeros(len(self.heaps), np.int64)
        for term in counts.keys() & self.weights.keys():
            tf = counts[term]
            scores[self.index.places[term]] += self.index.counts[term] * (self.weights[term] * (1_000_000_000 * tf // (1000 * tf + measure)))
        key = (0, 0) if doc_id is None else (1, -doc_id)  # among equal scores small ids first, none last
        for place in np.flatnonzero((scores >= self.lowest) & (scores > 0)).tolist():
            heap, entry = self.heaps[place], (int(scores[place]), *key)
            if len(heap) < self.top:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.top:
                self.lowest[place] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        rows = [(item, -key if known else None, score) for item, heap in zip(self.index.items, self.heaps) for score, known, key in heap]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])


def term_statistics(documents: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all their terms, and for each ``wanted`` term the documents that hold it."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_documents, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = terms(text)
                n_documents += bool(words)
                n_terms += len(words)
                held.update(shared.value.intersection(words))
        keys, values = [None, b"", *held], [n_documents, n_terms, *held.values()]  # no term is null or empty
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(values, pa.int64())], ["term", "n"])

    counted = documents.filter("text IS NOT NULL").select(F.col("text").cast("string")).mapInArrow(count, "term binary, n bigint")
    found = {None if r["term"] is None else bytes(r["term"]): r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # wanted terms at most
    shared.unpersist()
    return found.pop(None, 0), found.pop(b"", 0), found


def item_blocks(rows: Iterator, block_terms: int) -> Iterator[list[tuple[int, Counter]]]:
    """Items (item_id, text) with their terms, in blocks of at most ``block_terms`` terms, or of one item."""
    block, size = [], 0
    for row in rows:
        words = terms((row["text"] or "").encode())
        if block and size + len(words) > block_terms:
            yield block
            block, size = [], 0
        block.append((row["item_id"], Counter(words)))
        size += len(words)
    if block:
        yield block


def search(documents: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``top`` best documents of each item.

    ``documents`` (doc_id, text) and ``items`` (item_id, text) may have further
    columns. Only scores above 0 count; equal ones rank by doc_id, rows without
    one last. Null and blank texts match nothing. Items come in blocks of
    bounded size, each a pass over all documents. Repeated items count once;
    different texts of one item_id are searched for as one text.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.filter("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = items.select(F.col("item_id").cast("long"), "text").distinct().groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    found = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in item_blocks(wanted.toLocalIterator(), block_terms):
        index = ItemIndex(block)
        n_documents, all_terms, frequencies = term_statistics(documents, set(index.places))
        shared = spark.sparkContext.broadcast((index, frequencies, n_documents, all_terms, top))

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            kept = BestDocuments(*shared.value)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                    kept.add(doc_id, text)
            yield kept.rows()

        heaps = texts.mapInArrow(best, "item_id bigint, doc_id bigint, score bigint")
        merged = _ranked(heaps.withColumn("task", F.floor(F.spark_partition_id() / MERGED_TASKS)), ["item_id", "task"], top)
        found = found.unionByName(cut_lineage(merged.select("item_id", "doc_id", "score")))
        shared.unpersist()
    return _ranked(found, ["item_id"], top).select("item_id", "rank", "doc_id", "score")


def _ranked(rows: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
