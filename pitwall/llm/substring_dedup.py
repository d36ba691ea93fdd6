"""Remove passages that an earlier document already has.

A passage is a run of words whose windows of 13 words also start in a document
with a smaller id. Nearly all windows of a corpus are unique, so a first pass
only estimates: every task counts hashed window signatures in a count-min
sketch, and the merged sketch overestimates how many documents share each one.
A second pass groups exactly those windows that may be shared.

A window's signature is the smallest hash of its runs of six words. Equal
windows have equal signatures, and neighbouring windows mostly share theirs,
which leaves about two signatures per nine windows to count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import ship_package

WINDOW = 13
RUN = 6
#: Counters of the sketch; the part that travels to the tasks is one bit each.
SKETCH_BITS = 30
#: The sketch is merged in so many slices.
SLICES = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


def signatures(words: list[bytes], window: int = WINDOW, run: int = RUN) -> np.ndarray:
    """The 64-bit signature of each window of ``words``; none for a shorter text."""
    n_runs = len(words) - run + 1
    if len(words) < window:
        return np.empty(0, np.uint64)
    hashes = _mixed(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
    runs = hashes[:n_runs].copy()
    for i in range(1, run):
        runs = runs * _MIX + hashes[i:n_runs + i]
    runs = _mixed(runs)
    n = len(words) - window + 1
    smallest = runs[:n].copy()
    for i in range(1, window - run + 1):
        np.minimum(smallest, runs[i:n + i], out=smallest)
    return _mixed(smallest)


def shared_signatures(documents: DataFrame, sketch_bits: int = SKETCH_BITS, window: int = WINDOW) -> Broadcast:
    """A bit per counter: set where the merged sketch counts two documents or more.

    Counters stop at two. The bits travel compressed and take at most
    2^(sketch_bits - 3) bytes, however large the corpus is; beyond about
    2^sketch_bits signatures they rule out fewer
    windows, and the second pass groups more.
    """
    width = (1 << sketch_bits) // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(signatures(t.split(), window)) for t in batch["text"].to_pylist()]
            cells, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]) >> np.uint64(64 - sketch_bits), return_counts=True)
            cells = cells.astype(np.int64)
            cuts = np.searchsorted(cells, np.arange(SLICES + 1) * width)
            packed = ((cells % width) << 1 | (n > 1)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(SLICES, dtype=np.int32)),
                pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch["slice"].to_pylist(), batch["cells"].to_pylist()):
                packed = np.frombuffer(cells, np.uint32)
                counter = counters.setdefault(part, np.zeros(width, np.uint8))
                at = packed >> 1
                counter[at] = np.minimum(counter[at] + 1 + (packed & 1), 2)
        for part, counter in counters.items():
            bits = zlib.compress(np.packbits(counter > 1, bitorder="little"), 1)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["slice", "cells"])

    merged = (
        documents.select(F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
        .mapInArrow(count, "slice int, cells binary")
        .repartition(SLICES // 4, "slice").mapInArrow(merge, "slice int, cells binary")
    )
    slices = {row["slice"]: bytes(row["cells"]) for row in merged.toLocalIterator()}
    return documents.sparkSession.sparkContext.broadcast(slices)


@lru_cache(maxsize=1)
def _unpacked(shared: Broadcast, sketch_bits: int) -> np.ndarray:
    """The bits of all slices, once per Python worker."""
    bits = np.zeros((SLICES, (1 << sketch_bits) // SLICES // 8), np.uint8)
    for part, packed in shared.value.items():
        bits[part] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return bits.ravel()


def shared_windows(documents: DataFrame, shared: Broadcast, sketch_bits: int = SKETCH_BITS, window: int = WINDOW) -> DataFrame:
    """doc_id, start and 64-bit ``digest`` of each window that the sketch doesn't rule out."""

    @F.arrow_udf("array<struct<start:int,digest:bigint>>")
    def candidates(texts: pa.Array) -> pa.Array:
        bits, starts, digests, offsets = _unpacked(shared, sketch_bits), [], [], [0]
        for text in texts.to_pylist():
            words = text.split() if text else []
            cells = signatures(words, window) >> np.uint64(64 - sketch_bits)
            found = np.flatnonzero(bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1)
            starts.append(found)
            digests += [xxhash.xxh3_64_intdigest(b" ".join(words[i:i + window])) for i in found.tolist()]
            offsets.append(offsets[-1] + len(found))
        pairs = pa.StructArray.from_arrays([
            pa.array(np.concatenate([np.empty(0, np.int64), *starts]).astype(np.int32)),
            pa.array(np.array(digests, np.uint64).view(np.int64))], ["start", "digest"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)

    return documents.filter("doc_id IS NOT NULL").select("doc_id", F.explode(candidates(F.col("text").cast("binary"))).alias("w")).select(
        "doc_id", "w.start", "w.digest")


def remove_repeats(documents: DataFrame, window: int = WINDOW, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """doc_id, ``n_words``, ``n_removed`` and ``kept``, the text left, per document.

    Words are separated by ASCII white space; the kept ones are joined by one
    blank. A window goes if its words also start in a document with a smaller
    doc_id, and windows are judged on the texts as given. Null texts have no
    words; rows without a doc_id, or with one that other rows have too, keep all
    their words, though later documents lose what they repeat of them.
    """
    ship_package(documents.sparkSession)
    shared = shared_signatures(documents, sketch_bits, window)
    windows = shared_windows(documents, shared, sketch_bits, window)
    first = windows.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("first_id"))
    repeats = (
        windows.join(first, (F.col("digest") == F.col("of")) & (F.col("doc_id") > F.col("first_id")))
        .groupBy(F.col("doc_id").alias("repeats_of")).agg(F.collect_set("start").alias("starts"))  # at most the document's words
    )

    shared_ids = documents.groupBy(F.col("doc_id").alias("shared_id")).count().filter("count > 1")
    repeats = repeats.join(shared_ids, F.col("repeats_of") == F.col("shared_id"), "left_anti")

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:binary>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts.to_pylist(), starts.to_pylist()):
            words = text.split() if text else []
            n_words = len(words)
            if gone:
                change = np.bincount(gone, minlength=n_words + 1) - np.bincount(np.array(gone) + window, minlength=n_words + 1)
                words = [w for w, covered in zip(words, change.cumsum().tolist()) if not covered]
            rows.append((n_words, n_words - len(words), b" ".join(words)))
        n, removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                          ["n_words", "n_removed", "kept"])

    joined = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        repeats, F.col("doc_id") == F.col("repeats_of"), "left")
    return joined.select("doc_id", cut("text", "starts").alias("r")).select(
        "doc_id", "r.n_words", "r.n_removed", F.col("r.kept").cast("string").alias("kept"))
