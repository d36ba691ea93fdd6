"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints of 64 bits are cut into four segments of 16 bits. Two that differ
in at most three bits agree in one segment and differ in at most one bit in
the next (counted in a circle). The first segment is matched exactly; the next
is decoded with the binary Golay code: of two words one bit apart, the codeword
nearest to the one lies within four bits of the other. So one side of the join
carries four keys per fingerprint and the other up to 24, every close pair
shares a key, and the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.tables import written
from pitwall.llm.workers import batch_by_batch
from pitwall.session import cut_lineage, ship_package

SHINGLE_WORDS = 3
HASH_SEED = 42
#: The keys find every pair up to this distance.
MAX_DISTANCE = 3
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the [23, 12, 7] Golay code.
GOLAY_GENERATOR = 0b101011100011
#: Shingles hashed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    n_shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n_shingles, BLOCK):
        part = words[start:start + BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n_shingles, bitorder="little").view(np.int64)[0])


@lru_cache(maxsize=1)
def golay_keys() -> tuple[np.ndarray, np.ndarray]:
    """For every 16-bit word: its nearest codeword, and all within four bits (-1 fills up)."""
    index = np.arange(4096, dtype=np.uint32)
    codewords = np.zeros(4096, np.uint32)
    for bit in range(12):
        codewords ^= np.where(index >> bit & 1, np.uint32(GOLAY_GENERATOR << bit), np.uint32(0))
    nearest = np.empty(1 << 16, np.int64)
    near = np.full((1 << 16, 6), -1, np.int64)
    for start in range(0, 1 << 16, 2048):
        words = np.arange(start, start + 2048, dtype=np.uint32)
        distance = np.bitwise_count(words[:, None] ^ codewords)
        nearest[words] = distance.argmin(1)
        word, code = np.nonzero(distance <= 4)
        place = np.arange(len(word)) - np.searchsorted(word, word)
        near[start + word, place] = code
    return nearest, near


def segment_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 4 keys and the 24 keys (-1 for none) of each fingerprint."""
    nearest, near = golay_keys()
    segments = fingerprints.view(np.uint64)[:, None] >> np.array([0, 16, 32, 48], np.uint64) & np.uint64(0xFFFF)
    segments = segments.astype(np.int64)
    exact = (np.arange(4) << 16 | segments) << 12
    following = np.roll(segments, -1, axis=1)
    wide = np.where(near[following] < 0, -1, exact[:, :, None] | near[following])
    return exact | nearest[following], wide.reshape(-1, 24)


def _keys(fingerprints: pa.Array) -> pa.Array:
    one, many = segment_keys(fingerprints.to_numpy(zero_copy_only=False).astype(np.int64))
    used = many >= 0
    offsets = np.concatenate([[0], used.sum(1).cumsum()]).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.ListArray.from_arrays(np.arange(0, one.size + 1, 4, dtype=np.int32), one.ravel()),
        pa.ListArray.from_arrays(offsets, many[used])], ["one", "many"])


def close_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of ids whose distinct fingerprints differ in at most ``max_distance`` bits."""
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"the keys find pairs up to {MAX_DISTANCE} bits apart")
    keys = F.arrow_udf(_keys, "struct<one:array<bigint>,many:array<bigint>>")
    keyed = fingerprints.withColumn("keys", keys("fingerprint"))
    left = keyed.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), F.explode("keys.one").alias("key"))
    right = keyed.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.explode("keys.many").alias("other_key"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_distance
    return left.join(right, (F.col("key") == F.col("other_key")) & (F.col("fa") < F.col("fb")) & close).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, carried: Sequence[str] = ()) -> DataFrame:
    """doc_id, ``fingerprint`` (signed 64 bits), ``component_id`` and the ``carried`` columns per document.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; component_id is the smallest doc_id reachable over links. Equal
    fingerprints are merged before anything is joined, so a large group of
    copies counts once. Null and blank texts have fingerprint 0 and link like
    others. A row without doc_id gets the component of its fingerprint.
    """
    ship_package(documents.sparkSession)
    simhash = F.arrow_udf(batch_by_batch(lambda texts: pa.array(
        [fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.binary())], pa.int64())), "bigint")
    marked = cut_lineage(documents.select("doc_id", *carried, simhash(F.col("text").cast("string")).alias("fingerprint")))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = connected_components(close_fingerprints(distinct.filter("id IS NOT NULL"), max_distance))
    components = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "id").alias("component_id"))
    return marked.join(components, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id", *carried)


def one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``documents``, one per group of near duplicates: that with the smallest doc_id.

    Of its rows with this id and one fingerprint one stays. Of copies without any
    id one stays too.
    """
    text_hash = F.xxhash64("text")
    hashed = documents.select("doc_id", "text", text_hash.alias("content"))
    groups = near_duplicates(hashed, shingle_words, max_distance, ["content"])
    leads = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    firsts = leads.groupBy("doc_id", "fingerprint").agg(F.min("content").alias("content"), F.count("*").alias("n"))
    # Rows that share their id and fingerprint, or have no id, are picked by their text; there are few or none.
    ambiguous = written(firsts.filter("n > 1 OR doc_id IS NULL").select(
        F.col("doc_id").alias("first_id"), F.col("fingerprint").alias("of"), F.col("content").alias("first_content")))
    shared = leads.join(ambiguous, (F.col("doc_id") == F.col("first_id")) & (F.col("fingerprint") == F.col("of")), "left_semi")
    gone = written(groups.filter("doc_id > component_id").unionByName(shared).select(
        F.col("doc_id").alias("gone_id"), F.col("content").alias("gone_content")))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_hash.alias("hash"))
    kept = rows.filter("id IS NOT NULL").join(
        gone, (F.col("id") == F.col("gone_id")) & (F.col("hash") == F.col("gone_content")), "left_anti")
    if not ambiguous.isEmpty():
        picked = rows.join(ambiguous, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_content")), "left_semi")
        kept = kept.unionByName(picked.dropDuplicates(["id", "hash"]))
    return kept.select("row.*")
