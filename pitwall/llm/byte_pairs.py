"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each match is encoded alone: of all adjacent
parts whose concatenation is a token, those of lowest rank are merged, from the
left, until no two make a token.

A long match is encoded as the join of its two halves' encodings. Joining rests
on one law: a sequence of tokens is the encoding of its bytes exactly if each
two neighbours are the encoding of theirs. For the first merge across a border
between tokens would also be made if only the two tokens beside it were there.
So only a window around the seam is encoded again, grown until its border with
the tokens before it is one that encoding keeps; nothing further away can change.
Decoding is concatenation, at any level.
"""

from __future__ import annotations

import base64
import sys
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.session import ship_package

#: Contractions, words, numbers and other signs, each with one blank before it, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Bytes up to which a match is encoded at once.
LEAF_BYTES = 6
#: Distinct matches whose ids a task remembers, and the longest that is remembered.
REMEMBERED_MATCHES = 300_000
REMEMBERED_CHARS = 100


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: lines of a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BytePairEncoder:
    """Encodes and decodes with the tokens of ``ranks``, which must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self.ranks, self.leaf_bytes, self.never = ranks, leaf_bytes, max(ranks.values()) + 1
        self.merged = lru_cache(maxsize=60_000)(self._merged)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ids = _MatchIds(self)
        tokens = [b""] * self.never
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def _merged(self, data: bytes) -> list[bytes]:
        """Tokens of a few bytes, by merging pair after pair."""
        rank, never = self.ranks.get, self.never
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank(data[i:i + 2], never) for i in range(len(data) - 1)]  # of each part with the next
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
        return parts

    def keeps(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens side by side stay as they are."""
        return self.merged(left + right) == [left, right]

    def encode_bytes(self, data: bytes) -> list[bytes]:
        """Tokens of bytes of any length."""
        if len(data) <= self.leaf_bytes:
            return list(self.merged(data))
        half = len(data) // 2
        return self.join(self.encode_bytes(data[:half]), self.encode_bytes(data[half:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of what ``left`` and ``right`` encode; changes ``left``."""
        for taken, token in enumerate(right):
            if not left or self.keeps(left[-1], token):
                return left + right[taken:]
            reach = 1
            window = self.merged(left[-1] + token)
            while reach < len(left) and not self.keeps(left[-reach - 1], window[0]):
                reach += 1
                window = self.merged(b"".join(left[-reach:]) + token)
            left[-reach:] = window
        return left

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(map(self.ids.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Bytes of each list of ids."""
        ids = ids.fill_null([])
        flat = ids.flatten()
        tokens = self.tokens.take(flat)
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
        starts = np.frombuffer(tokens.buffers()[1], np.int64, len(flat) + 1, tokens.offset * 8) if len(flat) else np.zeros(1, np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts[ends].astype(np.int64)), tokens.buffers()[2]])


class _MatchIds(dict):
    """Ids of a match of the split pattern, as bytes of 32-bit numbers."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder
        self.id_bytes = {token: rank.to_bytes(4, sys.byteorder) for token, rank in encoder.ranks.items()}

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        value = self.id_bytes.get(data) or b"".join(map(self.id_bytes.__getitem__, self.encoder.encode_bytes(data)))
        if len(self) >= REMEMBERED_MATCHES:
            self.clear()
        if len(match) <= REMEMBERED_CHARS:
            self[match] = value
        return value


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(ranks))


class BytePairCodec:
    """Columns of token ids and of decoded bytes, for the tokens of one .tiktoken file.

    The file is read where the job is started, and its content travels with the tasks.
    """

    def __init__(self, frame: DataFrame, ranks_path: str):
        ship_package(frame.sparkSession)
        self.ranks = frame.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts, none for null; no special tokens are added or looked for."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            encode = _encoder(ranks.value).encode
            parts = [encode(text.as_py() or "") for text in texts]
            offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, np.concatenate([*parts, np.zeros(0, np.int32)]))

        # Else a plan that also decodes the ids would encode the text twice.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Bytes that lists of token ids stand for, none for null. They may end within a character."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decoded(lists: pa.Array) -> pa.Array:
            return _encoder(ranks.value).decode(lists).cast(pa.binary())

        return decoded(ids)
