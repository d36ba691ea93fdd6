"""Find benchmark items in documents, up to a few edits.

An item that may differ in k characters is split into k + 1 pieces: at least
one piece survives unchanged wherever the item occurs. One Aho-Corasick pass
over a document finds all pieces of all items; around each hit Myers'
bit-parallel algorithm computes the edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.workers import batch_by_batch
from pitwall.session import cut_lineage, ship_package

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Characters of items searched for in one pass over the documents.
BLOCK_CHARS = 16_000_000

LEAKS = "array<struct<item_id:bigint,distance:int,start:int,end:int>>"


def normalised(text: str) -> str:
    """Lower case, white space as single blanks."""
    return " ".join(text.lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and that part's end.

    Myers' algorithm: bit i of the two vectors says whether the distance grows
    or falls from row i to i + 1 of the dynamic-programming column.
    """
    places: dict[str, int] = {}
    for at, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << at
    every = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = places.get(char, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & every
        grow = down | (every & ~(diagonal | up))
        fall = up & diagonal
        distance += bool(grow & last) - bool(fall & last)
        grow, fall = grow << 1 & every, fall << 1 & every
        up = fall | (every & ~(diagonal | grow))
        down = grow & diagonal
        best = min(best, (distance, end))
    return best


class ItemIndex:
    """The pieces of a block of items, built where it is used."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = items
        self.error_rate = error_rate
        self.budgets = [int(len(text) * error_rate) for _, text in items]

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            n = self.budgets[number] + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for start, end in zip(cuts, cuts[1:]):
                found.setdefault(text[start:end], []).append((number, start))
        automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            automaton.add_word(piece, (len(piece), places))
        automaton.make_automaton()
        return automaton

    def search(self, text: str) -> list[dict]:
        """Each item's best occurrence in ``text`` within its error budget."""
        best: dict[int, tuple[int, int, int]] = {}
        tried = set()
        for last, (length, places) in self.pieces.iter(text):
            for number, offset in places:
                start = last + 1 - length - offset
                if (number, start) in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, start))
                item, budget = self.items[number][1], self.budgets[number]
                begin = max(0, start - budget)
                distance, end = best_match(item, text[begin:start + len(item) + budget])
                if distance <= budget:
                    best[number] = min(best.get(number, (budget + 1, 0, 0)), (distance, begin + end - len(item), begin + end))
        return [{"item_id": self.items[n][0], "distance": d, "start": max(0, s), "end": e}
                for n, (d, s, e) in sorted(best.items())]


def item_blocks(rows: Iterable, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Items (item_id, text) in blocks of at most ``block_chars`` characters, or of one item."""
    block, chars = [], 0
    for row in rows:
        text = normalised(row["text"] or "")
        if not text:
            continue
        if block and chars + len(text) > block_chars:
            yield block
            block, chars = [], 0
        block.append((row["item_id"], text))
        chars += len(text)
    if block:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row`` (the document as a struct) and ``leaks``, the items found in its text.

    A leak has item_id, edit distance, and start and end in the text in lower
    case with single blanks. Items are matched without regard to case and white
    space. Short items allow fewer edits, under 1 / error_rate characters none.
    Blank or null items and texts match nothing; repeated items are all
    reported. Items come in blocks of bounded size, each a pass over all
    documents, so a benchmark of any size is searched for in bounded memory.
    """
    ship_package(documents.sparkSession)
    found = documents.select(F.struct("*").alias("row"), F.array().cast(LEAKS).alias("leaks"))
    for number, block in enumerate(item_blocks(benchmark.select("item_id", "text").toLocalIterator(), block_chars)):
        if number:
            found = cut_lineage(found)
        found = found.withColumn("leaks", F.concat("leaks", _searcher(ItemIndex(block, error_rate))("row.text")))
    return found


def _searcher(index: ItemIndex):
    shape = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([index.search(normalised(t.as_py() or "")) for t in texts], shape)

    return F.arrow_udf(batch_by_batch(search), LEAKS)
