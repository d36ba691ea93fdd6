"""Made-up documents for the corpus operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tus vel do ra shi pen or ul ta nek".split()


def sentence(rng: random.Random, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words))


def documents(spark, texts, sources=("a",), first_id: int = 0):
    rows = [(first_id + i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated and very long texts, and unusual white space."""
    rng = random.Random(5)
    return [None, "", " \n\t ", "one", "one two", "one two", "a\u00a0b \x0b c\x0c d", "É ß 漢字 🙂 #$|", sentence(rng, 30_000)]
