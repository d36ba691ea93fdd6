"""Byte-pair encoding against the tokenizer library, by joins of every size, and back."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from pitwall.llm import byte_pairs
from pitwall.llm.byte_pairs import BytePairCodec, BytePairEncoder
from tests.llm.corpus import documents, odd_texts

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def ranks(path):
    with open(path, "rb") as file:
        return byte_pairs.read_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts() -> list[str]:
    """Random strings over small alphabets, odd white space included, and long runs without a blank."""
    rng = random.Random(3)
    signs = [chr(c) for c in range(0x180)] + list("  　​漢字กข🙂٠²Ⅰ﻿")
    texts = ["".join(rng.choices(rng.choices(signs, k=rng.choice([2, 5, 300])), k=rng.randint(0, 60))) for _ in range(3000)]
    runs = [letters * 3000 for letters in ("a", "-", " ", "ab", "é", "漢", "<|endoftext|>")]
    return texts + runs + ["".join(rng.choices("abcdefgh", k=20_000))]


@pytest.mark.parametrize("leaf_bytes", [1, 6])
def test_ids_are_those_of_the_library(ranks, library, leaf_bytes):
    encoder = BytePairEncoder(ranks, leaf_bytes)
    for text in made_up_texts():
        assert encoder.encode(text).tolist() == library.encode_ordinary(text), text[:80]


def test_joined_halves_equal_the_whole_wherever_they_are_cut(ranks):
    encoder, rng = BytePairEncoder(ranks), random.Random(4)
    for _ in range(1000):
        data = "".join(rng.choices("thein goé", k=rng.randint(2, 30))).encode()
        cut = rng.randint(0, len(data))
        assert encoder.join(encoder.merged(data[:cut])[:], encoder.merged(data[cut:])[:]) == encoder.merged(data)


def test_columns_round_trip(spark, path, library, monkeypatch):
    texts = odd_texts() + made_up_texts()[:200]
    df = documents(spark, texts)
    codec = BytePairCodec(df, path)
    ids = df.select("doc_id", codec.encode(df["text"]).alias("ids"))
    rows = ids.select("*", codec.decode(ids["ids"]).alias("decoded")).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: bytes(r["decoded"]) for r in rows} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert ids.limit(0).collect() == []


def test_ids_without_a_text_decode(spark, path):
    df = spark.createDataFrame([(None,), ([],), ([65, 66],)], "ids array<int>")
    tokens = {rank: token for token, rank in byte_pairs.read_ranks(open(path, "rb").read()).items()}
    decoded = [bytes(r[0]) for r in df.select(BytePairCodec(df, path).decode(df["ids"])).collect()]
    assert decoded == [b"", b"", tokens[65] + tokens[66]]


def test_memory_of_matches_is_bounded(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_MATCHES", 3)
    encoder = BytePairEncoder(ranks)
    text = "one two three four five one two"
    assert encoder.encode(text).tolist() == library.encode_ordinary(text) and len(encoder.ids) <= 3
