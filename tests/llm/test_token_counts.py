"""Token counts against the tokenizer library, and the cache."""

from __future__ import annotations

import os

import pytest

from pitwall.llm.token_counts import count_tokens
from tests.llm.corpus import documents, odd_texts


def library_count(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return path, lambda t: len(model.encode(t))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return path, lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_match_the_library_and_are_kept(spark, tmp_path, name):
    path, count = library_count(name)
    texts = odd_texts() + ["<s> a </s> <|endoftext|>", "  two  blanks ", "line\n\nline\t"]
    cache = str(tmp_path)
    expected = {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)}
    for df in (documents(spark, texts[:4]), documents(spark, texts), documents(spark, texts)):
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(df, path, cache).collect()}
        assert got == {i: expected[i] for i in got} and len(got) == df.count()
    stored = spark.read.parquet(f"{cache}/*")
    assert stored.count() == len({t or "" for t in texts})
    assert count_tokens(documents(spark, texts).limit(0), path, cache).count() == 0
