"""Token counts against the tokenizer itself, for whole texts and every prefix."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm.token_counts import count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the folder of tokenizer files")

ODD = "It's 12,345 cafés é̈ ́x  ΣΑΣ Σ Iİ\n<|endoftext|>x <|startoftext|> \U0001f600!!　中文 \x1c a\x85b"


def tokens(text):
    return len(Tokenizer.from_file(PATH).encode(text, add_special_tokens=False))


def test_every_prefix_counts_as_the_tokenizer_says(spark):
    rows = spark.createDataFrame([(ODD, n, "kept") for n in range(len(ODD) + 1)], "text string, n int, n_tokens string")
    got = count_tokens(rows, PATH, prefix_chars=F.col("n")).collect()
    assert {r.n: r.prefix_tokens for r in got} == {n: tokens(ODD[:n]) for n in range(len(ODD) + 1)}
    assert {r.n_tokens for r in got} == {tokens(ODD)}


def test_counts_and_budget(spark):
    long = "streaming engines tokenise " * 4000
    texts = [None, "", " \n", "word", ODD, long, long, "x" * 30000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for r in count_tokens(rows, PATH, budget=100).collect():
        text = texts[r.id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), tokens(text))
        head = text.encode()[: r.budget_bytes].decode()
        rest = text[len(head) :].split()
        assert tokens(head) <= 100 and (not rest or tokens(head + " " + rest[0]) > 100)
    assert count_tokens(rows.limit(0), PATH).count() == 0
