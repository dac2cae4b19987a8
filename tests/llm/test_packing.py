"""Packed documents can be put together again, and sequences are full."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm.packing import pack_documents, plan_sequences
from clickflow.llm.word_ids import ChunkIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(texts: list[str | None]) -> list[list[int]]:
    return [x.ids for x in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_tokenizer():
    # Made-up strings of everything that can join or part words.
    parts = ["'s", "'ll", "<|endoftext|>", "<|", *"aSt'lLrEvE|<> \n\t12.,!-_é́ü中²½ \x00\x1cΣJ̌"]
    rng = random.Random(3)
    texts = [None, "", " ", "\n", "It's l'été 12é3 <|ENDOFTEXT|> x<|startoftext|>9", "a" * 3000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)]
    import pyarrow as pa

    known = ChunkIds(PATH)
    for _ in range(2):
        ids, at = known.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == encode(texts)


@pytest.mark.parametrize("size", [8, 64])
def test_packed_documents(spark, size):
    rng = random.Random(size)
    texts = ["word " * rng.randrange(size * 2) for _ in range(300)] + [None, "", "one two"] + ["many copies"] * 200
    rows = [(i if i % 9 else 5, text, "x") for i, text in enumerate(texts)] + [(None, "no id", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    found = pack_documents(docs, PATH, size=size).collect()
    want = defaultdict(int)
    for (key, _, _), ids in zip(rows, encode([text for _, text, _ in rows]), strict=True):
        ids = [*ids, 0]
        for piece, start in enumerate(range(0, len(ids), size)):
            part = np.array(ids[start : start + size], "<u4")
            want[key, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    sequences = defaultdict(list)
    for row in found:
        want[row.doc_id, row.piece, row.start, row.length, row.ids_crc32] -= 1
        sequences[row.sequence_id].append((row.offset, row.length))
    assert not any(want.values())
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= size


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []


@pytest.mark.parametrize("low, high, most", [(1, 2048, 1.01), (1, 300, 1.0), (300, 1300, 1.001)])
def test_plan_is_close_to_full_sequences(low, high, most):
    lengths = np.random.default_rng(1).integers(low, high, 30_000)
    counts = np.bincount(lengths, minlength=2049)
    groups = plan_sequences(counts, 2048)
    held = np.zeros(2049, np.int64)
    for number, members in groups:
        assert sum(length * each for length, each in members) <= 2048
        for length, each in members:
            held[length] += number * each
    assert (held == counts).all()
    assert sum(number for number, _ in groups) <= lengths.sum() / 2048 * most + 1
