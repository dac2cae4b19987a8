"""Sampled segmentations: exact round trips, no repeats, and the right frequencies."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.llm import segmentations
from clickflow.llm import textblocks as T
from clickflow.llm.queries import sampled_pieces
from clickflow.llm.segmentations import _Lattice, _pieces, _sample, decode, sample_segmentations

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the folder of tokenizer files")


def test_round_trip_and_odd_rows(spark):
    texts = [None, "", " ", "a", "  two  blanks ", "é\n中文 \U0001f600\x00▁x", "word " * 30000, "x" * 5000, "a", "the same", "the same"]
    rows = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, log_inclusion string")
    got = sample_segmentations(rows, PATH, k=3)
    assert got.columns == ["doc_id", "text", "pieces", "log_probs", "log_inclusion"]
    for r in got.collect():
        assert len({tuple(x) for x in r.pieces}) == len(r.pieces) == len(r.log_probs) == len(r.log_inclusion) >= 1
        assert all(x <= 0 for x in r.log_inclusion)
    for k in range(2):
        back = decode(got.selectExpr("text", f"get(pieces, {k}) as chosen"), PATH, "chosen").collect()
        assert all(r.decoded == (r.text or "") for r in back if r.chosen is not None)
    assert sample_segmentations(rows.limit(0), PATH).count() == 0


def test_draws_follow_the_weights_without_replacement():
    n = 20000
    got = _sample(_pieces(PATH), pa.array(["on an"] * n), np.arange(n, dtype=np.uint64) * np.uint64(977), 2)
    ways = [[tuple(x) for x in row] for row in got["pieces"].to_pylist()]
    chance = {w: np.exp(p) for row, logs in zip(ways, got["log_probs"].to_pylist()) for w, p in zip(row, logs)}
    first, pairs = Counter(row[0] for row in ways), Counter(map(tuple, ways))
    for (a, b), count in pairs.most_common(6):
        assert abs(first[a] / n - chance[a]) < 0.02
        assert abs(count / n - chance[a] * chance[b] / (1 - chance[a])) < 0.02
    # Each way weighted by one over its inclusion probability counts once on average.
    likely = first.most_common(1)[0][0]
    weights = [np.exp(-q) for row, qs in zip(ways, got["log_inclusion"].to_pylist()) for w, q in zip(row, qs) if w == likely]
    assert abs(sum(weights) / n - 1) < 0.05


def test_pieces_stand_anywhere_in_long_runs():
    pieces, text = _pieces(PATH), "international" * 50
    got = _sample(pieces, pa.array([text] * 30), np.arange(30, dtype=np.uint64), 2)
    borders = [set(np.cumsum([len(pieces.raw[i]) for i in way]).tolist()) for row in got["pieces"].to_pylist() for way in row]
    assert not any(all(place in ends for ends in borders) for place in (256, 512))


def test_every_piece_is_found_at_every_byte_of_its_word():
    pieces, words = _pieces(PATH), [" international", "   ", " é中文x", " a  ", " the", " \x00\U0001f600"]
    block = T.text_block(pa.array(["".join(words)]))
    ends = np.cumsum([len(w.encode()) for w in words])
    lattice = _Lattice(pieces, block.data, np.append(0, ends[:-1]), ends)
    known = {raw: i for i, raw in enumerate(pieces.raw) if raw and i not in set(pieces.bytes.tolist())}
    at = 0
    for word in (w.encode() for w in words):
        for i in range(len(word)):
            want = [(known[word[i:j]], at + j) for j in range(len(word), i, -1) if word[i:j] in known]
            edges = slice(lattice.edges[at + i], lattice.edges[at + i + 1])
            found = list(zip(lattice.piece[edges].tolist(), lattice.to[edges].tolist(), strict=True))
            assert found == [*want, (pieces.bytes[word[i]], at + i + 1)]
        at += len(word)


def test_text_is_not_hashed_anew_for_each_length_of_pieces(monkeypatch):
    pieces, calls = _pieces(PATH), []
    hashed = T.hash_words
    monkeypatch.setattr(segmentations.T, "hash_words", lambda *args: calls.append(1) or hashed(*args))
    _sample(pieces, pa.array(["some words of text"]), np.zeros(1, np.uint64), 2)
    assert len(calls) == 1


def test_query_decodes_every_document(spark, tables_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(PATH))
    got = sampled_pieces(spark, tables_dir)
    assert got.columns == ["doc_id", "pieces", "log_probs", "log_inclusion", "exact"]
    assert got.count() == got.filter("exact").count() > 0


def test_inexact_texts_are_told_apart():
    decoded = pa.array([["ab", "ab"], ["ab", "a"], [""], ["x"]])
    assert segmentations._exact(decoded, pa.array(["ab", "ab", None, "y"])).to_pylist() == [True, False, True, False]


def test_several_ways_decode_at_once(spark):
    rows = spark.createDataFrame([(1, "two words"), (2, None), (3, "é\n")], "doc_id int, text string")
    got = sample_segmentations(rows, PATH).withColumn("pieces", F.expr("if(doc_id = 3, null, pieces)"))
    got = {r.doc_id: r.decoded for r in decode(got, PATH, "pieces").collect()}
    assert got == {1: ["two words"] * 2, 2: [""], 3: None}
