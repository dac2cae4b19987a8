"""Benchmark passages against a brute-force search over small texts."""

from __future__ import annotations

import random
import re

from clickflow.llm.benchmark_overlap import find_benchmark_passages


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, width):
    own, hit, ids = words(text), set(), set()
    for item, content in items:
        theirs = words(content)
        size = min(width, len(theirs))
        windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if size else set()
        for k in range(len(own) - size + 1):
            if size and tuple(own[k : k + size]) in windows:
                hit.update(range(k, k + size))
                ids |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(ids)


def test_matches_brute_force(spark, documents):
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choice("an Of the É x9 two-part".split()) for _ in range(n))
    items = [(n, text(rng.randrange(8, 30))) for n in range(12)]
    items += [(20, "Only three words"), (21, "é"), (22, None), (23, "!?"), (None, text(14)), (3, text(12)), (3, items[3][1])]
    docs = [(n, text(rng.randrange(0, 80)) + ", " + (rng.choice(items)[1] or "").upper()) for n in range(80)]
    docs += [(100, None), (101, ""), (102, "x only THREE-words; " * 2000)]
    bench = spark.createDataFrame(items, "item_id int, text string")
    for width, sent in ((10, 1 << 20), (7, 0)):
        got = find_benchmark_passages(documents(docs), bench, width=width, sent_prints=sent).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == {
            i: brute_force(t, items, width) for i, t in docs
        }
        for r in got:
            assert len(r.hit_words) == -(-r.n_words // 8)
            assert sum(byte.bit_count() for byte in r.hit_words) == r.n_hit


def test_empty_tables_and_clashing_names(spark, documents):
    bench = spark.createDataFrame([], "item_id int, text string")
    docs = documents([(1, "a b"), (1, "a b")]).withColumnRenamed("source", "item_ids")
    got = find_benchmark_passages(docs, bench).collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == [(2, 0, [])] * 2
    assert find_benchmark_passages(documents([]), bench).count() == 0
