"""Removal of repeated byte strings against a brute-force version over small documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickflow.llm.repeated_bytes import remove_repeated_bytes


def brute_force(texts, width):
    """(kept bytes, removed bytes, removed runs) of each text, from a count of all strings."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[k : k + width] for t in texts for k in range(len(t) - width + 1))
    found = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - width + 1):
            if count[t[k : k + width]] > 1:
                gone[k : k + width] = [True] * width
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), sum(gone), spans))
    return found


@pytest.mark.parametrize("width", [16, 50, 400])
def test_matches_brute_force(spark, documents, width):
    rng = random.Random(width)
    text = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    shared, texts = text(3 * width), [None, "", "x", "y" * (width + 1), "z" * width, "q" * (5 * width), "ab" * width]
    for _ in range(80):
        a, b = sorted(rng.randrange(len(shared)) for _ in range(2))
        texts.append(text(rng.randrange(2 * width)) + shared[a:b] + text(rng.randrange(width)) + rng.choice(["", shared]))
    texts += [texts[-1]] * 3 + [texts[-2][5:] + "end"]
    got = remove_repeated_bytes(documents([*enumerate(texts)]), width=width, bucket_bytes=20 * width).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == dict(enumerate(brute_force(texts, width)))
    assert all(r.n_bytes == len(r.kept) + r.n_removed and r.text == texts[r.doc_id] for r in got)


def test_repeated_rows_missing_ids_clashing_names_and_empty_table(spark, documents):
    text = "".join(map(chr, range(40, 120)))
    got = remove_repeated_bytes(documents([(None, text), (7, text), (7, text), (9, text[:39])]), width=40).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 80), (7, 80), (7, 80), (9, 0)]
    assert remove_repeated_bytes(documents([])).count() == 0
    rows = spark.createDataFrame([(1, "a b", 5, "x", 2)], "doc_id int, text string, bucket int, id string, n_bytes int")
    got = remove_repeated_bytes(rows)
    assert got.columns == ["doc_id", "text", "bucket", "id", "kept", "n_bytes", "n_removed", "n_spans"]
    assert got.first()[:4] == (1, "a b", 5, "x")
