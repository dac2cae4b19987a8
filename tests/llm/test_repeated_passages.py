"""Passage removal against a brute-force version over small documents."""

from __future__ import annotations

import random
import re

import numpy as np

from clickflow.llm.repeated_passages import pack_gaps, remove_repeated_passages, unpack_gaps


def brute_force(rows, width):
    """Kept words by document, from a dictionary of every window's first occurrence."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, kept = set(), {}
    for i in sorted(words):
        gone = set()
        for start in range(len(words[i]) - width + 1):
            window = tuple(words[i][start : start + width])
            if window in seen:
                gone.update(range(start, start + width))
            seen.add(window)
        kept[i] = " ".join(w for k, w in enumerate(words[i]) if k not in gone)
    return kept


def test_gaps_survive_packing():
    values = np.array([0, 0, 1, 65534, 65535, 131070, 5_000_000, 5_000_000])
    assert unpack_gaps(pack_gaps(values)).tolist() == values.tolist()


def test_matches_brute_force(spark, documents):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("ab cd é xyz looooooooooong".split()) for _ in range(n))
    shared = text(30)
    rows = [(i, text(rng.randrange(0, 60)) + rng.choice(["", "\n" + shared, "\t " + shared[7:]])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, "a " * 3000), (104, shared), (105, shared), (106, "x" * 5000)]
    for width in (3, 20):
        got = remove_repeated_passages(documents(rows), width=width, bucket_bytes=500)
        assert got.columns == ["doc_id", "text", "lang", "source", "n_words", "n_removed"]
        got = {r.doc_id: r for r in got.collect()}
        want = brute_force(rows, width)
        assert {i: r.text or "" for i, r in got.items()} == want
        assert got[100].text is None and got[101].text == ""
        assert all(r.n_words - r.n_removed == len(want[i].split(" ")) * (want[i] != "") for i, r in got.items())


def test_repeated_rows_missing_ids_and_empty_table(spark, documents):
    text = " ".join(f"w{i}" for i in range(25))
    got = remove_repeated_passages(documents([(None, text), (7, text), (7, text), (9, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 25), (7, 0), (7, 25), (9, 25)]
    assert remove_repeated_passages(documents([])).count() == 0


def test_columns_with_clashing_names(spark):
    rows = spark.createDataFrame([(1, "a b", 5, "x", 2)], "doc_id int, text string, bucket int, id string, n_words int")
    got = remove_repeated_passages(rows)
    assert got.columns == ["doc_id", "text", "bucket", "id", "n_words", "n_removed"]
    assert got.first().asDict() == {"doc_id": 1, "text": "a b", "bucket": 5, "id": "x", "n_words": 2, "n_removed": 0}
