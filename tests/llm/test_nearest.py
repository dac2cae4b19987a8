"""Nearest neighbours against brute force, and rows that take no part."""

from __future__ import annotations

import numpy as np

from clickflow.llm.nearest import nearest


def brute_force(rows, asks, k):
    found = set()
    for i in filter(asks, rows):
        scores = sorted((-float((np.array(rows[i]) * np.array(v)).sum()), j) for j, v in rows.items() if j != i)
        found |= {(i, rank + 1, j) for rank, (_, j) in enumerate(scores[:k])}
    return found


def test_finds_nine_of_ten_true_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(3000, 64))
    rows = {i: v.tolist() for i, v in enumerate(x / np.linalg.norm(x, axis=1)[:, None])}
    got = nearest(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect()
    want = {(q, v) for q, _, v in brute_force(rows, lambda i: i % 20 == 0, 20)}
    assert len(got) == 150 * 20
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_ties_repeats_and_unsound_vectors(spark):
    rows = {i: [1.0, 0.0] for i in range(200)} | {500: [0.5, 0.5], 501: [-1.0, 0.0]}
    odd = [(600, None), (601, []), (602, [0.0, 0.0]), (603, [1.0, None]), (604, [float("nan"), 1.0]), (None, [1.0, 1.0]), (605, [1.0])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    got = nearest(table, "vec_id % 100 = 0", k=5).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == brute_force(rows, lambda i: i % 100 == 0, 5)
    assert nearest(table.limit(0), "true").count() == 0
