"""Toxicity scores: gradients, held-out accuracy on built texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from clickflow.llm import toxicity as X


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.normal(0, 0.5, shape)
    h = X.HIDDEN
    weights = {
        "in": draw(2, X.EMBEDDED, 3 * h), "bias": draw(2, 3 * h), "back": draw(2, h, 3 * h),
        "look": draw(2 * h), "out": draw(2 * h), "base": draw(1),
    }
    vectors = np.vstack([draw(9, X.EMBEDDED), np.zeros((1, X.EMBEDDED))])
    windows, error = rng.integers(0, 10, (5, X.WINDOW)), draw(5)
    grad = X._backward(weights, vectors, windows, X._forward(weights, vectors, windows)[1], error)
    for name, values in {**weights, "vectors": vectors}.items():
        at, sides = tuple(rng.integers(0, n) for n in (values[:-1] if name == "vectors" else values).shape), []
        for shift in (1e-2, -2e-2):
            values[at] += shift
            sides.append(X._forward(weights, vectors, windows)[0] @ error)
        values[at] += 1e-2
        assert np.isclose((sides[0] - sides[1]) / 2e-2, grad[name][at], atol=2e-3), name


def test_finds_insults_anywhere_in_held_out_texts(spark):
    """The texts are made up: plain words, and an insult at a random place of the toxic ones."""
    rng, rows = random.Random(5), []
    for i in range(600):
        words = [rng.choice("tea rain hill road green slow paper song north".split()) for _ in range(rng.randrange(3, 120))]
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "Moron!", "scum"]))
        rows.append((i, " ".join(words), int(i % 3 == 0), "x"))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int, score string")
    weights = X.fit_toxicity(docs, docs.filter("doc_id < 400").select("doc_id", "toxic"))
    scored = X.score_toxicity(docs.filter("doc_id >= 400"), weights).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97


def test_odd_rows_get_scores(spark):
    rows = [(1, None, 0), (1, "", 1), (2, "x" * 100000, None), (3, "a " * 20000, 1), (3, "a b", 1), (4, "é", 5), (None, "!", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    for labels in (docs, docs.filter("toxic = 1"), docs.limit(0)):
        scores = [r.score for r in X.score_toxicity(docs, X.fit_toxicity(docs, labels)).collect()]
        assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
