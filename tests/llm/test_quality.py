"""Quality scores: held-out accuracy on built texts, the density formula, and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm.quality import QuadraticDiscriminant, fit_quality, score_quality


def made_up(rng, good):
    """Plain sentences, or the same words shouted and framed by symbols."""
    words = [rng.choice("river stone walks under a quiet light of the morning".split()) for _ in range(rng.randrange(20, 90))]
    return " ".join(words).capitalize() + "." if good else " | ".join(words).upper() + "!!"


def test_separates_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = fit_quality(docs.select("doc_id", "text"), docs.filter("doc_id < 200"))
    scored = score_quality(docs.filter("doc_id >= 200").withColumn("score", F.lit("old")), model).collect()
    assert all((r.score >= 0.5) == bool(r.quality) for r in scored)


def test_score_is_the_density_ratio():
    rng = np.random.default_rng(0)
    spreads = [np.cov(rng.normal(size=(3, 50))) for _ in range(2)]
    factors = [np.linalg.cholesky(s) for s in spreads]
    model = QuadraticDiscriminant(
        [np.zeros(3), np.ones(3)],
        [np.linalg.inv(f) for f in factors],
        [float(np.log(0.5) - np.log(np.diag(f)).sum()) for f in factors],
    )
    x = rng.normal(size=(5, 3))
    density = [
        [np.exp(-0.5 * (p - m) @ np.linalg.solve(s, p - m)) / np.sqrt(np.linalg.det(s)) for p in x]
        for m, s in zip(model.means, spreads)
    ]
    assert np.allclose(model.score(x), np.array(density[1]) / (np.array(density[0]) + density[1]))


def test_odd_rows_get_scores(spark):
    rows = [(1, None, 0), (1, "", 1), (2, "x" * 100000, None), (3, "a " * 50000, 1), (3, "a " * 50000, 1), (4, "é", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    for labelled in (docs, docs.filter("quality = 1"), docs.limit(0)):
        scores = [r.score for r in score_quality(docs, fit_quality(docs, labelled)).collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), fit_quality(docs, docs)).count() == 0
