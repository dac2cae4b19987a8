"""Text quality by a regularised quadratic discriminant over document statistics.

Each class of documents is modelled as a normal distribution of the transformed statistics below.
A document's score compares the two log-densities, that is its Mahalanobis distances to both
classes. Class covariances are shrunk towards a multiple of the identity so that they can always
be inverted, and their Cholesky factors are computed once and kept in the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import textblocks as T
from clickflow.llm.maptexts import map_texts

STATISTICS = [
    "length",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "repeats",
    "wordless",
    "variety",
    "sentence_ends",
]

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3


def _per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log-odds of a share, smoothed so that small counts stay near the middle."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 5.0))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; null counts as empty."""
    block = T.text_block(column)
    words, size = T.find_words(block), int(block.bounds[-1])
    kind = _KIND[block.data[:size]]
    n, n_bytes = words.counts(), np.diff(block.bounds)
    symbols, capitals, digits = (_per_row(kind == k, block.bounds) for k in (1, 2, 3))
    hashes, rows = T.hash_words(block.data, words.starts, words.ends), words.rows()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    other = np.concatenate([[0], np.cumsum(kind == 1)])
    wordless = other[words.ends] - other[words.starts] == words.ends - words.starts
    keys = np.sort((hashes >> np.uint64(24)) | (rows.astype(np.uint64) << np.uint64(40)))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=block.rows)
    ends = _per_row(np.isin(block.data[:size], [33, 46, 63]), block.bounds)
    return np.column_stack(
        [
            np.log1p(n),
            np.log1p((n_bytes - n) / np.maximum(n, 1)),
            _share(symbols, n_bytes),
            _share(capitals, n_bytes),
            _share(digits, n_bytes),
            _share(_per_row(again, words.first), n),
            _share(_per_row(wordless, words.first), n),
            np.log((distinct + 1) / (n + 1) ** 0.8),
            _share(ends, n),
        ]
    ).astype(float)


@dataclass
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors of the shrunk covariances and log-priors."""

    means: list[np.ndarray]
    whiten: list[np.ndarray]
    offsets: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        logs = [
            offset - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1)
            for mean, whiten, offset in zip(self.means, self.whiten, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
    text_col: str = "text",
    shrinkage: float = 0.05,
) -> QuadraticDiscriminant:
    """Fits the model to all documents whose id has a row in ``labels`` with the label 0 or 1.

    Texts are measured where they are read, and only the statistics are joined with the labels.
    Spark sums up counts, means and covariances; only these reach the driver. ``shrinkage`` is the
    weight of the identity, scaled to the mean variance. A class without rows gets the statistics
    of all rows, and without any labelled rows every score is one half. An id with several labels
    counts once for each of them.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    added = ", ".join(f"{name} double" for name in STATISTICS)

    def start():
        return lambda rows: dict(zip(STATISTICS, map(pa.array, statistics(rows.column("text")).T), strict=True))

    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
    sums = [F.avg(a).alias(a) for a in STATISTICS] + [F.covar_pop(a, b).alias(f"{a} {b}") for a, b in pairs]
    measured = map_texts(texts, "text", start, added).drop("text").join(known.filter("label in (0, 1)"), "id")
    found = {r["label"]: r for r in measured.rollup("label").agg(F.count("*").alias("rows"), *sums).collect()}
    size, total = len(STATISTICS), found.get(None)
    means, whiten, offsets = [], [], []
    for value in (0, 1):
        row = found.get(value, total)
        if row is None or not row["rows"]:
            return QuadraticDiscriminant([np.zeros(size)] * 2, [np.eye(size)] * 2, [0.0, 0.0])
        spread = np.array([[row[f"{a} {b}"] if (a, b) in pairs else row[f"{b} {a}"] for b in STATISTICS] for a in STATISTICS])
        target = max(np.trace(spread) / size, 1e-3) * np.eye(size)
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * target)
        rows = found[value]["rows"] if value in found else 0
        means.append(np.array([row[a] for a in STATISTICS]))
        whiten.append(np.linalg.inv(factor))
        offsets.append(float(np.log((rows + 1) / (total["rows"] + 2)) - np.log(np.diag(factor)).sum()))
    return QuadraticDiscriminant(means, whiten, offsets)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the probability (0 to 1) that each whole text is of good quality.

    An input column of that name is replaced. Null texts score as empty ones.
    """

    def start():
        return lambda rows: {"score": pa.array(model.score(statistics(rows.column(text_col))))}

    return map_texts(docs, text_col, start, "score double")
