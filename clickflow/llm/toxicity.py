"""Toxicity of texts by a small bidirectional gated recurrent network.

A text is read in windows of ``WINDOW`` words that overlap by half. Each word enters as the sum of
what its spelling as a whole and its three-letter pieces have been taught, so that unseen forms of
a known word count as well. Two recurrent layers read the window forwards and backwards, attention
pools their states, and the most toxic window decides the text. Training and scoring use numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import textblocks as T
from clickflow.llm.maptexts import map_texts

WINDOW, STEP = 16, 8
HIDDEN, EMBEDDED = 8, 8
WORD_SLOTS, PIECE_SLOTS = 1 << 15, 1 << 13
# Windows that are scored at once, so that their states stay in the processor's cache.
CHUNK = 4096


@dataclass
class _Reading:
    """Distinct words of some texts with their pieces, and the windows as numbers of these words.

    The number after the last distinct word stands for the space behind the end of a text.
    """

    words: np.ndarray
    pieces: np.ndarray
    owner: np.ndarray
    windows: np.ndarray
    rows: np.ndarray


def _read(column: pa.Array) -> _Reading:
    block = T.text_block(column)
    block.data = T.LOWER[block.data]
    words = T.find_words(block, T.LETTERS)
    hashes = T.hash_words(block.data, words.starts, words.ends)
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)]
    number = np.empty(len(hashes), np.int64)
    number[order] = np.cumsum(new) - 1
    starts, ends = words.starts[order[new]], words.ends[order[new]]

    length = ends - starts
    owner = np.repeat(np.arange(len(starts)), length)
    at = np.arange(len(owner)) + np.repeat(starts - np.cumsum(length) + length, length)
    data = block.data.astype(np.uint64)
    before = np.where(at == starts[owner], 1, data[at - 1])
    after = np.where(at + 1 == ends[owner], 2, data[at + 1])
    pieces = T.mix(before << np.uint64(16) | data[at] << np.uint64(8) | after) % np.uint64(PIECE_SLOTS)

    count = np.maximum(-(-(words.counts() - WINDOW) // STEP) + 1, 1)
    rows = np.repeat(np.arange(block.rows), count)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    index = words.first[rows][:, None] + STEP * place[:, None] + np.arange(WINDOW)
    inside = index < words.first[rows + 1][:, None]
    number = np.append(number, len(starts))
    windows = np.where(inside, number[np.minimum(index, len(number) - 1)], len(starts))
    return _Reading((ranked[new] % np.uint64(WORD_SLOTS)).astype(np.int64), pieces.astype(np.int64), owner, windows, rows)


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


Weights = dict[str, np.ndarray]


def _embed(weights: Weights, read: _Reading) -> np.ndarray:
    """One vector for each distinct word, and zeros for the space behind a text."""
    vectors = np.zeros((len(read.words) + 1, EMBEDDED), np.float32)
    if len(read.words):
        first = np.flatnonzero(np.diff(read.owner, prepend=-1))
        size = np.diff(np.append(first, len(read.owner))).astype(np.float32)
        vectors[:-1] = np.add.reduceat(weights["piece"][read.pieces], first) / size[:, None]
        vectors[:-1] += weights["word"][read.words]
    return vectors


def _forward(weights: Weights, vectors: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, dict]:
    """The logit of each window, and the states that training needs to go back."""
    n, h = len(windows), HIDDEN
    states, trace = np.zeros((2, WINDOW, n, h), np.float32), []
    for way in (0, 1):
        put_in = vectors @ weights["in"][way] + weights["bias"][way]
        state = np.zeros((n, h), np.float32)
        for t in range(WINDOW) if way == 0 else reversed(range(WINDOW)):
            x, back = put_in[windows[:, t]], state @ weights["back"][way]
            gates = _gate(x[:, : 2 * h] + back[:, : 2 * h])
            keep, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(x[:, 2 * h :] + reset * back[:, 2 * h :])
            trace.append((way, t, keep, reset, fresh, back[:, 2 * h :], state))
            state = keep * state + (1 - keep) * fresh
            states[way, t] = state
    both = np.concatenate([states[0], states[1]], axis=2)
    appeal = both @ weights["look"]
    appeal[1:][windows.T[1:] == len(vectors) - 1] = -1e9
    share = np.exp(appeal - appeal.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[:, :, None] * both).sum(axis=0)
    return pooled @ weights["out"] + weights["base"], {"both": both, "share": share, "pooled": pooled, "trace": trace}


def _backward(weights: Weights, vectors: np.ndarray, windows: np.ndarray, seen: dict, error: np.ndarray) -> Weights:
    """Gradients of all weights but the embeddings, and of ``vectors``."""
    h, both, share = HIDDEN, seen["both"], seen["share"]
    grad = {k: np.zeros_like(weights[k]) for k in ("in", "bias", "back")}
    grad["out"], grad["base"] = seen["pooled"].T @ error, error.sum(keepdims=True)
    pooled = error[:, None] * weights["out"]
    pull = share * ((both - seen["pooled"]) * pooled).sum(axis=2)
    grad["look"] = np.einsum("tnh,tn->h", both, pull)
    down = share[:, :, None] * pooled + pull[:, :, None] * weights["look"]
    grad["vectors"] = np.zeros_like(vectors)
    later = np.zeros((len(windows), h), np.float32)
    for step, (way, t, keep, reset, fresh, back, state) in enumerate(reversed(seen["trace"])):
        if step == WINDOW:
            later = np.zeros_like(later)
        later = later + down[t][:, way * h : (way + 1) * h]
        inner = later * (1 - keep) * (1 - fresh**2)
        opened = later * (state - fresh) * keep * (1 - keep)
        renewed = inner * back * reset * (1 - reset)
        x = np.concatenate([opened, renewed, inner], axis=1)
        through = np.concatenate([opened, renewed, inner * reset], axis=1)
        grad["back"][way] += state.T @ through
        grad["bias"][way] += x.sum(axis=0)
        grad["in"][way] += vectors[windows[:, t]].T @ x
        np.add.at(grad["vectors"], windows[:, t], x @ weights["in"][way].T)
        later = later * keep + through @ weights["back"][way].T
    return grad


def _logits(weights: Weights, read: _Reading) -> np.ndarray:
    vectors = _embed(weights, read)
    parts = [_forward(weights, vectors, read.windows[i : i + CHUNK])[0] for i in range(0, len(read.windows), CHUNK)]
    return np.concatenate(parts or [np.zeros(0, np.float32)])


def _log_odds(slots: np.ndarray, rows: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """How much more often each slot is met in toxic texts, by texts that have it.

    Two texts more in either class would change little, so rare words start near zero.
    """
    pairs = np.unique(rows * size + slots)
    slot, hit = pairs % size, toxic[pairs // size]
    inside = np.bincount(slot[hit], minlength=size) / max(toxic.sum(), 1)
    outside = np.bincount(slot[~hit], minlength=size) / max((~toxic).sum(), 1)
    few = max(2 / max(toxic.sum(), 1), 0.001)
    return np.log((inside + few) / (outside + few))


def _train(texts: pa.Array, toxic: np.ndarray, rounds: int, seed: int) -> Weights:
    """Learns which window makes a text toxic and how to tell it, in turns.

    Labels are for whole texts. Each round takes the window of each text that looks worst so far,
    and two of each clean one, and trains on these.
    """
    rng, read = np.random.default_rng(seed), _read(texts)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    h = HIDDEN
    weights = {
        "word": 0.1 * draw(WORD_SLOTS, EMBEDDED), "piece": 0.1 * draw(PIECE_SLOTS, EMBEDDED),
        "in": draw(2, EMBEDDED, 3 * h), "bias": np.zeros((2, 3 * h), np.float32), "back": draw(2, h, 3 * h),
        "look": draw(2 * h), "out": draw(2 * h), "base": np.zeros(1, np.float32),
    }
    at, place = np.nonzero(read.windows < len(read.words))
    odds = _log_odds(read.words[read.windows[at, place]], read.rows[at], toxic, WORD_SLOTS)
    weights["word"][:, 0] = odds
    looks = np.append(np.maximum(odds[read.words], 0), 0)[read.windows].max(axis=1)
    first = np.flatnonzero(np.diff(read.owner, prepend=-1))
    size, step = np.diff(np.append(first, len(read.owner))), 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for _ in range(rounds):
        ranked = np.lexsort((-looks, read.rows))
        rank = np.arange(len(ranked)) - np.searchsorted(read.rows, read.rows[ranked])
        chosen = ranked[rank < np.where(toxic[read.rows[ranked]], 1, 2)]
        for _ in range(3):
            for some in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 64)):
                used, windows = np.unique(read.windows[some], return_inverse=True)
                used, windows = np.unique(np.append(used, len(read.words))), windows.reshape(len(some), WINDOW)
                own = used[:-1]
                spans = [np.arange(first[w], first[w] + size[w]) for w in own]
                pieces = read.pieces[np.concatenate(spans)] if len(own) else read.pieces[:0]
                owner = np.repeat(np.arange(len(own)), size[own])
                part = _Reading(read.words[own], pieces, owner, windows, read.rows[some])
                vectors = _embed(weights, part)
                logits, seen = _forward(weights, vectors, windows)
                error = ((_gate(logits) - toxic[read.rows[some]]) / len(some)).astype(np.float32)
                grad = _backward(weights, vectors, windows, seen, error)
                spread = grad.pop("vectors")[:-1]
                grad["word"], grad["piece"] = np.zeros_like(weights["word"]), np.zeros_like(weights["piece"])
                np.add.at(grad["word"], part.words, spread)
                np.add.at(grad["piece"], pieces, (spread / size[own][:, None])[owner])
                step += 1
                for k, g in grad.items():
                    mean, square = moments[k]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    scale = 0.005 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    weights[k] -= scale * mean / (np.sqrt(square) + 1e-8)
        looks = _logits(weights, read)
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "toxic",
    text_col: str = "text",
    sample: int = 1500,
    longest: int = 20_000,
    rounds: int = 3,
    seed: int = 1,
) -> Weights:
    """Trains on at most ``sample`` toxic and twice as many clean texts with labels 1 and 0.

    They are those with the smallest hashes of their ids. Only texts of up to ``longest`` bytes are
    learned from, so that the training set stays small; scoring reads every text whole. Without
    texts of both classes, every score is one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = [
        known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(sample * (2 - value))
        for value in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.filter(F.octet_length("text") <= longest)
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    toxic = found["label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return {}
    return _train(found["text"].combine_chunks(), toxic, rounds, seed)


def score_toxicity(docs: DataFrame, weights: Weights, text_col: str = "text") -> DataFrame:
    """Adds ``score``, how likely (0 to 1) each whole text is toxic.

    An input column of that name is replaced. Null and empty texts get the score of a window
    without words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            if not sent.value:
                return {"score": pa.array(np.full(rows.num_rows, 0.5))}
            read = _read(rows.column(text_col))
            worst = np.full(rows.num_rows, -np.inf)
            np.maximum.at(worst, read.rows, _logits(sent.value, read))
            return {"score": pa.array(_gate(worst))}

        return work

    return map_texts(docs, text_col, start, "score double")
