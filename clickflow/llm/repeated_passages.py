"""Removal of word passages that occurred earlier in the corpus.

A passage is a window of ``width`` consecutive words. The first occurrence of each window (smallest
id, then earliest start) stays, and every word that a later occurrence covers is removed.

Most windows occur once, so they are counted approximately first. Every bucket of documents
builds a count-min sketch of its windows, kept as the list of its non-zero counters. Sketches are
merged shard by shard of the counter range. A merged counter is never lower than a window's true
count, so a counter of one proves that a window is unique. A second pass exactly groups only the
windows whose counters all say "repeated", and no repeated window is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import buckets as B
from clickflow.llm import textblocks as T

# Rows of the sketch, and counters in each row and shard. A shard gets about as many windows as
# a bucket has, so a twelfth of the counters is in use and two rows let 1 window in 150 pass wrongly.
SKETCH_ROWS = 2
COUNTERS = 1 << 24
_STEP = 65535

ASK = "shard int, bucket int, keys binary, checks binary, ids binary"
ANSWER = "bucket int, shard int, bits binary"


def pack_gaps(values: np.ndarray) -> bytes:
    """Sorted values as 16-bit gaps; a gap of 65535 or more takes several steps."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    steps = gaps // _STEP
    out = np.full(len(gaps) + int(steps.sum()), _STEP, np.uint16)
    out[np.arange(len(gaps)) + np.cumsum(steps)] = gaps % _STEP
    return out.tobytes()


def unpack_gaps(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint16)
    return np.cumsum(gaps, dtype=np.int64)[gaps != _STEP]


class _Windows:
    """The windows of a bucket's documents, in document order."""

    def __init__(self, rows: pa.Table, width: int):
        self.width = width
        self.block = T.text_block(rows["text"])
        self.words = T.find_words(self.block)
        self.starts = T.window_starts(self.words.first, width)
        self.hashes = self.hashed(0)

    def hashed(self, seed: int) -> np.ndarray:
        words = T.hash_words(self.block.data, self.words.starts, self.words.ends, seed)
        return T.hash_windows(words, self.width)[self.starts] if len(self.starts) else words[:0]

    def counters(self, row: int, shards: int) -> np.ndarray:
        """Each window's counter in one row of the sketch, numbered across all shards."""
        return T.mix(self.hashes + np.uint64(row + 1)) % np.uint64(shards * COUNTERS)


def _sketch(rows: pa.Table, width: int, shards: int) -> pa.Table:
    """First message of a bucket: its sketch, one piece for each shard and row."""
    windows, bucket, out = _Windows(rows, width), rows["bucket"][0].as_py(), []
    for row in range(SKETCH_ROWS):
        counters = np.sort(windows.counters(row, shards))
        # A count above two tells no more than two does.
        few = np.ones(len(counters), bool)
        few[2:] = counters[2:] != counters[:-2]
        counters = counters[few]
        for shard, a, b in B.segments(counters // np.uint64(COUNTERS)):
            out.append((row * shards + shard, bucket, pack_gaps(counters[a:b] % np.uint64(COUNTERS))))
    return B.messages(out, ["shard", "bucket", "keys"])


def _merge(asked: pa.Table) -> pa.Table:
    """Adds up the sketches of one shard and tells each bucket which of its counters exceed one."""
    shard, parts = asked["shard"][0].as_py(), [unpack_gaps(x.as_py()) for x in asked["keys"]]
    ranked = np.sort(np.concatenate(parts))
    repeated = np.zeros(COUNTERS, bool)
    repeated[ranked[~B.new(ranked)]] = True
    out = [(b, shard, B.bits(repeated[p[B.new(p)]])) for b, p in zip(asked["bucket"].to_pylist(), parts, strict=True)]
    return B.messages(out, ["bucket", "shard", "bits"])


def _estimated_repeated(windows: _Windows, shards: int, answers: dict[int, bytes]) -> np.ndarray:
    """Windows that all rows of the merged sketch count more than once."""
    result = np.ones(len(windows.hashes), bool)
    for row in range(SKETCH_ROWS if len(result) else 0):
        counters = windows.counters(row, shards)
        order = np.argsort(counters)
        new = B.new(counters[order])
        parts = B.segments(counters[order][new] // np.uint64(COUNTERS))
        repeated = np.concatenate([B.flags(answers[row * shards + s], b - a) for s, a, b in parts])
        result[order] &= repeated[np.cumsum(new) - 1]
    return result


def _ask(rows: pa.Table, answers: pa.Table, width: int, shards: int) -> pa.Table:
    """Second message of a bucket: each window in question once, with the first document that has it."""
    names = ["shard", "bucket", "keys", "checks", "ids"]
    if not rows.num_rows:
        return B.messages([], names)
    rows = B.in_order(rows)
    bucket, windows = rows["bucket"][0].as_py(), _Windows(rows, width)
    maybe = _estimated_repeated(windows, shards, B.answers(answers))
    keys, at = np.unique(windows.hashes[maybe], return_index=True)
    checks = (windows.hashed(1)[maybe][at] >> np.uint64(32)).astype(np.uint32)
    ids = B.ids_of(rows)[windows.words.rows()[windows.starts[maybe][at]]]
    # A note to itself spares the bucket's last pass the sketches.
    out = [(shards + bucket, bucket, B.bits(maybe), None, None)]
    for shard, a, b in B.segments(B.shard_of(keys, shards)):
        out.append((shard, bucket, keys[a:b].tobytes(), checks[a:b].tobytes(), ids[a:b].tobytes()))
    return B.messages(out, names)


def _find_first(asked: pa.Table, shards: int) -> pa.Table:
    """Groups equal windows of one shard and tells each bucket which of them it has first."""
    shard, buckets, names = asked["shard"][0].as_py(), asked["bucket"].to_pylist(), ["bucket", "shard", "bits"]
    if shard >= shards:
        return B.messages([(buckets[0], B.NOTE, asked["keys"][0].as_py())], names)
    keys, checks, ids = (
        [np.frombuffer(x.as_py(), kind) for x in asked[name]]
        for name, kind in (("keys", np.uint64), ("checks", np.uint32), ("ids", np.int64))
    )
    sizes = [len(k) for k in keys]
    keys, checks, ids = np.concatenate(keys), np.concatenate(checks), np.concatenate(ids)
    order = np.lexsort((np.repeat(buckets, sizes), ids, checks, keys))
    first = np.empty(len(keys), bool)
    first[order] = B.new(keys[order]) | B.new(checks[order])
    parts = np.split(first, np.cumsum(sizes)[:-1])
    return B.messages([(b, shard, B.bits(p)) for b, p in zip(buckets, parts, strict=True)], names)


def _remove(rows: pa.Table, answers: pa.Table, width: int, shards: int, layout: bool) -> pa.Table:
    """Last pass of a bucket: drops the words that later occurrences cover."""
    rows = B.in_order(rows)
    windows, told = _Windows(rows, width), B.answers(answers)
    words, block = windows.words, windows.block
    later = np.zeros(len(windows.hashes), bool)
    if rows.num_rows:
        later = B.flags(told[B.NOTE], len(later))
    if later.any():
        keys, at = np.unique(windows.hashes[later], return_index=True)
        parts = B.segments(B.shard_of(keys, shards))
        first = np.concatenate([B.flags(told[s], b - a) for s, a, b in parts])
        later[np.flatnonzero(later)[at[first]]] = False
    gone = T.covered(len(words.starts), windows.starts[later], width)
    write = T.cut_words if layout else T.join_words
    return pa.table(
        {
            "id": rows["id"],
            "text": write(block, words, ~gone, rows["text"].is_null()),
            "n_words": pa.array(words.counts(), pa.int64()),
            "n_removed": pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first]), pa.int64()),
            **{name: rows[name] for name in rows.column_names if name == "carried"},
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 20,
    bucket_bytes: int = B.BUCKET_BYTES,
    keep_layout: bool = False,
) -> DataFrame:
    """Removes every word that a window of ``width`` words covers which also starts earlier.

    Returns one row per input row: all input columns, with the kept words joined by one blank as
    the text, plus ``n_words`` and ``n_removed`` (these replace input columns of that name). With
    ``keep_layout`` the text keeps its line breaks, tabs and indentation instead: only the removed
    words and the white space after each of them are cut out. Words
    are runs without blanks and ASCII control white space. Windows are judged on the input, not on
    what is left. Null texts stay null and have no words; texts of fewer than ``width`` words stay
    whole. Rows that share an id count as documents of their own. Rows without an id come last.
    """
    shards = B.bucket_count(docs, text_col, bucket_bytes)
    others = [c for c in docs.columns if c not in (id_col, text_col, "n_words", "n_removed")]
    carried = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("carried")] if others else []
    dealt = B.into_buckets(docs, id_col, text_col, shards, *carried)
    result = "id long, text string, n_words long, n_removed long"
    if others:
        result += f", carried {dealt.schema['carried'].dataType.simpleString()}"

    asked = dealt.groupBy("bucket").applyInArrow(
        lambda rows: _sketch(rows, width, shards), "shard int, bucket int, keys binary"
    )
    sketched = asked.groupBy("shard").applyInArrow(_merge, ANSWER)
    asked = (
        dealt.groupBy("bucket")
        .cogroup(sketched.groupBy("bucket"))
        .applyInArrow(lambda rows, told: _ask(rows, told, width, shards), ASK)
    )
    found = asked.groupBy("shard").applyInArrow(lambda rows: _find_first(rows, shards), ANSWER)
    kept = (
        dealt.groupBy("bucket")
        .cogroup(found.groupBy("bucket"))
        .applyInArrow(lambda rows, told: _remove(rows, told, width, shards, keep_layout), result)
    )
    columns = {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("text")}
    columns |= {c: F.col("carried").getField(c) for c in others}
    names = [c for c in docs.columns if c in columns]
    return kept.select(*[columns[c].alias(c) for c in names], "n_words", "n_removed")
