"""Removal of byte strings that occur more than once in a corpus.

Every byte that lies in a ``width``-byte string which also starts anywhere else is removed, first
occurrences included.

Texts are cut into phrases. Each ``width``-byte window has an anchor, the ``gram``-byte string in it
with the smallest hash, and neighbouring windows with the same anchor form a phrase. Where windows
start a phrase depends on their own bytes only, so copies are cut alike. A suffix array over a
bucket's phrases brings those with equal continuations together, and one of each class is
reported to the other buckets. That settles the inside of copies. At their edges an anchor has several
continuations, and only there single windows are compared, again one for each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import buckets as B
from clickflow.llm import textblocks as T
from clickflow.llm.suffixes import suffix_order

# Text whose windows are hashed at once.
PART_BYTES = 1 << 20
_FACTOR = 0xD1342543DE82EF95
_LOW = np.uint64((1 << 32) - 1)

# A phrase: its first window, how many windows it has, and its anchor's distance from the first.
PHRASE = np.dtype([("start", np.uint32), ("windows", np.uint16), ("anchor", np.uint16)])
CLASSED = np.dtype([*PHRASE.descr, ("kind", np.uint32)])

ASK = ["shard", "bucket", "keys", "checks"]
ASK_TYPE = "shard int, bucket int, keys binary, checks binary"
ANSWER = ["bucket", "shard", "bits"]
ANSWER_TYPE = "bucket int, shard int, bits binary"


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2^64."""
    both = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


class _Hashes:
    """Hashes of any byte ranges of a text, from running sums over its 8-byte pieces."""

    def __init__(self, data: np.ndarray):
        pieces = np.ndarray((len(data) - 7,), np.dtype("<u8"), data, strides=(1,))
        up, self.down = _powers(1 << len(data).bit_length())
        self.sums = np.zeros(len(pieces) + 1, np.uint64)
        np.cumsum(T.mix(pieces + np.uint64(1)) * up[: len(pieces)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """One hash for each range; ranges have 8 bytes at least."""
        return T.mix((self.sums[starts + lengths - 7] - self.sums[starts]) * self.down[starts])

    def every(self, length: int) -> np.ndarray:
        """The hashes of all ranges of this length."""
        found = self.sums[length - 7 : -1] - self.sums[: -(length - 6)]
        return T.mix(found * self.down[: len(found)])


def _gram(width: int) -> int:
    return width * 5 // 8


def _parts(block: T.TextBlock) -> Iterator[tuple[int, T.TextBlock]]:
    """Neighbouring texts of about ``PART_BYTES`` in all, and where they begin in the block."""
    row = 0
    while row < block.rows:
        begin = int(block.bounds[row])
        end = max(row + 1, int(np.searchsorted(block.bounds, begin + PART_BYTES, "right")) - 1)
        yield begin, T.TextBlock(block.data[begin : int(block.bounds[end]) + 8], block.bounds[row : end + 1] - begin)
        row = end


def _phrases(part: T.TextBlock, hashes: _Hashes, width: int) -> np.ndarray:
    starts, gram = T.window_starts(part.bounds, width), _gram(width)
    if not len(starts):
        return np.zeros(0, PHRASE)
    # The place in the low half makes the first of equal grams the smallest.
    grams = hashes.every(gram)
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    done, span = 1, width - gram + 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    anchors = (least[starts] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    found = np.zeros(len(first), PHRASE)
    found["start"], found["windows"] = starts[first], np.diff(np.append(first, len(starts)))
    found["anchor"] = anchors[first] - starts[first]
    return found


def _classes(symbols: np.ndarray, rows: np.ndarray, continued: np.ndarray) -> np.ndarray:
    """Numbers phrases so that neighbours in suffix order with equal continuations share a number."""
    ends = np.flatnonzero(np.diff(rows)) + 1
    # Texts are set apart by a symbol of their own.
    order = suffix_order(np.insert(symbols | np.uint64(1), ends, np.uint64(0)))
    place = np.arange(len(symbols)) + np.searchsorted(ends, np.arange(len(symbols)), "right")
    phrase = np.full(len(order), -1)
    phrase[place] = np.arange(len(symbols))
    order = phrase[order]
    order = order[order >= 0]
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(B.new(continued[order])) - 1
    return kind


def _send(out: list[tuple], bucket: int, shards: int, offset: int, keys: np.ndarray, checks: np.ndarray) -> None:
    """Adds one message for each shard that holds some of the sorted keys."""
    for shard, a, b in B.segments(B.shard_of(keys, shards)):
        out.append((offset + shard, bucket, keys[a:b].tobytes(), checks[a:b].tobytes()))


def _told(told: dict[int, bytes], shards: int, offset: int, keys: np.ndarray) -> np.ndarray:
    """The three flags that shards gave back for each of the sorted keys, see ``_match``."""
    parts = [B.flags(told[offset + s], 3 * (b - a)).reshape(3, -1) for s, a, b in B.segments(B.shard_of(keys, shards))]
    return np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), bool)


def _reports(phrases: np.ndarray, anchors: np.ndarray, continued: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a bucket tells about its classes.

    Returns one phrase of each class, sorted by continuation; the distinct anchors; and for each of these its
    only continuation, or 0 if it has several.
    """
    chosen = np.unique(phrases["kind"], return_index=True)[1]
    chosen = chosen[np.argsort(continued[chosen], kind="stable")]
    order = chosen[np.argsort(anchors[chosen], kind="stable")]
    first = np.flatnonzero(B.new(anchors[order]))
    only = continued[order][first]
    if len(first):
        only[np.maximum.reduceat(continued[order], first) != np.minimum.reduceat(continued[order], first)] = 0
    return chosen, anchors[order][first], only


def _hashed(block: T.TextBlock, phrases: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each phrase's anchor, and of the bytes that all its windows cover."""
    anchors, continued = np.zeros(len(phrases), np.uint64), np.zeros(len(phrases), np.uint64)
    for begin, part in _parts(block):
        a, b = np.searchsorted(phrases["start"], [begin, begin + part.bounds[-1]])
        if a < b:
            hashes, starts = _Hashes(part.data), phrases["start"][a:b].astype(np.int64) - begin
            anchors[a:b] = hashes.of(starts + phrases["anchor"][a:b], _gram(width))
            continued[a:b] = hashes.of(starts, phrases["windows"][a:b].astype(np.int64) + width - 1)
    # Anchors are the smallest hashes around; mixed, they spread evenly over shards.
    return T.mix(anchors), T.mix(continued ^ anchors)


def _describe(rows: pa.Table, width: int, shards: int) -> pa.Table:
    """First message of a bucket: its classes of phrases, and its anchors."""
    rows = B.in_order(rows)
    bucket, block = rows["bucket"][0].as_py(), T.text_block(rows["text"])
    found, symbols = [np.zeros(0, PHRASE)], [np.zeros(0, np.uint64)]
    for begin, part in _parts(block):
        hashes = _Hashes(part.data)
        phrases = _phrases(part, hashes, width)
        symbols.append(hashes.of(phrases["start"].astype(np.int64), phrases["windows"].astype(np.int64) + 7))
        phrases["start"] += np.uint32(begin)
        found.append(phrases)
    phrases = np.concatenate(found)
    anchors, continued = _hashed(block, phrases, width)
    classed = np.zeros(len(phrases), CLASSED)
    for name in PHRASE.names:
        classed[name] = phrases[name]
    owners = np.searchsorted(block.bounds, phrases["start"], "right")
    classed["kind"] = _classes(np.concatenate(symbols), owners, continued)
    chosen, distinct, only = _reports(classed, anchors, continued)
    out = [(2 * shards + bucket, bucket, classed.tobytes(), None)]
    _send(out, bucket, shards, 0, distinct, only)
    _send(out, bucket, shards, shards, continued[chosen], anchors[chosen])
    return B.messages(out, ASK)


def _match(asked: pa.Table, notes: int, check: type) -> pa.Table:
    """Compares what buckets sent to one shard, and answers with three flags for each key.

    They say whether the key came with different checks or a check of 0, whether this key and check came more
    than once, and whether this is the first of those. Shards from ``notes`` on hold a bucket's
    note to itself.
    """
    shard, senders = asked["shard"][0].as_py(), asked["bucket"].to_pylist()
    if shard >= notes:
        return B.messages([(senders[0], B.NOTE, asked["keys"][0].as_py())], ANSWER)
    keys, checks = ([np.frombuffer(x.as_py(), t) for x in asked[c]] for c, t in (("keys", np.uint64), ("checks", check)))
    sizes = [len(k) for k in keys]
    keys, checks = np.concatenate(keys), np.concatenate(checks)
    order = np.lexsort((np.repeat(senders, sizes), checks, keys))
    keys, checks = keys[order], checks[order]
    group = B.new(keys)
    pair = group | B.new(checks)
    number = np.cumsum(group) - 1
    odd = np.bincount(number, (pair & ~group) | (checks == 0)) > 0
    flags = np.empty((3, len(keys)), bool)
    flags[:, order] = odd[number], (np.bincount(np.cumsum(pair) - 1) > 1)[np.cumsum(pair) - 1], pair
    parts = np.split(flags, np.cumsum(sizes)[:-1], axis=1)
    return B.messages([(b, shard, B.bits(x.ravel())) for b, x in zip(senders, parts, strict=True)], ANSWER)


def _windows(block: T.TextBlock, phrases: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and check of every window of some phrases."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32))]
    for begin, part in _parts(block):
        a, b = np.searchsorted(phrases["start"], [begin, begin + part.bounds[-1]])
        if a < b:
            own, hashes = phrases[a:b], _Hashes(part.data)
            first, count = own["start"].astype(np.int64) - begin, own["windows"].astype(np.int64)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            starts = np.repeat(first, count) + place
            anchors = np.repeat(hashes.of(first + own["anchor"], _gram(width)), count)
            # Equal windows have equal anchors at equal distances.
            distance = np.repeat(own["anchor"], count) - place
            checks = T.mix(anchors + distance.astype(np.uint64)) >> np.uint64(32)
            found.append((starts + begin, hashes.of(starts, width), checks.astype(np.uint32)))
    starts, keys, checks = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, keys, checks


def _ask(rows: pa.Table, answers: pa.Table, width: int, shards: int) -> pa.Table:
    """Second message of a bucket: the windows of phrases whose anchor has other continuations."""
    if not rows.num_rows:
        return B.messages([], ASK)
    rows, told = B.in_order(rows), B.answers(answers)
    bucket, block = rows["bucket"][0].as_py(), T.text_block(rows["text"])
    phrases = np.frombuffer(told[B.NOTE], CLASSED).copy()
    anchors, continued = _hashed(block, phrases, width)
    chosen, distinct, _ = _reports(phrases, anchors, continued)
    varied = _told(told, shards, 0, distinct)[0]
    _, repeated, first = _told(told, shards, shards, continued[chosen])
    settled = np.bincount(phrases["kind"]) > 1
    settled[phrases["kind"][chosen]] |= repeated
    asked = np.zeros(len(phrases), bool)
    asked[chosen] = first & varied[np.searchsorted(distinct, anchors[chosen])]
    phrases["kind"] = settled[phrases["kind"]] + 2 * asked
    _, keys, checks = _windows(block, phrases[asked], width)
    keys, at = np.unique(keys, return_index=True)
    out = [(shards + bucket, bucket, phrases[phrases["kind"] > 0].tobytes(), None)]
    _send(out, bucket, shards, 0, keys, checks[at])
    return B.messages(out, ASK)


def _remove(rows: pa.Table, answers: pa.Table, width: int, shards: int) -> pa.Table:
    """Last pass of a bucket: drops the bytes that repeated windows cover."""
    rows, told = B.in_order(rows), B.answers(answers)
    block = T.text_block(rows["text"])
    phrases = np.frombuffer(told.get(B.NOTE, b""), CLASSED)
    starts, keys, _ = _windows(block, phrases[phrases["kind"] >= 2], width)
    keys, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    starts = starts[((count > 1) | _told(told, shards, 0, keys)[1])[number]]
    settled = phrases[phrases["kind"] % 2 == 1]
    first, size = settled["start"].astype(np.int64), int(block.bounds[-1])
    change = np.bincount(np.concatenate([first, starts]), minlength=size + 1)
    change -= np.bincount(np.concatenate([first + settled["windows"] + width - 1, starts + width]), minlength=size + 1)
    gone = np.cumsum(change)[:size] > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    heads = block.bounds[:-1][np.diff(block.bounds) > 0]
    opens[heads] = gone[heads]
    removed, spans, kept = (np.concatenate([[0], np.cumsum(x)])[block.bounds] for x in (gone, opens, ~gone))
    buffers = [None, pa.py_buffer(kept), pa.py_buffer(block.data[:size][~gone])]
    return pa.table(
        {
            "id": rows["id"],
            "text": rows["text"],
            "kept": pa.Array.from_buffers(pa.large_binary(), block.rows, buffers).cast(pa.binary()),
            "n_bytes": pa.array(np.diff(block.bounds), pa.int64()),
            "n_removed": pa.array(np.diff(removed), pa.int64()),
            "n_spans": pa.array(np.diff(spans), pa.int64()),
            **{name: rows[name] for name in rows.column_names if name == "carried"},
        }
    )


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400, bucket_bytes: int = B.BUCKET_BYTES
) -> DataFrame:
    """Removes every byte that a ``width``-byte string covers which also starts anywhere else.

    Texts count as UTF-8 bytes, and strings never cross texts. Overlapping occurrences count, and
    strings are judged on the input, not on what is left. Returns one row per input row: all input
    columns, plus ``kept``, the remaining bytes, which may begin or end within a character;
    ``n_bytes``; ``n_removed``; and ``n_spans``, the number of removed runs. These replace input
    columns of that name. Null texts count as empty. Rows that share an id, or have none, count as
    texts of their own. ``width`` must be from 16 to 65,535.
    """
    if not 16 <= width <= 65_535:
        raise ValueError("width must be from 16 to 65,535")
    shards = B.bucket_count(docs, text_col, bucket_bytes)
    made = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c not in (id_col, text_col, *made)]
    carried = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("carried")] if others else []
    dealt = B.into_buckets(docs, id_col, text_col, shards, *carried)
    result = "id long, text string, kept binary, n_bytes long, n_removed long, n_spans long"
    if others:
        result += f", carried {dealt.schema['carried'].dataType.simpleString()}"

    asked = dealt.groupBy("bucket").applyInArrow(lambda rows: _describe(rows, width, shards), ASK_TYPE)
    matched = asked.groupBy("shard").applyInArrow(lambda rows: _match(rows, 2 * shards, np.uint64), ANSWER_TYPE)
    asked = (
        dealt.groupBy("bucket")
        .cogroup(matched.groupBy("bucket"))
        .applyInArrow(lambda rows, told: _ask(rows, told, width, shards), ASK_TYPE)
    )
    matched = asked.groupBy("shard").applyInArrow(lambda rows: _match(rows, shards, np.uint32), ANSWER_TYPE)
    kept = (
        dealt.groupBy("bucket")
        .cogroup(matched.groupBy("bucket"))
        .applyInArrow(lambda rows, told: _remove(rows, told, width, shards), result)
    )
    columns = {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("text")}
    columns |= {c: F.col("carried").getField(c) for c in others}
    names = [c for c in docs.columns if c in columns]
    return kept.select(*[columns[c].alias(c) for c in names], *made)
