"""Packing tokenised documents into few training sequences of a fixed size.

How documents are packed depends on their lengths only, and there are no more lengths than places in a
sequence. So the plan is made from the histogram of lengths: patterns of a few lengths that fill
a sequence exactly, repeated as often as a non-negative least-squares fit to the histogram says, and
best fit, longest first, for what rounding leaves. Documents are numbered within their length by Spark
and take their places in the plan by that number.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.maptexts import map_texts
from clickflow.llm.stored import stored
from clickflow.llm.word_ids import chunk_ids
from clickflow.operators.numbering import row_numbers

# For each longest member, patterns of three lengths that are tried.
TRIPLES = 12
# Documents in a pattern, at most.
MEMBERS = 8
SWEEPS = 60

# Sequences with the same contents: their number, and (length, how many) of what each holds.
Group = tuple[int, tuple[tuple[int, int], ...]]


def length_patterns(counts: np.ndarray, size: int) -> list[tuple[int, ...]]:
    """Combinations of lengths that occur and add up to ``size``, those with the longest first.

    They are pairs, triples, and up to ``MEMBERS`` pieces of which all but one at most have one length.
    """
    found: list[tuple[int, ...]] = []
    for top in np.flatnonzero(counts[:size])[::-1].tolist():
        rest = size - top
        if 2 * top >= size and counts[rest]:
            found.append((top, rest))
        middle = np.arange(math.ceil(rest / 2), min(top, rest - 1) + 1)
        middle = middle[(counts[middle] > 0) & (counts[rest - middle] > 0)]
        step = max(1, len(middle) // TRIPLES)
        found += [(top, m, rest - m) for m in middle[::step].tolist()]
        for times in range(3, min(MEMBERS, size // top) + 1):
            rest = size - times * top
            if not rest or (times < MEMBERS and counts[rest]):
                found.append((top,) * times + (rest,) * (rest > 0))
    return found


def fit_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray) -> list[float]:
    """How often to use each pattern: non-negative least squares by coordinate descent.

    A difference counts by the square of its length, as short pieces still fit in elsewhere.
    """
    left, repeats = counts.astype(float).tolist(), [0.0] * len(patterns)
    weights = [(x / len(counts)) ** 2 for x in range(len(counts))]
    norms = [sum(weights[x] * p.count(x) for x in p) for p in patterns]
    for _ in range(SWEEPS):
        moved = 0.0
        for i, pattern in enumerate(patterns):
            change = max(-repeats[i], sum(weights[x] * left[x] for x in pattern) / norms[i])
            if change:
                repeats[i] += change
                moved = max(moved, abs(change))
                for x in pattern:
                    left[x] -= change
        if moved < 0.25:
            break
    return repeats


def best_fit(counts: np.ndarray, size: int) -> list[Group]:
    """Puts the longest first, each where it leaves the least room; equal cases are handled together."""
    rooms: list[int] = []
    open_groups: dict[int, list[Group]] = {}

    def add(room: int, group: Group) -> None:
        if room not in open_groups:
            bisect.insort(rooms, room)
            open_groups[room] = []
        open_groups[room].append(group)

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                number, held = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room], rooms[at]
            else:
                room, number, held = size, left, ()
            each = min(room // length, left)
            used = min(number, left // each)
            left -= used * each
            add(room - each * length, (used, (*held, (length, each))))
            if held and used < number:
                add(room, (number - used, held))
    return [group for groups in open_groups.values() for group in groups]


def plan_sequences(counts: np.ndarray, size: int) -> list[Group]:
    """Groups of sequences that together hold ``counts[n]`` pieces of each length n from 1 to ``size``."""
    left = counts.astype(np.int64).copy()
    groups: list[Group] = []
    patterns = length_patterns(left, size)
    repeats = fit_repeats(patterns, left)
    for i in sorted(range(len(patterns)), key=lambda i: -repeats[i]):
        members = [(x, patterns[i].count(x)) for x in dict.fromkeys(patterns[i])]
        number = min(round(repeats[i]), *(int(left[x]) // n for x, n in members))
        if number > 0:
            groups.append((number, tuple(members)))
            for x, n in members:
                left[x] -= number * n
    return groups + best_fit(left, size)


def _slots(groups: list[Group]) -> np.ndarray:
    """Where pieces go: (length, from which number on, sequence, how many in each, place), in order.

    There are about as many slots as lengths and patterns, however many documents there are.
    """
    rows, sequence, taken = [], 0, {}
    for number, held in groups:
        place = 0
        for length, each in held:
            rows.append((length, taken.get(length, 0), sequence, each, place))
            taken[length] = taken.get(length, 0) + number * each
            place += length * each
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, text_col: str, size: int, end_id: int) -> DataFrame:
    """Replaces the text by (piece, start, length, ids_crc32), one row for each piece of a document."""

    def start():
        known = chunk_ids(tokenizer_path)

        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            ids, bounds = known.encode(rows.column(text_col))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            totals = np.diff(bounds)
            number = -(-totals // size)
            edges = np.concatenate([[0], np.cumsum(number)])
            begins = (np.arange(edges[-1]) - np.repeat(edges[:-1], number)) * size
            lengths = np.minimum(np.repeat(totals, number) - begins, size)
            opens = np.repeat(bounds[:-1], number) + begins
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(opens.tolist(), (opens + lengths).tolist(), strict=True)]
            fields = [pa.array(begins), pa.array(lengths), pa.array(sums, pa.int64())]
            pieces = pa.StructArray.from_arrays(fields, ["start", "length", "ids_crc32"])
            return {"pieces": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces)}

        return work

    added = "pieces array<struct<start:long,length:long,ids_crc32:long>>"
    found = map_texts(docs, text_col, start, added).drop(text_col)
    others = [c for c in found.columns if c != "pieces"]
    return found.select(*others, F.posexplode("pieces").alias("piece", "_")).select(*others, "piece", "_.*")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 0
) -> DataFrame:
    """Gives every document a place in one of few sequences of at most ``size`` tokens.

    A document is its token ids and ``end_id``. Only documents longer than a sequence are cut, into
    pieces of ``size`` tokens, of which the last may be shorter. Returns for each piece the
    document's id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``sequence_id``, and ``offset``, its place
    there. Places are gapless from 0. Null and empty texts have ``end_id`` alone; rows with the same
    id or none are documents of their own. The tokenizer is one that ``word_ids`` can serve.
    """
    pieces = cut_into_pieces(docs.select(id_col, text_col), tokenizer_path, text_col, size, end_id)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()))
    counts = np.zeros(size + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():
        counts[length] = number
    slots = _slots(plan_sequences(counts, size))
    firsts = slots[:, 0] << 48 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = batch.column("length").to_numpy(), batch.column("_number").to_numpy() - 1
            _, first, sequence, each, offset = slots[np.searchsorted(firsts, lengths << 48 | numbers, "right") - 1].T
            made = {
                "sequence_id": pa.array(sequence + (numbers - first) // each),
                "offset": pa.array(offset + (numbers - first) % each * lengths),
            }
            yield pa.RecordBatch.from_pydict({**{n: batch.column(n) for n in names}, **made})

    numbered = row_numbers(pieces, ["length"], ["_row"], "_number")
    names = [c for c in pieces.columns if c != "_row"]
    schema = pieces.drop("_row").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)
