"""Vectorised word and window hashing over Arrow text columns.

Python tasks receive texts as Arrow columns. These helpers look at the column's UTF-8 bytes as
one numpy array, so the cost per word is a few array operations instead of a Python loop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words longer than this are hashed one by one with BLAKE2 rather than in 8-byte steps.
LONG_WORD = 512
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def byte_class(excluded: bytes) -> np.ndarray:
    """A 256-entry table: True for bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


# Words split at blanks and ASCII control white space: [^\x20\x09-\x0D]+
SPACED = byte_class(b" \t\n\x0b\x0c\r")
# For comparing wording only: runs of 0-9, a-z and non-ASCII characters, once A-Z are lower-cased.
LETTERS = byte_class(bytes([*range(48), *range(58, 97), *range(123, 128)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class TextBlock:
    """Texts of neighbouring rows: ``data`` holds their bytes, row i ends at ``bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_block(column: pa.Array | pa.ChunkedArray) -> TextBlock:
    """The bytes of a text column; null counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    binary = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(binary):
        return TextBlock(np.zeros(8, np.uint8), np.zeros(1, np.int64))
    _, offsets, values = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    # Eight spare bytes let words be read in 8-byte steps up to the end.
    data = np.zeros(bounds[-1] - bounds[0] + 8, np.uint8)
    if values is not None:
        data[:-8] = np.frombuffer(values, np.uint8)[bounds[0] : bounds[-1]]
    return TextBlock(data, bounds - bounds[0])


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a column that hold about ``max_bytes`` of text each, and one row at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(total, total[start] + max_bytes, "right")) - 1)
        yield start, end
        start = end


@dataclass
class Words:
    """Word positions in a block; ``first[i]`` is the index of row i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def find_words(block: TextBlock, table: np.ndarray = SPACED) -> Words:
    """Maximal runs of word bytes; a word never crosses from one row to the next."""
    size = int(block.bounds[-1])
    inside = table[block.data[:size]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.diff(block.bounds) > 0
    heads, tails = block.bounds[:-1][filled], block.bounds[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.bounds))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    chunks = np.ndarray((len(data) - 7,), np.dtype("<u8"), data, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) + np.uint64(seed) * _ODD)
    todo, at = np.flatnonzero((left > 0) & (left <= LONG_WORD)), 0
    while len(todo):
        rest = left[todo] - at
        part = chunks[starts[todo] + at] & _LOW_BYTES[np.minimum(rest, 8)]
        hashes[todo] = mix((hashes[todo] ^ part) * _ODD)
        at += 8
        todo = todo[rest > 8]
    for i in np.flatnonzero(left > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8, salt=seed.to_bytes(8, "little"))
        hashes[i] = np.uint64(int.from_bytes(digest.digest(), "little"))
    return hashes


def hash_windows(items: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive items, by doubling; shorter input gives none."""
    if len(items) < width:
        return np.zeros(0, np.uint64)
    result, done, power, span = None, 0, items, 1
    while True:
        if width & span:
            part = power[done : done + len(items) - width + 1]
            result = part.copy() if result is None else mix(result * _ODD + part)
            done += span
        span *= 2
        if span > width:
            return mix(result + np.uint64(width))
        power = mix(power[: -(span // 2)] * _ODD + power[span // 2 :])


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words that open a window of ``width`` words within their own row."""
    room = np.maximum(np.diff(first) - width + 1, 0)
    begins = np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room)
    return begins + np.arange(len(begins))


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` that opens at one of ``starts``."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, length), -1)
    return np.cumsum(change[:-1]) > 0


def join_words(block: TextBlock, words: Words, kept: np.ndarray, null: pa.Array) -> pa.Array:
    """Each row's kept words joined by one blank; rows marked in ``null`` become null."""
    size = int(block.bounds[-1])
    change = np.zeros(size + 1, np.int8)
    change[words.starts[kept]] = 1
    change[words.ends[kept]] -= 1
    chosen = np.cumsum(change, dtype=np.int8)[:size].astype(bool)
    # The byte after a kept word becomes the blank before the next one of its row.
    which = np.flatnonzero(kept)
    rows = words.rows()[which]
    followed = which[:-1][rows[1:] == rows[:-1]]
    data = block.data[:size].copy()
    data[words.ends[followed]] = 0x20
    chosen[words.ends[followed]] = True
    return _chosen_bytes(block, data, chosen, null)


def cut_words(block: TextBlock, words: Words, kept: np.ndarray, null: pa.Array) -> pa.Array:
    """Each row's text without the words that aren't kept and the white space after them.

    All other bytes stay as they are; rows marked in ``null`` become null.
    """
    size = int(block.bounds[-1])
    ends = np.append(words.starts, size)[1:]
    ends[words.first[1:][words.counts() > 0] - 1] = block.bounds[1:][words.counts() > 0]
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, words.starts[~kept], 1)
    np.add.at(change, ends[~kept], -1)
    return _chosen_bytes(block, block.data[:size], np.cumsum(change)[:size] == 0, null)


def _chosen_bytes(block: TextBlock, data: np.ndarray, chosen: np.ndarray, null: pa.Array) -> pa.Array:
    length = np.concatenate([[0], np.cumsum(chosen)])[block.bounds]
    valid = ~np.asarray(null.to_numpy(zero_copy_only=False) if isinstance(null, pa.Array) else null.to_numpy(), bool)
    buffers = [pa.py_buffer(np.packbits(valid, bitorder="little")), pa.py_buffer(length), pa.py_buffer(data[chosen])]
    return pa.Array.from_buffers(pa.large_string(), len(valid), buffers).cast(pa.string())
