"""Token ids of texts under a tokenizer that lower-cases, drops white space and never joins words.

Texts are cut wherever a token is sure to end, each distinct chunk is encoded once in a process, and
everything else is looking up numbers in arrays.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from clickflow.llm import textblocks as T
from clickflow.llm.buckets import new

# Chunks that a process remembers; beyond that it starts anew with those in use.
REMEMBERED = 2_000_000

_LETTERS, _DIGITS = [*range(65, 91), *range(97, 123)], list(range(48, 58))
# These can take part in tokens with what follows or precedes: contractions, special tokens, other scripts.
_JOINING = [ord("'"), ord("|"), *range(128, 256)]


def _edges() -> np.ndarray:
    """For each pair of neighbouring bytes: whether a chunk opens at the second one."""
    kind = np.full(256, 3, np.uint8)
    for number, members in enumerate([np.flatnonzero(~T.SPACED), _LETTERS, _DIGITS]):
        kind[members] = number
    kind[_JOINING] = 4
    one, two = kind[:, None], kind[None, :]
    cut = (one == 0) | (one == 2) | (two == 2) | ((one == 1) & (two == 3)) | ((one == 3) & (two == 1))
    cut[_LETTERS, ord("'")] = True
    return cut.ravel()


_EDGES = _edges()
_JOINS = np.isin(np.arange(256), _JOINING)


def find_chunks(block: T.TextBlock) -> T.Words:
    """Pieces of words such that no token spans two of them."""
    words = T.find_words(block)
    size = int(block.bounds[-1])
    pairs = block.data[: size - 1].astype(np.uint16) << 8 | block.data[1:size] if size else np.zeros(0, np.uint16)
    inside = np.zeros(size + 1, bool)
    inside[1:size] = _EDGES[pairs] & T.SPACED[block.data[1:size]]
    inside[words.starts] = True
    starts = np.flatnonzero(inside)
    # A chunk ends where the next one of its word opens.
    last = np.searchsorted(starts, words.starts[1:]) - 1
    ends = np.append(starts[1:], 0)
    ends[last] = words.ends[:-1]
    if len(starts):
        ends[-1] = words.ends[-1]
    return T.Words(starts, ends, np.searchsorted(starts, block.bounds))


class ChunkIds:
    """The ids of every chunk met so far: those of chunk i are ``ids[at[i] : at[i] + sizes[i]]``."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keys = np.zeros(0, np.uint64)
        self.at, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, sizes.sum())])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.at, self.sizes = np.insert(self.at, place, at), np.insert(self.sizes, place, sizes)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and the index at which each row's begin (and the last one's end)."""
        block = T.text_block(column)
        chunks = find_chunks(block)
        if not len(chunks.starts):
            return np.zeros(0, np.uint32), np.zeros(block.rows + 1, np.int64)
        joins = np.concatenate([[0], np.cumsum(_JOINS[block.data])])
        joins = joins[chunks.ends] > joins[chunks.starts]
        lowered = T.LOWER[block.data]
        hashes = T.hash_words(lowered, chunks.starts, chunks.ends)
        # Chunks with other characters are left to the tokenizer, as capitals can matter to it there.
        hashes[joins] = T.hash_words(block.data, chunks.starts[joins], chunks.ends[joins], 1)
        order = np.argsort(hashes)
        ranked = hashes[order]
        first = new(ranked)
        keys, one = ranked[first], order[first]
        if len(self.keys) > REMEMBERED:
            self.keys, self.at, self.sizes, self.ids = self.keys[:0], self.at[:0], self.sizes[:0], self.ids[:0]
        at = np.searchsorted(self.keys, keys)
        unknown = at == len(self.keys)
        unknown[~unknown] = self.keys[at[~unknown]] != keys[~unknown]
        if unknown.any():
            todo = one[unknown]
            raw = {False: lowered.tobytes(), True: block.data.tobytes()}
            places = zip(chunks.starts[todo].tolist(), chunks.ends[todo].tolist(), joins[todo].tolist(), strict=True)
            self._learn(keys[unknown], [raw[own][a:b].decode() for a, b, own in places])
            at = np.searchsorted(self.keys, keys)
        which = np.empty(len(hashes), np.int64)
        which[order] = at[np.cumsum(first) - 1]
        sizes = self.sizes[which]
        ends = np.cumsum(sizes, dtype=np.int64)
        ids = self.ids[np.repeat(self.at[which] - (ends - sizes), sizes) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[chunks.first]


@cache
def chunk_ids(tokenizer_path: str) -> ChunkIds:
    """One store for all tasks of a process."""
    return ChunkIds(tokenizer_path)
