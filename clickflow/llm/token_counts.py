"""Exact token counts of texts and of all their prefixes.

The tokenizers meant here drop white space, so no token spans two words. The count of a prefix is
therefore the count of the prefix one word shorter plus that of its last word. Going through a
text once in this way stores the count at the end of every word. The table answers how long a
text is, how much of it fits a budget and what any cut would cost, and nothing is encoded again.
A word is encoded the first time that a task meets it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm import textblocks as T
from clickflow.llm.maptexts import map_texts

# Words whose counts a task remembers; beyond that it starts anew with those in use.
REMEMBERED = 2_000_000


class WordTokens:
    """Token counts of words, each distinct word encoded once."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keys, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def encode(self, words: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word given by its byte range."""
        if not len(starts):
            return np.zeros(0, np.int64)
        hashes = T.hash_words(data, starts, ends)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        keys, one = ranked[new], order[new]
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        sizes = np.zeros(len(keys), np.int64)
        sizes[known] = self.sizes[at[known]]
        raw, todo = data.tobytes(), one[~known]
        sizes[~known] = self.encode([raw[a:b].decode() for a, b in zip(starts[todo].tolist(), ends[todo].tolist())])
        if len(self.keys) + len(todo) > REMEMBERED:
            self.keys, self.sizes = keys, sizes
        else:
            self.sizes = np.insert(self.sizes, at[~known], sizes[~known])
            self.keys = np.insert(self.keys, at[~known], keys[~known])
        result = np.empty(len(hashes), np.int64)
        result[order] = sizes[np.cumsum(new) - 1]
        return result


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    budget: int = 2048,
    prefix_chars: Column | None = None,
) -> DataFrame:
    """Adds exact token counts, as the ``tokenizers`` file gives them for the whole text.

    The tokenizer must drop white space, and its file must be readable at the same path on all
    executors. New columns, which replace input columns of the same name:

    - ``n_bytes``, ``n_tokens``: size of the text in UTF-8 bytes and in tokens;
    - ``budget_bytes``: bytes of the longest prefix of whole words with at most ``budget`` tokens;
    - ``prefix_tokens``: tokens of the first ``prefix_chars`` characters, wherever they end; null
      if that column isn't given or is null.

    Null texts count as empty. No special tokens are added; those written out in a text count as
    the tokenizer counts them.
    """
    at = F.lit(None) if prefix_chars is None else F.octet_length(F.substring(F.col(text_col), F.lit(1), prefix_chars))
    added = "n_bytes long, n_tokens long, budget_bytes long, prefix_tokens long"

    def start():
        known = WordTokens(tokenizer_path)

        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            block = T.text_block(rows.column(text_col))
            words = T.find_words(block)
            # table[i] is the count of all that comes before word i of the block.
            table = np.concatenate([[0], np.cumsum(known.count(block.data, words.starts, words.ends))])
            base = table[words.first[:-1]]
            fitting = np.searchsorted(table, base + budget, "right") - 1
            fitting = np.minimum(fitting, words.first[1:])
            ends = np.concatenate([[0], words.ends])[fitting]
            return {
                "n_bytes": pa.array(np.diff(block.bounds)),
                "n_tokens": pa.array(table[words.first[1:]] - base),
                "budget_bytes": pa.array(np.where(fitting > words.first[:-1], ends - block.bounds[:-1], 0)),
                "prefix_tokens": _prefix_tokens(rows.column("prefix_tokens"), block, words, table, known),
            }

        return work

    return map_texts(docs.withColumn("prefix_tokens", at.cast("long")), text_col, start, added)


def _prefix_tokens(sizes: pa.Array, block: T.TextBlock, words: T.Words, table: np.ndarray, known: WordTokens) -> pa.Array:
    """Looks up prefixes given in bytes; only a word that a cut splits is encoded again."""
    asked = np.flatnonzero(sizes.is_valid().to_numpy(zero_copy_only=False))
    if not len(asked):
        return pa.nulls(len(sizes), pa.int64())
    cut = block.bounds[asked] + sizes.drop_null().to_numpy()
    whole = np.clip(np.searchsorted(words.ends, cut, "right"), words.first[asked], words.first[asked + 1])
    tokens = table[whole] - table[words.first[asked]]
    begins = np.append(words.starts, len(block.data))[whole]
    split = (begins < cut) & (whole < words.first[asked + 1])
    tokens[split] += known.count(block.data, begins[split], cut[split])
    result = np.zeros(len(sizes), np.int64)
    result[asked] = tokens
    return pa.array(result, mask=~sizes.is_valid().to_numpy(zero_copy_only=False))
