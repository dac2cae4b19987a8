"""Finding passages of benchmark items in documents by winnowing.

A text's fingerprints are the smallest hashes of ``GRAM`` consecutive words within each run of
neighbouring grams. Two texts that share ``width`` words in a row therefore share a fingerprint,
so joining fingerprints misses no shared window, and only where one is shared is the hit
extended to whole windows and compared.

Both sides are tables of fingerprints that Spark joins. Nothing of the benchmark passes through
the driver but the few widths of its windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import textblocks as T
from clickflow.llm.maptexts import map_texts
from clickflow.llm.stored import stored

GRAM = 6
# Fingerprints of a benchmark that are sent to all tasks, some 50 MB; more are joined by a shuffle.
SENT_PRINTS = 1_000_000


def _words(column: pa.Array) -> tuple[T.Words, np.ndarray]:
    block = T.text_block(column)
    block.data = T.LOWER[block.data]
    words = T.find_words(block, T.LETTERS)
    return words, T.hash_words(block.data, words.starts, words.ends)


def _windows(words: T.Words, hashes: np.ndarray, size: int, width: int) -> tuple[np.ndarray, ...]:
    """All windows of ``size`` words: row, first word, fingerprint and a key of the whole window.

    The fingerprint of a window of fewer than ``width`` words is its key.
    """
    at, keys = T.window_starts(words.first, size), T.hash_windows(hashes, size)
    prints = keys
    if size == width:
        grams = T.hash_windows(hashes, GRAM)
        prints = grams[: len(keys)].copy()
        for k in range(1, width - GRAM + 1):
            np.minimum(prints, grams[k : k + len(keys)], out=prints)
    return np.searchsorted(words.first, at, "right") - 1, at, prints[at].view(np.int64), keys[at].view(np.int64)


def _rows_of_texts(texts: DataFrame, schema: str, work: Callable[[pa.RecordBatch], Iterator[list]]) -> DataFrame:
    """The rows that ``work`` yields, as lists of columns, for a few megabytes of ``text`` at a time."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in T.slices(batch.column("text")):
                for columns in work(batch.slice(a, b - a)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return texts.mapInArrow(run, schema)


def _item_windows(items: DataFrame, width: int, short_items: bool) -> DataFrame:
    """Every window of every item."""

    def work(rows: pa.RecordBatch) -> Iterator[list]:
        words, hashes = _words(rows.column("text"))
        for size in range(1 if short_items else width, width + 1):
            row, _, prints, keys = _windows(words, hashes, size, width)
            # An item of fewer words is one window of its own width.
            own = (words.counts()[row] == size) | (size == width)
            names = rows.column("item_id").take(pa.array(row[own]))
            yield [np.full(len(names), size, np.int32), prints[own], keys[own], names]

    return _rows_of_texts(items, "size int, print long, window long, item_id string", work)


def _fingerprints(texts: DataFrame, sizes: list[int], width: int) -> DataFrame:
    """Fingerprints of every text; neighbouring windows with the same one give one row."""

    def work(rows: pa.RecordBatch) -> Iterator[list]:
        words, hashes = _words(rows.column("text"))
        for size in sizes:
            row, _, prints, _ = _windows(words, hashes, size, width)
            new = np.ones(len(row), bool)
            new[1:] = (prints[1:] != prints[:-1]) | (row[1:] != row[:-1])
            yield [rows.column("digest").take(pa.array(row[new])), prints[new]]

    return _rows_of_texts(texts, "digest binary, print long", work)


def _extended(texts: DataFrame, sizes: list[int], width: int) -> DataFrame:
    """Whole windows of each text at the fingerprints in its column ``prints``."""

    def work(rows: pa.RecordBatch) -> Iterator[list]:
        words, hashes = _words(rows.column("text"))
        shared = rows.column("prints")
        # Another text's fingerprint only adds a window that the comparison of keys turns away.
        wanted = np.unique(shared.flatten().to_numpy())
        for size in sizes:
            row, at, prints, keys = _windows(words, hashes, size, width)
            own = np.isin(prints, wanted)
            row, at, keys = row[own], at[own], keys[own]
            place = (at - words.first[row]).astype(np.int32)
            yield [rows.column("digest").take(pa.array(row)), words.counts()[row], place, np.full(len(row), size, np.int32), keys]

    return _rows_of_texts(texts, "digest binary, words long, at int, size int, window long", work)


def _word_maps(found: DataFrame) -> DataFrame:
    """Adds which of a text's ``words`` lie in the windows at ``places``, and how many do."""

    def start():
        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            places, first = rows.column("places"), np.concatenate([[0], np.cumsum(rows.column("words").to_numpy())])
            row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            at, size = (places.flatten().field(k).to_numpy() for k in ("at", "size"))
            hit = np.zeros(int(first[-1]), bool)
            for one in np.unique(size):
                hit |= T.covered(len(hit), (first[row] + at)[size == one], int(one))
            own = [hit[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            return {
                "hits": pa.array([int(x.sum()) for x in own], pa.int64()),
                "map": pa.array([np.packbits(x).tobytes() for x in own], pa.binary()),
            }

        return work

    return map_texts(found, "digest", start, "hits long, map binary")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
    sent_prints: int = SENT_PRINTS,
    short_items: bool = True,
) -> DataFrame:
    """Adds to each document what it shares with benchmark items.

    A window is ``width`` consecutive words of an item, or all of a shorter one; without
    ``short_items``, shorter ones have no window. New columns,
    which replace input columns of the same name: ``n_words``; ``n_hit``, the words inside any
    occurrence of a window; ``hit_words``, these words as a bitmap, first word in the highest bit;
    ``item_ids``, the ids, as text and in text order, of items whose windows occur. Null texts have
    no words. Items that share an id count as one; those without an id mark words but aren't named.
    ``width`` must be ``GRAM`` at least. A benchmark with up to ``sent_prints`` different
    fingerprints is sent to all tasks; a larger one is joined by a shuffle of fingerprints.
    """
    if width < GRAM:
        raise ValueError(f"width must be at least {GRAM}")
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    windows = stored(_item_windows(items, width, short_items).distinct())
    sizes = sorted(r.size for r in windows.select("size").distinct().collect())
    prints = windows.select("print").distinct()
    if prints.count() <= sent_prints:
        prints = F.broadcast(prints)

    # Equal texts have equal hits, so texts are told apart by their digests alone.
    digest = F.unhex(F.md5(F.col(text_col).cast("binary")))
    texts = docs.select(digest.alias("digest"), F.col(text_col).alias("text")).dropna()
    shared = _fingerprints(texts, sizes, width).join(prints, "print", "left_semi")
    shared = stored(shared.groupBy("digest").agg(F.collect_set("print").alias("prints")))
    named = windows.groupBy("size", "window").agg(F.collect_set("item_id").alias("items"))
    found = _extended(texts.join(shared, "digest"), sizes, width).distinct().join(named, ["size", "window"])
    found = found.groupBy("digest", "words").agg(
        F.collect_set(F.struct("at", "size")).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    found = stored(_word_maps(found).select(F.col("digest").alias("_digest"), "hits", "map", "items"))

    def start():
        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            counts = _words(rows.column(text_col))[0].counts()
            return {"n_words": pa.array(counts, pa.int64())}

        return work

    # Words are counted before the join, which then needn't move texts that the caller doesn't use.
    counted = map_texts(docs.withColumn("_digest", digest), text_col, start, "n_words long")
    own = [counted[c] for c in docs.columns if c not in ("n_words", "n_hit", "hit_words", "item_ids")]
    none = F.unhex(F.repeat(F.lit("00"), F.ceil(counted["n_words"] / 8).cast("int")))
    return counted.join(found, "_digest", "left").select(
        *own,
        counted["n_words"],
        F.coalesce(found["hits"], F.lit(0)).alias("n_hit"),
        F.coalesce(found["map"], none).alias("hit_words"),
        F.coalesce(found["items"], F.array().cast("array<string>")).alias("item_ids"),
    )
