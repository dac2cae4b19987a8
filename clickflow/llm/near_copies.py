"""Groups of documents whose sets of word shingles are nearly the same.

Signatures are circulant MinHash: one permutation scatters the shingles over a circle, and a second
one, read at all its circular shifts, gives every coordinate. Documents that agree in a whole band
of coordinates are candidates, and candidates are compared on their full sets.

Documents that bands lead to, directly or over others, are one group, so each belongs to one group only.
A group goes to one task, which keeps lists of the documents that hold each shingle. It compares the
most central document with all others and then, one by one, only those that aren't connected with it
yet: what is left uncompared in the end is one component. Groups too large for one task are dealt into
blocks. Each block first meets the group's most central document; after that, two blocks meet unless
both hold nothing but documents connected with it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm import textblocks as T
from clickflow.llm.components import connected_components
from clickflow.llm.maptexts import map_texts
from clickflow.llm.stored import stored

# Documents as similar as 0.8 agree in no band with a probability of 5 in a million.
BANDS, BAND_ROWS = 40, 6
_CIRCLE = 1 << 20
# Shingles in a block of a group; a task holds two blocks.
BLOCK_SHINGLES = 1 << 18


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and their rows, in row order.

    A text of fewer than ``width`` words has one shingle of all its words.
    """
    block = T.text_block(column)
    block.data = T.LOWER[block.data]
    words = T.find_words(block)
    hashes = T.hash_words(block.data, words.starts, words.ends)
    starts, counts = T.window_starts(words.first, width), words.counts()
    found, rows = [T.hash_windows(hashes, width)[starts] if len(starts) else hashes[:0]], [words.rows()[starts]]
    for size in range(1, width):
        short = np.flatnonzero(counts == size)
        if len(short):
            found.append(T.hash_windows(hashes, size)[words.first[short]])
            rows.append(short)
    return distinct(np.concatenate(found), np.concatenate(rows))


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order].astype(np.uint16 if not len(rows) or rows.max() < 65536 else np.int64), kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


@cache
def _shifts() -> np.ndarray:
    """Row p holds the second permutation's values for circle position p under all shifts."""
    values = np.random.default_rng(7).permutation(_CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(values, values[: BANDS * BAND_ROWS - 1]), BANDS * BAND_ROWS)


def band_keys(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """One hash for each text and band of its signature."""
    places = (T.mix(hashes) & np.uint64(_CIRCLE - 1)).astype(np.int64)
    signature = np.full((count, BANDS * BAND_ROWS), _CIRCLE, np.uint32)
    for i in range(0, len(hashes), 4096):
        own = rows[i : i + 4096]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        least = np.minimum.reduceat(_shifts()[places[i : i + 4096]], first)
        signature[own[first]] = np.minimum(signature[own[first]], least)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (count, 1))
    for row in range(BAND_ROWS):
        keys = T.mix(keys * np.uint64(31) + signature[:, row::BAND_ROWS])
    return keys.view(np.int64)


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Size, identity and band keys of each document's set; equal sets have equal identities."""

    def start():
        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            hashes, own = shingles(rows.column("text"), width)
            count = rows.num_rows
            sums = np.zeros((2, count), np.uint64)
            first = np.flatnonzero(np.diff(own, prepend=-1))
            for k in (0, 1) if len(own) else ():
                sums[k, own[first]] = np.add.reduceat(T.mix(hashes + np.uint64(k + 1)), first)
            keys = band_keys(hashes, own, count)
            return {
                "size": pa.array(np.bincount(own, minlength=count)),
                "one": pa.array(sums[0].view(np.int64)),
                "two": pa.array(sums[1].view(np.int64)),
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64())),
            }

        return work

    return map_texts(docs, "text", start, "size long, one long, two long, bands array<long>").drop("text")


def _connect(ids: np.ndarray, known: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest id that links lead to, for each set; ``hashes`` holds the sets one after another.

    Sets with the same value in ``known`` are connected already.
    """
    count = len(ids)
    own = np.repeat(np.arange(count), sizes)
    order = np.argsort(hashes, kind="stable")
    new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    held = np.diff(new, append=len(order))
    # Per shingle of each set: where the list of its holders starts, and how long it is.
    starts, lengths = np.empty_like(order), np.empty_like(order)
    starts[order], lengths[order] = np.repeat(new, held), np.repeat(held, held)
    holders = own[order]
    common = np.bincount(own[lengths > 1], minlength=count)
    ends = np.cumsum(sizes)
    root = np.unique(known, return_inverse=True)[1]
    central = np.argsort(-np.bincount(own, weights=lengths, minlength=count), kind="stable")
    for place, member in enumerate(central):
        # Shingles that no other set has can't be shared, and the union is at least as large as the set.
        if (place and root[member] == root[central[0]]) or 100 * common[member] < percent * sizes[member]:
            continue
        mine = slice(ends[member] - sizes[member], ends[member])
        first, many = starts[mine], lengths[mine]
        first, many = first[many > 1], many[many > 1]
        spots = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        shared = np.bincount(holders[spots], minlength=count)
        linked = (shared > 0) & (100 * shared >= percent * (sizes[member] + sizes - shared))
        linked[member] = True
        joined = np.unique(root[linked])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return least[root]


def _compare(messages: DataFrame, percent: int) -> DataFrame:
    """(id, root) for the sets (id, known, shingles) of each message (band, one, two)."""

    def work(rows: pa.Table) -> pa.Table:
        sets = rows.column("shingles").combine_chunks()
        ids, known = (rows.column(name).to_numpy() for name in ("id", "known"))
        sizes, hashes = np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy()
        return pa.table({"id": ids, "root": _connect(ids, known, sizes, hashes, percent)})

    messages = messages.select("band", "one", "two", "id", "known", "shingles")
    return messages.groupBy("band", "one", "two").applyInArrow(work, "id long, root long")


def _shingled(texts: DataFrame, width: int) -> DataFrame:
    """``texts`` with the hashes of each text's distinct shingles instead of the text."""

    def start():
        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            hashes, own = shingles(rows.column("text"), width)
            edges = np.searchsorted(own, np.arange(rows.num_rows + 1)).astype(np.int32)
            return {"shingles": pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes.view(np.int64)))}

        return work

    return map_texts(texts, "text", start, "shingles array<long>").drop("text")


def _links(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """(a, b) for sets (id, band, weight, blocks, shingles): links that connect what belongs together."""
    sets = sets.withColumn("known", F.col("id"))
    links = _compare(sets.filter("blocks = 1").withColumns({"one": F.lit(0), "two": F.lit(0)}), percent)
    large = sets.filter("blocks > 1")
    if not large.isEmpty():
        links = links.union(_links_of_large(large, percent, block_shingles))
    return links.filter("id != root").toDF("a", "b")


def _links_of_large(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """(id, root) for groups of several blocks."""
    place = F.xxhash64("id", "shingles")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("center.blocks") - 1))
    centers = sets.groupBy("band").agg(F.max(F.struct("weight", "id", "shingles", "blocks")).alias("center"))
    sent = centers.select("band", every_block.alias("one"), "center.id", "center.id", "center.shingles")
    met = sets.select("band", F.pmod(place, "blocks").alias("one"), "id", "known", "shingles").union(sent)
    found = stored(_compare(met.withColumn("two", F.col("one")), percent).distinct())

    # Documents connected with the center get blocks of their own, which needn't meet each other.
    roots = connected_components(found.toDF("a", "b")).toDF("id", "known")
    middle = centers.select("band", F.col("center.id").alias("id")).join(roots, "id").select("band", F.col("known").alias("middle"))
    sets = sets.drop("known").join(roots, "id").join(middle, "band").withColumn("apart", F.col("known") != F.col("middle"))
    blocks = F.ceil(F.sum(F.when(F.col("apart"), F.size("shingles"))) / block_shingles).alias("far")
    others = F.ceil(F.sum(F.when(~F.col("apart"), F.size("shingles"))) / block_shingles).alias("near")
    sets = sets.join(sets.groupBy("band").agg(blocks, others).filter("far > 0"), "band")
    # Blocks of documents apart have the first numbers. Each of them meets every block.
    own = F.when(F.col("apart"), F.pmod(place, "far")).otherwise(F.col("far") + F.pmod(place, "near"))
    last = F.when(F.col("apart"), F.col("far") + F.col("near")).otherwise(F.col("far")) - 1
    sets = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    sets = sets.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})
    return found.union(_compare(sets, percent))


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Groups documents by chains of links between similar texts.

    Two documents are linked if the intersection of their sets of ``width``-word shingles has at
    least ``percent`` hundredths of the size of the union. A-Z are lower-cased. Returns one row per
    input row: the id, ``n_shingles``, and ``component_id``, the smallest id that links lead to.
    Texts without words, null ones included, are linked with nothing. Rows that share an id belong
    together. Rows without an id are linked with nothing and have no component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(_describe(texts, width))
    filled = described.filter("size > 0 and id is not null")
    # Documents with the same set are one component from the start; the smallest id stands for them.
    sets = filled.groupBy("one", "two").agg(F.min("id").alias("set"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    sets = stored(sets)
    bands = sets.select(F.explode("bands").alias("band"), "set", "size")
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("set").alias("least")).filter("n > 1")
    bands = stored(bands.join(shared, "band").select("set", "size", "n", "least"))
    # All that bands lead to is one group.
    groups = connected_components(bands.select(F.col("set").alias("a"), F.col("least").alias("b")).distinct()).toDF("set", "band")
    members = bands.groupBy("set").agg(F.sum("n").alias("weight"), F.max("size").alias("size")).join(groups, "set")
    blocks = members.groupBy("band").agg(F.ceil(F.sum("size") / block_shingles / 2).alias("blocks"))
    members = stored(members.join(blocks, "band").select(F.col("set").alias("id"), "band", "weight", "blocks"))
    # The same plan at every size: members grow with the corpus, so they aren't broadcast.
    texts = texts.join(members.hint("merge"), "id").groupBy("id", "band", "weight", "blocks", F.xxhash64("text"))
    texts = _shingled(texts.agg(F.first("text").alias("text")).select("id", "band", "weight", "blocks", "text"), width)
    links = _links(stored(texts), percent, block_shingles)

    # Ids with several texts connect the sets of all of them.
    known = filled.join(sets.select("one", "two", "set"), ["one", "two"]).select("id", "set")
    spans = stored(known.groupBy("id").agg(F.min("set").alias("set"), F.max("set").alias("high")))
    several = known.join(spans.filter("set < high").select("id", F.col("set").alias("low")), "id").filter("set != low")
    roots = connected_components(links.union(several.select("set", "low"))).toDF("set", "root")
    found = spans.join(roots, "set", "left").select("id", F.coalesce("root", "set").alias("root"))
    return described.join(found, "id", "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"),
    )
