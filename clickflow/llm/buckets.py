"""Dealing documents into buckets of bounded size that tasks can compare with each other.

A bucket is a hash group of documents small enough to hold in one task. Operators that look for
repeats across the corpus let every bucket send short digests to shards of the hash range and
get answers back, so that texts are shuffled once and never compared pair by pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20
# Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max
# The shard number under which a bucket gets back its own note.
NOTE = -1


def bucket_count(docs: DataFrame, text: str, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets needed to hold about ``bucket_bytes`` of text each, and one per core at least."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(math.ceil(total / bucket_bytes), docs.sparkSession.sparkContext.defaultParallelism)


def into_buckets(docs: DataFrame, id_col: str, text_col: str, buckets: int, *carried: Column) -> DataFrame:
    """Columns ``bucket, id, text`` and the carried ones, partitioned by bucket.

    The bucket follows from id and text together, so many rows with one id or without any are
    spread out, and a task that is run again finds the same rows.
    """
    key = F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))
    return docs.select(
        F.pmod(key, F.lit(buckets)).cast("int").alias("bucket"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        *carried,
    ).repartition("bucket")


def in_order(rows: pa.Table) -> pa.Table:
    """Rows of a bucket by id, those without one last, and by text where ids repeat."""
    return rows.sort_by([("id", "ascending"), ("text", "ascending")])


def ids_of(rows: pa.Table) -> np.ndarray:
    return rows["id"].fill_null(int(NO_ID)).to_numpy()


def segments(shard: np.ndarray) -> list[tuple[int, int, int]]:
    """(value, from, to) of each run in a sorted array."""
    if not len(shard):
        return []
    cuts = np.flatnonzero(shard[1:] != shard[:-1]) + 1
    edges = [0, *cuts.tolist(), len(shard)]
    return [(int(shard[a]), a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def new(ranked: np.ndarray) -> np.ndarray:
    """Where a sorted array holds a value for the first time."""
    return np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; it rises with the key."""
    return (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def messages(rows: list[tuple], names: list[str]) -> pa.Table:
    """A table of messages: shard and bucket are numbers, everything else is packed."""
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [pa.int32() if n in ("shard", "bucket") else pa.binary() for n in names]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})


def answers(table: pa.Table) -> dict[int, bytes]:
    """The packed answer of each shard."""
    return dict(zip(table["shard"].to_pylist(), table["bits"].to_pylist(), strict=True))


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def flags(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)
