"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree splits the space at medians of random projections. A query keeps one priority queue over
all trees: the branch whose splits it fails by the least comes next, whichever tree it is in, until
enough leaves are open. Candidates from these leaves are ranked by their exact inner products.

The trees are laid out on a bounded sample of the vectors, but every vector is put into its leaf of
every tree. Queries meet candidates by leaf, and crowded leaves are dealt to several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candidates that one task compares with a leaf's queries at once.
PART = 4096


@dataclass
class Forest:
    """Split directions and medians by tree and node; node n has the children 2n + 1 and 2n + 2."""

    directions: np.ndarray
    medians: np.ndarray
    depth: int

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, leaf: int, seed: int) -> Forest:
        depth = max(0, int(np.ceil(np.log2(max(len(sample), 1) / leaf))))
        rng, nodes = np.random.default_rng(seed), 2**depth - 1
        directions = rng.normal(size=(trees, nodes, sample.shape[1])) / np.sqrt(sample.shape[1])
        medians = np.zeros((trees, nodes))
        for tree in range(trees):
            at = np.zeros(len(sample), np.int64)
            for level in range(depth):
                for node in range(2**level - 1, 2 ** (level + 1) - 1):
                    inside = at == node
                    if inside.any():
                        values = sample[inside] @ directions[tree, node]
                        medians[tree, node] = np.median(values)
                        at[inside] = 2 * node + 1 + (values > medians[tree, node])
        return cls(directions, medians, depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree; leaves of different trees have different numbers."""
        found = np.zeros((len(vectors), len(self.medians)), np.int64)
        for tree in range(len(self.medians)):
            at = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.directions[tree, at]) > self.medians[tree, at]
                at = 2 * at + 1 + side
            found[:, tree] = at + tree * 2 ** (self.depth + 1)
        return found

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` most promising leaves of all trees together."""
        margins = self.directions @ vector - self.medians
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        found = []
        while queue and len(found) < leaves:
            missed, tree, node = heapq.heappop(queue)
            while node < margins.shape[1]:
                margin = margins[tree, node]
                near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(missed, abs(margin)), tree, far))
                node = near
            found.append(node + tree * 2 ** (self.depth + 1))
        return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(rows).astype(float) if len(rows) else np.zeros((0, 1))


def nearest(
    vectors: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    trees: int = 2,
    leaf: int = 1024,
    share: float = 1.25,
    sample: int = 20_000,
    seed: int = 3,
) -> DataFrame:
    """The ``k`` vectors with the largest inner products with each query, other than itself.

    ``is_query`` is an SQL condition on the input rows. Returns ``query_id, rank, vec_id, score``,
    nearest first and ties by the smaller id; scores are exact. Each query opens ``share`` times the
    leaves of one tree, spread over all ``trees``; more leaves find more of the true neighbours.
    The default suits vectors without any structure; clustered ones need far fewer leaves.
    The trees are grown on the ``sample`` vectors with the smallest hashes of their ids.

    Vectors that are null, zero, of another length than most of the sample, or hold null or
    non-finite components take no part, nor do rows without an id. Of equal vectors only the
    ``k + 1`` with the smallest ids can be among the results, so only these are indexed.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.filter(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), value.alias("v"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")
    )
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toArrow()["v"]
    sizes = np.array([len(x) for x in drawn.to_pylist()] or [1])
    width = int(np.bincount(sizes).argmax())
    kept = _matrix(drawn.filter(pa.array(sizes == width))) if len(drawn) else np.zeros((0, width))
    forest = spark.sparkContext.broadcast(Forest.grow(kept, trees, leaf, seed))
    opened = max(trees, int(np.ceil(share * 2**forest.value.depth)))
    rows = rows.filter(F.size("v") == width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(_matrix(batch.column("v")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array(leaves.tolist(), pa.list_(pa.int64()))], ["id", "v", "leaves"]
                )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [forest.value.search(v, opened) for v in _matrix(batch.column("v"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("v"), pa.array(leaves, pa.list_(pa.int64()))], ["id", "v", "leaves"]
                )

    schema = "id long, v array<double>, leaves array<long>"
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    indexed = rows.select("id", "v").withColumn("n", first).filter(F.col("n") <= k + 1).drop("n")
    indexed = indexed.mapInArrow(place, schema).select("id", "v", F.explode("leaves").alias("leaf"))
    queries = rows.filter("asks").select("id", "v").mapInArrow(route, schema).select("id", "v", F.explode("leaves").alias("leaf"))
    # Both sides of a crowded leaf are split into parts, and every part meets every other.
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("leaf").agg(F.ceil(F.count("*") / PART).cast("int").alias(name))

    split = parts(indexed, "held").join(parts(queries, "asking"), "leaf")
    indexed, queries = indexed.join(split, "leaf"), queries.join(split, "leaf")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    indexed = indexed.select("leaf", own("held").alias("part"), every("asking").alias("block"), "id", "v")
    queries = queries.select("leaf", every("held").alias("part"), own("asking").alias("block"), "id", "v")

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not asking.num_rows or not held.num_rows:
            return pa.table({n: pa.array([], t) for n, t in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        held = held.sort_by("id")
        ids, matrix = held["id"].to_numpy(), _matrix(held["v"])
        out = []
        for query, vector in zip(asking["id"].to_pylist(), _matrix(asking["v"]), strict=True):
            scores = np.where(ids == query, -np.inf, (matrix * vector).sum(axis=1))
            best = np.argsort(-scores, kind="stable")[:k]
            best = best[scores[best] > -np.inf]
            out.append((np.full(len(best), query), ids[best], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    cell = ["leaf", "part", "block"]
    met = queries.groupBy(*cell).cogroup(indexed.groupBy(*cell))
    found = met.applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
