"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node in ``edges`` (a, b): the smallest node it is connected with.

    Nodes take the smallest root among their neighbours, then the root of that root, until nothing
    changes. Each round is stored, so plans stay short and lost executors cost one round.
    """
    # What a node and its smaller neighbours have in common is the smallest of them. With edges to that one
    # instead of to each other, many neighbours cost little.
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    edges = lowest.toDF("a", "b").union(down.join(lowest, "a").filter("b != low").select("b", "low"))
    both = stored(edges.union(edges.select("b", "a")).distinct())
    roots = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        step = roots.join(near, roots["node"] == near["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = stored(step.join(above, "root").select("node", "old", F.col("next").alias("root")))
        roots = step.select("node", "root")
        if step.filter("root != old").isEmpty():
            return roots
