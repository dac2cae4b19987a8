"""Distributed row numbering.

``row_numbers`` numbers rows 1, 2, 3, ... within each group in a given order without placing
a whole group in one task: rows are range-partitioned and sorted on (group, order), each
partition counts its rows per group, a running sum over those small counts gives every
partition's starting offset per group, and each row adds its position inside the partition.
A hot group spread over many partitions is numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def require_checkpoint_dir(spark: SparkSession) -> None:
    """Fails clearly when no shared checkpoint folder is configured for the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )


def row_numbers(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    id_col: str = "id",
    num_partitions: int | None = None,
    few_groups: bool = True,
) -> DataFrame:
    """Adds ``id_col``: 1-based position of each row within its group, by ``order_cols``
    ascending (nulls last, so rows with null keys follow all others in their group).

    The combination of group and order columns must be unique. Range bounds are sampled with a
    seed that changes between executions, so the range-partitioned, position-stamped rows are
    written once with ``checkpoint()`` to the session's checkpoint folder; the counting pass
    and the numbering pass both read that copy, which also cuts the lineage of the (expensive)
    upstream aggregation. Without ``num_partitions`` adaptive execution sizes the range
    partitions (coalescing keeps ranges contiguous, so positions stay in key order).

    The offsets table holds one row per (range partition, group present in it), at most
    partitions + groups rows. With ``few_groups`` (groups such as daily files) it is broadcast,
    so the numbered rows are never shuffled again; otherwise the join is left to the planner.
    """
    require_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_last() for c in [*group_cols, *order_cols]]
    by_range = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = (
        by_range
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        ranged.join(F.broadcast(offsets) if few_groups else offsets, ["_part", *group_cols], "inner")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_first_pos", "_offset")
    )
