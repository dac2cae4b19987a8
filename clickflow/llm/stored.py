"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickflow.runtime import new_scratch_dir


def stored(table: DataFrame) -> DataFrame:
    """Writes a table as Parquet and reads it back.

    This cuts the plan like a checkpoint does, but computes the rows once, keeps them compressed
    and forgets what the optimizer derived about them, which would pile up in loops.
    """
    path = new_scratch_dir(table.sparkSession, "corpus")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
