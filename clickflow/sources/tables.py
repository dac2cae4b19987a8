"""Reading the model's tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def access_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests as exported, one row per line, with ``source_file`` and ``hit_seq``."""
    return read_table(spark, tables_dir, "access_hits")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the export folder (file_name, folder, is_dir, modified_at, header)."""
    return read_table(spark, tables_dir, "log_files")


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_ledger")


def booking_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "booking_steps")


def country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_codes")
