"""Audits of the raw export: re-delivered lines and lines flushed into a later day's file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import functions as cf
from clickflow.config import LOG_FILE_PATTERN, MONITOR_AGENT
from clickflow.operators.hits import is_monitor

# Columns that differ between copies of a re-delivered line by construction.
POSITION_COLUMNS = ("source_file", "hit_seq")
# By default, JSON has times in whole milliseconds.
EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def line_digest(hits: DataFrame, *without: str) -> Column:
    """SHA-256 of a line's content: all columns but its file and position and those named.

    It is taken over JSON, which leaves out nulls and quotes text, so null, empty text and column
    borders stay distinct.
    """
    content = F.struct(*[F.col(c) for c in hits.columns if c not in (*POSITION_COLUMNS, *without)])
    return F.sha2(F.to_json(content, EXACT_TIMES), 256)


def repeated_hit_ids(hits: DataFrame) -> DataFrame:
    """Export ids on two or more lines, with how many copies, in how many files, and whether
    all copies agree on every column except the file and position.

    One aggregation keyed by ``hit_id``: a line's content takes part as a SHA-256 digest, and all
    copies agree if the smallest and largest digests are equal. The file set per id is bounded by
    the number of files.
    """
    lines = hits.select("hit_id", "source_file", line_digest(hits, "hit_id").alias("_digest"))
    return (
        lines.groupBy("hit_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            (F.min("_digest") == F.max("_digest")).alias("identical"),
        )
        .where(F.col("copies") >= 2)
    )


def late_hit_report(hits: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Per file: lines dated before the file's date (late), after it (early), and the worst
    lateness in whole seconds before the file date's midnight. Server dates, no offset.

    Hits are first counted per (file, calendar day of ts), which pre-aggregates map-side to a
    few rows per file; the per-file figures come from those rows.
    """
    per_day = hits.groupBy("source_file", F.to_date("ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first_ts")
    )
    fd = cf.file_date(F.col("source_file"), pattern)
    late = F.col("_day") < F.col("file_date")
    early = F.col("_day") > F.col("file_date")
    midnight = F.col("file_date").cast("timestamp_ntz")
    return (
        per_day.withColumn("file_date", fd)
        .groupBy("source_file", "file_date")
        .agg(
            F.sum("_n").cast("bigint").alias("hits"),
            F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("bigint").alias("late_hits"),
            F.coalesce(F.sum(F.when(early, F.col("_n"))), F.lit(0)).cast("bigint").alias("early_hits"),
            F.min(F.when(late, F.col("_first_ts"))).alias("_earliest_late"),
        )
        .withColumn("max_late_seconds", cf.whole_seconds(F.col("_earliest_late"), midnight))
        .drop("_earliest_late")
    )


def hourly_load_profile(hits: DataFrame, monitor: str = MONITOR_AGENT) -> DataFrame:
    """Lines and distinct addresses per file and server hour, with the uptime monitor's share of the lines."""
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("server_hour")
    counts = hits.groupBy("source_file", hour).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip_address").alias("addresses"),
        F.count_if(is_monitor(monitor)).alias("monitor_hits"),
    )
    return counts.withColumn("monitor_share", F.col("monitor_hits") / F.col("hits"))
