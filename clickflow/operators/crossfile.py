"""Sessions seen across daily files: duplicates, stitched sessions, and gap-based visits.

Stored sessions are per file. These operators look across files (for cookie sessions) or
inside the pooled cookieless sessions (for visits split by inactivity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.config import FALLBACK_SESSION_PREFIX, INACTIVITY_GAP_MINUTES
from clickflow.functions import whole_seconds
from clickflow.operators.hits import drop_missing_ip
from clickflow.operators.sessions import first_in_order


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _is_fallback(prefix: str = FALLBACK_SESSION_PREFIX):
    return F.col("session_id").startswith(prefix)


def sessions_across_files(sessions: DataFrame, prefix: str = FALLBACK_SESSION_PREFIX) -> DataFrame:
    """Cookie sessions stored under two or more files (crossed midnight or arrived late)."""
    return (
        sessions.where(~_is_fallback(prefix))
        .groupBy("ip_address", "session_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.sum("num_pages_accessed").cast("bigint").alias("total_hits"),
            F.min("session_start_time").alias("first_start"),
            F.max("session_end_time").alias("last_end"),
        )
        .where(F.col("files") >= 2)
    )


def stitched_sessions(sessions: DataFrame, prefix: str = FALLBACK_SESSION_PREFIX) -> DataFrame:
    """One row per cookie session across all files, merged from its per-file pieces.

    Per-file sessions already hold each file's first non-null attribute in file order, so the
    first non-null by (file, position) is the piece with the smallest file name holding one.
    Merging the pieces, not the hits, keeps the shuffle at session size.
    """
    return (
        sessions.where(~_is_fallback(prefix))
        .groupBy("ip_address", "session_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            first_in_order("channel", "source_file").alias("channel"),
            F.min("session_start_time").alias("session_start_time"),
            F.max("session_end_time").alias("session_end_time"),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
            F.sum("num_pages_accessed").cast("bigint").alias("num_pages_accessed"),
            first_in_order("country_code", "source_file").alias("country_code"),
            first_in_order("city_name", "source_file").alias("city_name"),
        )
        .withColumn(
            "session_duration", whole_seconds(F.col("session_start_time"), F.col("session_end_time"))
        )
        .select(
            "ip_address",
            "session_id",
            "files",
            "channel",
            "session_start_time",
            "session_end_time",
            "session_duration",
            "first_step",
            "last_step",
            "num_pages_accessed",
            "country_code",
            "city_name",
        )
    )


def gap_visits(
    enriched: DataFrame,
    gap_minutes: float = INACTIVITY_GAP_MINUTES,
    prefix: str = FALLBACK_SESSION_PREFIX,
    keys: tuple[str, ...] = ("source_file", "ip_address"),
) -> DataFrame:
    """Visits of cookieless traffic: within each group of ``keys``, a silence longer than the gap parts two.

    Has the columns of :func:`inactivity_sessions` and ``channel``, that of the visit's first hit in file order.

    Hits are bucketed into gap-wide time slots and pre-aggregated per slot. Two hits in one slot
    are less than a gap apart, so only a slot's first hit can open a visit, and it does exactly
    when the previous non-empty slot's last hit is more than a gap earlier. The window then runs
    over slots (bounded by time span / gap), not over hits, so the hot monitor address never
    lands in one task as raw hits.
    """
    gap_us = int(round(gap_minutes * 60 * 1_000_000))
    slots = (
        drop_missing_ip(enriched)
        .where(_is_fallback(prefix))
        .withColumn("_us", F.timestamp_diff("MICROSECOND", _epoch(), F.col("ts")))
        .groupBy(*keys, F.expr(f"_us div {gap_us}").alias("_slot"))
        .agg(
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.max("accessed_step").alias("_step"),
            F.min("hit_seq").alias("_seq"),
            F.min_by("channel", "hit_seq").alias("_channel"),
        )
    )
    by_slot = Window.partitionBy(*keys).orderBy("_slot")
    prev_last = F.lag("_last").over(by_slot)
    opens = prev_last.isNull() | (
        F.timestamp_diff("MICROSECOND", prev_last, F.col("_first")) > F.lit(gap_us)
    )
    numbered = slots.withColumn("_opens", opens.cast("int")).withColumn(
        "visit_no",
        F.sum("_opens").over(by_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    )
    return numbered.groupBy(*keys, "visit_no").agg(
        F.min("_first").alias("visit_start"),
        F.max("_last").alias("visit_end"),
        F.sum("_n").cast("bigint").alias("hits"),
        F.max("_step").cast("int").alias("last_step"),
        F.min_by("_channel", "_seq").alias("channel"),
    )


def inactivity_sessions(
    enriched: DataFrame,
    gap_minutes: float = INACTIVITY_GAP_MINUTES,
    prefix: str = FALLBACK_SESSION_PREFIX,
) -> DataFrame:
    """Splits each cookieless session (per file and address) into visits at silences > gap."""
    return gap_visits(enriched, gap_minutes, prefix).drop("channel")
