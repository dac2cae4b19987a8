"""Hit-level operators: which hits are loadable, and their session id, page, step and channel.

All of these are narrow projections and filters: they fuse into the scan's stage and never
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import functions as cf
from clickflow.config import FALLBACK_SESSION_PREFIX, LOG_FILE_PATTERN, MONITOR_AGENT, LoadSettings

HIT_KEY = ("source_file", "hit_seq")

# Columns of an enriched hit as published: position, time, ids, address, path and labels.
ENRICHED_COLUMNS = (
    "source_file",
    "hit_seq",
    "file_date",
    "ts",
    "hit_id",
    "ip_address",
    "url_path",
    "session_id",
    "page",
    "accessed_step",
    "channel",
)


def loadable_hits(hits: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Hits whose ``source_file`` is, as a whole name, a loadable daily export."""
    return hits.where(cf.is_loadable_name(F.col("source_file"), pattern))


def with_file_attributes(hits: DataFrame, pattern: str = LOG_FILE_PATTERN) -> DataFrame:
    """Loadable hits with ``file_date`` and ``date_label`` from the file name.

    The date text is extracted once per row and both values derive from it (a plain cast,
    no pattern-based date parsing). Hits of files that are not loadable are dropped.
    """
    if {"file_date", "date_label"} <= set(hits.columns):
        return hits
    return (
        loadable_hits(hits, pattern)
        .withColumn("_date_text", F.regexp_extract(F.col("source_file"), f"^(?:{pattern})$", 1))
        .withColumns(
            {
                "file_date": cf.date_from_text(F.col("_date_text")),
                "date_label": F.concat(F.col("_date_text"), F.lit(".")),
            }
        )
        .drop("_date_text")
    )


def with_session_token(hits: DataFrame, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Adds ``session_token`` from the raw cookie (null when none qualifies)."""
    return cf.with_session_token(hits, "cookie", "session_token", settings.cookie_name, settings.token_length)


def with_session_id(hits: DataFrame, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Adds ``session_id``: the cookie's token, else ``Unknown_<file date>.`` for the file.

    Hits of files that are not loadable are dropped (they have no file date).
    """
    out = with_session_token(with_file_attributes(hits, settings.file_pattern), settings)
    added = "date_label" not in hits.columns
    out = out.withColumn(
        "session_id", cf.session_id(F.col("session_token"), F.col("date_label"), FALLBACK_SESSION_PREFIX)
    ).drop("session_token")
    return out.drop("file_date", "date_label") if added else out


def with_page_step_channel(hits: DataFrame, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Adds ``page``, ``accessed_step`` and ``channel`` from the ordered page rules."""
    return (
        hits.withColumn("_rule", cf.rule_index(F.col("url_path"), settings.page_rules))
        .withColumns(
            {
                "page": cf.page_from_index(F.col("_rule"), settings.page_rules),
                "accessed_step": cf.step_from_index(F.col("_rule"), settings.page_rules),
            }
        )
        .withColumn("channel", cf.channel_of(F.col("page"), F.col("url_path"), settings.channel_rules))
        .drop("_rule")
    )


def enrich_hits(hits: DataFrame, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Every loadable hit with ``file_date``, ``session_id``, ``page``, ``accessed_step`` and
    ``channel``; hits of files that are not loadable are dropped.

    Keeps all of the hit's own columns; nothing is trimmed or case-folded. Everything comes from one
    projection over the scan.
    """
    out = with_session_token(with_file_attributes(hits, settings.file_pattern), settings)
    out = out.withColumn(
        "session_id", cf.session_id(F.col("session_token"), F.col("date_label"), FALLBACK_SESSION_PREFIX)
    )
    return with_page_step_channel(out.drop("date_label", "session_token"), settings)


def drop_missing_ip(hits: DataFrame) -> DataFrame:
    """Hits that carry a client address, the input to sessions; the address is kept as text."""
    return hits.where(F.col("ip_address").isNotNull())


def is_monitor(marker: str = MONITOR_AGENT) -> Column:
    """True for requests of the uptime monitor, by their user agent; false if that is null."""
    return F.coalesce(F.contains(F.col("user_agent"), F.lit(marker)), F.lit(False))
