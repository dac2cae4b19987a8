"""Sessions: hits rolled up per (file, address, session id), and operators over sessions.

A session is built per daily file, so a visit crossing midnight, or arriving late in a later
file, is one row per file. The roll-up is a single aggregation with a map-side partial phase,
so the hot monitor address, which pools into one huge session per file, costs one partial row
per map task rather than one overloaded task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.config import BOOKING_STEP, LOCAL_OFFSET_HOURS, REPORT_CONTINENTS
from clickflow.functions import local_time, whole_seconds
from clickflow.operators.hits import drop_missing_ip
from clickflow.operators.numbering import row_numbers
from clickflow.schema import ATTRIBUTION_COLUMNS, SESSION_COLUMNS

SESSION_KEY = ("source_file", "ip_address", "session_id")

# The same key in the order used for grouping: the sort-based aggregation compares a short key
# prefix first, and file names share a long common prefix while session ids do not.
GROUPING_ORDER = ("session_id", "ip_address", "source_file")

SECONDS_PER_DAY = 86_400


def first_in_order(column: str, order: Column | str) -> Column:
    """Value of ``column`` on the row with the smallest ``order`` where it is not null."""
    c = F.col(column)
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(c, F.when(c.isNotNull(), o))


def _span_aggregates() -> list[Column]:
    return [
        F.min("ts").alias("session_start_time"),
        F.max("ts").alias("session_end_time"),
        F.min("accessed_step").cast("int").alias("first_step"),
        F.max("accessed_step").cast("int").alias("last_step"),
        F.count(F.lit(1)).alias("num_pages_accessed"),
    ]


def _attribution_aggregates(order: str) -> list[Column]:
    return [first_in_order(c, order).alias(c) for c in ATTRIBUTION_COLUMNS]


def sessionize(enriched: DataFrame) -> DataFrame:
    """Time span, step range and hit count per (file, address, session id) of hits with an IP."""
    spans = drop_missing_ip(enriched).groupBy(*GROUPING_ORDER).agg(*_span_aggregates())
    return spans.select(*SESSION_KEY, *[c for c in spans.columns if c not in SESSION_KEY])


def session_attribution(enriched: DataFrame, order: str = "hit_seq") -> DataFrame:
    """Channel and geography per session, each from the first hit in file order carrying it."""
    attrs = drop_missing_ip(enriched).groupBy(*GROUPING_ORDER).agg(*_attribution_aggregates(order))
    return attrs.select(*SESSION_KEY, *ATTRIBUTION_COLUMNS)


def duration_seconds(start: Column, end: Column, wrap_days: bool = False) -> Column:
    """Whole seconds from start to end; ``wrap_days`` keeps only the part below one day."""
    secs = whole_seconds(start, end)
    return F.pmod(secs, F.lit(SECONDS_PER_DAY)).cast("bigint") if wrap_days else secs


def session_groups(enriched: DataFrame, order: str = "hit_seq", wrap_days: bool = False) -> DataFrame:
    """Session rows for every (file, address, session id) group of ``enriched``, as given.

    Span, steps and hit count come from all the group's hits; each attribute comes from the
    first hit in ``order`` (file order) where it is not null. One aggregation, one shuffle.
    """
    return (
        enriched.groupBy(*GROUPING_ORDER)
        .agg(*_span_aggregates(), *_attribution_aggregates(order))
        .withColumn(
            "session_duration",
            duration_seconds(F.col("session_start_time"), F.col("session_end_time"), wrap_days),
        )
        .select(*SESSION_COLUMNS)
    )


def finalize_sessions(
    enriched: DataFrame, order: str = "hit_seq", wrap_days: bool = False
) -> DataFrame:
    """Stored sessions, one per (file, address, session id) of hits with an IP address, in the
    warehouse's column order."""
    return session_groups(drop_missing_ip(enriched), order, wrap_days)


def session_duration(sessions: DataFrame) -> DataFrame:
    """Each session's length in whole seconds, and the legacy value wrapped at one day."""
    return sessions.select(
        *SESSION_KEY,
        "session_duration",
        F.pmod(F.col("session_duration"), F.lit(SECONDS_PER_DAY)).cast("bigint").alias("wrapped_duration"),
    )


def with_session_row_id(sessions: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Adds ``id``: 1, 2, 3, ... within each file by address then session id (code-point order).

    (source_file, id) identifies a stored session; reruns give the same ids. Groups without an
    address, if present, are numbered after all sessions of their file.
    """
    return row_numbers(sessions, ["source_file"], ["ip_address", "session_id"], "id", num_partitions)


def completed_bookings(sessions: DataFrame, booking_step: int = BOOKING_STEP) -> DataFrame:
    """Sessions whose highest step is the confirmation step."""
    return sessions.where(F.col("last_step") == F.lit(booking_step))


def region_filter(sessions: DataFrame, continents: tuple[str, ...] = REPORT_CONTINENTS) -> DataFrame:
    """Sessions from the given continents (exact codes) whose country code is known."""
    return sessions.where(
        F.col("continent_code").isin(*continents) & F.col("country_code").isNotNull()
    )


def customer_local_time(sessions: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Session start and end in the customers' local time, with start hour and both dates."""
    return (
        sessions.select(
            *SESSION_KEY,
            local_time(F.col("session_start_time"), offset_hours).alias("local_start"),
            local_time(F.col("session_end_time"), offset_hours).alias("local_end"),
        )
        .withColumn("start_hour", F.hour("local_start").cast("int"))
        .withColumn("start_date", F.to_date("local_start"))
        .withColumn("end_date", F.to_date("local_end"))
    )


def with_step_name(sessions: DataFrame, steps: DataFrame) -> DataFrame:
    """Sessions with the name of their highest step; step-0 sessions have no match and drop."""
    names = (
        steps.select(F.col("step_number").cast("int").alias("_step"), "step_name")
    )
    return sessions.join(names, F.col("last_step") == F.col("_step"), "inner").drop("_step")


def with_country_alpha3(sessions: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``alpha3_country_code`` by exact alpha-2 match; unknown codes give null, no row lost."""
    codes = (
        countries.select(F.col("alpha2").alias("_alpha2"), F.col("alpha3").alias("alpha3_country_code"))
    )
    return sessions.join(codes, F.col("country_code") == F.col("_alpha2"), "left").drop("_alpha2")
