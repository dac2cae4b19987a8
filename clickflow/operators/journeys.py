"""What visitors do over time: how they move between booking pages, and whether they come back to book.

Both follow events in their order. Events are first handled within an hour or a day of their visitor and
then from one such slot to the next, so a busy address or a session of many hits is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.config import BOOKING_STEP, DEFAULT_CHANNEL_RULES, FALLBACK_SESSION_PREFIX, NO_PAGE, RECOVERY_DAYS, ChannelRules
from clickflow.operators.hits import drop_missing_ip

ENTRY, EXIT = "(start)", "(exit)"


def page_flow(enriched: DataFrame, prefix: str = FALLBACK_SESSION_PREFIX) -> DataFrame:
    """Moves between booking pages over all visits, with their share of all moves from the same page.

    A visit is all hits of an address and cookie session on booking pages, across files, in order of time,
    file and position. Hits in a row on one page are one view, so a reload is no move. Visits begin at
    ``(start)`` and end at ``(exit)``; so each page is entered as often as it is left.
    """
    views = drop_missing_ip(enriched).where(~F.col("session_id").startswith(prefix) & (F.col("page") != NO_PAGE))
    order = F.struct("ts", "source_file", "hit_seq")
    views = views.select("ip_address", "session_id", F.date_trunc("hour", "ts").alias("_slot"), order.alias("_at"), "page")
    visit = ["ip_address", "session_id"]
    in_slot = Window.partitionBy(*visit, "_slot").orderBy("_at")
    inner = views.select(F.lag("page").over(in_slot).alias("from_page"), F.col("page").alias("to_page"))

    slots = views.groupBy(*visit, "_slot").agg(F.min_by("page", "_at").alias("_first"), F.max_by("page", "_at").alias("_last"))
    by_slot = Window.partitionBy(*visit).orderBy("_slot")
    before = F.coalesce(F.lag("_last").over(by_slot), F.lit(ENTRY))
    leaves = F.when(F.lead("_slot").over(by_slot).isNull(), F.struct(F.col("_last").alias("from_page"), F.lit(EXIT).alias("to_page")))
    outer = slots.select(F.array_compact(F.array(F.struct(before.alias("from_page"), F.col("_first").alias("to_page")), leaves)).alias("_m"))
    moves = inner.where("from_page is not null").unionByName(outer.select(F.inline("_m")))
    counts = moves.where("from_page != to_page").groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def channel_names(rules: ChannelRules = DEFAULT_CHANNEL_RULES) -> list[str]:
    return sorted({*(channel for _, channel in rules.page_prefixes), rules.marker_channel, rules.other})


def abandonment_recovery(
    sessions: DataFrame,
    days: float = RECOVERY_DAYS,
    booking_step: int = BOOKING_STEP,
    channels: list[str] | None = None,
) -> DataFrame:
    """How many abandoned booking sessions a booking from the same address follows, per channel and last step.

    ``sessions`` are those of whole visits, such as ``stitched_sessions``. A follow-up starts after the
    abandoned session's end, by ``days`` at most. ``recovered`` counts abandoned sessions with a
    follow-up, ``recovered_elsewhere`` those with one on another channel, and ``avg_hours`` is the mean time
    to the first one. ``channels`` are all that sessions can have.

    Only the next booking matters, so each abandoned session looks at one event after it. For the question
    about other channels, bookings are entered once more under each channel that isn't theirs.
    """
    names = F.array(*[F.lit(c) for c in channels or channel_names()])
    sessions = sessions.where(F.col("ip_address").isNotNull() & F.col("last_step").between(1, booking_step))
    booked = F.col("last_step") == booking_step
    own = F.array(F.lit(""), F.col("channel"))
    others = F.concat(F.array(F.lit("")), F.array_except(names, F.array("channel")))
    events = sessions.select(
        "ip_address",
        "channel",
        "last_step",
        F.when(booked, F.col("session_start_time")).alias("_booked"),
        F.when(booked, F.col("session_start_time")).otherwise(F.col("session_end_time")).alias("_at"),
        F.explode(F.when(booked, others).otherwise(own)).alias("_asked"),
    ).withColumn("_day", F.to_date("_at"))
    # From the latest event to the earliest; a booking at the very end of a session comes after it here.
    key = ["ip_address", "_asked"]
    backwards = Window.partitionBy(*key, "_day").orderBy(F.desc("_at"), F.col("_booked").asc_nulls_first())
    same_day = events.withColumn("_next", F.last("_booked", ignorenulls=True).over(backwards)).where("_booked is null")
    day = events.groupBy(*key, "_day").agg(F.min("_booked").alias("_first"))
    later = Window.partitionBy(*key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    day = day.select(*key, "_day", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    found = same_day.join(day, [*key, "_day"]).withColumn("_next", F.coalesce("_next", "_later"))
    wait = F.timestamp_diff("MICROSECOND", F.col("_at"), F.col("_next"))
    any_channel = F.col("_asked") == ""
    wait = F.when(wait <= round(days * 86_400_000_000), wait)
    return found.withColumn("_wait", wait).groupBy("channel", "last_step").agg(
        F.count_if(any_channel).alias("abandoned"),
        F.count_if(any_channel & F.col("_wait").isNotNull()).alias("recovered"),
        F.count_if(~any_channel & F.col("_wait").isNotNull()).alias("recovered_elsewhere"),
        (F.avg(F.when(any_channel, F.col("_wait"))) / 3_600_000_000).alias("avg_hours"),
    )
