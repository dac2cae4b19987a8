"""Traffic figures without what inflates them: re-delivered lines, monitor probes and sessions split by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.config import BOOKING_STEP, FUNNEL_CHANNELS, INACTIVITY_GAP_MINUTES, LOCAL_OFFSET_HOURS, MONITOR_AGENT
from clickflow.functions import local_time
from clickflow.operators.audit import line_digest
from clickflow.operators.crossfile import gap_visits
from clickflow.operators.hits import drop_missing_ip, enrich_hits, is_monitor
from clickflow.operators.sessions import finalize_sessions


def _per_day(sessions: DataFrame, end: str, side: str, offset_hours: int, booking_step: int) -> DataFrame:
    day = F.to_date(local_time(F.col(end), offset_hours)).alias("day")
    return sessions.groupBy(day, "channel").agg(
        F.count(F.lit(1)).alias(f"{side}_sessions"), F.count_if(F.col("last_step") == booking_step).alias(f"{side}_bookings")
    )


def restated_sessions(hits: DataFrame, monitor: str = MONITOR_AGENT) -> DataFrame:
    """One session per address and session id over all files, from lines counted once and without the monitor.

    Lines are the same if they agree in all columns but file and position, nulls being equal; the first by
    file and position stays. ``channel`` is that of the session's first line in the same order.
    """
    lines = enrich_hits(hits.where(~is_monitor(monitor)).withColumn("_digest", line_digest(hits)))
    kept = F.struct("source_file", "hit_seq", "session_id", "channel", "accessed_step", "ts", "ip_address")
    lines = drop_missing_ip(lines).groupBy("_digest").agg(F.min(kept).alias("_line")).select("_line.*")
    return lines.groupBy("session_id", "ip_address").agg(
        F.min_by("channel", F.struct("source_file", "hit_seq")).alias("channel"),
        F.max("ts").alias("last_time"),
        F.max("accessed_step").alias("last_step"),
    )


def restated_daily_traffic(
    hits: DataFrame, monitor: str = MONITOR_AGENT, offset_hours: int = LOCAL_OFFSET_HOURS, booking_step: int = BOOKING_STEP
) -> DataFrame:
    """Sessions and bookings per local day of their end and channel, as reported and restated, side by side."""
    reported = _per_day(finalize_sessions(enrich_hits(hits)), "session_end_time", "reported", offset_hours, booking_step)
    restated = _per_day(restated_sessions(hits, monitor), "last_time", "restated", offset_hours, booking_step)
    counts = [f"{side}_{what}" for side in ("reported", "restated") for what in ("sessions", "bookings")]
    both = reported.unionByName(restated, allowMissingColumns=True).groupBy("day", "channel")
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def session_gap_funnel(
    enriched: DataFrame,
    steps: DataFrame,
    monitor: str = MONITOR_AGENT,
    gap_minutes: float = INACTIVITY_GAP_MINUTES,
    channels: tuple[str, ...] = FUNNEL_CHANNELS,
) -> DataFrame:
    """Funnel of cookieless visits, from all traffic (``all``) and without the monitor's probes (``no_monitor``).

    Every step of every channel has a row. ``visits`` counts the channel's visits, ``reached`` those whose
    highest step is this one or a later one. Probes are left out before visits are formed, as they can hold
    together what are several visits.
    """
    both = F.array(F.lit("all"), F.lit("no_monitor"))
    hits = enriched.withColumn("traffic", F.explode(F.when(is_monitor(monitor), F.slice(both, 1, 1)).otherwise(both)))
    visits = gap_visits(hits, gap_minutes, keys=("traffic", "source_file", "ip_address"))
    visits = visits.groupBy("traffic", "channel", "last_step").agg(F.count(F.lit(1)).alias("_n"))
    rows = steps.select(F.col("step_number").cast("int"), "step_name", F.explode(both).alias("traffic"))
    rows = rows.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in channels])))
    reached = F.when(F.col("last_step") >= F.col("step_number"), F.col("_n"))
    return rows.join(visits, ["traffic", "channel"], "left").groupBy("traffic", "channel", "step_number", "step_name").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("visits"), F.coalesce(F.sum(reached), F.lit(0)).alias("reached")
    )
