"""Booking funnels: how many sessions reached each step, per channel and per day.

A session is taken to have passed every step below its highest one. Funnels are computed
from per-step counts (a handful of rows), never by pairing sessions with steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.config import FUNNEL_CHANNELS, LOCAL_OFFSET_HOURS
from clickflow.functions import local_time
from clickflow.operators.reports import count_sessions


def step_numbers(steps: DataFrame) -> list[int]:
    """Sorted step numbers of the step dimension, one per step of the booking flow."""
    rows = steps.select(F.col("step_number").cast("int")).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def funnel_reach(exits: DataFrame, channels: tuple[str, ...] = FUNNEL_CHANNELS) -> DataFrame:
    """Sessions that reached each step: the suffix sum of exit counts within the channel.

    Only steps where someone stopped have a row, as in the exit counts.
    """
    suffix = Window.partitionBy("channel").orderBy("last_step").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return exits.where(F.col("channel").isin(*channels)).select(
        "channel",
        "last_step",
        "step_name",
        F.sum("count_per_step").over(suffix).cast("bigint").alias("reached"),
    )


def funnel_conversion(reach: DataFrame) -> DataFrame:
    """Each stage as a percentage of the channel's first (lowest) stage."""
    from_start = Window.partitionBy("channel").orderBy("last_step").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return reach.withColumn(
        "percent_initial",
        (F.lit(100.0) * F.col("reached") / F.first("reached").over(from_start)).cast("double"),
    )


def _unpivot(df: DataFrame, id_cols: list[str], columns: dict[int, list[str]], names: list[str]) -> DataFrame:
    """One row per step: ``columns[step]`` lists the per-step columns in ``names`` order."""
    structs = [
        F.struct(F.lit(step).alias("step_number"), *[F.col(c).alias(n) for c, n in zip(cols, names)])
        for step, cols in columns.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def funnel_comparison(
    sessions: DataFrame,
    steps: DataFrame,
    web_channel: str = FUNNEL_CHANNELS[0],
    mobile_channel: str = FUNNEL_CHANNELS[1],
    from_step: int = 2,
) -> DataFrame:
    """Web and mobile funnels side by side, one row per step from ``from_step``, no gaps.

    One global aggregation of conditional counts (partial per task), then one row per step.
    """
    numbers = [s for s in step_numbers(steps) if s >= from_step]
    aggs = []
    columns: dict[int, list[str]] = {}
    for s in numbers:
        reached = F.col("last_step") >= F.lit(s)
        aggs.append(count_sessions(sessions, (F.col("channel") == web_channel) & reached).alias(f"_w{s}"))
        aggs.append(count_sessions(sessions, (F.col("channel") == mobile_channel) & reached).alias(f"_m{s}"))
        columns[s] = [f"_w{s}", f"_m{s}"]
    if not numbers:
        raise ValueError(f"step table has no step at or above {from_step}")
    rows = _unpivot(sessions.agg(*aggs), [], columns, ["cui_reached", "mobile_reached"])
    names = (steps.select(F.col("step_number").cast("int").alias("step_number"), "step_name"))
    return rows.join(names, "step_number", "inner").select(
        "step_number",
        "step_name",
        F.col("cui_reached").cast("bigint").alias("cui_reached"),
        F.col("mobile_reached").cast("bigint").alias("mobile_reached"),
    )


def daily_funnel(
    sessions: DataFrame,
    steps: DataFrame,
    channels: tuple[str, ...] = FUNNEL_CHANNELS,
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Per local start day and funnel channel: sessions, and sessions reaching each step.

    Every step of the step table gets a row for every (day, channel) with sessions; zero allowed.
    """
    numbers = step_numbers(steps)
    day = F.to_date(local_time(F.col("session_start_time"), offset_hours))
    aggs = [F.count(F.lit(1)).alias("sessions")] + [
        F.count_if(F.col("last_step") >= F.lit(s)).alias(f"_r{s}") for s in numbers
    ]
    per_day = (
        sessions.where(F.col("channel").isin(*channels))
        .groupBy(day.alias("start_date"), "channel")
        .agg(*aggs)
    )
    rows = _unpivot(per_day, ["start_date", "channel", "sessions"], {s: [f"_r{s}"] for s in numbers}, ["reached"])
    names = (steps.select(F.col("step_number").cast("int").alias("step_number"), "step_name"))
    return rows.join(names, "step_number", "inner").select(
        "start_date",
        "channel",
        "step_number",
        "step_name",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("reached").cast("bigint").alias("reached"),
    )
