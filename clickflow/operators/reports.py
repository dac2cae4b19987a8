"""Traffic, booking and geography reports over sessions.

Each report aggregates the sessions first and joins the small step or country dimension to
the aggregated rows, so joins touch a handful of rows whatever the data size.

Counts also work on rows that stand for several sessions, as ``session_counts`` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.config import BOOKING_STEP, LOCAL_OFFSET_HOURS, REPORT_CONTINENTS, REPORT_DAYS
from clickflow.functions import local_time
from clickflow.operators.sessions import completed_bookings, region_filter

# Default accuracy of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000

# Default relative standard deviation of the distinct-address estimate.
DISTINCT_RSD = 0.005


def session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions counted once by all that the reports ask for, in column ``n_sessions``.

    Each session counts in three groupings, told apart by ``grouping``: ``start`` (channel, last
    step, start hour), ``end`` (the same with the end hour) and ``country``. Columns outside a row's
    grouping are null. ``whole_minutes`` sums the sessions' lengths, each without its seconds. The
    number of rows follows the hours, channels, steps and countries, not the sessions.
    """
    start, end = (F.date_trunc("hour", c).cast("timestamp_ntz").alias(c) for c in ("session_start_time", "session_end_time"))
    place = ["continent_code", "country_code", "country_name"]
    rows = sessions.select("channel", "last_step", start, end, *place, F.expr("session_duration div 60").alias("_minutes"))
    flow = [rows["channel"], rows["last_step"]]
    keys = [*flow, rows["session_start_time"], rows["session_end_time"], *(rows[c] for c in place)]
    sets = [[*flow, rows["session_start_time"]], [*flow, rows["session_end_time"]], [rows[c] for c in place]]
    grouping = F.when(F.grouping("session_start_time") == 0, "start").when(F.grouping("session_end_time") == 0, "end")
    return rows.groupingSets(sets, *keys).agg(
        grouping.otherwise("country").alias("grouping"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum("_minutes").alias("whole_minutes"),
    )


def count_sessions(sessions: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate for the number of sessions, or of those that meet a condition."""
    if "n_sessions" in sessions.columns:
        counted = F.col("n_sessions") if condition is None else F.when(condition, F.col("n_sessions"))
        return F.coalesce(F.sum(counted), F.lit(0))
    return F.count(F.lit(1)) if condition is None else F.count_if(condition)


def _is_booking(booking_step: int):
    return F.col("last_step") == F.lit(booking_step)


def _step_names(steps: DataFrame) -> DataFrame:
    return (
        steps.select(F.col("step_number").cast("int").alias("_step"), "step_name")
    )


def _per_local_hour(sessions: DataFrame, value_name: str, offset_hours: int, days: int) -> DataFrame:
    hour = F.hour(local_time(F.col("session_start_time"), offset_hours)).cast("int")
    return (
        sessions.groupBy(hour.alias("session_time"))
        .agg(count_sessions(sessions).alias("_n"))
        .select("session_time", F.expr(f"_n div {int(days)}").cast("bigint").alias(value_name))
    )


def sessions_by_hour(
    sessions: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS, days: int = REPORT_DAYS
) -> DataFrame:
    """Sessions per local start hour, integer-divided by an assumed number of days."""
    return _per_local_hour(sessions, "avg_number_of_sessions", offset_hours, days)


def bookings_by_hour(
    sessions: DataFrame,
    offset_hours: int = LOCAL_OFFSET_HOURS,
    days: int = REPORT_DAYS,
    booking_step: int = BOOKING_STEP,
) -> DataFrame:
    """Bookings per local hour in which the booking session started, divided by the days."""
    return _per_local_hour(
        completed_bookings(sessions, booking_step), "avg_number_of_bookings", offset_hours, days
    )


def visitors_by_channel(sessions: DataFrame) -> DataFrame:
    """Sessions (visitors) per channel, exactly as stored."""
    return sessions.groupBy("channel").agg(count_sessions(sessions).alias("visitors"))


def bookings_by_channel(sessions: DataFrame, booking_step: int = BOOKING_STEP) -> DataFrame:
    """Bookings per channel; channels without bookings are absent."""
    return (
        completed_bookings(sessions, booking_step)
        .groupBy("channel")
        .agg(count_sessions(sessions).alias("bookings"))
    )


def exits_by_step(sessions: DataFrame, steps: DataFrame) -> DataFrame:
    """Sessions per channel and highest step, named; step-0 sessions are absent."""
    counts = sessions.groupBy("channel", "last_step").agg(
        count_sessions(sessions).alias("count_per_step")
    )
    return (
        counts.join(_step_names(steps), F.col("last_step") == F.col("_step"), "inner")
        .select("channel", "last_step", "step_name", "count_per_step")
        .orderBy("channel", "last_step")
    )


def bookings_per_day(
    sessions: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS, booking_step: int = BOOKING_STEP
) -> DataFrame:
    """Bookings per channel and local calendar day on which the booking session ended."""
    day = F.to_date(local_time(F.col("session_end_time"), offset_hours))
    return (
        completed_bookings(sessions, booking_step)
        .groupBy(day.alias("booking_date"), "channel")
        .agg(count_sessions(sessions).alias("count"))
    )


def duration_by_last_step(sessions: DataFrame, steps: DataFrame) -> DataFrame:
    """Mean whole minutes per highest step above 0, rounded half up; ordered by step.

    Each duration is floored to minutes first. The rounded mean is computed in integers,
    ``(2 * sum + n) div (2 * n)``, so it is exact at any scale.
    """
    minutes = F.col("whole_minutes") if "n_sessions" in sessions.columns else F.expr("session_duration div 60")
    per_step = (
        sessions.where(F.col("last_step") > 0)
        .groupBy("last_step")
        .agg(F.sum(minutes).alias("_sum"), count_sessions(sessions).alias("_n"))
        .withColumn("avg_session_in_mins", F.expr("(2 * _sum + _n) div (2 * _n)").cast("bigint"))
    )
    return (
        per_step.join(_step_names(steps), F.col("last_step") == F.col("_step"), "inner")
        .select("step_name", "last_step", "avg_session_in_mins")
        .orderBy("last_step")
    )


def _alpha3(countries: DataFrame) -> DataFrame:
    return (
        countries.select(F.col("alpha2").alias("_alpha2"), F.col("alpha3").alias("alpha3_country_code"))
    )


def visitors_by_country(
    sessions: DataFrame, countries: DataFrame, continents: tuple[str, ...] = REPORT_CONTINENTS
) -> DataFrame:
    """Sessions per country within the report's continents, largest first, with ISO alpha-3."""
    counts = (
        region_filter(sessions, continents)
        .groupBy("country_code", "country_name")
        .agg(count_sessions(sessions).alias("number_of_visitors"))
    )
    return (
        counts.join(_alpha3(countries), F.col("country_code") == F.col("_alpha2"), "left")
        .select("country_code", "country_name", "number_of_visitors", "alpha3_country_code")
        .orderBy(F.desc("number_of_visitors"), F.asc("country_code"), F.asc_nulls_first("country_name"))
    )


def bookings_by_country(
    sessions: DataFrame, countries: DataFrame, booking_step: int = BOOKING_STEP
) -> DataFrame:
    """Sessions, bookings and booking rate per country code, over all continents."""
    counts = (
        sessions.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(_is_booking(booking_step)).alias("bookings"),
        )
        .withColumn("booking_rate", (F.col("bookings") / F.col("sessions")).cast("double"))
    )
    return counts.join(_alpha3(countries), F.col("country_code") == F.col("_alpha2"), "left").select(
        "country_code", "alpha3_country_code", "sessions", "bookings", "booking_rate"
    )


def channel_share(sessions: DataFrame, booking_step: int = BOOKING_STEP) -> DataFrame:
    """Each channel's share of all visitors and of all bookings, with both totals.

    The totals are window sums over the per-channel rows, one row per channel.
    """
    per_channel = sessions.groupBy("channel").agg(
        count_sessions(sessions).alias("visitors"),
        count_sessions(sessions, _is_booking(booking_step)).alias("bookings"),
    )
    everything = Window.partitionBy()
    return (
        per_channel.withColumn("total_visitors", F.sum("visitors").over(everything).cast("bigint"))
        .withColumn("total_bookings", F.sum("bookings").over(everything).cast("bigint"))
        .withColumn("visitor_share", F.try_divide("visitors", "total_visitors").cast("double"))
        .withColumn("booking_share", F.try_divide("bookings", "total_bookings").cast("double"))
    )


def session_duration_percentiles(
    sessions: DataFrame, steps: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of session length per highest step above 0."""
    per_step = (
        sessions.where(F.col("last_step") > 0)
        .groupBy("last_step")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.percentile_approx("session_duration", [0.5, 0.9], accuracy).alias("_p"),
        )
    )
    return per_step.join(_step_names(steps), F.col("last_step") == F.col("_step"), "left").select(
        "last_step",
        "step_name",
        "sessions",
        F.col("_p")[0].cast("bigint").alias("p50_seconds"),
        F.col("_p")[1].cast("bigint").alias("p90_seconds"),
    )


def approx_unique_ips_per_day(
    sessions: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Sessions and estimated distinct client addresses per local start date (HyperLogLog++)."""
    day = F.to_date(local_time(F.col("session_start_time"), offset_hours))
    return sessions.groupBy(day.alias("start_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("ip_address", rsd).alias("approx_ips"),
    )
