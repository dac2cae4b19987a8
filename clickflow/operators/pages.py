"""Page-level reports: where sessions enter the site, and how fast booking pages answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.config import BOOKING_STEP
from clickflow.operators.hits import drop_missing_ip
from clickflow.operators.sessions import SESSION_KEY


def entry_page_conversion(enriched: DataFrame, order: str = "hit_seq", booking_step: int = BOOKING_STEP) -> DataFrame:
    """Sessions, bookings and booking rate per (channel, entry page).

    The entry page is the page of the session's first hit in file order; channel is attributed
    the same way as in stored sessions. One aggregation per session (partial per task), then a
    small aggregation per (channel, entry page).
    """
    per_session = (
        drop_missing_ip(enriched)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min_by("channel", F.col(order)).alias("channel"),
            F.min_by("page", F.col(order)).alias("entry_page"),
            F.max("accessed_step").alias("last_step"),
        )
    )
    return (
        per_session.groupBy("channel", "entry_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("last_step") == F.lit(booking_step)).alias("bookings"),
        )
        .withColumn("booking_rate", (F.col("bookings") / F.col("sessions")).cast("double"))
    )


def step_response_times(enriched: DataFrame) -> DataFrame:
    """Per page (booking pages and ``na``): hits, mean and worst server time in milliseconds,
    and the share of hits answered with a server error (5xx)."""
    return enriched.groupBy("page", "accessed_step").agg(
        F.count(F.lit(1)).alias("hits"),
        (F.avg("response_time_microseconds") / F.lit(1000.0)).alias("avg_response_ms"),
        (F.max("response_time_microseconds") / F.lit(1000.0)).alias("max_response_ms"),
        (F.count_if(F.col("response_code") >= 500) / F.count(F.lit(1))).cast("double").alias("server_error_share"),
    )
