"""The report run: every report from the stored sessions in one run, optionally saved as tables.

The session table is read once: one aggregate counts its sessions by all that the reports ask for.
These few counts are stored, and every report is made from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import funnel, reports
from clickflow.sources.stored import stored
from clickflow.warehouse.sessions_store import read_stored_sessions
from clickflow.warehouse.tables import Warehouse, read_steps

def build_reports(sessions: DataFrame, steps: DataFrame, countries: DataFrame) -> dict[str, DataFrame]:
    """All reports over ``sessions``, by name: hourly traffic and bookings, channel counts and
    shares, the funnel (exits, reach, conversion, comparison), bookings per day, duration per
    step and visitors per country."""
    counts = stored(reports.session_counts(sessions))
    started, ended, placed = (counts.where(F.col("grouping") == name) for name in ("start", "end", "country"))
    exits = reports.exits_by_step(started, steps)
    reach = funnel.funnel_reach(exits)
    return {
        "sessions_by_hour": reports.sessions_by_hour(started),
        "bookings_by_hour": reports.bookings_by_hour(started),
        "visitors_by_channel": reports.visitors_by_channel(started),
        "bookings_by_channel": reports.bookings_by_channel(started),
        "channel_share": reports.channel_share(started),
        "exits_by_step": exits,
        "funnel_reach": reach,
        "funnel_conversion": funnel.funnel_conversion(reach),
        "funnel_comparison": funnel.funnel_comparison(started, steps),
        "bookings_per_day": reports.bookings_per_day(ended),
        "duration_by_last_step": reports.duration_by_last_step(started, steps),
        "visitors_by_country": reports.visitors_by_country(placed, countries),
    }


def run_reports(
    spark: SparkSession,
    warehouse: Warehouse,
    countries: DataFrame,
    output_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Builds every report from the warehouse; with ``output_dir`` each is written as a Parquet
    table ``<output_dir>/<report>`` and the returned frames read those tables back."""
    built = build_reports(read_stored_sessions(spark, warehouse), read_steps(spark, warehouse), countries)
    if output_dir is None:
        return built
    out = {}
    for name, df in built.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out
