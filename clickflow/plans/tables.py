"""Queries over the model's Parquet tables, one function per query, each ``(spark, tables_dir)``.

``tables_dir`` holds ``access_hits``, ``log_files``, ``load_ledger``, ``booking_steps`` and
``country_codes`` as ``<name>.parquet``. Hit-level and session-level queries start from the
loadable hits of ``access_hits`` (file order is ``hit_seq``); reports start from the sessions
those hits roll up into, exactly as the stored session table holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.config import LoadSettings
from clickflow.operators import audit, crossfile, funnel, hits, journeys, pages, reports, restatement, sessions
from clickflow.sources import listing, tables


def loadable(spark: SparkSession, tables_dir: str, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Hits of loadable daily files (whole-name match, optional .gz)."""
    return hits.loadable_hits(tables.access_hits(spark, tables_dir), settings.file_pattern)


def enriched(spark: SparkSession, tables_dir: str, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Loadable hits with file date, session id, page, step and channel."""
    return hits.enrich_hits(tables.access_hits(spark, tables_dir), settings)


def session_rows(spark: SparkSession, tables_dir: str, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Sessions per (file, address, session id), as the session table stores them."""
    return sessions.finalize_sessions(enriched(spark, tables_dir, settings), "hit_seq", settings.wrap_days)


# Listing, file names and ledger.


def discover_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of top-level export files eligible for loading."""
    return listing.discover_log_files(tables.log_files(spark, tables_dir)).select("file_name")


def file_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible file's date and the date label used in fallback session ids."""
    files = listing.discover_log_files(tables.log_files(spark, tables_dir))
    return listing.with_file_date(files).select("file_name", "file_date", "date_label")


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible files not yet in the ledger, numbered in load order (by name)."""
    files = listing.discover_log_files(tables.log_files(spark, tables_dir))
    pending = listing.pending_files(files, tables.load_ledger(spark, tables_dir))
    return pending.select("file_name", "file_date", "load_order")


def validate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible file: required CSV columns missing from its header, extra columns, validity."""
    return listing.validate_headers(listing.discover_log_files(tables.log_files(spark, tables_dir)))


# Hit-level labels.


def extract_session_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable hit's session token from its cookie (null when none qualifies)."""
    return hits.with_session_token(loadable(spark, tables_dir)).select("source_file", "hit_seq", "session_token")


def fallback_session_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable hit's session id: its token, else Unknown_<file date>."""
    return hits.with_session_id(loadable(spark, tables_dir)).select("source_file", "hit_seq", "session_id")


def classify_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable hit's booking page by the ordered path rules."""
    return hits.with_page_step_channel(loadable(spark, tables_dir)).select("source_file", "hit_seq", "page")


def booking_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable hit's booking step, 1 to 6, or 0."""
    return hits.with_page_step_channel(loadable(spark, tables_dir)).select(
        "source_file", "hit_seq", "accessed_step"
    )


def classify_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loadable hit's sales channel: CUI, Mobile, na or Unknown."""
    return hits.with_page_step_channel(loadable(spark, tables_dir)).select("source_file", "hit_seq", "channel")


def enrich_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loadable hit with its own columns and all labels."""
    return enriched(spark, tables_dir).select(*hits.ENRICHED_COLUMNS)


def drop_missing_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable hits that carry a client address."""
    return hits.drop_missing_ip(loadable(spark, tables_dir)).select("source_file", "hit_seq", "ip_address")


def repeated_hit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ids on two or more lines: copies, files, and whether the copies agree."""
    return audit.repeated_hit_ids(loadable(spark, tables_dir))


def late_hit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines dated before or after the file's date, and the worst lateness."""
    return audit.late_hit_report(loadable(spark, tables_dir))


# Sessions.


def finalize_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions in warehouse column order."""
    return session_rows(spark, tables_dir)


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time span, step range and hit count per session."""
    return sessions.sessionize(enriched(spark, tables_dir))


def session_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and geography per session from the first hit (file order) carrying each."""
    return sessions.session_attribution(enriched(spark, tables_dir))


def session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session length in whole seconds and the legacy value wrapped at one day."""
    return sessions.session_duration(session_rows(spark, tables_dir))


def session_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate id per session, 1, 2, ... within its file by address then session id."""
    keys = session_rows(spark, tables_dir).select("source_file", "ip_address", "session_id")
    return sessions.with_session_row_id(keys).select(
        "source_file", "id", "ip_address", "session_id"
    )


def completed_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that reached the confirmation step."""
    return sessions.completed_bookings(session_rows(spark, tables_dir))


def region_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions from Asia and Oceania with a known country."""
    return sessions.region_filter(session_rows(spark, tables_dir)).select(
        *sessions.SESSION_KEY, "continent_code", "country_code", "country_name"
    )


def customer_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session start and end in customers' local time, with hour and dates."""
    return sessions.customer_local_time(session_rows(spark, tables_dir))


def with_step_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with the name of their highest step (step-0 sessions drop out)."""
    named = sessions.with_step_name(session_rows(spark, tables_dir), tables.booking_steps(spark, tables_dir))
    return named.select(*sessions.SESSION_KEY, "channel", "last_step", "step_name")


def country_alpha3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with the three-letter code of their country (null when unknown)."""
    coded = sessions.with_country_alpha3(session_rows(spark, tables_dir), tables.country_codes(spark, tables_dir))
    return coded.select(*sessions.SESSION_KEY, "country_code", "alpha3_country_code")


def sessions_across_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cookie sessions stored under two or more daily files."""
    return crossfile.sessions_across_files(session_rows(spark, tables_dir))


def stitched_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cookie sessions merged across all files."""
    return crossfile.stitched_sessions(session_rows(spark, tables_dir))


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cookieless sessions split into visits at silences longer than 30 minutes."""
    return crossfile.inactivity_sessions(enriched(spark, tables_dir))


# Reports.


def sessions_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per local start hour, divided by an assumed seven days."""
    return reports.sessions_by_hour(session_rows(spark, tables_dir))


def bookings_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per local start hour, divided by an assumed seven days."""
    return reports.bookings_by_hour(session_rows(spark, tables_dir))


def visitors_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per channel."""
    return reports.visitors_by_channel(session_rows(spark, tables_dir))


def bookings_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per channel."""
    return reports.bookings_by_channel(session_rows(spark, tables_dir))


def exits_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per channel and highest step, named, ordered by both."""
    return reports.exits_by_step(session_rows(spark, tables_dir), tables.booking_steps(spark, tables_dir))


def bookings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per channel and local day of the session's end."""
    return reports.bookings_per_day(session_rows(spark, tables_dir))


def duration_by_last_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean whole minutes per highest step above 0."""
    return reports.duration_by_last_step(session_rows(spark, tables_dir), tables.booking_steps(spark, tables_dir))


def visitors_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per country in Asia and Oceania, largest first, with alpha-3 codes."""
    return reports.visitors_by_country(session_rows(spark, tables_dir), tables.country_codes(spark, tables_dir))


def bookings_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, bookings and booking rate per country code, all continents."""
    return reports.bookings_by_country(session_rows(spark, tables_dir), tables.country_codes(spark, tables_dir))


def channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's share of visitors and of bookings, with both totals."""
    return reports.channel_share(session_rows(spark, tables_dir))


def session_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of session length per highest step."""
    return reports.session_duration_percentiles(
        session_rows(spark, tables_dir), tables.booking_steps(spark, tables_dir)
    )


def approx_unique_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and estimated distinct client addresses per local day."""
    return reports.approx_unique_ips_per_day(session_rows(spark, tables_dir))


def funnel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web and mobile sessions that reached each step (where someone stopped)."""
    return funnel.funnel_reach(exits_by_step(spark, tables_dir))


def funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel stages as a percentage of each channel's first stage."""
    return funnel.funnel_conversion(funnel_reach(spark, tables_dir))


def funnel_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web and mobile funnels side by side for steps 2 to 6."""
    return funnel.funnel_comparison(session_rows(spark, tables_dir), tables.booking_steps(spark, tables_dir))


def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day and funnel channel: sessions and sessions reaching each step."""
    return funnel.daily_funnel(session_rows(spark, tables_dir), tables.booking_steps(spark, tables_dir))


# Page-level reports.


def entry_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, bookings and booking rate per channel and entry page."""
    return pages.entry_page_conversion(enriched(spark, tables_dir))


def step_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, mean and worst server time and 5xx share per booking page."""
    return pages.step_response_times(enriched(spark, tables_dir))


# Beyond the stored sessions: journeys, restated traffic and load profiles.


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between booking pages, from entry to exit, and their share of all moves from a page."""
    return journeys.page_flow(enriched(spark, tables_dir))


def abandonment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandoned booking sessions that a booking from the same address follows within a week."""
    return journeys.abandonment_recovery(stitched_sessions(spark, tables_dir))


def restated_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and bookings per day and channel as reported, and without repeated lines, probes and split sessions."""
    return restatement.restated_daily_traffic(loadable(spark, tables_dir))


def session_gap_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel of cookieless visits, with and without the uptime monitor."""
    return restatement.session_gap_funnel(enriched(spark, tables_dir), tables.booking_steps(spark, tables_dir))


def hourly_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, addresses and the monitor's share per file and server hour."""
    return audit.hourly_load_profile(loadable(spark, tables_dir))
