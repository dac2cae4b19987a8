"""Each table query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from clickflow.plans import reference_sql as R
from clickflow.plans import tables as Q
from tests.compare import diff, duck_rows, spark_rows

CASES = {
    "discover_log_files": (Q.discover_log_files, R.DISCOVERED_LOG_FILES_SQL),
    "file_date": (Q.file_date, R.LOG_FILE_DATES_SQL),
    "pending_files": (Q.pending_files, R.PENDING_FILES_SQL),
    "validate_headers": (Q.validate_headers, R.HEADER_CHECK_SQL),
    "extract_session_id": (Q.extract_session_id, R.SESSION_TOKENS_SQL),
    "fallback_session_id": (Q.fallback_session_id, R.SESSION_IDS_SQL),
    "classify_page": (Q.classify_page, R.HIT_PAGES_SQL),
    "booking_step": (Q.booking_step, R.HIT_STEPS_SQL),
    "classify_channel": (Q.classify_channel, R.HIT_CHANNELS_SQL),
    "enrich_hits": (Q.enrich_hits, R.ENRICHED_HITS_SQL),
    "drop_missing_ip": (Q.drop_missing_ip, R.HITS_WITH_IP_SQL),
    "repeated_hit_ids": (Q.repeated_hit_ids, R.REPEATED_HIT_IDS_SQL),
    "late_hit_report": (Q.late_hit_report, R.LATE_HITS_SQL),
    "finalize_sessions": (Q.finalize_sessions, R.FINAL_SESSIONS_SQL),
    "sessionize": (Q.sessionize, R.SESSION_SPANS_SQL),
    "session_attribution": (Q.session_attribution, R.SESSION_ATTRIBUTES_SQL),
    "session_duration": (Q.session_duration, R.SESSION_DURATIONS_SQL),
    "session_row_id": (Q.session_row_id, R.SESSION_ROW_IDS_SQL),
    "completed_bookings": (Q.completed_bookings, R.BOOKING_SESSIONS_SQL),
    "region_filter": (Q.region_filter, R.REGION_SESSIONS_SQL),
    "customer_local_time": (Q.customer_local_time, R.LOCAL_SESSION_TIMES_SQL),
    "with_step_name": (Q.with_step_name, R.NAMED_LAST_STEPS_SQL),
    "country_alpha3": (Q.country_alpha3, R.SESSION_ALPHA3_SQL),
    "sessions_across_files": (Q.sessions_across_files, R.SESSIONS_IN_SEVERAL_FILES_SQL),
    "stitched_sessions": (Q.stitched_sessions, R.STITCHED_SESSIONS_SQL),
    "inactivity_sessions": (Q.inactivity_sessions, R.GAP_VISITS_SQL),
    "sessions_by_hour": (Q.sessions_by_hour, R.SESSIONS_PER_LOCAL_HOUR_SQL),
    "bookings_by_hour": (Q.bookings_by_hour, R.BOOKINGS_PER_LOCAL_HOUR_SQL),
    "visitors_by_channel": (Q.visitors_by_channel, R.VISITORS_PER_CHANNEL_SQL),
    "bookings_by_channel": (Q.bookings_by_channel, R.BOOKINGS_PER_CHANNEL_SQL),
    "exits_by_step": (Q.exits_by_step, R.EXITS_BY_STEP_SQL),
    "bookings_per_day": (Q.bookings_per_day, R.BOOKINGS_PER_LOCAL_DAY_SQL),
    "duration_by_last_step": (Q.duration_by_last_step, R.MINUTES_PER_LAST_STEP_SQL),
    "visitors_by_country": (Q.visitors_by_country, R.VISITORS_PER_COUNTRY_SQL),
    "bookings_by_country": (Q.bookings_by_country, R.BOOKINGS_PER_COUNTRY_SQL),
    "channel_share": (Q.channel_share, R.CHANNEL_SHARES_SQL),
    "funnel_reach": (Q.funnel_reach, R.FUNNEL_REACHED_SQL),
    "funnel_conversion": (Q.funnel_conversion, R.FUNNEL_PERCENT_SQL),
    "funnel_comparison": (Q.funnel_comparison, R.FUNNELS_SIDE_BY_SIDE_SQL),
    "daily_funnel": (Q.daily_funnel, R.DAILY_FUNNELS_SQL),
    "entry_page_conversion": (Q.entry_page_conversion, R.ENTRY_PAGE_CONVERSION_SQL),
    "step_response_times": (Q.step_response_times, R.PAGE_RESPONSE_TIMES_SQL),
    "page_flow": (Q.page_flow, R.PAGE_MOVES_SQL),
    "abandonment_recovery": (Q.abandonment_recovery, R.RECOVERED_SESSIONS_SQL),
    "restated_daily_traffic": (Q.restated_daily_traffic, R.RESTATED_TRAFFIC_SQL),
    "session_gap_funnel": (Q.session_gap_funnel, R.GAP_VISIT_FUNNEL_SQL),
    "hourly_load_profile": (Q.hourly_load_profile, R.HOURLY_LOAD_SQL),
}


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    query, sql = CASES[name]
    got = spark_rows(query(spark, folder))
    want = duck_rows(folder, sql)
    assert got == want, f"{name} on {which}\n" + diff(got, want)
