"""Page moves, recovered sessions and restated traffic of a few made-up visits."""

from __future__ import annotations

import datetime as dt

import pytest

from clickflow.operators.journeys import abandonment_recovery, page_flow
from clickflow.operators.restatement import restated_daily_traffic, session_gap_funnel

DAY1, DAY2 = (f"apache_access-p-pal-2026.03.{day}.csv" for day in ("02", "03"))
START, FARES, PAYMENT = "CUI-Start", "CUI-AirFareFamilies", "CUI-Payment"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def test_page_flow(spark):
    rows = [
        (DAY1, 9, at("02 10:00"), "a", "s1", START),
        (DAY1, 1, at("02 10:00"), "a", "s1", START),  # a reload is no move
        (DAY1, 5, at("02 10:30"), "a", "s1", "na"),
        (DAY1, 4, at("02 10:59"), "a", "s1", FARES),
        (DAY1, 3, at("02 11:01"), "a", "s1", FARES),  # the same view in the next hour
        (DAY2, 1, at("03 00:10"), "a", "s1", START),  # back, in the next file
        (DAY1, 7, at("02 10:00"), "b", "s1", PAYMENT),
        (DAY1, 8, at("02 10:00"), "b", "Unknown_2026.03.02.", START),
        (DAY1, 2, at("02 10:00"), None, "s1", START),
    ]
    hits = spark.createDataFrame(rows, "source_file string, hit_seq long, ts timestamp_ntz, ip_address string, session_id string, page string")
    assert {tuple(r) for r in page_flow(hits).collect()} == {
        ("(start)", START, 1, 0.5), ("(start)", PAYMENT, 1, 0.5),
        (START, FARES, 1, 0.5), (FARES, START, 1, 1.0),
        (START, "(exit)", 1, 0.5), (PAYMENT, "(exit)", 1, 1.0),
    }


def recovered(spark, rows):
    schema = "ip_address string, channel string, last_step int, session_start_time timestamp_ntz, session_end_time timestamp_ntz"
    return {(r.channel, r.last_step): tuple(r)[2:] for r in abandonment_recovery(spark.createDataFrame(rows, schema)).collect()}


@pytest.mark.parametrize("booked, found", [("09 10:00:00", True), ("09 10:00:00.000001", False), ("02 10:00:00", False), ("02 10:00:00.000001", True)])
def test_follow_ups_start_after_the_end_and_within_a_week(spark, booked, found):
    rows = [("a", "CUI", 3, at("02 09:00"), at("02 10:00")), ("a", "CUI", 6, at(booked), at("12 10:00"))]
    assert recovered(spark, rows)["CUI", 3][:3] == (1, int(found), 0)


def test_recovery_counts_each_session_once(spark):
    rows = [
        ("a", "CUI", 2, at("02 09:00"), at("02 10:00")),
        ("a", "Mobile", 2, at("02 09:00"), at("02 11:00")),
        ("a", "CUI", 6, at("02 12:00"), at("02 12:30")),
        ("a", "CUI", 6, at("03 12:00"), at("03 12:30")),
        ("a", "Mobile", 6, at("05 10:00"), at("05 12:30")),
        ("a", "CUI", 0, at("02 09:00"), at("02 10:00")),
        ("b", "CUI", 2, at("02 09:00"), at("02 10:00")),
        ("c", "na", 5, at("06 09:00"), at("06 10:00")),
    ]
    assert recovered(spark, rows) == {("CUI", 2): (2, 1, 1, 2.0), ("Mobile", 2): (1, 1, 1, 1.0), ("na", 5): (1, 0, 0, None)}


def test_recovery_at_a_busy_address(spark):
    """An address with thousands of sessions gives what comparing each with all bookings gives."""
    first = at("02 00:00")
    rows = []
    for i in range(6000):
        start = first + dt.timedelta(minutes=i * 7919 % 60_000)
        step = 6 if i % 500 == 0 else 1 + i % 5
        rows.append(("proxy", ("CUI", "Mobile")[i % 3 == 0], step, start, start + dt.timedelta(minutes=i % 50)))
    want = {}
    bookings = [(r[3], r[1]) for r in rows if r[2] == 6]
    for _, channel, step, _, end in rows:
        if step == 6:
            continue
        next_ones = [(b, c) for b, c in bookings if end < b <= end + dt.timedelta(days=7)]
        n, found, other = want.get((channel, step), (0, 0, 0))
        want[channel, step] = n + 1, found + bool(next_ones), other + any(c != channel for _, c in next_ones)
    assert {key: values[:3] for key, values in recovered(spark, rows).items()} == want


def logged(spark, rows):
    fields = "source_file string, hit_seq long, ts timestamp_ntz, ip_address string, cookie string, url_path string, user_agent string"
    return spark.createDataFrame(rows, fields + ", continent_code string, country_code string, country_name string, city_name string, latitude double, longitude double, timezone string")


def test_restated_traffic(spark):
    token, geo = "JSESSIONID=" + "A" * 32, (None,) * 7
    rows = [
        (DAY1, 1, at("02 10:00"), "a", token, "/web/PaymentForward.do", None, *geo),
        (DAY2, 2, at("02 10:00"), "a", token, "/web/PaymentForward.do", None, *geo),  # delivered again
        (DAY2, 3, at("03 01:00"), "a", token, "/web/ConfirmationForward.do", None, *geo),
        (DAY2, 4, at("03 01:00"), "m", None, "/health", "the uptime monitor", *geo),
        (DAY1, 5, at("02 08:00"), "b", None, "/x", "Uptime Monitor", *geo),
        (DAY2, 6, at("02 08:00"), "b", None, "/x", "Uptime Monitor", *geo),  # would be a session of the second day
    ]
    found = {tuple(r) for r in restated_daily_traffic(logged(spark, rows)).collect()}
    second, third = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    assert found == {
        (second, "CUI", 1, 0, 0, 0), (second, "Unknown", 2, 0, 1, 0), (third, "CUI", 1, 1, 1, 1), (third, "Unknown", 1, 0, 0, 0),
    }
