"""The report run: all reports from one count of the sessions."""

from __future__ import annotations

from datetime import datetime

import pytest

from clickflow.operators import funnel, reports
from clickflow.plans.reports_job import build_reports

SCHEMA = (
    "channel string, last_step int, session_start_time timestamp_ntz, session_end_time timestamp_ntz, "
    "session_duration long, continent_code string, country_code string, country_name string"
)


@pytest.fixture()
def dimensions(spark):
    steps = spark.createDataFrame([(1, "Search"), (2, "Selection"), (6, "Confirmation")], "step_number int, step_name string")
    return steps, spark.createDataFrame([("NZ", "NZL"), ("JP", "JPN")], "alpha2 string, alpha3 string")


def at(day, hour, minute=0):
    return datetime(2019, 11, day, hour, minute)


def values(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_reports_equal_values_worked_out_by_hand(spark, dimensions):
    booked = ("CUI", 6, at(25, 10, 59), at(25, 11, 0), 119, "OC", "NZ", "New Zealand")
    sessions = spark.createDataFrame(
        [booked] * 14
        + [("CUI", 2, at(25, 10, 1), at(25, 10, 5), 240, "AS", "JP", "Japan")] * 7
        + [("Mobile", 2, at(26, 10, 30), at(26, 10, 31), 60, "EU", "FR", "France"), (None, 0, at(26, 1), at(26, 1), 0, None, None, None)],
        SCHEMA,
    )
    got = {name: values(table) for name, table in build_reports(sessions, *dimensions).items()}
    # Local time is 13 hours ahead, and hourly figures are per day of a week.
    assert got["sessions_by_hour"] == [(14, 0), (23, 3)]
    assert got["bookings_by_hour"] == [(23, 2)]
    assert got["visitors_by_channel"] == [("CUI", 21), ("Mobile", 1), (None, 1)]
    assert got["bookings_by_channel"] == [("CUI", 14)]
    assert got["exits_by_step"] == [("CUI", 2, "Selection", 7), ("CUI", 6, "Confirmation", 14), ("Mobile", 2, "Selection", 1)]
    assert got["funnel_reach"] == [("CUI", 2, "Selection", 21), ("CUI", 6, "Confirmation", 14), ("Mobile", 2, "Selection", 1)]
    assert got["funnel_comparison"] == [(2, "Selection", 21, 1), (6, "Confirmation", 14, 0)]
    assert got["bookings_per_day"] == [(at(26, 0).date(), "CUI", 14)]
    # Seven sessions of 4 minutes and one of 1 minute: 3.6, rounded.
    assert got["duration_by_last_step"] == [("Confirmation", 6, 1), ("Selection", 2, 4)]
    assert got["visitors_by_country"] == [("JP", "Japan", 7, "JPN"), ("NZ", "New Zealand", 14, "NZL")]


def test_reports_read_the_sessions_once(spark, dimensions, tmp_path):
    path = str(tmp_path / "sessions")
    spark.createDataFrame([("Mobile", 6, at(25, 10), at(25, 11), 3600, "OC", "NZ", "New Zealand")], SCHEMA).write.parquet(path)
    built = build_reports(spark.read.parquet(path), *dimensions)
    assert not [name for name, table in built.items() if any(path in file for file in table.inputFiles())]


def test_no_sessions_give_the_same_reports_as_single_ones(spark, dimensions):
    none = spark.createDataFrame([], SCHEMA)
    built = build_reports(none, *dimensions)
    assert values(built["funnel_comparison"]) == values(funnel.funnel_comparison(none, dimensions[0]))
    assert values(built["channel_share"]) == []
    assert built["channel_share"].dtypes == reports.channel_share(none).dtypes
