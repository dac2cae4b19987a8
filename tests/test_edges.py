"""Edge cases of labelling, file selection, header handling, loads and streams."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from clickflow import functions as cf
from tests.logfiles import A, B

TOKEN_CASES = [
    (None, None),
    ("", None),
    (f"JSESSIONID={A}", A),
    (f"JSESSIONID={A}XYZ12345", A),  # a 40-character run is cut to 32
    (f"JSESSIONID=short; JSESSIONID={B}", B),  # a short run gives way to a later token
    (f"jsessionid={A}", None),  # lower case never matches
    (f'lang="en,US"; JSESSIONID={A}.node7', A),
    ("JSESSIONID=" + "Ü" * 2 + "ß" * 30, "Ü" * 2 + "ß" * 30),  # Unicode letters count
    ("JSESSIONID=" + "A" * 31, None),
]


def test_session_token_rules(spark):
    df = spark.createDataFrame([(c,) for c, _ in TOKEN_CASES], "cookie string")
    got = [r[0] for r in df.select(cf.session_token(F.col("cookie"))).collect()]
    assert got == [t for _, t in TOKEN_CASES]


PAGE_CASES = [
    ("/palmobile/reservations/R/payment/confirmation", "Mobile-Payment", 5, "Mobile"),
    ("/payment/palmobile/reservations/R", "Mobile-Payment", 5, "Mobile"),
    ("/palmobile/reservations/R/seats", "na", 0, "na"),
    ("", "na", 0, "Unknown"),
    (None, "na", 0, "Unknown"),
    ("/web/applicationstartaction.do", "na", 0, "Unknown"),
    ("/web/AirFareFamiliesFlexibleForward.do?x=1", "CUI-AirFareFamilies", 2, "CUI"),
    ("/a/ItinerarySummary.do/ConfirmationForward.do", "CUI-ItinerarySummary", 3, "CUI"),
]


def test_page_step_channel_rules(spark):
    df = spark.createDataFrame([(u,) for u, *_ in PAGE_CASES], "url_path string")
    page = cf.page_of(F.col("url_path"))
    out = df.select(page.alias("p"), cf.step_of(F.col("url_path")).alias("s"), cf.channel_of(page, F.col("url_path")).alias("c"))
    assert [tuple(r) for r in out.collect()] == [tuple(c[1:]) for c in PAGE_CASES]


def test_parse_event_time(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("2026-03-02T10:00:00.123456Z",), ("2026-03-02 10:00:00.123456",), ("2026-03-02T12:00:00+02:00",), (None,), ("",)],
        "t string",
    )
    got = [r[0] for r in df.select(cf.parse_event_time(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2026, 3, 2, 10, 0, 0, 123456), dt.datetime(2026, 3, 2, 10, 0, 0, 123456), dt.datetime(2026, 3, 2, 10)]
    assert got[3:] == [None, None]
    bad = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception, match="unparseable request time"):
        bad.select(cf.parse_event_time(F.col("t"))).collect()


def test_repeated_ids_compare_whole_lines(spark):
    from clickflow.operators.audit import repeated_hit_ids

    rows = [
        ("f1", 1, "same", "a", None), ("f2", 9, "same", "a", None),
        ("f1", 2, "null or empty", "a", None), ("f1", 3, "null or empty", "a", ""),
        ("f1", 4, "moved border", "ab", "c"), ("f1", 5, "moved border", "a", "bc"),
        ("f1", 6, "once", "a", "b"),
    ]
    hits = spark.createDataFrame(rows, "source_file string, hit_seq long, hit_id string, url_path string, cookie string")
    assert {tuple(r) for r in repeated_hit_ids(hits).collect()} == {
        ("same", 2, 2, "f1", "f2", True),
        ("null or empty", 2, 1, "f1", "f1", False),
        ("moved border", 2, 1, "f1", "f1", False),
    }


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_repeated_ids_compare_microseconds(spark, kind):
    from clickflow.operators.audit import repeated_hit_ids

    rows = [("f1", 1, "a", "10:00:00.000001"), ("f1", 2, "a", "10:00:00.000002"), ("f1", 3, "b", "10:00:00.000001"), ("f1", 4, "b", "10:00:00.000001")]
    hits = spark.createDataFrame(rows, "source_file string, hit_seq long, hit_id string, t string")
    hits = hits.select("source_file", "hit_seq", "hit_id", F.concat(F.lit("2026-03-07 "), "t").cast(kind).alias("ts"))
    assert {(r.hit_id, r.identical) for r in repeated_hit_ids(hits).collect()} == {("a", False), ("b", True)}


@pytest.mark.parametrize("text", ["2026", "2026-03", "2026-03-02", "10:00:00Z", "10:00:00"])
def test_incomplete_times_fail(spark, text):
    with pytest.raises(Exception, match="unparseable request time"):
        spark.createDataFrame([(text,)], "t string").select(cf.parse_event_time(F.col("t"))).collect()


def test_name_that_ends_in_a_line_break_is_not_loadable(spark):
    name = "apache_access-p-pal-2020.03.01.csv"
    rows = spark.createDataFrame([(name,), (name + "\n",)], "name string")
    got = rows.select(cf.is_loadable_name(F.col("name")), cf.file_date(F.col("name")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
