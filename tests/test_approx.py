"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickflow.functions import local_time
from clickflow.plans import tables as Q


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_distinct_addresses_within_two_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    sessions = Q.session_rows(spark, folder)
    day = F.to_date(local_time(F.col("session_start_time"))).alias("start_date")
    exact = {
        r.start_date: (r.n, r.ips)
        for r in sessions.groupBy(day).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("ip_address").alias("ips")).collect()
    }
    got = {r.start_date: (r.sessions, r.approx_ips) for r in Q.approx_unique_ips_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, (n, ips) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - ips) <= 0.02 * ips, (d, got[d], ips)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_duration_percentiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    sessions = Q.session_rows(spark, folder).where(F.col("last_step") > 0)
    by_step: dict[int, list[int]] = {}
    for r in sessions.select("last_step", "session_duration").collect():
        by_step.setdefault(r.last_step, []).append(r.session_duration)
    got = {r.last_step: r for r in Q.session_duration_percentiles(spark, folder).collect()}
    assert set(got) == set(by_step)
    for step, values in by_step.items():
        values.sort()
        n = len(values)
        assert got[step].sessions == n
        for q, value in ((0.5, got[step].p50_seconds), (0.9, got[step].p90_seconds)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (step, q, value)
            assert min(abs(r - target) for r in ranks) <= slack, (step, q, value, target)
