"""Plan shape and distributed-operator checks: no Python in hot paths, one shuffle for sessions,
broadcast dimension joins, pushed-down filters, and numbering that spans partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickflow.operators.numbering import row_numbers
from clickflow.plans import tables as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, tables_dir):
    for name in ("enrich_hits", "finalize_sessions", "funnel_conversion", "inactivity_sessions", "visitors_by_country"):
        text = plan_text(getattr(Q, name)(spark, tables_dir))
        assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text, name


def test_sessions_shuffle_once(spark, tables_dir):
    text = plan_text(Q.finalize_sessions(spark, tables_dir))
    lines = [ln for ln in text.splitlines() if "Exchange" in ln]
    assert len(lines) == 1 and "hashpartitioning(session_id" in lines[0] and "source_file" in lines[0]


def test_dimension_joins_broadcast(spark, tables_dir):
    for name in ("with_step_name", "country_alpha3", "exits_by_step"):
        df = getattr(Q, name)(spark, tables_dir)
        df.collect()
        assert "BroadcastHashJoin" in plan_text(df), name


def test_scan_prunes_columns(spark, tables_dir):
    df = Q.drop_missing_ip(spark, tables_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<source_file:string,hit_seq:bigint,ip_address:string>" in text
    assert "IsNotNull(ip_address)" in text


def test_row_numbers_match_a_sort(spark):
    rng = random.Random(7)
    rows = [("hot", f"k{i:05d}") for i in rng.sample(range(20000), 5000)]
    rows += [(f"g{rng.randrange(30)}", f"k{rng.randrange(10**6):07d}") for _ in range(2000)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "g string, k string")
    got = {(r.g, r.k): r.id for r in row_numbers(df, ["g"], ["k"], num_partitions=16).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        for i, k in enumerate(sorted(k for gg, k in rows if gg == g), start=1):
            want[(g, k)] = i
    assert got == want


def test_row_numbers_ignore_partition_count(spark, tables_dir):
    from clickflow.operators.sessions import with_session_row_id

    sessions = Q.session_rows(spark, tables_dir)
    a = {tuple(r) for r in with_session_row_id(sessions, 3).select("source_file", "id", "ip_address", "session_id").collect()}
    b = {tuple(r) for r in with_session_row_id(sessions, 11).select("source_file", "id", "ip_address", "session_id").collect()}
    assert a == b


def test_invariants(spark, tables_dir):
    sessions = Q.session_rows(spark, tables_dir)
    hits_with_ip = Q.drop_missing_ip(spark, tables_dir).count()
    assert sessions.agg(F.sum("num_pages_accessed")).first()[0] == hits_with_ip
    reach = Q.funnel_reach(spark, tables_dir).orderBy("channel", "last_step").collect()
    for prev, cur in zip(reach, reach[1:]):
        if prev.channel == cur.channel:
            assert cur.reached <= prev.reached
