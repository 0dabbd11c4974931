"""Sessions and transitions of clients that are active around midnight."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logsift.operators import routes, sessions
from logsift.operators.sessions import ip_sessions, session_starts, unlikely_sessions, url_transitions
from logsift.plans.common import load_requests
from logsift.session import stored_once

DAY = 86_400


@pytest.fixture()
def stored_plans(monkeypatch):
    """The physical plans of all tables that the operators store on their way."""
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored_once(df)

    for module in (routes, sessions):
        monkeypatch.setattr(module, "stored_once", stored)
    return plans


def test_session_starts_equal_a_plain_loop_over_days(spark):
    gap = 1800
    times = {"a": [DAY - 10, DAY + 5, DAY + 1805, DAY + 3606, 3 * DAY - 1, 3 * DAY + 1799],
             "b": list(range(DAY - 5000, 4 * DAY, 1700)), "c": [DAY - 1800, DAY, DAY + 1801], "d": [DAY - 1801, DAY]}
    rows = spark.createDataFrame([(ip, t) for ip, ts in times.items() for t in ts], "ip string, sec bigint")
    expected = {}
    for ip, ts in times.items():
        start = last = None
        for t in ts:
            start = t if last is None or t - last > gap else start
            last, expected[ip, t] = t, start
    assert {(r.ip, r.sec): r.session_start for r in session_starts(rows, gap).collect()} == expected


def test_a_session_and_its_transitions_cross_midnight(spark):
    rows = [("a", DAY - 60, "/1"), ("a", DAY + 60, "/2"), ("a", DAY + 7200, "/3"), ("b", DAY + 1, "/2")]
    requests = spark.createDataFrame([(*r, "f", i, 200) for i, r in enumerate(rows)],
                                     "ip string, at bigint, url string, file_path string, line_no int, status int").withColumn(
        "timestamp", F.timestamp_seconds("at"))
    assert [tuple(r) for r in url_transitions(requests).collect()] == [("/1", "/2", 1, 1)]
    found = {(r.ip, r.requests, r.duration_seconds) for r in ip_sessions(requests).collect()}
    assert found == {("a", 2, 120), ("a", 1, 0), ("b", 1, 0)}


def test_likelihoods_read_the_log_once_and_order_each_day_once(spark, small_dir, stored_plans):
    found = unlikely_sessions(load_requests(spark, small_dir))
    plans = [*stored_plans, found._jdf.queryExecution().executedPlan().toString()]
    assert sum(plan.count("FileScan parquet") for plan in plans) == 1
    assert sum(plan.count("Exchange hashpartitioning(ip#") for plan in plans if "_context" in plan) == 1


def test_likelihoods_of_requests_without_client_time_or_url(spark):
    rows = [("a", 10, "/x"), ("a", 10, "/y"), ("a", 10, None), ("a", 20, "/x"), ("a", None, "/z"),
            (None, 5, "/x"), (None, 6, "/y"), ("b", 1, "/x")]
    requests = spark.createDataFrame([(*r, "f", i) for i, r in enumerate(rows)], "ip string, at bigint, url string, file_path string, line_no int")
    found = unlikely_sessions(requests.withColumn("timestamp", F.timestamp_seconds("at"))).collect()
    assert [(r.ip, r.requests) for r in found] == [("a", 3)]
    assert math.isclose(found[0].mean_log_probability, math.log(2 / 4))


def test_sessions_and_their_urls_are_counted_together(spark, small_dir, stored_plans):
    plan = ip_sessions(load_requests(spark, small_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [") < plan.index("Join ")
    assert sum(stored.count("FileScan parquet") for stored in stored_plans) == 1


def test_sessions_of_requests_without_client_time_or_url(spark):
    rows = [("a", 10, "/x", 200), ("a", 10, "/x", 404), ("a", 10, "/y", 200), ("a", 10, None, 200), ("a", 10, None, 500), ("a", 20, "/y", 200),
            ("a", None, "/z", 200), (None, 5, "/x", 200), ("b", 1, None, None)]
    requests = spark.createDataFrame(rows, "ip string, at bigint, url string, status int").withColumn("timestamp", F.timestamp_seconds("at"))
    found = {(r.ip, r.requests, r.errors, r.distinct_urls, r.duration_seconds) for r in ip_sessions(requests).collect()}
    assert found == {("a", 6, 2, 2, 10), ("b", 1, 0, 0, 0)}
