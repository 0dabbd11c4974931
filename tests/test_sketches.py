"""Approximate operators against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from logsift.operators import sketches as SK
from logsift.operators import clients as C
from logsift.operators.ingest import logged_lines
from logsift.plans.common import load_requests
from logsift.sources.tables import read_access_lines


def test_distinct_estimates_within_bounds(spark, mid_dir):
    req = load_requests(spark, mid_dir)
    exact = {r["hour_start"]: r["distinct_ips"] for r in C.distinct_ips_per_hour(req).collect()}
    approx = {r["hour_start"]: r["approx_distinct_ips"] for r in SK.approx_distinct_ips_per_hour(req).collect()}
    assert exact.keys() == approx.keys()
    for h, n in exact.items():
        if n < 100:
            assert approx[h] == n
        assert abs(approx[h] - n) <= 0.05 * n


def test_heavy_hitters_guarantee(spark, mid_dir):
    req = load_requests(spark, mid_dir).repartition(7)
    n = req.count()
    exact = {r["ip"]: r["c"] for r in req.groupBy("ip").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["ip"]: r["approx_count"] for r in SK.heavy_hitter_ips(req).collect()}
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, a in got.items():
        assert abs(a - exact[ip]) <= 0.001 * n


def test_quantile_ranks_within_one_percent(spark, mid_dir):
    req = load_requests(spark, mid_dir).where(F.col("bytes").isNotNull())
    got = {r["status_class"]: r for r in SK.response_size_quantiles(req).collect()}
    values = {}
    for r in req.select(F.concat(F.substring(F.col("status").cast("string"), 1, 1), F.lit("xx")).alias("c"),
                        "bytes").collect():
        values.setdefault(r["c"], []).append(r["bytes"])
    for cls, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[cls]["requests"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cls][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_repeatable_and_sized(spark, mid_dir):
    lines = logged_lines(read_access_lines(spark, mid_dir))
    a = SK.sample_log_lines(lines, 0.01, seed=7)
    b = SK.sample_log_lines(lines.repartition(5), 0.01, seed=7)
    assert sorted(a.select("file_path", "line_no").collect()) == sorted(b.select("file_path", "line_no").collect())
    total = lines.count()
    k = a.count()
    assert abs(k - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1
    assert a.select("file_path", "line_no").distinct().count() == k


def test_distinct_urls_per_server_within_bounds(spark, mid_dir):
    req = load_requests(spark, mid_dir, with_server=True).where(F.col("server").isNotNull())
    server = F.lower(F.trim("server"))
    exact = {r[0]: (r[1], r[2]) for r in req.groupBy(server.alias("s"))
             .agg(F.count(F.lit(1)), F.count_distinct("url")).collect()}
    got = {r["server"]: (r["requests"], r["approx_distinct_urls"]) for r in SK.approx_distinct_urls_per_server(req).collect()}
    assert exact.keys() == got.keys()
    for s, (n, d) in exact.items():
        assert got[s][0] == n
        assert abs(got[s][1] - d) <= 0.05 * d
