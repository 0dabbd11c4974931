"""Numbered text logs, sketches for ranges of hours, lookup copies and session likelihoods."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest

from logsift.operators import sketches as SK
from logsift.operators.sessions import unlikely_sessions
from logsift.plans import jobs as J
from logsift.plans.common import load_numbered_log, load_requests
from logsift.sources.text import number_lines, read_placed_lines
from tests.helpers import as_bag
from tests.test_traffic_patterns import plain_routes


@pytest.mark.parametrize("split", ["37", "1000", "128m"])
def test_lines_have_their_numbers_under_any_split(spark, scratch_dir, split):
    """Files made up for the test, with empty lines, carriage returns, no last newline and odd names."""
    files = {"a.log": "".join(f"line {i} {'x' * (i % 50)}\n" for i in range(300)), "b 1%20é.log": "\n\none\r\n\ntwo", "[c].log": "", "d.log": "\n", "e+f.log": "only"}
    for name, text in files.items():
        Path(scratch_dir, name).write_text(text, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        lines = read_placed_lines(spark, [scratch_dir, f"{scratch_dir}/a*", f"{scratch_dir}/*.log"])
        found = number_lines(lines.selectExpr("*", "_metadata.file_name as name") if "_metadata" in lines.columns else lines.selectExpr("*", "_file as name"), lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = Counter((i, line) for text in files.values() for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))
    assert Counter((r.line_no, r.value) for r in found) == expected
    assert len({r.name for r in found}) == 4


def test_a_log_read_twice_gives_the_same_requests(spark, scratch_dir):
    line = '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5'
    Path(scratch_dir, "x.log").write_text(f"bad\n{line}\n\n{line}\n")
    found = load_numbered_log(spark, [f"{scratch_dir}/x.log", scratch_dir]).collect()
    assert sorted((r.file_path.removeprefix("file:").lstrip("/"), r.line_no, r.ip) for r in found) == [
        (f"{scratch_dir}/x.log".lstrip("/"), n, "10.0.0.1") for n in (2, 4)]


def test_ranges_of_hours_from_sketches(spark, mid_dir, scratch_dir):
    requests = load_requests(spark, mid_dir).cache()
    stored = J.store_ip_sketches(requests, f"{scratch_dir}/hours")
    hours = defaultdict(set)
    for r in requests.where("timestamp is not null").select("timestamp", "ip").distinct().collect():
        hours[r.timestamp.replace(minute=0, second=0)].add(r.ip)
    for days in (1, 7):
        found = {r.hour_start: r.n for r in SK.rolling_distinct(stored, days, "n").collect()}
        assert found.keys() == hours.keys()
        for end, n in found.items():
            exact = len(set().union(*(ips for at, ips in hours.items() if end - timedelta(hours=24 * days) < at <= end)))
            assert abs(n - exact) <= max(1, 0.05 * exact)


def test_one_clients_history_reads_little(spark, mid_dir, scratch_dir):
    requests = load_requests(spark, mid_dir).cache()
    J.store_lookup_copy(requests, f"{scratch_dir}/copy")
    ip = requests.where("ip not like '% %'").groupBy("ip").count().where("count between 2 and 9").orderBy("ip").first().ip
    listed = spark.createDataFrame([(f" {ip.upper()}\t",), (ip,), ("nobody",), (None,)], "ip string")
    found = J.look_up_clients(spark, f"{scratch_dir}/copy", listed)
    assert as_bag(found.collect()) == as_bag(requests.where(f"lower(ip) = '{ip.lower()}'").collect())
    everyone = J.look_up_clients(spark, f"{scratch_dir}/copy", requests.select("ip"))
    assert everyone.count() == requests.count()
    one = J.look_up_clients(spark, f"{scratch_dir}/copy", listed.limit(2))
    assert one.collect()
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() < requests.count() / 3


def test_session_likelihoods_equal_a_plain_chain(spark, odd_dir):
    requests = load_requests(spark, odd_dir).cache()
    log = requests.select("ip", "timestamp", "file_path", "line_no", "url").collect()
    routes = plain_routes({r.url.partition("?")[0] for r in log}, 50)
    sessions, steps = {}, Counter()
    clients = defaultdict(list)
    for r in sorted((r for r in log if r.timestamp), key=lambda r: (r.timestamp, r.file_path, r.line_no)):
        clients[r.ip].append((r.timestamp, routes[r.url.partition("?")[0]]))
    for ip, own in clients.items():
        start = last = None
        for at, route in own:
            if last is None or at - last > timedelta(minutes=30):
                start = at
                sessions[ip, start] = []
            sessions[ip, start].append(route)
            last = at
    for way in sessions.values():
        steps.update(zip(way, way[1:]))
    left, kinds = Counter(), len(set(routes.values()))
    for (a, _), n in steps.items():
        left[a] += n
    expected = {key: (len(way), sum(math.log((steps[s] + 1) / (left[s[0]] + kinds)) for s in zip(way, way[1:])) / (len(way) - 1))
                for key, way in sessions.items() if len(way) > 1}
    found = {(r.ip, r.session_start): (r.requests, r.mean_log_probability) for r in unlikely_sessions(requests).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == n and math.isclose(found[k][1], p, rel_tol=1e-9) for k, (n, p) in expected.items())
