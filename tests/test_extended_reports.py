"""Reports on response times and user agents against plain loops over the same requests."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from logsift.plans import summaries as S
from logsift.plans.common import load_extended_requests
from logsift.sources.tables import read_servers


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_slow_endpoints(spark, folder):
    times = defaultdict(list)
    for r in load_extended_requests(spark, folder).where("response_time is not null").collect():
        times[r.url.split("?")[0]].append(r.response_time)
    at = lambda values, p: sorted(values)[math.ceil(p * len(values) / 100) - 1]
    expected = sorted((-at(v, 95), k.encode(), k, len(v), at(v, 50), at(v, 95), at(v, 99)) for k, v in times.items() if len(v) > 10)
    assert [tuple(r) for r in S.slow_endpoints(spark, folder).collect()] == [x[2:] for x in expected[:20]]


def test_server_hourly_health(spark, folder):
    groups = defaultdict(list)
    for r in S._timed_requests(spark, folder).where("timestamp is not null").selectExpr(
            "lower(trim(server)) server", "unix_seconds(timestamp) div 3600 hour", "status", "response_time").collect():
        groups[r.server, r.hour].append(r)
    fleet = {r.server.strip().lower() for r in read_servers(spark, folder).collect()} | {s for s, _ in groups}
    rows = S.server_hourly_health(spark, folder).selectExpr("*", "unix_seconds(hour_start) div 3600 hour").collect()
    assert len(rows) == len(fleet) * len({h for _, h in groups}) == len({(r.server, r.hour) for r in rows})
    for r in rows:
        own = groups.get((r.server, r.hour), [])
        times = [x.response_time for x in own if x.response_time is not None]
        assert r.requests == len(own)
        assert r.server_error_share == (sum(500 <= x.status < 600 for x in own) / len(own) if own else None)
        assert r.mean_response_seconds == (pytest.approx(sum(times) / len(times)) if times else None)


def test_client_fingerprints(spark, folder):
    clients = defaultdict(list)
    for r in load_extended_requests(spark, folder).where("user_agent is not null").collect():
        clients[r.ip].append(r)
    found = {r.ip: r for r in S.client_fingerprints(spark, folder).collect()}
    assert found.keys() == clients.keys()
    for ip, own in clients.items():
        order = [r.user_agent for r in sorted((r for r in own if r.timestamp), key=lambda r: (r.timestamp, r.file_path.encode(), r.line_no))]
        agents = sorted({r.user_agent for r in own}, key=str.encode)
        assert tuple(found[ip]) == (ip, len(own), len(agents), agents, sum(a != b for a, b in zip(order, order[1:])))
