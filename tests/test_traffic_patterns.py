"""Routes, networks and attack windows against plain versions, on logs made up for the tests."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from logsift.functions.addresses import ipv4_digits, ipv6_digits
from logsift.operators.networks import heavy_networks
from logsift.operators.routes import fold_routes, top_routes
from logsift.operators.windows import attack_windows, summarise
from logsift.plans.common import load_requests


def plain_routes(paths, max_values):
    """Follows the paths part by part, all of them to their ends."""
    groups, routes = {(): list(paths)}, {}
    while groups:
        following = defaultdict(list)
        for route, own in groups.items():
            parts = {p: p.split("/") for p in own}
            going = [p for p in own if len(parts[p]) > len(route)]
            routes.update({p: "/".join(route) for p in own if p not in going})
            fold = len({parts[p][len(route)] for p in going}) > max_values
            for p in going:
                following[(*route, "{}" if fold else parts[p][len(route)])].append(p)
        groups = following
    return routes


def test_routes_equal_a_plain_tree(spark):
    draw = random.Random(4)
    paths = {"/", "", "//", "*", "/users", "/users/", "/a//b/", "/{}", "/é/ü"} | {f"/users/{draw.randint(0, 400)}/{draw.choice(['orders', 'cart', ''])}" for _ in range(300)}
    paths |= {f"/blog/{y}/{m}" for y in range(4) for m in range(5)} | {f"/x/{i}/{j}/{j}" for i in range(3) for j in range(9)} | {"/deep" * 300}
    rows = spark.createDataFrame([(p,) for p in sorted(paths)], "path string")
    for most in (1, 4, 50):
        assert {r.path: r.route for r in fold_routes(rows, most).collect()} == plain_routes(paths, most)
    assert fold_routes(rows.limit(0)).count() == 0


def test_top_routes_of_the_log(spark, odd_dir):
    requests = load_requests(spark, odd_dir)
    log = [(r.url.partition("?")[0], r.status) for r in requests.select("url", "status").collect()]
    routes = plain_routes({p for p, _ in log}, 50)
    counts, errors, paths = Counter(routes[p] for p, _ in log), Counter(routes[p] for p, s in log if s >= 400), Counter(routes.values())
    expected = sorted(((r, n, errors[r], paths[r]) for r, n in counts.items()), key=lambda r: (-r[1], r[0].encode()))[:20]
    assert [tuple(r) for r in top_routes(requests).collect()] == expected


ADDRESSES = ["1.2.3.4", "01.2.3.4", "1.2.3", "1.2.3.256", "255.255.255.255", "1.2.3.4 ", "host.example", "", "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::",
             "1:2:3:4:5:6:7:8::", "::1:2:3:4:5:6:7:8", "1::2::3", ":::", "1:::2", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "2001:DB8::A", "2001:db8:0:0::000a", "fe80::1%eth0",
             "::ffff:1.2.3.4", "::f1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "12345::", "g::", "1.2.3.4::", "::1.2.3.04", "1:2"]


def plain_address(text):
    try:
        return ipaddress.ip_address(text) if "%" not in text else None
    except ValueError:
        return None


def test_addresses_are_read_like_the_standard_library_does(spark):
    ip = F.col("ip")
    rows = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string").select("ip", ipv4_digits(ip).alias("v4"), ipv6_digits(ip).alias("v6")).collect()
    for r in rows:
        known = plain_address(r.ip)
        digits = known and known.packed.hex()
        assert (r.v4, r.v6) == ((digits, None) if known and known.version == 4 else (None, digits)), r.ip


@pytest.mark.parametrize("percent", [1, 7])
def test_heavy_networks_equal_brute_force(spark, percent):
    draw = random.Random(percent)
    log = [f"10.{draw.randint(0, 2)}.{draw.randint(0, 40)}.{draw.randint(0, 255)}" for _ in range(900)] + ["10.1.7.7"] * 200
    log += [f"2001:db8:{draw.randint(0, 3):x}::{draw.randint(0, 5000):x}" for _ in range(500)] + ["2001:DB8::7", "2001:db8:0::0007"] * 40 + ["a.host", "::1%lo"] * 100
    counts = Counter(filter(None, map(plain_address, log)))
    taken, expected = set(), set()
    for lengths in zip((32, 24, 16, 8), (128, 64, 48, 32)):
        members = defaultdict(list)
        for a in counts:
            members[ipaddress.ip_network((a, lengths[a.version == 6]), strict=False)].append(a)
        for network, inside in members.items():
            own = sum(counts[a] for a in inside if a not in taken)
            if own * 100 >= percent * len(log):
                name = str(network) if network.version == 4 else f"{network.network_address.exploded}/{network.prefixlen}"
                expected.add((name, sum(counts[a] for a in inside), own, len(inside)))
                taken |= set(inside)
    found = heavy_networks(spark.createDataFrame([(a,) for a in log], "ip string"), percent).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 3
    assert heavy_networks(spark.createDataFrame([], "ip string")).count() == 0


def plain_windows(scores):
    """All runs that score above 0 and above every shorter run inside, without those that lie in another."""
    total = [0]
    for s in scores:
        total.append(total[-1] + s)
    runs = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)
            if total[b] > total[a] and all(total[a] < total[i] < total[b] for i in range(a + 1, b))]
    return [(a, b) for a, b in runs if not any((c, d) != (a, b) and c <= a and b <= d for c, d in runs)]


def test_summaries_find_the_runs_of_a_plain_search():
    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.randint(-3, 3) for _ in range(draw.randint(0, 30))]
        whole = summarise((i, i, s) for i, s in enumerate(scores))
        expected = [(a, b - 1, sum(scores[a:b])) for a, b in plain_windows(scores)]
        assert [r for r in whole if r[2] > 0] == expected
        cut = draw.randint(0, len(scores))
        parts = summarise((i, i, s) for i, s in enumerate(scores[:cut])) + summarise((i + cut, i + cut, s) for i, s in enumerate(scores[cut:]))
        assert [r for r in summarise(parts) if r[2] > 0] == expected


def test_attack_windows_equal_brute_force(spark):
    """Two bursts of errors, one over midnight and one beside years without requests."""
    draw, start = random.Random(9), datetime(2026, 3, 2, 23, 0, tzinfo=timezone.utc)
    log = []
    for minute in range(120):
        for _ in range(draw.randint(0, 6)):
            failed = draw.random() < (0.9 if 40 <= minute < 70 else 0.1)
            log.append((f"ip{draw.randint(0, 9)}", start + timedelta(minutes=minute, seconds=draw.randint(0, 59)), 500 if failed else 200))
    log += [("late", datetime(2055, 1, 1, tzinfo=timezone.utc), 404)] * 12 + [("none", None, 500)] * 5
    minutes = defaultdict(list)
    for ip, at, status in log:
        if at:
            minutes[at.replace(second=0)].append((ip, status))
    order = sorted(minutes)
    scores = [sum(s >= 400 for _, s in minutes[m]) - Fraction(3, 10) * len(minutes[m]) for m in order]
    expected = set()
    for a, b in plain_windows(scores):
        own = [r for m in order[a:b] for r in minutes[m]]
        bad = [ip for ip, s in own if s >= 400]
        if len(own) > 10:
            expected.add((order[a].timestamp(), order[b - 1].timestamp() + 60, len(own), len(bad), len(set(bad))))
    found = attack_windows(spark.createDataFrame(log, "ip string, timestamp timestamp, status int"))
    assert {tuple(r) for r in found.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), "requests", "errors", "error_ips").collect()} == expected
    assert len(expected) == 1 + sum(e[1] < 2e9 for e in expected)
    assert attack_windows(spark.createDataFrame([], "ip string, timestamp timestamp, status int")).count() == 0
