"""Clients grouped by the URLs they request, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from logsift.operators.similarity import linked_groups, similar_clients
from logsift.plans.common import load_requests


def plain_groups(log, similarity):
    """Rows expected for a list of (ip, url)."""
    requests, urls = Counter(ip for ip, _ in log), defaultdict(set)
    for ip, url in log:
        urls[ip].add(url)
    group = {ip: {ip} for ip, n in requests.items() if n > 10}
    for a in group:
        for b in group:
            if group[a] is not group[b] and len(urls[a] & urls[b]) >= Fraction(str(similarity)) * len(urls[a] | urls[b]):
                group[a] |= group[b]
                for ip in group[b]:
                    group[ip] = group[a]
    return {(ip, min(own, key=str.encode), len(own), requests[ip], len(urls[ip])) for ip, own in group.items() if len(own) > 1}


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_groups_equal_all_pairs(spark, similarity):
    """A made-up log: a page that all share, families of clients that differ in a few URLs, and equal ones."""
    draw, log = random.Random(4), []
    for family in range(12):
        base = [f"/{family}/{i}" for i in range(draw.randint(1, 30))]
        for client in range(12):
            urls = {"/", *(u if draw.random() < 0.93 else f"{u}?{client}" for u in base)}
            log += [(f"10.{family}.0.{client}", u) for u in urls for _ in range(1 + 11 // len(urls) * (client % 4 > 0))]
    log += [(f"10.99.0.{client}", "/") for client in range(200) for _ in range(10 + client % 3)]
    found = similar_clients(spark.createDataFrame(log, "ip string, url string"), similarity).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_groups(log, similarity)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_of_a_log(spark, data_root, scale):
    requests = load_requests(spark, f"{data_root}/{scale}").select("ip", "url").cache()
    for similarity in (0.2, 0.8):
        assert {tuple(r) for r in similar_clients(requests, similarity).collect()} == plain_groups(requests.collect(), similarity)


def test_a_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(150)] + [("x", "y")], "a string, b string")
    assert {tuple(r) for r in linked_groups(links).collect()} == {*((f"{i:03}", "000") for i in range(151)), ("x", "x"), ("y", "x")}
    assert linked_groups(links.limit(0)).count() == 0


def test_similarity_must_be_a_share(spark):
    with pytest.raises(ValueError):
        similar_clients(spark.createDataFrame([], "ip string, url string"), 0)
