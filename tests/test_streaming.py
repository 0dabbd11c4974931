"""Streams over lines that land in three parts, stopped and restarted between them, against batch results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timezone
from fractions import Fraction
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, floor_to_seconds
from logsift.operators.ingest import extract_log_fields, parse_log_timestamp
from logsift.operators.timeseries import error_rate_surges
from logsift.operators.traffic import status_distribution
from logsift.plans.common import load_requests
from logsift.plans.incremental import arrival_cutoffs
from logsift.sources.tables import read_access_lines
from logsift.streaming import jobs as SJ
from logsift.streaming.allowance import follow_allowance
from tests.helpers import as_bag


@pytest.fixture(scope="module")
def streamed(spark, odd_dir, tmp_path_factory):
    """Runs a stream job over the odd tables and returns its result folder."""
    cuts = arrival_cutoffs(spark, odd_dir, 3)
    lines, arrival = read_access_lines(spark, odd_dir), F.unix_micros("ingested_at")

    def run(start):
        base = tmp_path_factory.mktemp("stream")
        for low, high in zip([0, *cuts], cuts):
            lines.where((arrival > low) & (arrival <= high)).write.mode("append").parquet(f"{base}/landing")
            start(SJ.read_line_stream(spark, f"{base}/landing"), f"{base}/sink", f"{base}/checkpoint").awaitTermination()
        return f"{base}/sink"

    return run


def counts_by(requests, *keys):
    """Per key: requests that arrived within the hour, and all."""
    on_time = F.unix_micros("ingested_at") - F.unix_micros("timestamp") <= 3600 * 1_000_000
    rows = requests.groupBy(*keys).agg(F.count_if(on_time), F.count(F.lit(1))).collect()
    return {tuple(r)[:-2]: tuple(r)[-2:] for r in rows}


def assert_between(found, bounds):
    assert found.keys() <= bounds.keys()
    for key, (least, most) in bounds.items():
        assert least <= found.get(key, 0) <= most


@pytest.fixture(scope="module")
def timed(spark, odd_dir):
    return load_requests(spark, odd_dir, with_server=True, with_arrival=True).where("timestamp is not null").cache()


def test_ingest_appends_each_request_once(spark, odd_dir, streamed):
    found = SJ.read_streamed_requests(spark, streamed(SJ.start_streaming_ingest))
    assert as_bag(found.collect()) == as_bag(load_requests(spark, odd_dir).collect())


def test_status_counts_equal_batch(spark, odd_dir, streamed):
    found = SJ.read_status_counts(spark, streamed(SJ.start_status_counts))
    assert as_bag(found.collect()) == as_bag(status_distribution(load_requests(spark, odd_dir)).collect())


def test_minute_rollup_lies_between_on_time_and_all(spark, odd_dir, streamed, timed):
    """Of a line whose deliveries differ within one micro-batch either may count, so their minutes are left out."""
    lines = read_access_lines(spark, odd_dir)
    differing = (lines.groupBy("file_path", "line_no").agg(F.count_distinct(F.coalesce("value", F.lit(""))).alias("texts"))
                 .where("texts > 1"))
    unsure = {r.minute for r in extract_log_fields(lines.join(differing, ["file_path", "line_no"])).transform(parse_log_timestamp)
              .select(floor_to_seconds("timestamp", 60).alias("minute")).distinct().collect()}
    assert len(unsure) < 5
    found = SJ.read_minute_rollup(spark, streamed(SJ.start_minute_rollup)).collect()
    bounds = counts_by(timed, floor_to_seconds("timestamp", 60), clean_text("server"))
    assert_between({(r.minute_start, r.server): r.requests for r in found if r.minute_start not in unsure},
                   {key: bound for key, bound in bounds.items() if key[0] not in unsure})


def test_detection_reports_counts_within_bounds(spark, streamed, timed):
    found = SJ.read_ip_detection(spark, streamed(SJ.start_ip_detection)).collect()
    bounds = counts_by(timed, floor_to_seconds("timestamp", 600), "ip")
    assert found
    for r in found:
        least, most = bounds[r.window_start, r.ip]
        assert least <= r.total_requests <= most


def test_top_urls_are_ranked_within_bounds(spark, streamed, timed):
    found = SJ.read_windowed_top_urls(spark, streamed(SJ.start_windowed_url_counts), n=3).collect()
    bounds = counts_by(timed, floor_to_seconds("timestamp", 300), "url")
    assert found and max(r.rank for r in found) == 3
    assert all(r.request_count <= bounds[r.window_start, r.url][1] for r in found)


def test_surges_alert_once_when_their_window_closes(spark, streamed, timed):
    found = SJ.read_surge_alerts(spark, streamed(SJ.start_surge_alerts)).collect()
    surges = {r.bucket_start for r in error_rate_surges(timed).where("is_surge").collect()}
    assert found and len({r.bucket_start for r in found}) == len(found)
    assert len(surges & {r.bucket_start for r in found}) >= 0.8 * len(surges)


def test_sessions_hold_no_more_than_was_requested(spark, streamed, timed):
    found = SJ.read_sessions(spark, streamed(SJ.start_sessions)).collect()
    per_ip = counts_by(timed, "ip")
    assert found
    for ip in {r.ip for r in found}:
        assert sum(r.requests for r in found if r.ip == ip) <= per_ip[ip,][1]
    assert all(r.session_start <= r.session_end and r.errors <= r.requests for r in found)


def refusals(seconds, size, refill_seconds):
    """Requests, refused ones and the first refused second, by a plain loop with exact fractions."""
    left, last, refused = Fraction(size), None, []
    for at in sorted(seconds):
        left = min(Fraction(size), left + Fraction(at - (last if last is not None else at), refill_seconds))
        last = at
        if left >= 1:
            left -= 1
        else:
            refused.append(at)
    return len(seconds), len(refused), refused[0] if refused else None


def test_rate_limit_alerts_lie_between_on_time_and_all(spark, streamed, timed):
    found = {r.ip: r for r in SJ.read_rate_limit_alerts(spark, streamed(lambda *a: SJ.start_rate_limit_alerts(*a, allowance=2))).collect()}
    timely, every = defaultdict(list), defaultdict(list)
    for r in timed.selectExpr("ip", "unix_seconds(timestamp) s", "unix_micros(ingested_at) - unix_micros(timestamp) <= 3600000000 on_time").collect():
        every[r.ip].append(r.s)
        if r.on_time:
            timely[r.ip].append(r.s)
    assert len(found) > 3
    for ip, seconds in every.items():
        least, most = refusals(timely[ip], 2, 36), refusals(seconds, 2, 36)
        if ip in found:
            assert least[0] <= found[ip].requests <= most[0] and least[1] <= found[ip].refused <= most[1]
            assert most[2] <= found[ip].first_refused.replace(tzinfo=timezone.utc).timestamp() <= (least[2] or float("inf"))
        else:
            assert not least[1]


def test_an_allowance_in_order_equals_a_plain_loop():
    """Made-up seconds of one client, handed over in parts that overlap by less than an hour."""
    draw = random.Random(1)
    seconds = sorted(draw.randrange(40_000) for _ in range(900))
    parts, state = [[s for s in seconds if s // 3000 == k] for k in range(14)], SimpleNamespace(exists=False)
    state.update = lambda value: state.__dict__.update(exists=True, get=value)
    parts = [[s for s in part if s % 7] + [s for s in before if not s % 7] for part, before in zip([*parts, []], [[], *parts])]
    run = follow_allowance(10, 36)
    for part in parts:
        counts = pd.Series(part).value_counts()
        rows = list(run(("a",), iter([pd.DataFrame({"second": counts.index, "requests": counts.to_numpy()})]), state))
    late = [s for k, part in enumerate(parts) for s in part if s < max((x for p in parts[:k] for x in p), default=0) - 3600]
    kept = list((Counter(seconds) - Counter(late)).elements())
    assert tuple(rows[0].iloc[0])[1:] == refusals(kept, 10, 36)


def test_clients_that_share_a_group_keep_their_own_allowances():
    """Made-up requests of 20 clients in three parts, each client in some of them, together and one by one."""
    draw = random.Random(2)
    parts = [pd.DataFrame([(f"client {c}", 4000 * k + draw.randrange(6000), draw.randrange(1, 4)) for c in range(20) if (c + k) % 4
                           for _ in range(c * 5 + 1)], columns=["ip", "second", "requests"]) for k in range(3)]

    def alerts(key, parts):
        state, latest = SimpleNamespace(exists=False), {}
        state.update = lambda value: state.__dict__.update(exists=True, get=value)
        for part in parts:
            for found in follow_allowance(10, 36)((key,), iter([part[:50], part[50:]]), state):
                latest.update({r.ip: tuple(r)[1:] for r in found.itertuples(index=False)})
        return latest

    alone = {}
    for ip in {ip for part in parts for ip in part["ip"]}:
        alone |= alerts(ip, [part.loc[part["ip"] == ip, ["second", "requests"]] for part in parts if ip in set(part["ip"])])
    assert 5 < len(alone) < 20
    assert alerts(7, parts) == alone
