"""Spike and surge detectors on a made-up series with one planted burst, against a direct computation."""

from __future__ import annotations

import datetime as dt
import statistics

from logsift.operators import timeseries as TS

START = dt.datetime(2026, 3, 2, 0, 0, 0)


def _requests(spark):
    # Made up for the test: two servers, 5 requests per 5-minute bucket for
    # three hours, a quiet gap, and bucket 20 where server "b" fails 60 of 70
    # requests.
    rows = []
    for b in range(36):
        if b in (8, 9):
            continue
        t = START + dt.timedelta(minutes=5 * b)
        for i in range(5):
            rows.append(("a" if i % 2 else "b", t + dt.timedelta(seconds=i), 200))
        if b == 20:
            rows += [("b", t + dt.timedelta(seconds=10), 500)] * 60
            rows += [("b", t + dt.timedelta(seconds=11), 200)] * 10
    return spark.createDataFrame([r + (None,) for r in rows],
                                 "server string, timestamp timestamp, status int, bytes bigint")


def _series(rows):
    counts = {}
    for server, ts, status in rows:
        b = int((ts - START).total_seconds()) // 300
        n, e = counts.get(b, (0, 0))
        counts[b] = (n + 1, e + (status >= 400))
    return [counts.get(b, (0, 0)) for b in range(max(counts) + 1)]


def test_volume_spikes_match_direct_computation(spark):
    req = _requests(spark)
    got = {r["bucket_start"]: r for r in TS.request_volume_spikes(req).collect()}
    series = _series([tuple(r)[:3] for r in req.collect()])
    assert len(got) == len(series)
    for i, (n, _) in enumerate(series):
        row = got[START + dt.timedelta(minutes=5 * i)]
        assert row["requests"] == n
        if i < 12:
            assert row["baseline_mean"] is None and not row["is_spike"]
        else:
            prev = [s[0] for s in series[i - 12:i]]
            mean, sd = statistics.fmean(prev), statistics.pstdev(prev)
            assert abs(row["baseline_mean"] - mean) < 1e-9 and abs(row["baseline_sd"] - sd) < 1e-9
            assert row["is_spike"] == (n > mean + 3 * sd)
    assert got[START + dt.timedelta(minutes=100)]["is_spike"]
    assert got[START + dt.timedelta(minutes=40)]["requests"] == 0


def test_error_surges_fleet_and_per_server(spark):
    req = _requests(spark)
    fleet = {r["bucket_start"]: r["is_surge"] for r in TS.error_rate_surges(req).collect()}
    assert [k for k, v in fleet.items() if v] == [START + dt.timedelta(minutes=100)]
    per_server = TS.server_error_surges(req).collect()
    assert [(r["server"], r["bucket_start"], r["requests"], r["errors"]) for r in per_server] == [
        ("b", START + dt.timedelta(minutes=100), 73, 60)]
    assert per_server[0]["baseline_rate"] == 0.0


def test_gap_filled_series_has_every_minute(spark):
    req = _requests(spark)
    rows = TS.requests_per_minute(req).collect()
    assert len(rows) == 35 * 5 + 1
    assert sum(r["requests"] for r in rows) == req.count()
    assert all(r["total_bytes"] == 0 for r in rows)


def test_one_wrong_clock_does_not_stretch_a_series(spark):
    """Two lines within a day, and lines dated 1970 and 9999."""
    times = [60, 1_772_400_000, 1_772_400_000 + 3 * 3600, 253_370_764_800]
    requests = spark.createDataFrame([(t, 200, 1) for t in times], "t bigint, status int, bytes bigint").selectExpr("timestamp_seconds(t) timestamp", "status", "bytes", "'s' server")
    series = TS.gap_filled(TS.bucket_counts(requests, 60), 60).select("bucket", "requests").collect()
    found = {r.bucket: r.requests for r in series}
    assert len(found) == len(series) < 6 * 1440 and sum(found.values()) == 4
    assert all(t in found and t - 60 in found for t in times[1:])
    assert all(t in found for t in range(times[1], times[2], 60))
    assert not any(r.is_spike for r in TS.request_volume_spikes(requests).collect() if r.requests == 0)
