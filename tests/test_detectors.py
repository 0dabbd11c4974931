"""Detector thresholds are strict; summaries and the report format numbers as specified."""

from __future__ import annotations

from logsift.operators import anomalies as A
from logsift.operators import traffic as T

# (ip, requests, errors): boundary cases around each threshold, made up for the
# test with documentation addresses.
BOUNDARIES = [
    ("192.0.2.1", 100, 0),
    ("192.0.2.2", 101, 0),
    ("192.0.2.3", 10, 10),
    ("192.0.2.4", 11, 11),
    ("192.0.2.5", 20, 6),
    ("192.0.2.6", 20, 7),
    ("192.0.2.7", 101, 101),
    ("192.0.2.8", 1600, 100),
]


def _requests(spark):
    rows = []
    for ip, n, e in BOUNDARIES:
        rows += [(ip, 400, "/x")] * e + [(ip, 399, "/y")] * (n - e)
    return spark.createDataFrame(rows, "ip string, status int, url string")


def test_high_volume_is_strict_and_ordered(spark):
    got = [r["ip"] for r in A.high_volume_ips(A.ip_error_profile(_requests(spark))).collect()]
    assert got == ["192.0.2.8", "192.0.2.2", "192.0.2.7"]


def test_high_error_is_strict_and_ordered(spark):
    got = [r["ip"] for r in A.high_error_ips(A.ip_error_profile(_requests(spark))).collect()]
    assert got == ["192.0.2.4", "192.0.2.7", "192.0.2.6"]


def test_counts_and_share_labels(spark):
    req = _requests(spark)
    assert T.count_requests(req).first()[0] == 1963
    assert tuple(A.anomaly_counts(A.ip_error_profile(req)).first()) == (3, 3)
    labels = [r["label"] for r in T.status_share(req).collect()]
    assert labels == ["HTTP 399 — 1,728 (88.0%)", "HTTP 400 — 235 (12.0%)"]


def test_report_formats_counts_and_rounds_half_even(spark):
    hv = A.high_volume_ips(A.ip_error_profile(_requests(spark)))
    first = A.anomalous_ip_report(hv).first()
    assert tuple(first) == ("192.0.2.8", "1,600", "100", "6.2%")


def test_raising_a_threshold_never_adds_an_ip(spark):
    rows = A.threshold_sweep(A.ip_error_profile(_requests(spark))).collect()
    by = {(r["ip_threshold"], r["error_rate_threshold"]): r for r in rows}
    assert len(rows) == 24
    for (t, r), row in by.items():
        for (t2, r2), row2 in by.items():
            if t2 >= t and r2 >= r:
                assert row2["high_volume_count"] <= row["high_volume_count"]
                assert row2["high_error_count"] <= row["high_error_count"]
                assert row2["both_count"] <= row["both_count"]


def test_flag_detectors_lists_an_ip_under_both(spark):
    got = {(r["detector"], r["ip"]) for r in A.flag_detectors(A.ip_error_profile(_requests(spark))).collect()}
    assert ("high_volume", "192.0.2.7") in got and ("high_error", "192.0.2.7") in got
    assert len(got) == 6


def test_empty_input(spark):
    empty = spark.createDataFrame([], "ip string, status int")
    assert A.high_volume_ips(A.ip_error_profile(empty)).count() == 0
    assert tuple(A.anomaly_counts(A.ip_error_profile(empty)).first()) == (0, 0)
    assert T.status_share(empty).count() == 0


def test_bundles_use_the_original_keys(spark):
    req = _requests(spark)
    found = A.find_anomalies(req)
    assert set(found) == {"high_volume_ips", "high_error_ips"}
    assert found["high_volume_ips"].count() == 3 and found["high_error_ips"].count() == 3
    summary = T.traffic_bundle(req)
    assert set(summary) == {"top_urls", "top_ips", "status_distribution"}
    assert [tuple(r) for r in summary["status_distribution"].collect()] == [(399, 1728), (400, 235)]
