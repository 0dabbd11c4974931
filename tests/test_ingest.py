"""Which lines the grammar keeps, with which values, across sessions and ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.operators import ingest as I

T = "[05/Mar/2024:10:30:45 +0000]"
BASE = f'192.0.2.1 - - {T} "GET /a HTTP/1.1" 200 512'

# Edge-case lines, each with the expected outcome (None = dropped).  The lines,
# including the malformed ones, are made up for the test.
CASES = [
    (BASE, ("192.0.2.1", "GET", "/a", 200, 512, dt.datetime(2024, 3, 5, 10, 30, 45), 10, 30)),
    (BASE + ' "https://example.com/" "curl/8.0"', ("192.0.2.1", "GET", "/a", 200, 512, dt.datetime(2024, 3, 5, 10, 30, 45), 10, 30)),
    (f'2001:db8::1 id sam {T} "post /a?q=%20 HTTP/2" 201 0', ("2001:db8::1", "post", "/a?q=%20", 201, 0, dt.datetime(2024, 3, 5, 10, 30, 45), 10, 30)),
    (f'host.example.com - - {T} "GET /a" 200 1', ("host.example.com", "GET", "/a", 200, 1, dt.datetime(2024, 3, 5, 10, 30, 45), 10, 30)),
    ('192.0.2.1 - - [05/Mar/2024:23:30:00 -0500] "GET /a HTTP/1.1" 200 1', ("192.0.2.1", "GET", "/a", 200, 1, dt.datetime(2024, 3, 6, 4, 30), 4, 30)),
    ('192.0.2.1 - - [05/Mar/2024:01:15:00 +0530] "GET /a HTTP/1.1" 200 1', ("192.0.2.1", "GET", "/a", 200, 1, dt.datetime(2024, 3, 4, 19, 45), 19, 45)),
    ('192.0.2.1 - - [31/Feb/2024:00:00:00 +0000] "GET /a HTTP/1.1" 200 1', ("192.0.2.1", "GET", "/a", 200, 1, None, None, None)),
    (f'192.0.2.1 - - {T} "GET /a HTTP/1.1" 200 3000000000', ("192.0.2.1", "GET", "/a", 200, 3000000000, dt.datetime(2024, 3, 5, 10, 30, 45), 10, 30)),
    (f'192.0.2.1 - - {T} "GET /a HTTP/1.1" 999 12abc', ("192.0.2.1", "GET", "/a", 999, 12, dt.datetime(2024, 3, 5, 10, 30, 45), 10, 30)),
    (f'192.0.2.1 - - {T} "GET /a HTTP/1.1" 304 -', None),
    (f'192.0.2.1 - - {T} "GET /a b HTTP/1.1" 200 1', None),
    (f'192.0.2.1 - - {T} "-" 408 0', None),
    ('192.0.2.1 - - [05/Mar/2024:10:30:45] "GET /a HTTP/1.1" 200 1', None),
    (f'192.0.2.1 - - {T} "GET /a HTTP/1.1" 2000 1', None),
    (" " + BASE, None),
    ("", None),
    (None, None),
    (f'192.0.2.1 - - {T} "GET /a HTTP/1.1" 200 99999999999999999999999', ("192.0.2.1", "GET", "/a", 200, None, dt.datetime(2024, 3, 5, 10, 30, 45), 10, 30)),
]

ARRIVAL = dt.datetime(2024, 3, 5, 11, 0, 0)


def _raw(spark, cases=CASES, copies: bool = True):
    rows = [(v, "web-01", "/logs/a.log", i + 1, ARRIVAL) for i, (v, _) in enumerate(cases)]
    if copies:
        # An exact copy and a later redelivery of line 1 must count once.
        rows.append(rows[0])
        rows.append((rows[0][0], "web-01", "/logs/a.log", 1, ARRIVAL + dt.timedelta(hours=5)))
    return spark.createDataFrame(rows, "value string, server string, file_path string, line_no bigint, ingested_at timestamp")


def _expected(cases=CASES):
    out = {}
    for i, (_, exp) in enumerate(cases):
        if exp is not None:
            out[i + 1] = exp
    return out


def _actual(df):
    return {r["line_no"]: (r["ip"], r["method"], r["url"], r["status"], r["bytes"], r["timestamp"], r["hour"], r["minute"])
            for r in df.collect()}


def test_ingest_keeps_and_drops_lines(spark):
    got = _actual(I.ingest_requests(_raw(spark)))
    assert got == _expected()


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_times_are_utc_in_any_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = I.ingest_requests(_raw(spark)).select(
            "line_no", F.unix_seconds("timestamp").alias("s"), "hour", "minute").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    exp = {k: v for k, v in _expected().items()}
    for r in got:
        ts = exp[r["line_no"]][5]
        if ts is None:
            assert r["s"] is None and r["hour"] is None
        else:
            assert r["s"] == int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
            assert (r["hour"], r["minute"]) == (ts.hour, ts.minute)


def test_ansi_off_gives_same_rows(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = _actual(I.ingest_requests(_raw(spark)))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == _expected()


def test_extract_keeps_every_row_and_marks_unmatched(spark):
    rows = I.extract_log_fields(_raw(spark, copies=False)).orderBy("line_no").collect()
    assert len(rows) == len(CASES)
    null_row = rows[16]
    assert all(null_row[c] is None for c in I.FIELDS)
    empty = rows[15]
    assert [empty[c] for c in ("ip", "timestamp_str", "method", "url")] == ["", "", "", ""]
    assert empty["status"] is None and empty["bytes"] is None


def test_keep_missing_size_adds_exactly_dash_sizes(spark):
    strict = _actual(I.ingest_requests(_raw(spark)))
    relaxed = _actual(I.ingest_requests(_raw(spark), keep_missing_size=True))
    extra = {k: v for k, v in relaxed.items() if k not in strict}
    assert {k: relaxed[k] for k in strict} == strict
    assert list(extra) == [10]
    assert extra[10][3:5] == (304, None)


def test_quarantine_and_requests_partition_logged_lines(spark):
    raw = _raw(spark)
    kept = {r["line_no"] for r in I.ingest_requests(raw).select("line_no").collect()}
    quarantined = {r["line_no"]: r["reason"] for r in I.quarantine(raw).collect()}
    logged = {r["line_no"] for r in I.logged_lines(raw).collect()}
    assert kept.isdisjoint(quarantined) and kept | set(quarantined) == logged
    assert quarantined[17] == "null_line" and quarantined[16] == "no_match"


def test_logged_lines_count_deliveries(spark):
    lines = {r["line_no"]: r for r in I.logged_lines(_raw(spark)).collect()}
    assert lines[1]["deliveries"] == 3 and lines[1]["ingested_at"] == ARRIVAL
    assert lines[2]["deliveries"] == 1


def test_extended_fields(spark):
    cases = [
        (BASE + ' "https://example.com/x" "curl/8.0" 0.250', ("https://example.com/x", "curl/8.0", 0.25)),
        (BASE + ' "-" "-"', (None, None, None)),
        (BASE + ' "-" "Mozilla/5.0 (X11)" 1.5 \r', (None, "Mozilla/5.0 (X11)", 1.5)),
        (BASE, (None, None, None)),
        (BASE + ' "" "agent"', ("", "agent", None)),
    ]
    raw = _raw(spark, [(v, ()) for v, _ in cases], copies=False)
    got = {r["line_no"]: (r["referrer"], r["user_agent"], r["response_time"])
           for r in I.ingest_extended_requests(raw).collect()}
    assert got == {i + 1: exp for i, (_, exp) in enumerate(cases)}


def test_dataset_ingest_matches_reference_sql(spark, odd_dir):
    from logsift.plans.common import load_requests
    from logsift.plans.reference_sql import REQUEST_TABLE_SQL
    from tests.conftest import duck_for
    from tests.helpers import as_bag

    got = as_bag(load_requests(spark, odd_dir).collect())
    ref = as_bag(duck_for(odd_dir).execute(REQUEST_TABLE_SQL).fetchall())
    assert got == ref


def test_load_access_log_reads_text_files(spark, scratch_dir):
    from logsift.plans.common import load_access_log

    folder = f"{scratch_dir}/logs"
    import os

    os.makedirs(folder)
    lines = [v for v, _ in CASES if v is not None]
    half = len(lines) // 2
    for name, chunk in (("a.log", lines[:half]), ("b.log", lines[half:] + [lines[0]])):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join(chunk) + "\n")
    table = load_access_log(spark, f"{folder}/*.log", persist=True)
    rows = table.collect()
    table.unpersist()
    kept = sum(1 for v, exp in CASES if v is not None and exp is not None)
    assert len(rows) == kept + 1
    assert table.columns == ["ip", "timestamp_str", "method", "url", "status", "bytes", "timestamp", "hour", "minute"]
