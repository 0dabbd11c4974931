"""Synthetic traffic: validation order, repeatable draws, frequencies, attack windows, text round trip."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from logsift.operators import synth as Y
from logsift.operators.ingest import drop_malformed_lines, extract_log_fields, parse_log_timestamp
from logsift.plans import jobs as J

# Traffic profiles made up for the test, including a zero weight and a profile
# missing a positive method weight.
PROFILE_ROWS = [
    ("web", "url", "/a", 600, 100, 200),
    ("web", "url", "/b", 400, 1000, 1000),
    ("web", "url", "/never", 0, 1, 2),
    ("web", "method", "GET", 900, None, None),
    ("web", "method", "POST", 100, None, None),
    ("web", "status", "200", 950, None, None),
    ("web", "status", "500", 50, None, None),
    ("attack", "url", "/login", 1, 10, 20),
    ("attack", "method", "POST", 1, None, None),
    ("attack", "status", "401", 3, None, None),
    ("attack", "status", "429", 1, None, None),
    ("half", "url", "/x", 1, 1, 1),
    ("half", "method", "GET", 0, None, None),
    ("half", "status", "200", 1, None, None),
]
START = dt.datetime(2026, 3, 2, 0, 0, 0)

RUN_SCHEMA = ("run_id bigint, profile string, attack_profile string, num_requests bigint, start_at timestamp, "
              "duration_seconds bigint, attack_share double, attack_offset_seconds bigint, "
              "attack_duration_seconds bigint, attacker_count int, draw_key bigint")


def _profiles(spark):
    return spark.createDataFrame(PROFILE_ROWS, "profile string, field string, value string, weight int, "
                                               "min_bytes bigint, max_bytes bigint")


def _runs(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_validation_reasons_in_order(spark):
    runs = _runs(spark, [
        (1, "web", None, 10, START, 60, None, None, None, None, 1),
        (2, "nope", None, -1, START, 60, None, None, None, None, 1),
        (3, "web", None, -1, START, 60, None, None, None, None, 1),
        (4, "web", "nope", 10, START, 60, 0.5, None, 10, 2, 1),
        (5, "web", "attack", 10, START, 60, 1.5, None, 10, 2, 1),
        (6, "web", "attack", 10, START, 60, 0.5, None, 10, 0, 1),
        (7, "web", "attack", 10, START, 60, 0.5, None, 70, 2, 1),
        (8, "web", "attack", 10, START, 60, 0.5, 55, 10, 2, 1),
        (9, "web", "attack", 10, START, 60, 0.5, None, 10, 2, 1),
        (10, "half", None, 10, START, 60, None, None, None, None, 1),
        (11, "web", None, 0, START, 60, None, None, None, None, 1),
        (12, "web", "attack", 10, START, 60, None, -1, None, None, 1),
    ])
    got = {r["run_id"]: r["reason"] for r in Y.validate_synth_runs(runs, _profiles(spark)).collect()}
    assert got == {1: None, 2: "unknown_profile", 3: "negative_requests", 4: "unknown_attack_profile",
                   5: "bad_attack_share", 6: "no_attackers", 7: "attack_longer_than_run",
                   8: "attack_outside_run", 9: None, 10: "unknown_profile", 11: None, 12: "bad_attack_share"}


def test_normal_traffic_is_repeatable_and_follows_weights(spark):
    n = 200_000
    runs = _runs(spark, [(1, "web", None, n, START, 3600, None, None, None, None, 42),
                         (2, "web", None, 0, START, 3600, None, None, None, None, 42)])
    rows = Y.generate_normal_traffic(spark, runs, _profiles(spark))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = Y.generate_normal_traffic(spark, runs.repartition(3), _profiles(spark))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows.exceptAll(again).count() == 0 and again.exceptAll(rows).count() == 0
    assert rows.count() == n
    stats = rows.agg(F.min("row_index"), F.max("row_index"), F.min("timestamp"), F.max("timestamp"),
                     F.count_if(F.col("url") == "/never")).first()
    assert tuple(stats[:2]) == (0, n - 1)
    assert stats[2] == START and stats[3] == START + dt.timedelta(seconds=3599)
    assert stats[4] == 0

    def share_ok(col, value, p):
        k = rows.where(F.col(col) == value).count()
        assert abs(k / n - p) <= 0.005 + 4 * math.sqrt(p * (1 - p) / n)

    share_ok("url", "/a", 0.6)
    share_ok("method", "POST", 0.1)
    share_ok("status", 500, 0.05)
    sizes = rows.groupBy("url").agg(F.min("bytes"), F.max("bytes")).collect()
    assert {r[0]: (r[1], r[2]) for r in sizes} == {"/a": (100, 200), "/b": (1000, 1000)}
    octets = rows.select(F.split("ip", r"\.").alias("o")).select(
        *[F.min(F.col("o")[i].cast("int")).alias(f"lo{i}") for i in range(4)],
        *[F.max(F.col("o")[i].cast("int")).alias(f"hi{i}") for i in range(4)]).first()
    assert octets["lo0"] >= 1 and octets["lo3"] >= 1 and octets["hi0"] <= 255 and octets["lo1"] >= 0


def test_mixed_traffic_attack_rows(spark):
    n, share = 100_000, 0.8
    runs = _runs(spark, [(7, "web", "attack", n, START, 7200, share, 600, 1200, 9, 5)])
    rows = Y.generate_mixed_traffic(spark, runs, _profiles(spark))
    assert rows.count() == n
    lo, hi = START + dt.timedelta(seconds=600), START + dt.timedelta(seconds=1800)
    window = rows.where(F.col("timestamp").between(lo, hi))
    w = window.count()
    attacks = rows.where("is_attack")
    k = attacks.count()
    assert abs(k - share * w) <= 4 * math.sqrt(w * share * (1 - share)) + 1
    assert attacks.where(~F.col("timestamp").between(lo, hi)).count() == 0
    assert attacks.select("ip").distinct().count() == 9
    assert attacks.where((F.col("url") != "/login") | (F.col("method") != "POST")).count() == 0
    assert attacks.where(~F.col("status").isin(401, 429)).count() == 0


def test_formatted_lines_parse_back_in_any_session_zone(spark):
    runs = _runs(spark, [(1, "web", None, 2000, START, 86400, None, None, None, None, 3)])
    rows = Y.generate_normal_traffic(spark, runs, _profiles(spark))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        lines = Y.format_log_lines(rows)
        parsed = (extract_log_fields(lines).transform(drop_malformed_lines).transform(parse_log_timestamp)
                  .select("run_id", "row_index", "ip", "timestamp", "method", "url", "status", "bytes"))
        assert parsed.count() == 2000
        assert parsed.exceptAll(rows).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_run_whose_folder_exists_fails_alone_unless_replacing(spark, scratch_dir):
    runs = _runs(spark, [(1, "web", None, 500, START, 60, None, None, None, None, 1),
                         (2, "web", "attack", 800, START, 600, 1.0, 0, 600, 2, 2),
                         (3, "nope", None, 5, START, 60, None, None, None, None, 1)])
    out = f"{scratch_dir}/logs"
    report = {r["run_id"]: tuple(r)[1:] for r in J.write_synthetic_logs_to(spark, runs, _profiles(spark), out).collect()}
    assert report[1] == ("written", None, 500, 0)
    assert report[2][:3] == ("written", None, 800) and report[2][3] == 800
    assert report[3] == ("rejected", "unknown_profile", 0, None)
    back = spark.read.text(f"{out}/run_id=1")
    expected = Y.format_log_lines(Y.generate_normal_traffic(spark, runs, _profiles(spark))).where("run_id = 1")
    assert back.exceptAll(expected.select("value")).count() == 0 and back.count() == 500
    more = runs.union(_runs(spark, [(4, "web", None, 40, START, 60, None, None, None, None, 1), (5, "web", None, 0, START, 60, None, None, None, None, 1)]))
    report = {r["run_id"]: tuple(r)[1:] for r in J.write_synthetic_logs_to(spark, more, _profiles(spark), out).collect()}
    assert report == {1: ("failed", "folder_exists", 0, None), 2: ("failed", "folder_exists", 0, None), 3: ("rejected", "unknown_profile", 0, None),
                      4: ("written", None, 40, 0), 5: ("written", None, 0, 0)}
    assert [spark.read.text(f"{out}/run_id={i}").count() for i in (1, 4, 5)] == [500, 40, 0]
    J.write_synthetic_logs_to(spark, runs, _profiles(spark), out, replace=True)
    assert spark.read.text(f"{out}/run_id=1").count() == 500
