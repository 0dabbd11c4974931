"""Jobs that write: empty logs, days that lose their rows, lines delivered damaged first."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from logsift.operators.timeseries import ewma_traffic_alerts
from logsift.plans import incremental as INC
from logsift.plans import jobs as J
from logsift.plans import state


def write_log(spark, folder, rows, source):
    """A data folder whose log holds ``rows`` of (value, file, line number, arrival) and no other changes."""
    for name in ("servers", "ip_labels", "traffic_profiles", "synth_runs"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    (spark.createDataFrame(rows, "value string, file_path string, line_no bigint, ingested_at timestamp")
     .select("value", F.lit("web-1").alias("server"), "file_path", "line_no", "ingested_at")
     .write.mode("overwrite").parquet(f"{folder}/access_lines.parquet"))
    return str(folder)


def line(day, ip="10.0.0.1", status=200):
    return f'{ip} - - [{day:02d}/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" {status} 5'


def at(hour):
    return dt.datetime(2026, 3, 9, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job", [
    J.ingest_access_log, J.ingest_with_quarantine, J.detect_anomalies, J.traffic_summary, J.log_analysis_run,
    J.backfill_request_dates, J.flagged_ip_registry, J.ip_flag_history, INC.incremental_ingest, INC.hourly_rollup_merge,
    INC.ip_daily_profile_upsert], ids=lambda job: job.__name__)
def test_an_empty_log_gives_an_empty_result(spark, tmp_path, small_dir, job):
    rows = job(spark, write_log(spark, tmp_path, [], small_dir)).collect()
    assert len(rows) == (1 if job is J.log_analysis_run else 0)


def test_nothing_to_flag_is_an_empty_result(spark, tmp_path, small_dir):
    folder = write_log(spark, tmp_path, [(line(4), "f", 1, at(1))], small_dir)
    assert J.detect_anomalies(spark, folder).count() == 0


def test_a_backfill_replaces_dates_that_have_no_rows_any_more(spark, tmp_path, small_dir):
    table = f"{tmp_path}/requests"
    folder = write_log(spark, tmp_path, [(line(d), "f", d, at(1)) for d in (3, 4, 5)], small_dir)
    J.ingest_access_log_to(spark, folder, table)
    write_log(spark, tmp_path, [(line(5), "f", 5, at(1))], small_dir)
    assert [r.line_no for r in J.backfill_request_dates_to(spark, folder, table).collect()] == [5]
    assert sorted(r.line_no for r in J.read_request_table(spark, table).collect()) == [3, 5]


def test_a_day_without_flags_loses_its_old_ones(spark, tmp_path, small_dir):
    table, state = f"{tmp_path}/requests", f"{tmp_path}/state"
    bad = [(line(4, "10.0.0.9", 500), "f", i, at(1)) for i in range(30)]
    folder = write_log(spark, tmp_path, bad, small_dir)
    J.ingest_access_log_to(spark, folder, table)
    J.merge_daily_flags(spark, table, state, "2026-03-04")
    assert [r.ip for r in J.flag_registry(spark, state).collect()] == ["10.0.0.9"]
    write_log(spark, tmp_path, [(line(4), "f", 1, at(1))], small_dir)
    J.backfill_request_dates_to(spark, folder, table)
    J.merge_daily_flags(spark, table, state, "2026-03-04")
    assert J.flag_registry(spark, state).count() == 0


def test_a_line_damaged_at_first_stays_out_in_later_runs(spark, tmp_path, small_dir):
    rows = [(None, "f", 1, at(1)), (line(4), "f", 2, at(1)), (line(4), "f", 1, at(20)), (line(5), "f", 3, at(20))]
    folder = write_log(spark, tmp_path, rows, small_dir)
    assert sorted(r.line_no for r in INC.incremental_ingest(spark, folder).collect()) == [2, 3]
    assert sum(r.requests for r in INC.hourly_rollup_merge(spark, folder).collect()) == 2
    assert sum(r.requests for r in INC.ip_daily_profile_upsert(spark, folder).collect()) == 2


def test_incremental_runs_equal_batch_on_awkward_lines(spark, odd_dir):
    batch = J.ingest_access_log(spark, odd_dir)
    runs = INC.incremental_ingest(spark, odd_dir, runs=4).select(batch.columns)
    assert batch.exceptAll(runs).count() == runs.exceptAll(batch).count() == 0


def test_moving_average_remembers_a_burst_days_before(spark):
    start = dt.datetime(2026, 3, 2, 17, 30, tzinfo=dt.timezone.utc)
    counts = {0: 50_000, 1: 3, 700: 25, 4000: 1, 4001: 40}
    requests = spark.createDataFrame([(start + dt.timedelta(minutes=m), n) for m, n in counts.items()], "timestamp timestamp, n int").select(
        "timestamp", F.lit(200).alias("status"), F.lit(1).alias("bytes"), F.lit("a").alias("ip"), F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    found = ewma_traffic_alerts(requests).collect()
    average = None
    assert len(found) == 4002
    for m, row in enumerate(found):
        n = counts.get(m, 0)
        assert row.requests == n and row.is_alert == (average is not None and n > 3 * average and n >= 20)
        average = float(n) if average is None else 0.1 * n + 0.9 * average
        assert row.ewma == pytest.approx(average, rel=1e-9)


def test_jobs_keep_the_counts_they_report(spark, odd_dir, tmp_path):
    found = J.ingest_with_quarantine_to(spark, odd_dir, f"{tmp_path}/ingest")
    assert J.read_request_table(spark, found["requests"]).count() == found["kept"] > 0
    assert J.read_request_days(spark, found["requests"]).where("day = date'2026-03-04'").count() > 0
    assert J.read_quarantine(spark, f"{tmp_path}/ingest").count() == found["quarantined"] > 0
    assert state.read_json(spark, f"{tmp_path}/ingest/{J.REPORT_FILE}") == found
    flagged = J.detect_anomalies_to(J.read_request_table(spark, found["requests"]), f"{tmp_path}/flags")
    assert state.read_json(spark, f"{tmp_path}/flags/{J.REPORT_FILE}") == flagged
    assert J.read_detections(spark, f"{tmp_path}/flags").count() == sum(flagged.values())
