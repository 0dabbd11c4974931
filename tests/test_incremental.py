"""Incremental runs: any split of arrivals, and a stop before commit, give the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsift.plans import incremental as INC
from logsift.plans import jobs as J
from logsift.plans import state
from logsift.plans.common import load_requests
from logsift.sources.tables import read_access_lines
from tests.helpers import as_bag


def _cutoffs(spark, folder, k):
    return INC.arrival_cutoffs(spark, folder, k)


def test_stop_before_commit_then_restart(spark, odd_dir, scratch_dir):
    state_dir = f"{scratch_dir}/state"
    cuts = _cutoffs(spark, odd_dir, 4)
    INC.incremental_ingest_run(spark, odd_dir, state_dir, cuts[0])
    # Run 2 stages its rows and stops before committing: nothing becomes visible.
    INC.stage_run(spark, odd_dir, state_dir, cuts[2])
    assert state.last_commit(spark, state_dir)["run"] == 1
    before = INC.committed_requests(spark, state_dir).count()
    assert before == spark.read.parquet(f"{state_dir}/requests").where("run = 1").count()
    # The restarted run 2 uses another cut-off; later runs finish the table.
    INC.incremental_ingest_run(spark, odd_dir, state_dir, cuts[1])
    INC.incremental_ingest_run(spark, odd_dir, state_dir, cuts[3])
    INC.incremental_ingest_run(spark, odd_dir, state_dir)
    got = as_bag(INC.committed_requests(spark, state_dir).collect())
    assert got == as_bag(load_requests(spark, odd_dir).collect())


def test_merged_tables_equal_batch_aggregates(spark, odd_dir, scratch_dir):
    state_dir = f"{scratch_dir}/rollup"
    for cut in _cutoffs(spark, odd_dir, 3):
        INC.merge_run(spark, odd_dir, state_dir, "hourly_rollup", cut)
    INC.merge_run(spark, odd_dir, state_dir, "hourly_rollup", commit=False)
    got = as_bag(INC.derived_table(spark, state_dir, "hourly_rollup").collect())
    req = load_requests(spark, odd_dir, with_server=True)
    batch = INC._hourly_delta(req)
    assert got == as_bag(batch.select(*INC.derived_table(spark, state_dir, "hourly_rollup").columns).collect())


def test_registry_rerun_of_a_day_changes_nothing(spark, mid_dir, scratch_dir):
    table_dir = f"{scratch_dir}/requests"
    J.write_request_table(load_requests(spark, mid_dir), table_dir)
    state_dir = f"{scratch_dir}/flags"
    days = [r[0].isoformat() for r in spark.read.parquet(table_dir).where(F.col("day").isNotNull())
            .select("day").distinct().collect()]
    for d in sorted(days):
        J.merge_daily_flags(spark, table_dir, state_dir, d)
    first = as_bag(J.flag_registry(spark, state_dir).collect())
    J.merge_daily_flags(spark, table_dir, state_dir, sorted(days)[2])
    assert as_bag(J.flag_registry(spark, state_dir).collect()) == first
    history = J.flag_history(spark, state_dir).collect()
    by_ip = {}
    for r in history:
        by_ip[r["ip"]] = by_ip.get(r["ip"], 0) + r["days"]
    assert by_ip == {r[0]: r[3] for r in first}


def test_backfill_is_idempotent_and_leaves_other_dates(spark, mid_dir, scratch_dir):
    table_dir = f"{scratch_dir}/requests"
    J.write_request_table(load_requests(spark, mid_dir), table_dir)
    before = as_bag(J.read_request_table(spark, table_dir).collect())
    J.backfill_request_dates_to(spark, mid_dir, table_dir)
    J.backfill_request_dates_to(spark, mid_dir, table_dir)
    assert as_bag(J.read_request_table(spark, table_dir).collect()) == before


def test_arrival_filter_reaches_the_scan(spark, mid_dir):
    raw = read_access_lines(spark, mid_dir).where(F.col("ingested_at") <= INC._ts(1_772_500_000_000_000))
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThanOrEqual(ingested_at" in plan
