"""Physical plans: pruned scans, bounded top-k, no Python in the hot path."""

from __future__ import annotations

from logsift.operators import traffic as T
from logsift.plans import summaries as S
from logsift.plans.common import load_requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_urls_uses_bounded_top_k(spark, small_dir):
    plan = _plan(S.top_urls(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_ingest_has_no_python_evaluation(spark, small_dir):
    plan = _plan(load_requests(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(T.status_distribution(load_requests(spark, small_dir)))
    assert "ReadSchema: struct<value:string,file_path:string,line_no:bigint,ingested_at:timestamp>" in plan
    assert "server" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_urls_per_server_limits_groups_before_the_shuffle(spark, small_dir):
    df = S.top_urls_per_server(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_summary_bundle_reads_the_log_once(spark, small_dir):
    from logsift.plans.jobs import traffic_summary_frame

    plan = _final_plan(traffic_summary_frame(load_requests(spark, small_dir)))
    assert plan.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in plan


def test_multi_branch_jobs_read_the_log_once(spark, small_dir):
    for job in (S.flagged_ip_url_breakdown, S.attack_timeline, S.requests_per_minute,
                S.url_transitions, S.new_ips_per_day):
        plan = _final_plan(job(spark, small_dir))
        assert plan.count("FileScan parquet") <= 1, job.__name__
