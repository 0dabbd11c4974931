"""Every exactly stated job against its DuckDB reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from logsift.plans import jobs as J
from logsift.plans import line_index as X
from logsift.plans import reference_sql as R
from logsift.plans import summaries as S
from tests.conftest import duck_for
from tests.helpers import as_bag

PAIRS = [
    (X.seen_line_index, R.SEEN_LINES_SQL),
    (J.client_lookup, R.MALICIOUS_REQUESTS_SQL),
    (S.extract_log_fields, R.EXTRACTED_FIELDS_SQL),
    (S.drop_malformed_lines, R.MATCHED_FIELDS_SQL),
    (S.parse_log_timestamp, R.MATCHED_WITH_TIME_SQL),
    (S.add_time_parts, R.MATCHED_WITH_TIME_PARTS_SQL),
    (S.requests, R.REQUEST_TABLE_SQL),
    (S.ingest_keep_missing_size, R.KEEP_MISSING_SIZE_SQL),
    (S.ingest_extended_fields, R.EXTENDED_REQUESTS_SQL),
    (S.dedupe_delivered_lines, R.DELIVERED_LINES_SQL),
    (S.count_requests, R.REQUEST_COUNT_SQL),
    (S.status_distribution, R.STATUS_DISTRIBUTION_SQL),
    (S.status_share, R.STATUS_SHARE_SQL),
    (S.top_urls, R.TOP_URLS_SQL),
    (S.top_ips, R.TOP_IPS_SQL),
    (S.method_distribution, R.METHOD_DISTRIBUTION_SQL),
    (S.top_paths, R.TOP_PATHS_SQL),
    (S.bytes_per_url, R.BYTES_PER_URL_SQL),
    (S.top_urls_per_server, R.TOP_URLS_PER_SERVER_SQL),
    (S.hourly_requests, R.HOURLY_REQUESTS_SQL),
    (S.status_class_by_hour, R.STATUS_CLASS_BY_HOUR_SQL),
    (S.daily_traffic_summary, R.DAILY_TRAFFIC_SUMMARY_SQL),
    (S.top_error_urls, R.TOP_ERROR_URLS_SQL),
    (S.top_bandwidth_ips, R.TOP_BANDWIDTH_IPS_SQL),
    (S.preview_requests, R.PREVIEW_REQUESTS_SQL),
    (S.site_traffic_summary, R.SITE_TRAFFIC_SUMMARY_SQL),
    (S.ip_error_profile, R.IP_ERROR_PROFILE_SQL),
    (S.high_volume_ips, R.HIGH_VOLUME_IPS_SQL),
    (S.high_error_ips, R.HIGH_ERROR_IPS_SQL),
    (S.anomalous_ip_report, R.ANOMALOUS_IP_REPORT_SQL),
    (S.anomaly_counts, R.ANOMALY_COUNTS_SQL),
    (S.threshold_sweep, R.THRESHOLD_SWEEP_SQL),
    (S.hourly_ip_detection, R.HOURLY_IP_DETECTION_SQL),
    (S.flagged_ip_url_breakdown, R.FLAGGED_IP_URL_BREAKDOWN_SQL),
    (S.attack_timeline, R.ATTACK_TIMELINE_SQL),
    (S.rate_limit_violations, R.RATE_LIMIT_VIOLATIONS_SQL),
    (S.not_found_profile, R.NOT_FOUND_PROFILE_SQL),
    (S.requests_per_minute, R.REQUESTS_PER_MINUTE_SQL),
    (S.request_volume_spikes, R.REQUEST_VOLUME_SPIKES_SQL),
    (S.error_rate_surges, R.ERROR_RATE_SURGES_SQL),
    (S.server_error_surges, R.SERVER_ERROR_SURGES_SQL),
    (S.ewma_traffic_alerts, R.EWMA_TRAFFIC_ALERTS_SQL),
    (S.ip_sessions, R.IP_SESSIONS_SQL),
    (S.url_transitions, R.URL_TRANSITIONS_SQL),
    (S.distinct_ips_per_hour, R.DISTINCT_IPS_PER_HOUR_SQL),
    (S.ip_first_last_seen, R.IP_FIRST_LAST_SEEN_SQL),
    (S.new_ips_per_day, R.NEW_IPS_PER_DAY_SQL),
    (S.malformed_line_report, R.MALFORMED_LINE_REPORT_SQL),
    (S.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    (S.server_offset_check, R.SERVER_OFFSET_CHECK_SQL),
    (S.unknown_server_lines, R.UNKNOWN_SERVER_LINES_SQL),
    (S.missing_log_lines, R.MISSING_LOG_LINES_SQL),
    (S.unblocked_malicious_ips, R.UNBLOCKED_MALICIOUS_IPS_SQL),
    (S.incident_report, R.INCIDENT_REPORT_SQL),
    (S.blocklist_backtest, R.BLOCKLIST_BACKTEST_SQL),
    (S.latest_ip_labels, R.LATEST_IP_LABELS_SQL),
    (S.label_conflicts, R.LABEL_CONFLICTS_SQL),
    (S.labeled_ip_activity, R.LABELED_IP_ACTIVITY_SQL),
    (S.detector_evaluation, R.DETECTOR_EVALUATION_SQL),
    (S.crawler_traffic_share, R.CRAWLER_TRAFFIC_SHARE_SQL),
    (S.user_agent_breakdown, R.USER_AGENT_BREAKDOWN_SQL),
    (S.referrer_hosts, R.REFERRER_HOSTS_SQL),
    (S.validate_synth_runs, R.VALIDATE_SYNTH_RUNS_SQL),
    (J.ip_feature_table, R.IP_FEATURE_TABLE_SQL),
    (J.ingest_with_quarantine, R.QUARANTINE_SQL),
    (J.detect_anomalies, R.DETECTIONS_SQL),
    (J.traffic_summary, R.TRAFFIC_SUMMARY_SQL),
    (J.log_analysis_run, R.LOG_ANALYSIS_RUN_SQL),
    (J.backfill_request_dates, R.BACKFILLED_DATES_SQL),
    (J.flagged_ip_registry, R.FLAGGED_IP_REGISTRY_SQL),
    (J.ip_flag_history, R.IP_FLAG_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    got = as_bag(job(spark, folder).collect())
    ref = as_bag(duck_for(folder).execute(sql).fetchall())
    assert got == ref
