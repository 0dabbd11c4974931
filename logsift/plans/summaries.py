"""Read-only report jobs over the request table: one function of (spark, data_dir) per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.operators import anomalies as A
from logsift.operators import blocking as B
from logsift.operators import clients as C
from logsift.operators import extended as X
from logsift.operators import incidents as IN
from logsift.operators import ingest as I
from logsift.operators import labels as L
from logsift.operators import networks as NE
from logsift.operators import quality as Q
from logsift.operators import routes as RO
from logsift.operators import sessions as SE
from logsift.operators import similarity as SI
from logsift.operators import sketches as SK
from logsift.operators import synth as Y
from logsift.operators import timeseries as TS
from logsift.operators import traffic as T
from logsift.operators import windows as WI
from logsift.plans.common import load_extended_requests, load_requests
from logsift.sources.tables import (
    read_access_lines,
    read_ip_labels,
    read_servers,
    read_synth_runs,
    read_traffic_profiles,
)


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivered lines under their declared schema, copies kept."""
    return read_access_lines(spark, data_dir)


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row split into the six access-log fields, before any line is dropped."""
    raw = read_access_lines(spark, data_dir).drop("server")
    return I.extract_log_fields(raw).select("file_path", "line_no", "ingested_at", *I.FIELDS)


def drop_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted rows whose line matched the grammar, copies kept."""
    return I.drop_malformed_lines(extract_log_fields(spark, data_dir))


def parse_log_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rows with the request instant parsed from the log time."""
    return I.parse_log_timestamp(drop_malformed_lines(spark, data_dir))


def add_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows with UTC hour and minute."""
    return I.add_time_parts(parse_log_timestamp(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table (one row per logged line that matches the grammar), not written."""
    return load_requests(spark, data_dir)


def ingest_keep_missing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table with a size of '-' accepted as NULL bytes."""
    return load_requests(spark, data_dir, keep_missing_size=True)


def count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.count_requests(load_requests(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.status_distribution(load_requests(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.status_share(load_requests(spark, data_dir))


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_urls(load_requests(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_ips(load_requests(spark, data_dir))


def method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.method_distribution(load_requests(spark, data_dir))


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_paths(load_requests(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return RO.top_routes(load_requests(spark, data_dir))


def heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return NE.heavy_networks(load_requests(spark, data_dir))


def bytes_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.bytes_per_url(load_requests(spark, data_dir))


def top_urls_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_urls_per_server(load_requests(spark, data_dir, with_server=True))


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_requests(load_requests(spark, data_dir))


def status_class_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.status_class_by_hour(load_requests(spark, data_dir))


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_traffic_summary(load_requests(spark, data_dir))


def top_error_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_error_urls(load_requests(spark, data_dir))


def top_bandwidth_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_bandwidth_ips(load_requests(spark, data_dir))


def preview_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.preview_requests(load_requests(spark, data_dir))


def site_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.site_traffic_summary(load_requests(spark, data_dir, with_server=True), read_servers(spark, data_dir))


def ip_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ip_error_profile(load_requests(spark, data_dir))


def high_volume_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_volume_ips(A.ip_error_profile(load_requests(spark, data_dir)))


def high_error_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_error_ips(A.ip_error_profile(load_requests(spark, data_dir)))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.anomaly_counts(A.ip_error_profile(load_requests(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.threshold_sweep(A.ip_error_profile(load_requests(spark, data_dir)))


def hourly_ip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_ip_detection(load_requests(spark, data_dir))


def flagged_ip_url_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.flagged_ip_url_breakdown(load_requests(spark, data_dir))


def attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.attack_timeline(load_requests(spark, data_dir))


def rate_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rate_limit_violations(load_requests(spark, data_dir))


def not_found_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.not_found_profile(load_requests(spark, data_dir))


# Time series -------------------------------------------------------------------

def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.requests_per_minute(load_requests(spark, data_dir))


def request_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.request_volume_spikes(load_requests(spark, data_dir))


def error_rate_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.error_rate_surges(load_requests(spark, data_dir))


def server_error_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.server_error_surges(load_requests(spark, data_dir, with_server=True))


def ewma_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.ewma_traffic_alerts(load_requests(spark, data_dir))


def attack_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return WI.attack_windows(load_requests(spark, data_dir))


# Sessions and clients ------------------------------------------------------------

def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.ip_sessions(load_requests(spark, data_dir))


def unlikely_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.unlikely_sessions(load_requests(spark, data_dir))


def url_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.url_transitions(load_requests(spark, data_dir))


def distinct_ips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_ips_per_hour(load_requests(spark, data_dir))


def ip_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ip_first_last_seen(load_requests(spark, data_dir))


def new_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.new_ips_per_day(load_requests(spark, data_dir))


# Data quality ----------------------------------------------------------------------

def dedupe_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.logged_lines(read_access_lines(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.malformed_line_report(read_access_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrival_report(load_requests(spark, data_dir, with_server=True, with_arrival=True))


def server_offset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.server_offset_check(load_requests(spark, data_dir, with_server=True), read_servers(spark, data_dir))


def unknown_server_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unknown_server_lines(read_access_lines(spark, data_dir), read_servers(spark, data_dir))


def sample_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.sample_log_lines(I.logged_lines(read_access_lines(spark, data_dir)))


# Labels ----------------------------------------------------------------------------

def latest_ip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_ip_labels(read_ip_labels(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_conflicts(read_ip_labels(spark, data_dir))


def labeled_ip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.labeled_ip_activity(L.latest_ip_labels(read_ip_labels(spark, data_dir)),
                                 A.ip_error_profile(load_requests(spark, data_dir)))


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.detector_evaluation(L.latest_ip_labels(read_ip_labels(spark, data_dir)),
                                 A.ip_error_profile(load_requests(spark, data_dir)))


def crawler_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.crawler_traffic_share(load_requests(spark, data_dir, with_server=True),
                                   L.latest_ip_labels(read_ip_labels(spark, data_dir)),
                                   read_servers(spark, data_dir))


# Extended fields and sketches ----------------------------------------------------------

def ingest_extended_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_extended_requests(spark, data_dir)


def user_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.user_agent_breakdown(load_extended_requests(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.referrer_hosts(load_extended_requests(spark, data_dir))


def _timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = I.extract_extended_fields(read_access_lines(spark, data_dir))
    return I.ingest_requests(raw, extra=["server", "response_time"])


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.response_time_percentiles(_timed_requests(spark, data_dir))


def slow_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.slow_endpoints(load_extended_requests(spark, data_dir))


def server_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.server_hourly_health(_timed_requests(spark, data_dir), read_servers(spark, data_dir))


def client_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.client_fingerprints(load_extended_requests(spark, data_dir))


def approx_distinct_ips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_distinct_ips_per_hour(load_requests(spark, data_dir))


def approx_distinct_urls_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.approx_distinct_urls_per_server(load_requests(spark, data_dir, with_server=True))


def heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.heavy_hitter_ips(load_requests(spark, data_dir))


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.response_size_quantiles(load_requests(spark, data_dir))


# Synthetic traffic -----------------------------------------------------------------

def validate_synth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (Y.validate_synth_runs(read_synth_runs(spark, data_dir), read_traffic_profiles(spark, data_dir))
            .select("run_id", "valid", "reason"))


def generate_normal_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.generate_normal_traffic(spark, read_synth_runs(spark, data_dir), read_traffic_profiles(spark, data_dir))


def generate_mixed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.generate_mixed_traffic(spark, read_synth_runs(spark, data_dir), read_traffic_profiles(spark, data_dir))


def format_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, profiles = read_synth_runs(spark, data_dir), read_traffic_profiles(spark, data_dir)
    rows = (Y.generate_normal_traffic(spark, runs, profiles)
            .unionByName(Y.generate_mixed_traffic(spark, runs, profiles).drop("is_attack")))
    return Y.format_log_lines(rows)


def anomalous_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display table of the ten busiest high-volume clients: address, counts with separators, rate as a percentage."""
    return A.anomalous_ip_report(A.high_volume_ips(A.ip_error_profile(load_requests(spark, data_dir))))


def missing_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log files with how many of their lines never arrived."""
    return Q.missing_log_lines(read_access_lines(spark, data_dir))


def unblocked_malicious_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that still sent requests while judged malicious."""
    return L.unblocked_malicious_ips(load_requests(spark, data_dir), read_ip_labels(spark, data_dir))


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error surges and traffic spikes with the server, URL, status and client most involved."""
    return IN.incident_report(load_requests(spark, data_dir, with_server=True))


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clients that request nearly the same URLs, as attackers do who spread their work over addresses."""
    return SI.similar_clients(load_requests(spark, data_dir))


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the attack traffic stopped and the good traffic lost if yesterday's flagged clients were blocked."""
    return B.blocklist_backtest(load_requests(spark, data_dir), read_ip_labels(spark, data_dir))
