"""Parquet readers for the service's tables, each under a declared schema.

Declaring the schema (instead of inferring it) keeps a job's plan fixed when a
producer adds or reorders columns, and lets Spark prune and push filters into
the Parquet scan from the first read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: One row per delivered log line, as the shipper stores it.
ACCESS_LINES_SCHEMA = (
    "value STRING, server STRING, file_path STRING, line_no BIGINT, ingested_at TIMESTAMP"
)
#: One row per web server.
SERVERS_SCHEMA = (
    "server STRING, site STRING, utc_offset STRING, log_format STRING, commissioned_at TIMESTAMP"
)
#: Weighted choices for synthetic traffic.
TRAFFIC_PROFILES_SCHEMA = (
    "profile STRING, field STRING, value STRING, weight INT, min_bytes BIGINT, max_bytes BIGINT"
)
#: Requests for synthetic traffic runs.
SYNTH_RUNS_SCHEMA = (
    "run_id BIGINT, profile STRING, attack_profile STRING, num_requests BIGINT, "
    "start_at TIMESTAMP, duration_seconds BIGINT, attack_share DOUBLE, "
    "attack_offset_seconds BIGINT, attack_duration_seconds BIGINT, attacker_count INT, "
    "draw_key BIGINT"
)
#: Analyst verdicts on client addresses.
IP_LABELS_SCHEMA = (
    "label_id BIGINT, ip STRING, verdict STRING, labeled_at TIMESTAMP, source STRING, note STRING"
)

_SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "servers": SERVERS_SCHEMA,
    "traffic_profiles": TRAFFIC_PROFILES_SCHEMA,
    "synth_runs": SYNTH_RUNS_SCHEMA,
    "ip_labels": IP_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables from ``data_dir`` under its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivered lines: value, server, file_path, line_no, ingested_at.

    Copies and redeliveries are kept; every row is returned unchanged.
    """
    return read_table(spark, data_dir, "access_lines")


def read_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The server list (small, fixed size)."""
    return read_table(spark, data_dir, "servers")


def read_traffic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted choices for synthetic traffic (small, fixed size)."""
    return read_table(spark, data_dir, "traffic_profiles")


def read_synth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic traffic run requests (small, fixed size)."""
    return read_table(spark, data_dir, "synth_runs")


def read_ip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst verdicts on client addresses."""
    return read_table(spark, data_dir, "ip_labels")
