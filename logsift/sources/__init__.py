"""Readers for the raw tables and for text logs; the text sink."""

from logsift.sources.tables import (
    ACCESS_LINES_SCHEMA,
    IP_LABELS_SCHEMA,
    SERVERS_SCHEMA,
    SYNTH_RUNS_SCHEMA,
    TRAFFIC_PROFILES_SCHEMA,
    read_access_lines,
    read_ip_labels,
    read_servers,
    read_synth_runs,
    read_table,
    read_traffic_profiles,
    table_path,
)
from logsift.sources.text import number_lines, read_log_text, read_placed_lines, write_log_lines

__all__ = [
    "ACCESS_LINES_SCHEMA",
    "IP_LABELS_SCHEMA",
    "SERVERS_SCHEMA",
    "SYNTH_RUNS_SCHEMA",
    "TRAFFIC_PROFILES_SCHEMA",
    "number_lines",
    "read_access_lines",
    "read_ip_labels",
    "read_log_text",
    "read_placed_lines",
    "read_servers",
    "read_synth_runs",
    "read_table",
    "read_traffic_profiles",
    "table_path",
    "write_log_lines",
]
