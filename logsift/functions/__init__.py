"""Column expressions shared by the operators."""

from logsift.functions.grammar import (
    LINE_PATTERN,
    LOG_TIME_FORMAT,
    MISSING_SIZE_LINE_PATTERN,
    QUOTED_PAIR_PATTERN,
    RESPONSE_TIME_PATTERN,
    line_parts,
    log_field,
    parse_log_time,
)
from logsift.functions.columns import (
    clean_text,
    epoch_seconds,
    floor_to_seconds,
    is_error,
    status_class,
    url_path,
    utc_date,
    utc_hour,
    utc_minute,
    referrer_host,
)

__all__ = [
    "LINE_PATTERN",
    "LOG_TIME_FORMAT",
    "MISSING_SIZE_LINE_PATTERN",
    "QUOTED_PAIR_PATTERN",
    "RESPONSE_TIME_PATTERN",
    "clean_text",
    "epoch_seconds",
    "floor_to_seconds",
    "is_error",
    "line_parts",
    "log_field",
    "parse_log_time",
    "referrer_host",
    "status_class",
    "url_path",
    "utc_date",
    "utc_hour",
    "utc_minute",
]
