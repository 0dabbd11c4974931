"""From delivered lines to the typed request table.

The stages compose with ``DataFrame.transform``::

    requests = (raw_lines
                .transform(extract_log_fields)
                .transform(drop_malformed_lines)
                .transform(parse_log_timestamp)
                .transform(add_time_parts))

``ingest_requests`` adds the delivery rule: the shipper may deliver a logged
line -- one ``(file_path, line_no)`` -- several times, so the line is taken once,
from its earliest delivery.  That is one shuffle on ``(file_path, line_no)``;
parsing happens before it, so Catalyst prunes every field a query does not use
and only the needed fields cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import utc_hour, utc_minute
from logsift.functions.grammar import (
    GRAMMAR_GROUPS,
    LINE_PATTERN,
    QUOTED_PAIR_PATTERN,
    RESPONSE_TIME_PATTERN,
    MISSING_SIZE_LINE_PATTERN,
    line_parts,
    log_field,
    parse_log_time,
)

#: The six fields of the grammar, in table order.
FIELDS = ["ip", "timestamp_str", "method", "url", "status", "bytes"]
#: Columns of the request table, in order.
REQUEST_COLUMNS = [
    "file_path", "line_no", "ip", "timestamp_str", "method", "url", "status", "bytes",
    "timestamp", "hour", "minute",
]
#: Extra columns of extended (combined) log lines.
EXTENDED_COLUMNS = ["referrer", "user_agent", "response_time"]

_KEY = ["file_path", "line_no"]


def _pattern(keep_missing_size: bool) -> str:
    return MISSING_SIZE_LINE_PATTERN if keep_missing_size else LINE_PATTERN


def extract_log_fields(lines: DataFrame, column: str = "value", keep_missing_size: bool = False) -> DataFrame:
    """Split each line into ip, timestamp_str, method, url, status and bytes.

    Every input row is kept and the line column is replaced by the six fields.
    A line that does not match the grammar gives empty strings and NULL numbers;
    a NULL line gives NULLs.  With ``keep_missing_size`` a size of '-' matches
    too and gives NULL ``bytes``.
    """
    others = [c for c in lines.columns if c != column]
    parts = lines.select(*others, line_parts(F.col(column), _pattern(keep_missing_size)).alias("_parts"))
    return parts.select(*others, *[log_field(F.col("_parts"), f).alias(f) for f in FIELDS])


def is_matched(ip: Column | str = "ip") -> Column:
    """A line matched the grammar exactly when its client field is non-empty."""
    c = F.col(ip) if isinstance(ip, str) else ip
    return c.isNotNull() & (c != "")


def drop_malformed_lines(fields: DataFrame) -> DataFrame:
    """Keep only rows whose line matched the grammar; copies and impossible dates stay."""
    return fields.where(is_matched())


def parse_log_timestamp(fields: DataFrame) -> DataFrame:
    """Add ``timestamp``: the UTC instant of ``timestamp_str``; NULL for an impossible date (the row stays)."""
    return fields.withColumn("timestamp", parse_log_time(F.col("timestamp_str")))


def add_time_parts(requests: DataFrame) -> DataFrame:
    """Add ``hour`` (0-23) and ``minute`` (0-59) of ``timestamp`` in UTC, whatever the session zone."""
    return requests.withColumns({"hour": utc_hour("timestamp"), "minute": utc_minute("timestamp")})


def earliest_delivery(raw: DataFrame, columns: list[str], deliveries: bool = False) -> DataFrame:
    """One row per logged line ``(file_path, line_no)``, taking ``columns`` from its earliest delivery.

    ``ingested_at`` becomes the earliest delivery time; with ``deliveries`` the
    number of delivered rows is added.  Copies share file, line and arrival time
    and are equal in every column, so the earliest row is well defined.

    The grouping key is near-unique, so no group is hot; map-side partial
    aggregation already folds copies that sit in the same input split.
    """
    aggs = [F.min("ingested_at").alias("ingested_at")]
    aggs += [F.min_by(c, "ingested_at").alias(c) for c in columns if c != "ingested_at"]
    if deliveries:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    return raw.groupBy(*_KEY).agg(*aggs)


def ingest_requests(raw: DataFrame, keep_missing_size: bool = False, extra: list[str] | None = None) -> DataFrame:
    """The request table: one row per logged line that matches the grammar.

    Columns are ``REQUEST_COLUMNS`` plus any ``extra`` columns of ``raw`` (taken
    from the earliest delivery; ``ingested_at`` is the earliest arrival).
    Lines are parsed before the delivery shuffle so unused fields are pruned.
    """
    extra = list(extra or [])
    fields = extract_log_fields(raw, keep_missing_size=keep_missing_size)
    lines = earliest_delivery(fields, FIELDS + [c for c in extra if c != "ingested_at"])
    return (lines
            .transform(drop_malformed_lines)
            .transform(parse_log_timestamp)
            .transform(add_time_parts)
            .select(*REQUEST_COLUMNS, *extra))


def extract_extended_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add referrer, user agent and response time of combined-format lines.

    After the size, a space, a double-quoted field, a space and a second
    double-quoted field give the referrer and user agent ('-' means NULL).  A
    space and a decimal number closing the line after them (trailing spaces or
    a carriage return allowed) give the response time in seconds.  Whatever is
    absent is NULL; text is kept as written.
    """
    value = F.col(column)
    quoted_match = F.regexp_extract(value, QUOTED_PAIR_PATTERN, 0) != ""

    def quoted(i: int) -> Column:
        g = F.regexp_extract(value, QUOTED_PAIR_PATTERN, i)
        return F.when(quoted_match & (g != "-"), g)

    rt = F.regexp_extract(value, RESPONSE_TIME_PATTERN, GRAMMAR_GROUPS + 1)
    return lines.withColumns({
        "referrer": quoted(GRAMMAR_GROUPS + 1),
        "user_agent": quoted(GRAMMAR_GROUPS + 2),
        "response_time": F.when(rt != "", rt.try_cast("double")),
    })


def ingest_extended_requests(raw: DataFrame) -> DataFrame:
    """The request table plus ``referrer``, ``user_agent`` and ``response_time``."""
    with_ext = extract_extended_fields(raw)
    fields = extract_log_fields(with_ext)
    lines = earliest_delivery(fields, FIELDS + EXTENDED_COLUMNS)
    return (lines
            .transform(drop_malformed_lines)
            .transform(parse_log_timestamp)
            .transform(add_time_parts)
            .select(*REQUEST_COLUMNS, *EXTENDED_COLUMNS))


def logged_lines(raw: DataFrame) -> DataFrame:
    """One row per logged line with value and server of its earliest delivery and the delivery count.

    Lines with equal text at different positions stay separate.
    """
    return earliest_delivery(raw, ["value", "server"], deliveries=True).select(
        "file_path", "line_no", "value", "server", "ingested_at", "deliveries")


def quarantine(raw: DataFrame) -> DataFrame:
    """Logged lines the grammar rejects, with a reason: 'null_line' or 'no_match'.

    Together with ``ingest_requests`` this holds every logged line exactly once:
    lines with an impossible date are kept as requests, not quarantined.
    """
    ip = log_field(line_parts(F.col("value")), "ip")
    lines = earliest_delivery(raw.withColumn("ip", ip), ["value", "ip"])
    return (lines.where(~is_matched())
            .select("file_path", "line_no", "value",
                    F.when(F.col("value").isNull(), "null_line").otherwise("no_match").alias("reason"),
                    "ingested_at"))
