"""Shared loaders for jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import utc_date
from logsift.operators.ingest import (
    REQUEST_COLUMNS,
    add_time_parts,
    drop_malformed_lines,
    extract_log_fields,
    ingest_extended_requests,
    ingest_requests,
    parse_log_timestamp,
)
from logsift.sources.tables import read_access_lines
from logsift.sources.text import number_lines, read_log_text, read_placed_lines


def write_by_day(requests: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Writes requests into a folder for each UTC day of ``timestamp``, unknown times in one of their own.

    Rows are first brought together by day, so a day is a few files however many
    tasks read the log.  Adaptive execution cuts large days into parts of the
    advisory size and so no task gets a whole busy day.
    """
    (requests.withColumn("day", utc_date("timestamp")).hint("rebalance", "day")
     .write.mode(mode).options(**options).partitionBy("day").parquet(path))


def load_requests(spark: SparkSession, data_dir: str, with_server: bool = False,
                  with_arrival: bool = False, keep_missing_size: bool = False) -> DataFrame:
    """The request table of ``data_dir``'s access lines, optionally with server tag and earliest arrival."""
    extra = (["server"] if with_server else []) + (["ingested_at"] if with_arrival else [])
    return ingest_requests(read_access_lines(spark, data_dir), keep_missing_size=keep_missing_size, extra=extra)


def load_extended_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table with referrer, user agent and response time."""
    return ingest_extended_requests(read_access_lines(spark, data_dir))


def ingest_text_lines(lines: DataFrame, keep_missing_size: bool = False) -> DataFrame:
    """The request table of plain text lines without delivery metadata: every matching line is one request."""
    return (extract_log_fields(lines, keep_missing_size=keep_missing_size).transform(drop_malformed_lines)
            .transform(parse_log_timestamp).transform(add_time_parts)
            .select("ip", "timestamp_str", "method", "url", "status", "bytes", "timestamp", "hour", "minute"))


def load_access_log(spark: SparkSession, paths: str | list[str], persist: bool = False,
                    keep_missing_size: bool = False) -> DataFrame:
    """Parse text access-log files (a path, folder, glob or list) into the request table.

    Files are concatenated and identical lines stay separate requests.  With
    ``persist`` the table is kept in memory and on disk for reuse by several
    queries; the caller unpersists it.
    """
    requests = ingest_text_lines(read_log_text(spark, paths), keep_missing_size)
    return requests.persist(StorageLevel.MEMORY_AND_DISK) if persist else requests


def load_numbered_log(spark: SparkSession, paths: str | list[str], base_path: str | None = None, keep_missing_size: bool = False) -> DataFrame:
    """The request table of text log files, with each request's file and line number.

    Every line of a file has its number, whether or not it is a request, so files
    that are read again, or named twice, give the same requests.  ``file_path`` is
    the file's location, or the value of a folder ``file_path=...`` below ``base_path``.
    Lines are parsed before they meet their file's counts, so no text is shuffled.
    """
    lines = read_placed_lines(spark, paths, base_path)
    fields = extract_log_fields(lines, keep_missing_size=keep_missing_size).transform(drop_malformed_lines)
    if "file_path" not in fields.columns:
        fields = fields.withColumn("file_path", F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))))
    return (number_lines(fields, lines).transform(parse_log_timestamp).transform(add_time_parts)
            .withColumn("file_path", F.col("file_path").cast("string")).select(*REQUEST_COLUMNS))
