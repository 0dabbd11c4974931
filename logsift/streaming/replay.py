"""Replays a stored table of lines through the stream jobs, as if its files were landing now.

Lines land in slices by arrival time.  After each slice the query starts from its
checkpoint, processes what has landed and stops, so a replay also shows that a job
survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.session import new_run_dir
from logsift.sources.tables import read_access_lines
from logsift.streaming import jobs as SJ


def arrival_slices(spark: SparkSession, data_dir: str, slices: int) -> DataFrame:
    raw = read_access_lines(spark, data_dir)
    micros = F.unix_micros("ingested_at")
    cuts = raw.select(micros.alias("m")).approxQuantile("m", [k / slices for k in range(1, slices)], 0.01)
    slice_no = F.lit(0)
    for c in cuts:
        slice_no = slice_no + F.when(micros > F.lit(int(c)), 1).otherwise(0)
    return raw.withColumn("_slice", slice_no)


def replay(spark: SparkSession, data_dir: str, name: str, start, slices: int = 4) -> str:
    """Run ``start(lines, sink, checkpoint)`` once after each slice of the table has landed."""
    base = new_run_dir(spark, name)
    landing, sink, checkpoint = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    sliced = arrival_slices(spark, data_dir, slices)
    for k in range(slices):
        sliced.where(F.col("_slice") == k).drop("_slice").write.mode("append").parquet(landing)
        start(SJ.read_line_stream(spark, landing), sink, checkpoint).awaitTermination()
    return sink


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "streaming_ingest", SJ.start_streaming_ingest)
    return SJ.read_streamed_requests(spark, sink)


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "stream_status_counts", SJ.start_status_counts)
    return SJ.read_status_counts(spark, sink)


def streaming_ip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "streaming_ip_detection", SJ.start_ip_detection)
    return SJ.read_ip_detection(spark, sink)


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "stream_minute_rollup", SJ.start_minute_rollup)
    return SJ.read_minute_rollup(spark, sink)


def stream_windowed_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "stream_windowed_top_urls", SJ.start_windowed_url_counts)
    return SJ.read_windowed_top_urls(spark, sink)


def stream_error_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "stream_error_surge_alerts", SJ.start_surge_alerts)
    return SJ.read_surge_alerts(spark, sink)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "stream_sessions", SJ.start_sessions)
    return SJ.read_sessions(spark, sink)


def token_bucket_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = replay(spark, data_dir, "token_bucket_alerts", SJ.start_rate_limit_alerts)
    return SJ.read_rate_limit_alerts(spark, sink)
