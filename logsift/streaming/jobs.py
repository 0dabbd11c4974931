"""Streaming versions of ingest, status counts, detection, rollups, top URLs, surges and sessions.

Each ``start_*`` function takes a stream of delivered lines (``read_line_stream``),
starts a query and returns its ``StreamingQuery``; each ``read_*`` function reads
the job's current result table.

Ingest and status counts have no lateness cut-off.  Each micro-batch takes its
lines' earliest deliveries and skips lines that an earlier one has seen, so a line
counts once however late a copy arrives.  Windowed jobs tolerate one hour of
event-time lateness: copies are removed within the watermark, so their state is
bounded; a request arriving more than an hour behind the watermark may be dropped
and every other request counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from logsift.functions.columns import clean_text, epoch_seconds, is_error
from logsift.operators.anomalies import IP_THRESHOLD
from logsift.operators.ingest import (
    FIELDS,
    REQUEST_COLUMNS,
    add_time_parts,
    drop_malformed_lines,
    earliest_delivery,
    extract_log_fields,
    parse_log_timestamp,
)
from logsift.operators.timeseries import BUCKET_SECONDS, SURGE_REQUESTS, SURGE_RISE, gap_filled, surge_flags
from logsift.plans.line_index import line_bitmaps, new_lines, read_index
from logsift.sources.tables import ACCESS_LINES_SCHEMA
from logsift.streaming.allowance import ALERT_SCHEMA, STATE_SCHEMA, count_seconds, follow_allowance
from logsift.streaming.sinks import latest_versions, versioned_writer

#: Event-time lateness every windowed job tolerates.
LATENESS = "1 hour"


def read_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines landed as Parquet files, as a stream read oldest file first.

    A micro-batch takes all files that have landed, or at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def first_deliveries(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The parsed lines of a micro-batch that no earlier one has seen, each from its earliest delivery.

    The caller adds them to the index in ``seen_dir`` under this batch's id.
    """
    lines = earliest_delivery(extract_log_fields(batch), FIELDS)
    if not batch_id:
        return lines
    index = read_index(batch.sparkSession, seen_dir, "batch_id bigint").where(F.col("batch_id") < batch_id)
    return new_lines(lines, index)


def _each_new_batch(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None,
                    write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hands every micro-batch's first deliveries to ``write`` and adds them to the index of lines.

    A batch repeated after a stop replaces what its first attempt wrote.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch, batch_id, f"{sink}/seen").persist()
        write(new, batch_id)
        line_bitmaps(new).write.mode("overwrite").parquet(f"{sink}/seen/batch_id={batch_id}")
        new.unpersist()

    return (lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(run).start())


def timely_requests(lines: DataFrame, keep_server: bool = False) -> DataFrame:
    """Requests with a known time, once per logged line, under a one-hour event-time watermark.

    Copies are removed before lines that do not parse, so a line whose first
    delivery was damaged is not counted by a later one.  A line without a time
    stands at its arrival until then.  Where deliveries of one line differ and reach
    the same micro-batch, either may be taken.
    """
    extra = ["server"] if keep_server else []
    fields = extract_log_fields(lines.select("value", "file_path", "line_no", "ingested_at", *extra))
    return (fields.transform(parse_log_timestamp).withColumn("timed", F.col("timestamp").isNotNull())
            .withColumn("timestamp", F.coalesce("timestamp", "ingested_at"))
            .withWatermark("timestamp", LATENESS)
            .dropDuplicatesWithinWatermark(["file_path", "line_no"])
            .transform(drop_malformed_lines).where("timed"))


def _start(df: DataFrame, checkpoint: str, sink: str, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    return (df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .outputMode(mode).foreachBatch(versioned_writer(sink)).start())


# Ingest -----------------------------------------------------------------------


def start_streaming_ingest(lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the requests of every micro-batch; a line already seen is not written again."""
    def write(new: DataFrame, batch_id: int) -> None:
        (new.transform(drop_malformed_lines).transform(parse_log_timestamp).transform(add_time_parts).select(*REQUEST_COLUMNS)
         .write.mode("overwrite").parquet(f"{table_dir}/requests/batch_id={batch_id}"))

    return _each_new_batch(lines, table_dir, checkpoint, trigger, write)


def read_streamed_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The request table as of the last micro-batch."""
    return spark.read.parquet(f"{table_dir}/requests").select(*REQUEST_COLUMNS)


# Status counts ------------------------------------------------------------------


def start_status_counts(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a running count of requests per status; each micro-batch writes the counts it changed."""
    def write(new: DataFrame, batch_id: int) -> None:
        counts = drop_malformed_lines(new).groupBy("status").agg(F.count(F.lit(1)).alias("count"))
        if batch_id:
            before = latest_versions(new.sparkSession, f"{sink}/counts", ["status"], before=batch_id)
            counts = (counts.join(before.withColumnRenamed("count", "so_far"), "status", "left")
                      .select("status", (F.col("count") + F.coalesce("so_far", F.lit(0))).alias("count")))
        counts.write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}")

    return _each_new_batch(lines, sink, checkpoint, trigger, write)


def read_status_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Requests per status over every logged line streamed so far."""
    return latest_versions(spark, f"{sink}/counts", ["status"]).orderBy("status")


# Windowed detection -------------------------------------------------------------


def start_ip_detection(lines: DataFrame, sink: str, checkpoint: str,
                       trigger: dict | None = None, window: str = "10 minutes") -> StreamingQuery:
    """Per 10-minute event-time window and ip: requests, errors and rate; state bounded by the watermark."""
    per_window = (timely_requests(lines)
                  .groupBy(F.window("timestamp", window).alias("w"), "ip")
                  .agg(F.count(F.lit(1)).alias("total_requests"), F.count_if(is_error()).alias("error_count"))
                  .select(F.col("w.start").alias("window_start"), "ip", "total_requests", "error_count"))
    return _start(per_window, checkpoint, sink, trigger)


def read_ip_detection(spark: SparkSession, sink: str, ip_threshold: int = 100,
                      error_rate_threshold: float = 0.3, support_threshold: int = 10) -> DataFrame:
    """Flagged (window, ip) rows from the counts the stream reported."""
    counts = latest_versions(spark, sink, ["window_start", "ip"])
    rate = F.col("error_count") / F.col("total_requests")
    flagged = (F.col("total_requests") > ip_threshold) | (
        (rate > error_rate_threshold) & (F.col("total_requests") > support_threshold))
    return counts.where(flagged).select("window_start", "ip", "total_requests", "error_count",
                                        rate.alias("error_rate"))


# Minute rollup ------------------------------------------------------------------


def start_minute_rollup(lines: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per (minute, server): requests, errors and bytes, appended to a versioned table each micro-batch."""
    rolled = (timely_requests(lines, keep_server=True)
              .groupBy(F.window("timestamp", "1 minute").alias("w"), clean_text("server").alias("server"))
              .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"),
                   F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"))
              .select(F.col("w.start").alias("minute_start"), "server", "requests", "errors", "total_bytes"))
    return _start(rolled, checkpoint, sink, trigger)


def read_minute_rollup(spark: SparkSession, sink: str) -> DataFrame:
    return latest_versions(spark, sink, ["minute_start", "server"])


# Windowed top URLs ----------------------------------------------------------------


def start_windowed_url_counts(lines: DataFrame, sink: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Per 5-minute window and url: request counts (the ranking is taken when reading)."""
    counts = (timely_requests(lines)
              .groupBy(F.window("timestamp", "5 minutes").alias("w"), "url")
              .agg(F.count(F.lit(1)).alias("request_count"))
              .select(F.col("w.start").alias("window_start"), "url", "request_count"))
    return _start(counts, checkpoint, sink, trigger)


def read_windowed_top_urls(spark: SparkSession, sink: str, n: int = 10) -> DataFrame:
    """The n most requested urls of every window, ranked, ties by url in byte order."""
    counts = latest_versions(spark, sink, ["window_start", "url"])
    w = Window.partitionBy("window_start").orderBy(F.desc("request_count"), F.asc("url"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int").alias("rank"), "url", "request_count"))


# Error-rate surge alerts ------------------------------------------------------------


def start_surge_alerts(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                       min_requests: int = SURGE_REQUESTS, rise: float = SURGE_RISE) -> StreamingQuery:
    """Raise an alert for every five-minute window that closes with a surge of its error rate.

    A window is closed once a later one has begun an hour (the lateness) after its
    end.  Each micro-batch stores the counts it changed and appends the alerts of
    windows closed since; each window alerts once.
    """
    counted = (timely_requests(lines)
               .groupBy(F.window("timestamp", "5 minutes").alias("w"))
               .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"))
               .select(F.unix_seconds("w.start").alias("bucket"), "requests", "errors"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versioned_writer(f"{sink}/counts")(batch, batch_id)
        counts = latest_versions(spark, f"{sink}/counts", ["bucket"]).withColumn("total_bytes", F.lit(0))
        newest = counts.agg(F.max("bucket")).first()[0] or 0
        alerts = surge_flags(gap_filled(counts, BUCKET_SECONDS), [], min_requests, rise).where(
            F.col("is_surge") & (F.unix_seconds("bucket_start") + BUCKET_SECONDS + 3600 <= newest)).drop("is_surge")
        if batch_id:
            raised = spark.read.schema(f"{ALERTS_SCHEMA}, batch_id bigint").parquet(f"{sink}/alerts").where(F.col("batch_id") < batch_id)
            alerts = alerts.join(raised, "bucket_start", "left_anti")
        alerts.write.mode("overwrite").parquet(f"{sink}/alerts/batch_id={batch_id}")

    return (counted.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .outputMode("update").foreachBatch(run).start())


ALERTS_SCHEMA = "bucket_start timestamp, requests bigint, errors bigint, error_rate double, baseline_rate double"


def read_surge_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(f"{sink}/alerts")


# Rate-limit alerts ----------------------------------------------------------------------

#: Shares that clients are dealt to.  Each has one state, so a checkpoint is tied to their number.
CLIENT_SHARES = 1024


def start_rate_limit_alerts(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                            allowance: int = IP_THRESHOLD, refill_seconds: int = 36) -> StreamingQuery:
    """Reports clients that keep exceeding a rate limit which allows short bursts.

    Every client may send ``allowance`` requests at once and regains one every
    ``refill_seconds``.  Its requests are taken in the order of their time, also when
    they arrive out of order by up to an hour.
    """
    counted = (timely_requests(lines).select("ip", epoch_seconds("timestamp").alias("second"))
               .mapInArrow(count_seconds, "ip string, second bigint, requests bigint")
               .withColumn("share", F.pmod(F.xxhash64("ip"), F.lit(CLIENT_SHARES))))
    alerts = counted.groupBy("share").applyInPandasWithState(
        follow_allowance(allowance, refill_seconds), ALERT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    return _start(alerts, checkpoint, sink, trigger)


def read_rate_limit_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Per client with a refused request: all it sent, how many were refused and when the first was."""
    return latest_versions(spark, sink, ["ip"]).withColumn("first_refused", F.timestamp_seconds("first_refused"))


# Sessions ------------------------------------------------------------------------------


def start_sessions(lines: DataFrame, sink: str, checkpoint: str,
                   trigger: dict | None = None, gap: str = "30 minutes") -> StreamingQuery:
    """Closed client sessions (30-minute inactivity gap) from event-time session windows."""
    sessions = (timely_requests(lines)
                .groupBy(F.session_window("timestamp", gap).alias("s"), "ip")
                .agg(F.min("timestamp").alias("session_end_min"), F.max("timestamp").alias("session_end"),
                     F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"))
                .select("ip", F.col("session_end_min").alias("session_start"), "session_end", "requests", "errors"))
    # Session windows support append mode only: a session is emitted once the
    # watermark passes its end, so open sessions appear after later data arrives.
    return _start(sessions, checkpoint, sink, trigger,
                  mode="append")


def read_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """Sessions as last reported, with their duration.

    When late data bridges two sessions, the merged session is emitted with
    the earlier start, and the shorter versions it absorbed remain in the sink.
    Rows are ordered per ip by start (longest first); a row whose end does not
    pass the running maximum of earlier ends lies inside another session and
    is dropped.  The window holds one row per session of an ip.
    """
    latest = latest_versions(spark, sink, ["ip", "session_start"])
    w = (Window.partitionBy("ip").orderBy(F.asc("session_start"), F.desc("session_end"))
         .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.coalesce(F.max("session_end").over(w) >= F.col("session_end"), F.lit(False))
    return (latest.withColumn("_covered", covered).where(~F.col("_covered")).drop("_covered")
            .withColumn("duration_seconds", F.unix_seconds("session_end") - F.unix_seconds("session_start")))
