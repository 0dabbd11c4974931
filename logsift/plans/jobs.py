"""Jobs that write their results: ingest, detection, summaries, backfills, registries, synthetic logs.

Every job writes under a folder it is given (``out_dir`` / ``table_dir`` /
``state_dir``); the ``(spark, data_dir)`` entry points pick a fresh folder under
the session's shared root for each run.  Results are returned as DataFrames
over what was written, which cuts the lineage of long plans.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, utc_date
from logsift.operators import anomalies as A
from logsift.operators import features as FT
from logsift.operators import labels as L
from logsift.operators import privacy as P
from logsift.operators import sketches as SK
from logsift.operators import synth as Y
from logsift.operators import traffic as T
from logsift.operators.ingest import (
    FIELDS,
    REQUEST_COLUMNS,
    add_time_parts,
    drop_malformed_lines,
    earliest_delivery,
    extract_log_fields,
    is_matched,
    parse_log_timestamp,
)
from logsift.plans import state
from logsift.plans.common import ingest_text_lines, load_requests, write_by_day
from logsift.session import new_run_dir, stored_once
from logsift.sources.tables import (
    read_access_lines,
    read_ip_labels,
    read_synth_runs,
    read_traffic_profiles,
)
from logsift.sources.text import read_log_text, write_log_lines

# Request table ---------------------------------------------------------------


def write_request_table(requests: DataFrame, table_dir: str, mode: str = "errorifexists") -> None:
    """Store requests partitioned by UTC date of ``timestamp`` (NULL times in the default partition)."""
    write_by_day(requests, table_dir, mode)


#: A stored request table; ``day`` is the partition column.
REQUEST_TABLE_SCHEMA = (
    "file_path string, line_no bigint, ip string, timestamp_str string, method string, url string, "
    "status int, bytes bigint, timestamp timestamp, hour int, minute int, day date")


def read_request_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """A stored request table with its ``day``; an empty one has no rows."""
    return spark.read.schema(REQUEST_TABLE_SCHEMA).parquet(table_dir)


def read_request_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """A stored request table, without its partition column."""
    return read_request_days(spark, table_dir).select(*REQUEST_COLUMNS)


def ingest_access_log_to(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Parse the access lines, keep each logged line once, drop unmatched lines, and store the table."""
    write_request_table(load_requests(spark, data_dir), table_dir)
    return read_request_table(spark, table_dir)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored request table: one row per logged line that matches the grammar."""
    return ingest_access_log_to(spark, data_dir, new_run_dir(spark, "requests"))


#: Where a job keeps the counts it reports; Spark's readers skip names that begin with an underscore.
REPORT_FILE = "_report.json"


def ingest_with_quarantine_to(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Store the request table and the quarantine of rejected lines in one pass.

    Each logged line is parsed, deduplicated and written once, into
    ``outcome=request`` (a request table by date) or ``outcome=quarantine``; only
    rejected lines carry their text through the shuffle.  Returns the two folders
    and their counts, which are also kept in ``_report.json``.
    """
    raw = read_access_lines(spark, data_dir)
    fields = extract_log_fields(raw.withColumn("_line", F.col("value")))
    fields = (fields.withColumn("_rejected_text", F.when(~is_matched(), F.col("_line")))
              .withColumn("_null_line", F.col("_line").isNull()).drop("_line"))
    lines = earliest_delivery(fields, FIELDS + ["_rejected_text", "_null_line"])
    kept = is_matched()
    requests = parse_log_timestamp(lines).transform(add_time_parts)
    out = requests.select(
        *REQUEST_COLUMNS, utc_date("timestamp").alias("day"),
        F.when(kept, F.lit("request")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(~kept, F.col("_rejected_text")).alias("value"),
        F.when(~kept, F.when(F.col("_null_line"), "null_line").otherwise("no_match")).alias("reason"),
        F.when(~kept, F.col("ingested_at")).alias("ingested_at"))
    out.hint("rebalance", "outcome", "day").write.partitionBy("outcome", "day").parquet(out_dir)
    counts = dict(_read_outcomes(spark, out_dir).groupBy("outcome").count().collect())
    report = {"requests": f"{out_dir}/outcome=request", "quarantine": f"{out_dir}/outcome=quarantine",
              "kept": counts.get("request", 0), "quarantined": counts.get("quarantine", 0)}
    state.write_json(spark, f"{out_dir}/{REPORT_FILE}", report)
    return report


def _read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = f"{REQUEST_TABLE_SCHEMA}, value string, reason string, ingested_at timestamp, outcome string"
    return spark.read.schema(columns).parquet(out_dir)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected logged lines written by ``ingest_with_quarantine_to``."""
    return (_read_outcomes(spark, out_dir).where(F.col("outcome") == "quarantine")
            .select("file_path", "line_no", "value", "reason", "ingested_at"))


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table after a combined ingest; the request table is written beside it."""
    out_dir = new_run_dir(spark, "ingest_with_quarantine")
    ingest_with_quarantine_to(spark, data_dir, out_dir)
    return read_quarantine(spark, out_dir)


#: Session setting with the key for pseudonyms; Spark redacts settings with this ending in its logs.
PSEUDONYM_KEY_CONF = "spark.logsift.pseudonym.secret"


def pseudonymised_requests_to(requests: DataFrame, out_dir: str, key: bytes) -> DataFrame:
    """Write a copy of the requests without client addresses and query strings."""
    P.pseudonymise_requests(requests, key).write.parquet(out_dir)
    return requests.sparkSession.read.schema(
        "client string, timestamp timestamp, method string, path string, status int, bytes bigint").parquet(out_dir)


def pseudonymised_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shareable request table under the session's secret key.

    Without a key in ``spark.logsift.pseudonym.secret`` a new one is drawn and
    forgotten, so clients cannot be matched with those of another run.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    return pseudonymised_requests_to(load_requests(spark, data_dir), new_run_dir(spark, "pseudonymised_requests"),
                                     key.encode("utf-8") if key else secrets.token_bytes(32))


# Detection and summaries -----------------------------------------------------


def detect_anomalies_to(requests: DataFrame, out_dir: str, ip_threshold: int = A.IP_THRESHOLD,
                        error_rate_threshold: float = A.ERROR_RATE_THRESHOLD) -> dict:
    """Write both detectors' results (``detector=high_volume`` / ``detector=high_error``).

    Returns how many addresses each flags, also kept in ``_report.json``.
    """
    profile = A.ip_error_profile(requests)
    (A.flag_detectors(profile, ip_threshold, error_rate_threshold)
     .write.partitionBy("detector").parquet(out_dir))
    spark = requests.sparkSession
    counts = {r["detector"]: r["n"] for r in
              read_detections(spark, out_dir).groupBy("detector").agg(F.count(F.lit(1)).alias("n")).collect()}
    report = {"high_volume": counts.get("high_volume", 0), "high_error": counts.get("high_error", 0)}
    state.write_json(spark, f"{out_dir}/{REPORT_FILE}", report)
    return report


def read_detections(spark: SparkSession, out_dir: str) -> DataFrame:
    """Flagged addresses written by ``detect_anomalies_to``; none flagged reads as empty."""
    return (spark.read.schema("ip string, total_requests bigint, error_count bigint, error_rate double, detector string")
            .parquet(out_dir).select("detector", "ip", "total_requests", "error_count", "error_rate"))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both detectors over the request table at thresholds 100 and 0.3, written and read back."""
    out_dir = new_run_dir(spark, "detect_anomalies")
    detect_anomalies_to(load_requests(spark, data_dir), out_dir)
    return read_detections(spark, out_dir)


def traffic_summary_frame(requests: DataFrame, n: int = 20) -> DataFrame:
    """The three summaries as one table: summary, rank, item, request_count.

    Requests are counted once per (summary, item) with grouping sets, so the
    log is scanned and shuffled once.  The two top-n lists are cut with
    ``row_number() <= n``, which Spark limits per task before the shuffle; the
    status distribution (at most 1,000 codes) is kept whole.
    """
    grouped = (requests.select("url", "ip", F.col("status").cast("string").alias("status"))
               .groupingSets([["url"], ["ip"], ["status"]], "url", "ip", "status")
               .agg(F.count(F.lit(1)).alias("request_count"), F.grouping_id().alias("gid")))
    # grouping_id bits follow the column order url, ip, status: 3 = url, 5 = ip, 6 = status.
    return _ranked(grouped, n)


def _ranked(grouped: DataFrame, n: int) -> DataFrame:
    from pyspark.sql import Window

    top_w = Window.partitionBy("summary").orderBy(F.desc("request_count"), F.asc("item"))
    urls = grouped.where("gid = 3").select(F.lit("top_urls").alias("summary"), F.col("url").alias("item"),
                                           "request_count")
    ips = grouped.where("gid = 5").select(F.lit("top_ips").alias("summary"), F.col("ip").alias("item"),
                                          "request_count")
    tops = (urls.unionByName(ips).withColumn("rank", F.row_number().over(top_w))
            .where(F.col("rank") <= n))
    status_w = Window.partitionBy("summary").orderBy(F.col("item").cast("int"))
    dist = (grouped.where("gid = 6").select(F.lit("status_distribution").alias("summary"),
                                            F.col("status").alias("item"), "request_count")
            .withColumn("rank", F.row_number().over(status_w)))
    return (tops.unionByName(dist)
            .select("summary", F.col("rank").cast("int").alias("rank"), "item", "request_count"))


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary bundle (top URLs, top IPs, status distribution) as one table, written and read back."""
    out_dir = new_run_dir(spark, "traffic_summary")
    traffic_summary_frame(load_requests(spark, data_dir)).write.partitionBy("summary").parquet(out_dir)
    return (spark.read.schema("rank int, item string, request_count bigint, summary string")
            .parquet(out_dir).select("summary", "rank", "item", "request_count"))


def log_analysis_run_to(spark: SparkSession, data_dir: str, out_dir: str,
                        ip_threshold: int = A.IP_THRESHOLD,
                        error_rate_threshold: float = A.ERROR_RATE_THRESHOLD) -> DataFrame:
    """The whole analysis: store the request table, then every summary, detector and report from it.

    After the one expensive pass (parse and deduplicate), every result reads
    the stored, column-pruned request table.
    """
    table_dir = f"{out_dir}/requests"
    requests = ingest_access_log_to(spark, data_dir, table_dir)
    T.top_urls(requests).write.parquet(f"{out_dir}/top_urls")
    T.top_ips(requests).write.parquet(f"{out_dir}/top_ips")
    T.status_distribution(requests).write.parquet(f"{out_dir}/status_distribution")
    profile = A.ip_error_profile(requests)
    profile.write.parquet(f"{out_dir}/ip_error_profile")
    profile = spark.read.parquet(f"{out_dir}/ip_error_profile")
    A.high_volume_ips(profile, ip_threshold).write.parquet(f"{out_dir}/high_volume_ips")
    A.high_error_ips(profile, error_rate_threshold).write.parquet(f"{out_dir}/high_error_ips")
    high_volume = spark.read.parquet(f"{out_dir}/high_volume_ips")
    A.anomalous_ip_report(high_volume).write.parquet(f"{out_dir}/anomalous_ip_report")
    counts = A.anomaly_counts(profile, ip_threshold, error_rate_threshold)
    totals = profile.agg(F.sum("total_requests").alias("request_count"),
                         F.count(F.lit(1)).alias("distinct_ips"))
    codes = spark.read.parquet(f"{out_dir}/status_distribution").agg(F.count(F.lit(1)).alias("status_codes"))
    return (totals.select(F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count"),
                          "distinct_ips",
                          codes.scalar().alias("status_codes"),
                          counts.select("high_volume_count").scalar().alias("high_volume_count"),
                          counts.select("high_error_count").scalar().alias("high_error_count")))


def log_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of a complete analysis run, whose results are written under a fresh folder."""
    return log_analysis_run_to(spark, data_dir, new_run_dir(spark, "log_analysis_run"))


# Backfill and daily registries -----------------------------------------------


def backfill_request_dates_to(spark: SparkSession, data_dir: str, table_dir: str,
                              first: str = "2026-03-04", last: str = "2026-03-05") -> DataFrame:
    """Recompute the stored request table for UTC dates ``first``..``last`` and replace only those dates.

    The table is partitioned by date; a dynamic partition overwrite replaces
    exactly the date folders written, and stored dates that have no rows any more
    are overwritten with none.  Other dates and NULL-time rows are untouched, and
    a rerun (or a rerun after a stop) leaves the same table.
    """
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    fresh = load_requests(spark, data_dir).where(utc_date("timestamp").between(lo, hi))
    write_by_day(fresh, table_dir, "overwrite", partitionOverwriteMode="dynamic")
    stored = read_request_days(spark, table_dir).where(F.col("day").between(lo, hi))
    gone = stored.select("day").distinct().join(fresh.select(utc_date("timestamp").alias("day")), "day", "left_anti")
    for row in gone.collect():
        fresh.limit(0).write.mode("overwrite").parquet(f"{table_dir}/day={row.day.isoformat()}")
    return read_request_days(spark, table_dir).where(F.col("day").between(lo, hi)).select(*REQUEST_COLUMNS)


def backfill_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the request table, then backfill 2026-03-04..05 twice; returns the rows of those dates."""
    table_dir = f"{new_run_dir(spark, 'backfill')}/requests"
    write_request_table(load_requests(spark, data_dir), table_dir)
    backfill_request_dates_to(spark, data_dir, table_dir)
    return backfill_request_dates_to(spark, data_dir, table_dir)


def daily_flags(requests: DataFrame) -> DataFrame:
    """Both detectors applied to each UTC day separately: (day, ip, high_volume, high_error), flagged rows only."""
    per_day = (requests.where(F.col("timestamp").isNotNull())
               .groupBy(utc_date("timestamp").alias("day"), "ip")
               .agg(F.count(F.lit(1)).alias("total_requests"), F.count_if(F.col("status") >= 400).alias("error_count"))
               .withColumn("error_rate", F.col("error_count") / F.col("total_requests")))
    return (per_day.select("day", "ip", A.is_high_volume().alias("high_volume"),
                           A.is_high_error().alias("high_error"))
            .where(F.col("high_volume") | F.col("high_error")))


def merge_daily_flags(spark: SparkSession, table_dir: str, state_dir: str, day: str) -> None:
    """Merge one day's flags into the registry state; rerunning a day replaces its flags with the same rows.

    Reads only that day's partition of the stored request table.
    """
    requests = read_request_days(spark, table_dir).where(F.col("day") == F.to_date(F.lit(day))).select(*REQUEST_COLUMNS)
    daily_flags(requests).drop("day").write.mode("overwrite").parquet(f"{state_dir}/daily_flags/day={day}")


#: Stored daily flags (``day`` is the partition column).
DAILY_FLAGS_SCHEMA = "ip string, high_volume boolean, high_error boolean, day date"


def read_daily_flags(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily flag state; a state where no day flagged anyone reads as empty."""
    return spark.read.schema(DAILY_FLAGS_SCHEMA).parquet(f"{state_dir}/daily_flags")


def flag_registry(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per flagged ip: first and last flagged day, number of flagged days, and which detectors ever fired."""
    flags = read_daily_flags(spark, state_dir)
    return (flags.groupBy("ip")
            .agg(F.min("day").alias("first_flag_day"), F.max("day").alias("last_flag_day"),
                 F.count(F.lit(1)).alias("flagged_days"),
                 F.bool_or("high_volume").alias("ever_high_volume"),
                 F.bool_or("high_error").alias("ever_high_error")))


def flag_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """Runs of consecutive flagged days per ip: valid_from, valid_to and length.

    Consecutive days share ``day - row_number``; the per-ip window holds at
    most one row per day of the span.
    """
    from pyspark.sql import Window

    flags = read_daily_flags(spark, state_dir).select("ip", "day")
    w = Window.partitionBy("ip").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    return (flags.withColumn("island", island)
            .groupBy("ip", "island")
            .agg(F.min("day").alias("valid_from"), F.max("day").alias("valid_to"), F.count(F.lit(1)).alias("days"))
            .drop("island"))


def _registry_state(spark: SparkSession, data_dir: str) -> str:
    base = new_run_dir(spark, "flag_registry")
    table_dir = f"{base}/requests"
    write_request_table(load_requests(spark, data_dir), table_dir)
    days = [r["day"] for r in read_request_days(spark, table_dir).where(F.col("day").isNotNull())
            .select("day").distinct().orderBy("day").collect()]
    state_dir = f"{base}/state"
    for d in days:
        merge_daily_flags(spark, table_dir, state_dir, d.isoformat())
    if days:
        merge_daily_flags(spark, table_dir, state_dir, days[0].isoformat())
    return state_dir


def flagged_ip_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry of flagged addresses after merging every day's detector run (the first day twice)."""
    state_dir = _registry_state(spark, data_dir)
    if not state.exists(spark, f"{state_dir}/daily_flags"):
        return spark.createDataFrame([], "ip string, first_flag_day date, last_flag_day date, flagged_days bigint, "
                                         "ever_high_volume boolean, ever_high_error boolean")
    return flag_registry(spark, state_dir)


def ip_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of consecutive flagged days per address, from the daily flag state."""
    state_dir = _registry_state(spark, data_dir)
    if not state.exists(spark, f"{state_dir}/daily_flags"):
        return spark.createDataFrame([], "ip string, valid_from date, valid_to date, days bigint")
    return flag_history(spark, state_dir)


# Summaries and copies for later questions ----------------------------------------


def store_ip_sketches(requests: DataFrame, out_dir: str) -> DataFrame:
    """Stores one sketch of client addresses per hour; answers about any range need nothing else."""
    SK.hourly_ip_sketches(requests).write.parquet(out_dir)
    return requests.sparkSession.read.schema("hour_start timestamp, ips binary").parquet(out_dir)


def sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients of the day and of the week that end with each hour, from stored hourly sketches."""
    sketches = store_ip_sketches(load_requests(spark, data_dir), new_run_dir(spark, "sketch_rollup"))
    return (SK.rolling_distinct(sketches, 1, "approx_ips_24h").join(SK.rolling_distinct(sketches, 7, "approx_ips_7d"), "hour_start")
            .select("hour_start", "approx_ips_24h", "approx_ips_7d"))


#: Addresses that a lookup hands to the file scan one by one, as many as Spark tests against Bloom filters.
LISTED_ADDRESSES = 10


#: Rows of a page, the least that a lookup reads.
PAGE_ROWS = 1024


def store_lookup_copy(requests: DataFrame, out_dir: str) -> None:
    """Stores requests sorted by client address, so that a client's are found without a full read.

    Bloom filters rule out row groups without the client, and small pages with known
    bounds all rows but its own.  Ranges are cut by address and line, so a busy
    client takes several files.
    """
    order = ["client", "file_path", "line_no"]
    (requests.withColumn("client", clean_text("ip")).repartitionByRange(*order).sortWithinPartitions(*order)
     .write.options(**{"parquet.bloom.filter.enabled#client": "true", "parquet.page.row.count.limit": PAGE_ROWS}).parquet(out_dir))


def look_up_clients(spark: SparkSession, copy_dir: str, addresses: DataFrame) -> DataFrame:
    """All requests of the listed clients (column ``ip``), from a copy made by ``store_lookup_copy``.

    Addresses are compared trimmed and in lower case.  A few are sought by the scan
    itself, which passes over files, row groups and pages that can't hold them; a longer list is joined.
    """
    copy = spark.read.schema(f"{REQUEST_TABLE_SCHEMA.removesuffix(', day date')}, client string").parquet(copy_dir)
    listed = addresses.select(clean_text("ip").alias("client")).where("client is not null").distinct()
    few = [r.client for r in listed.limit(LISTED_ADDRESSES + 1).collect()]
    found = copy.where(F.col("client").isin(few)) if len(few) <= LISTED_ADDRESSES else copy.join(listed, "client", "left_semi")
    return found.select(*REQUEST_COLUMNS)


def client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that clients with the verdict 'malicious' requested."""
    copy_dir = new_run_dir(spark, "client_lookup")
    store_lookup_copy(load_requests(spark, data_dir), copy_dir)
    return look_up_clients(spark, copy_dir, L.latest_ip_labels(read_ip_labels(spark, data_dir)).where("verdict = 'malicious'"))


# Models ------------------------------------------------------------------------


def ip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.ip_feature_table(load_requests(spark, data_dir), L.latest_ip_labels(read_ip_labels(spark, data_dir)))


def ip_reputation_model_to(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Train on labelled addresses, save the model, score every address and record held-out quality."""
    features = ip_feature_table(spark, data_dir)
    features.write.parquet(f"{out_dir}/features")
    features = spark.read.parquet(f"{out_dir}/features")
    auc = FT.held_out_auc(features)
    model = FT.fit_reputation_model(features)
    model.write().save(f"{out_dir}/model")
    FT.score_addresses(model, features).write.parquet(f"{out_dir}/scores")
    state.write_json(spark, f"{out_dir}/quality.json", {"held_out_auc": auc, "folds": 5})
    return {"scores": f"{out_dir}/scores", "model": f"{out_dir}/model", "held_out_auc": auc}


def ip_reputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address's probability of being malicious from a model trained on current verdicts."""
    out = ip_reputation_model_to(spark, data_dir, new_run_dir(spark, "ip_reputation_model"))
    return spark.read.parquet(out["scores"])


def ip_traffic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour clusters of client addresses from their traffic features (no labels used)."""
    return FT.traffic_clusters(stored_once(FT.ip_feature_table(load_requests(spark, data_dir))))


# Synthetic logs ----------------------------------------------------------------


def synthetic_rows(spark: SparkSession, runs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows of every valid run, normal and mixed, with ``is_attack`` (false for runs without attack)."""
    normal = Y.generate_normal_traffic(spark, runs, profiles).withColumn("is_attack", F.lit(False))
    mixed = Y.generate_mixed_traffic(spark, runs, profiles)
    return normal.unionByName(mixed)


def write_synthetic_logs_to(spark: SparkSession, runs: DataFrame, profiles: DataFrame, out_dir: str,
                            replace: bool = False) -> DataFrame:
    """Validate, generate, render and write each valid run into its own folder ``out_dir/run_id=<id>``.

    All runs are written by one distributed job straight from the generator, without
    a shuffle of lines.  A run whose folder exists is left as it is and
    fails, unless ``replace`` is set; the others are written all the same.  Returns
    one row per run with its state ('written', 'rejected' by validation or
    'failed'), reason, lines written and attack rows.
    """
    checked = Y.validate_synth_runs(runs, profiles).select("run_id", "num_requests", "attack_profile",
                                                           "valid", "reason")
    valid_ids = [r["run_id"] for r in checked.where("valid").select("run_id").collect()]
    existing = [] if replace else [i for i in valid_ids if state.exists(spark, f"{out_dir}/run_id={i}")]
    taken = F.col("run_id").isin(existing)
    rows = synthetic_rows(spark, runs.where(~taken), profiles)
    # Counting draws only whether a row is an attack, and generates no other field.
    attacks = stored_once(rows.groupBy("run_id").agg(F.count_if("is_attack").alias("attack_rows")))
    (Y.format_log_lines(rows).select("run_id", "value")
     .write.mode("overwrite" if replace else "append").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").text(out_dir))
    for run_id in set(valid_ids) - set(existing) - {r["run_id"] for r in attacks.select("run_id").collect()}:
        write_log_lines(spark.createDataFrame([], "value string"), f"{out_dir}/run_id={run_id}", "overwrite" if replace else "errorifexists")
    written = F.col("valid") & ~taken
    return (checked.join(attacks, "run_id", "left")
            .select("run_id",
                    F.when(written, "written").when(taken, "failed").otherwise("rejected").alias("state"),
                    F.when(taken, "folder_exists").otherwise(F.col("reason")).alias("reason"),
                    F.when(written, F.col("num_requests")).otherwise(F.lit(0)).cast("bigint").alias("lines_written"),
                    F.when(written, F.coalesce("attack_rows", F.lit(0))).cast("bigint").alias("attack_rows")))


def write_synthetic_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every valid synthetic run of ``data_dir`` as text folders and report what was written."""
    out_dir = f"{new_run_dir(spark, 'synthetic_logs')}/logs"
    report = write_synthetic_logs_to(spark, read_synth_runs(spark, data_dir),
                                     read_traffic_profiles(spark, data_dir), out_dir)
    report.write.parquet(f"{out_dir}_report")
    return spark.read.parquet(f"{out_dir}_report")


def synthetic_detection_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the first valid normal and mixed runs, write them as log text, ingest the text back,
    store its traffic summaries, detect anomalies and report each flagged address with whether it was
    a planted attacker."""
    runs = read_synth_runs(spark, data_dir)
    profiles = read_traffic_profiles(spark, data_dir)
    checked = Y.validate_synth_runs(runs, profiles).where(F.col("valid") & (F.col("num_requests") > 0))
    picks = [checked.where(F.col("attack_profile").isNull()).agg(F.min("run_id")).first()[0],
             checked.where(F.col("attack_profile").isNotNull()).agg(F.min("run_id")).first()[0]]
    chosen = runs.where(F.col("run_id").isin([p for p in picks if p is not None]))
    base = new_run_dir(spark, "synthetic_detection_demo")
    rows = synthetic_rows(spark, chosen, profiles)
    rows.write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    Y.format_log_lines(rows).select("value").write.text(f"{base}/logs")
    requests = ingest_text_lines(read_log_text(spark, f"{base}/logs"))
    traffic_summary_frame(requests).write.partitionBy("summary").parquet(f"{base}/summaries")
    profile = A.ip_error_profile(requests)
    attackers = rows.where("is_attack").select("ip").distinct().withColumn("planted_attacker", F.lit(True))
    return (A.flag_detectors(profile).join(attackers, "ip", "left")
            .select("detector", "ip", "total_requests", "error_count", "error_rate",
                    F.coalesce("planted_attacker", F.lit(False)).alias("planted_attacker")))
