"""Incremental ingest and the tables it keeps current.

Each run takes the rows of ``access_lines`` that arrived after the last
committed run (by ``ingested_at``) and up to a cut-off, parses them, and keeps
only logged lines not already in the request table.  The run then:

1. *stages* its new requests into partition ``run=<n>`` of the request table
   (replacing that partition if an earlier attempt of run n was stopped), and
   updates any derived tables into version ``n``;
2. *commits* by writing ``_commits/<n>.json`` with the arrival cut-off.

Readers only look at committed runs, so a run stopped before its commit leaves
nothing visible, and the next attempt of run n redoes it from the same
starting point: no line is lost or repeated.

Derived tables (an hourly rollup, a per-day client profile) are stored by UTC
day.  A run sums the committed rows of the days its new requests touch with
those requests (read back from the staged partition, not recomputed) and
writes only those days; the commit's manifest maps every day to the run
folder holding its current rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, floor_to_seconds, is_error, utc_date
from logsift.operators.ingest import REQUEST_COLUMNS, ingest_requests
from logsift.plans import state
from logsift.plans.common import write_by_day
from logsift.plans.line_index import line_bitmaps, new_lines, read_index
from logsift.session import changed_setting
from logsift.sources.tables import read_access_lines

@dataclass
class StagedRun:
    """A run whose data is written but not yet committed."""

    state_dir: str
    run: int
    since: int | None
    until: int


def _ts(micros: int):
    """A timestamp literal from epoch microseconds (folded to a constant, so it reaches the scan)."""
    return F.timestamp_micros(F.lit(micros))


def committed_requests(spark: SparkSession, state_dir: str) -> DataFrame:
    """The request table as of the last commit (empty schema-compatible frame before any commit)."""
    last = state.last_commit(spark, state_dir)
    if last is None:
        return spark.createDataFrame([], _REQUEST_SCHEMA)
    return _live_requests(spark, state_dir, last).select(*REQUEST_COLUMNS)


def _live_requests(spark: SparkSession, state_dir: str, last: dict) -> DataFrame:
    """The rows that commit ``last`` shows: of a compacted day only those written since.

    Runs and days are folders, so superseded ones are pruned before any file is read.
    """
    table = spark.read.schema(_STORED_SCHEMA).parquet(f"{state_dir}/requests").where(F.col("run") <= last["run"])
    since = [F.lit(x) for day, run in last.get("compacted", {}).items() for x in (day, run)]
    return table.where(F.col("run") >= F.coalesce(F.create_map(*since)[_day_name()], F.lit(0))) if since else table


def _day_name():
    return F.coalesce(F.col("day").cast("string"), F.lit("none"))


_REQUEST_SCHEMA = (
    "file_path string, line_no bigint, ip string, timestamp_str string, method string, url string, "
    "status int, bytes bigint, timestamp timestamp, hour int, minute int"
)
#: The stored request table; ``run`` and ``day`` (the UTC date) are its folders.
_STORED_SCHEMA = f"{_REQUEST_SCHEMA}, server string, run int, day date"


def stage_run(spark: SparkSession, data_dir: str, state_dir: str, until: int | None = None,
              with_server: bool = False) -> StagedRun:
    """Write the next run's new requests into ``run=<n>``; nothing is visible until ``commit_run``.

    ``until`` caps arrival time in epoch microseconds (default: the latest
    arrival when the run starts; arrival cut-offs are kept as integers so they
    never depend on a time zone).  Every run also adds all logged lines it saw,
    matched or not, to the index of lines, and skips those that committed runs saw:
    a line counts by its first delivery, even if only a later one parses.
    """
    last = state.last_commit(spark, state_dir)
    run = (last["run"] + 1) if last else 1
    since = last["until"] if last else None
    raw = read_access_lines(spark, data_dir)
    if until is None:
        top = raw.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        until = top if top is not None else (since or 0)
    window = F.col("ingested_at") <= _ts(until)
    if since is not None:
        window = window & (F.col("ingested_at") > _ts(since))
    extra = ["server"] if with_server else []
    batch = ingest_requests(raw.where(window), extra=extra)
    if last is not None:
        batch = new_lines(batch, read_index(spark, f"{state_dir}/lines", "run int").where(F.col("run") <= last["run"]))
    line_bitmaps(raw.where(window)).write.mode("overwrite").parquet(f"{state_dir}/lines/run={run}")
    write_by_day(batch, f"{state_dir}/requests/run={run}", mode="overwrite")
    return StagedRun(state_dir, run, since, until)


def staged_rows(spark: SparkSession, staged: StagedRun) -> DataFrame:
    """The new requests a staged run wrote."""
    return (spark.read.schema(_STORED_SCHEMA).parquet(f"{staged.state_dir}/requests")
            .where(F.col("run") == staged.run).drop("run", "day"))


def commit_run(spark: SparkSession, staged: StagedRun, **manifests: dict) -> None:
    """Commit a staged run with its arrival cut-off and the day manifests of derived tables it wrote."""
    last = state.last_commit(spark, staged.state_dir) or {}
    state.commit(spark, staged.state_dir, staged.run, {
        "until": staged.until, "since": staged.since, "compacted": last.get("compacted", {}), **manifests})


def incremental_ingest_run(spark: SparkSession, data_dir: str, state_dir: str,
                           until: int | None = None) -> StagedRun:
    """One complete run of incremental ingest: stage, then commit."""
    staged = stage_run(spark, data_dir, state_dir, until)
    commit_run(spark, staged)
    return staged


# Compaction ----------------------------------------------------------------

#: Size that the files of a compacted day should reach.
TARGET_FILE_BYTES = 128 << 20


def _files_by_day(spark: SparkSession, state_dir: str, last: dict) -> DataFrame:
    """Per day of the visible table: requests, files, their bytes, the oldest run, and a digest of its lines."""
    live = _live_requests(spark, state_dir, last).select(
        "day", "run", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.xxhash64("file_path", "line_no").alias("line"))
    return (live.groupBy("day", "run", "file", "size").agg(F.count(F.lit(1)).alias("requests"), F.bit_xor("line").alias("digest"))
            .groupBy("day").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("size"),
                                F.min("run").alias("oldest"), F.max("run").alias("newest"), F.bit_xor("digest").alias("digest")))


def _write_merged(table: DataFrame, files: dict[str, int], path: str) -> None:
    """Writes the days named in ``files`` as so many files each, every file by a task of its own.

    A task's rows all belong to one folder, so they stream into its file as they
    arrive and aren't sorted by day first: a task holds no more of a large file than
    of a small one.
    """
    first = dict(zip(files, accumulate(files.values(), initial=0)))
    count, start = (F.create_map(*(F.lit(x) for pair in d.items() for x in pair))[_day_name()] for d in (files, first))
    merged = (table.where(count.isNotNull())
              .withColumn("place", (start + F.pmod(F.xxhash64("file_path", "line_no"), count)).cast("int"))
              .repartitionById(sum(files.values()), "place").drop("place", "run"))
    with changed_setting(table.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "1"):
        merged.write.mode("overwrite").partitionBy("day").parquet(path)


def compact_requests(spark: SparkSession, state_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Replace each day's small files by as few as ``target_bytes`` allows, and report them.

    The merged rows go to a folder of their own, are checked against the old ones,
    and become visible with one commit.  A run stopped before it changes nothing
    for readers.  Days that are already compact stay as they are.  Superseded files
    are kept for readers that have them open.
    """
    last = state.last_commit(spark, state_dir)
    before = {r.day: r for r in _files_by_day(spark, state_dir, last).collect()} if last else {}
    done = last.get("compacted", {}) if last else {}
    name = {day: day.isoformat() if day else "none" for day in before}
    wanted = {name[day]: -(-r.size // target_bytes) for day, r in before.items()
              if r.files > -(-r.size // target_bytes) and not (r.oldest == r.newest == done.get(name[day]))}
    after = before
    if wanted:
        run = last["run"] + 1
        _write_merged(_live_requests(spark, state_dir, last), wanted, f"{state_dir}/requests/run={run}")
        merged = {**last, "run": run, "compacted": {**done, **dict.fromkeys(wanted, run)}}
        after = {r.day: r for r in _files_by_day(spark, state_dir, merged).collect()}
        if {d: (r.requests, r.digest) for d, r in before.items()} != {d: (r.requests, r.digest) for d, r in after.items()}:
            raise RuntimeError("compaction changed the rows; nothing was committed")
        state.commit(spark, state_dir, run, merged)
    return spark.createDataFrame([(day, r.requests, r.files, after[day].files) for day, r in before.items()],
                                 "request_date date, requests bigint, files_before bigint, files_after bigint")


# Derived tables -----------------------------------------------------------

HOURLY_KEY = ["hour_start", "server", "status"]


def _hourly_delta(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("timestamp").isNotNull())
            .groupBy(floor_to_seconds("timestamp", 3600).alias("hour_start"),
                     clean_text("server").alias("server"), "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes"))
            .withColumn("part", utc_date("hour_start").cast("string")))


def _daily_delta(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("timestamp").isNotNull())
            .groupBy(utc_date("timestamp").alias("day"), "ip")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .withColumn("part", F.col("day").cast("string")))


def _merge_hourly(both: DataFrame) -> DataFrame:
    return both.groupBy("part", *HOURLY_KEY).agg(F.sum("requests").alias("requests"),
                                                 F.sum("total_bytes").alias("total_bytes"))


def _merge_daily(both: DataFrame) -> DataFrame:
    return both.groupBy("part", "day", "ip").agg(F.sum("requests").alias("requests"),
                                                 F.sum("errors").alias("errors"),
                                                 F.min("first_seen").alias("first_seen"),
                                                 F.max("last_seen").alias("last_seen"))


_DERIVED = {"hourly_rollup": (_hourly_delta, _merge_hourly), "ip_daily_profile": (_daily_delta, _merge_daily)}


def derived_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """The committed version of derived table ``name``, or None before its first commit.

    The table is stored by UTC day; the commit names, for each day, the run
    whose folder holds that day's current rows.
    """
    last = state.last_commit(spark, state_dir)
    if last is None or not last.get(name):
        return None
    return _read_days(spark, state_dir, name, last[name]).drop("part")


def _read_days(spark: SparkSession, state_dir: str, name: str, manifest: dict) -> DataFrame:
    """The rows of the listed days, each from the run folder the manifest names, in one scan."""
    paths = [f"{state_dir}/{name}/v={v}/part={p}" for p, v in sorted(manifest.items())]
    return (spark.read.schema(f"{_EMPTY[name]}, part string, v int").option("basePath", f"{state_dir}/{name}").parquet(*paths)
            .withColumn("part", F.col("part").cast("string")).drop("v"))


def merge_run(spark: SparkSession, data_dir: str, state_dir: str, name: str,
              until: int | None = None, commit: bool = True) -> StagedRun:
    """One run that ingests new arrivals and merges them into derived table ``name``.

    Only the days the new rows touch are rewritten: their committed rows and
    the new counts are summed into this run's own folder, and the commit's
    manifest points those days at it while the other days keep their folders.
    A stopped run leaves the previous manifest, and so the previous table, in
    place.
    """
    delta_fn, merge_fn = _DERIVED[name]
    staged = stage_run(spark, data_dir, state_dir, until, with_server=(name == "hourly_rollup"))
    last = state.last_commit(spark, state_dir)
    manifest = dict(last.get(name, {})) if last else {}
    delta = delta_fn(staged_rows(spark, staged))
    touched = sorted(r["part"] for r in delta.select("part").distinct().collect())
    old_parts = {p: v for p, v in manifest.items() if p in touched}
    old = _read_days(spark, state_dir, name, old_parts) if old_parts else None
    both = delta if old is None else old.unionByName(delta.select(*old.columns))
    (merge_fn(both).write.mode("overwrite").partitionBy("part")
     .parquet(f"{state_dir}/{name}/v={staged.run}"))
    manifest.update({p: staged.run for p in touched})
    if commit:
        commit_run(spark, staged, **{name: manifest})
    return staged


# Entry points ----------------------------------------------------------------


def arrival_cutoffs(spark: SparkSession, data_dir: str, runs: int) -> list[int]:
    """Arrival cut-offs (epoch microseconds) splitting the table's arrival span into ``runs`` slices."""
    lo, hi = (read_access_lines(spark, data_dir)
              .agg(F.unix_micros(F.min("ingested_at")), F.unix_micros(F.max("ingested_at"))).first())
    if lo is None:
        return [0]
    return [lo + (hi - lo) * (k + 1) // runs for k in range(runs)]


def incremental_ingest(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """The request table built by ``runs`` incremental runs over successive arrival slices."""
    from logsift.session import new_run_dir

    state_dir = new_run_dir(spark, "incremental_ingest")
    for until in arrival_cutoffs(spark, data_dir, runs):
        incremental_ingest_run(spark, data_dir, state_dir, until)
    return committed_requests(spark, state_dir)


def compact_request_table(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Files of each date before and after compacting the table that ``runs`` incremental runs left."""
    from logsift.session import new_run_dir

    state_dir = new_run_dir(spark, "compact_request_table")
    for until in arrival_cutoffs(spark, data_dir, runs):
        incremental_ingest_run(spark, data_dir, state_dir, until)
    return compact_requests(spark, state_dir)


_EMPTY = {
    "hourly_rollup": "hour_start timestamp, server string, status int, requests bigint, total_bytes bigint",
    "ip_daily_profile": "day date, ip string, requests bigint, errors bigint, first_seen timestamp, last_seen timestamp",
}


def _merged(spark: SparkSession, data_dir: str, name: str, runs: int) -> DataFrame:
    from logsift.session import new_run_dir

    state_dir = new_run_dir(spark, name)
    for until in arrival_cutoffs(spark, data_dir, runs):
        merge_run(spark, data_dir, state_dir, name, until)
    table = derived_table(spark, state_dir, name)
    return table if table is not None else spark.createDataFrame([], _EMPTY[name])


def hourly_rollup_merge(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """The hourly (hour_start, server, status) rollup after merging ``runs`` arrival slices."""
    return _merged(spark, data_dir, "hourly_rollup", runs).select(
        "hour_start", "server", "status", "requests", "total_bytes")


def ip_daily_profile_upsert(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """The per-(day, ip) profile after upserting ``runs`` arrival slices."""
    return _merged(spark, data_dir, "ip_daily_profile", runs).select(
        "day", "ip", "requests", "errors", "first_seen", "last_seen")
