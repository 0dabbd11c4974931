"""Error surges and traffic spikes as incidents, with what was most involved in each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, epoch_seconds, is_error
from logsift.operators.timeseries import (
    BUCKET_SECONDS,
    SERVER_SURGE_REQUESTS,
    SURGE_REQUESTS,
    SURGE_RISE,
    gap_filled,
    spike_flags,
    surge_flags,
)
from logsift.session import stored_once

#: What an incident names the most frequent value of.
INVOLVED = ["server", "url", "status", "ip"]


def flagged_buckets(folded: DataFrame) -> DataFrame:
    """``kind, scope, flagged, incident``: every flagged bucket with the first bucket of its unbroken run.

    ``folded`` counts requests ``n`` and errors ``failed`` per bucket and server.
    ``scope`` is the server of a server's own surge and null for the whole fleet.
    """
    def series(rows: DataFrame, keys: list[str]) -> DataFrame:
        counts = rows.groupBy(*keys, "bucket").agg(F.sum("n").alias("requests"), F.sum("failed").alias("errors"), F.lit(0).alias("total_bytes"))
        return gap_filled(counts, BUCKET_SECONDS, keys)

    fleet, nobody = series(folded, []), F.lit(None).cast("string").alias("scope")
    own = series(folded.where(F.col("server").isNotNull()), ["server"])
    flags = (surge_flags(fleet, [], SURGE_REQUESTS, SURGE_RISE).where("is_surge").select(F.lit("error_surge").alias("kind"), nobody, "bucket_start")
             .union(spike_flags(fleet).where("is_spike").select(F.lit("traffic_spike"), nobody, "bucket_start"))
             .union(surge_flags(own, ["server"], SERVER_SURGE_REQUESTS, SURGE_RISE).where("is_surge")
                    .select(F.lit("server_error_surge"), "server", "bucket_start"))
             .select("kind", "scope", F.unix_seconds("bucket_start").alias("flagged")))
    run = F.col("flagged") - BUCKET_SECONDS * F.row_number().over(Window.partitionBy("kind", "scope").orderBy("flagged"))
    return (flags.withColumn("run", run)
            .withColumn("incident", F.min("flagged").over(Window.partitionBy("kind", "scope", "run"))).drop("run"))


def incident_report(requests: DataFrame) -> DataFrame:
    """One row per incident with its span, counts, and most frequent server, url, status and ip.

    An incident is an unbroken run of surge or spike buckets.  The most frequent
    values are those of its errors, or of all requests for a traffic spike; ties
    go to the smallest value.  Requests are folded to one row per bucket and
    combination of values and stored once, since detection and report both read
    them.
    """
    s = epoch_seconds("timestamp")
    folded = stored_once(requests.where(F.col("timestamp").isNotNull())
                         .groupBy((s - F.pmod(s, F.lit(BUCKET_SECONDS))).alias("bucket"), clean_text("server").alias("server"), "url", "status", "ip")
                         .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("failed")))
    flags = flagged_buckets(folded)
    incident = ["kind", "scope", "incident"]
    involved = (folded.join(flags, (F.col("bucket") == F.col("flagged")) & (F.col("scope").isNull() | (F.col("scope") == F.col("server"))))
                .select(*incident, "bucket", "n", "failed",
                        F.explode(F.array(*(F.struct(F.lit(c).alias("what"), F.col(c).cast("string").alias("value")) for c in INVOLVED))).alias("v"))
                .groupBy(*incident, "v.what", "v.value")
                .agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.max("bucket").alias("last")))
    weight = F.when(F.col("kind") == "traffic_spike", F.col("n")).otherwise(F.col("failed"))
    every = F.col("what") == "status"

    def top(what: str):
        named = (F.col("what") == what) & F.col("value").isNotNull() & (weight > 0)
        return F.min(F.when(named, F.struct((-weight).alias("less"), "value"))).alias(what)

    found = involved.groupBy(*incident).agg(
        F.max("last").alias("last"), F.sum(F.when(every, F.col("n"))).alias("requests"),
        F.sum(F.when(every, F.col("failed"))).alias("errors"), *map(top, INVOLVED))
    tops = [c for what in INVOLVED for c in (
        F.col(f"{what}.value").cast("int" if what == "status" else "string").alias(f"top_{what}"),
        F.coalesce(-F.col(f"{what}.less"), F.lit(0)).alias(f"top_{what}_count"))]
    return found.select("kind", F.timestamp_seconds("incident").alias("incident_start"),
                        F.timestamp_seconds(F.col("last") + BUCKET_SECONDS).alias("incident_end"), "requests", "errors", *tops)
