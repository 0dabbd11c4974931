"""Client history: distinct clients per hour, first and last sightings, new clients per day.

Per-client rollups go through (ip, day) first, so the distinct-day count is a
plain count of a second aggregate instead of a distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import floor_to_seconds, utc_date


def distinct_ips_per_hour(requests: DataFrame) -> DataFrame:
    """Requests and exact distinct client addresses per UTC hour."""
    return (requests.where(F.col("timestamp").isNotNull())
            .groupBy(floor_to_seconds("timestamp", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips"))
            .orderBy("hour_start"))


def _per_ip_day(requests: DataFrame) -> DataFrame:
    return (requests.groupBy("ip", utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def ip_first_last_seen(requests: DataFrame) -> DataFrame:
    """Per client: requests, first and last known time, and number of distinct UTC days seen."""
    return (_per_ip_day(requests).groupBy("ip")
            .agg(F.sum("requests").alias("requests"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.count("day").alias("active_days")))


def new_ips_per_day(requests: DataFrame) -> DataFrame:
    """Per UTC day: clients active that day and clients seen for the first time that day."""
    per_day = _per_ip_day(requests.where(F.col("timestamp").isNotNull())).select("ip", "day")
    active = per_day.groupBy("day").agg(F.count(F.lit(1)).alias("active_ips"))
    new = (per_day.groupBy("ip").agg(F.min("day").alias("day"))
           .groupBy("day").agg(F.count(F.lit(1)).alias("new_ips")))
    return (active.join(new, "day", "left")
            .select("day", "active_ips", F.coalesce("new_ips", F.lit(0)).alias("new_ips"))
            .orderBy("day"))
