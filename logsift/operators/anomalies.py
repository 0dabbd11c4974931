"""Per-client profiles and threshold detectors.

The two detectors read one per-client profile, so callers build the profile
once (``ip_error_profile``) and hand it to each detector.  All comparisons are
strict: exactly ``ip_threshold`` requests is not high volume, and neither a rate
of exactly ``error_rate_threshold`` nor ``support_threshold`` requests is high
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import floor_to_seconds, is_error

IP_THRESHOLD = 100
ERROR_RATE_THRESHOLD = 0.3
SUPPORT_THRESHOLD = 10

#: Threshold grid of the sweep report.
SWEEP_IP_THRESHOLDS = [10, 50, 100, 200, 500, 1000]
SWEEP_ERROR_RATE_THRESHOLDS = [0.1, 0.3, 0.5, 0.9]


def ip_error_profile(requests: DataFrame) -> DataFrame:
    """Per client address as written: total requests, errors (status >= 400) and their unrounded ratio."""
    return (requests.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("total_requests"),
                 F.count_if(is_error()).alias("error_count"))
            .withColumn("error_rate", F.col("error_count") / F.col("total_requests")))


def is_high_volume(ip_threshold: int = IP_THRESHOLD):
    return F.col("total_requests") > ip_threshold


def is_high_error(error_rate_threshold: float = ERROR_RATE_THRESHOLD, support_threshold: int = SUPPORT_THRESHOLD):
    return (F.col("error_rate") > error_rate_threshold) & (F.col("total_requests") > support_threshold)


def high_volume_ips(profile: DataFrame, ip_threshold: int = IP_THRESHOLD) -> DataFrame:
    """Profile rows with more than ``ip_threshold`` requests, busiest first, ties by ip."""
    return (profile.where(is_high_volume(ip_threshold))
            .orderBy(F.desc("total_requests"), F.asc("ip")))


def high_error_ips(profile: DataFrame, error_rate_threshold: float = ERROR_RATE_THRESHOLD,
                   support_threshold: int = SUPPORT_THRESHOLD) -> DataFrame:
    """Profile rows whose error rate exceeds the threshold with more than ``support_threshold`` requests."""
    return (profile.where(is_high_error(error_rate_threshold, support_threshold))
            .orderBy(F.desc("error_rate"), F.asc("ip")))


def anomaly_counts(profile: DataFrame, ip_threshold: int = IP_THRESHOLD,
                   error_rate_threshold: float = ERROR_RATE_THRESHOLD,
                   support_threshold: int = SUPPORT_THRESHOLD) -> DataFrame:
    """One row: how many addresses each detector flags, from one pass over the profile."""
    return profile.agg(
        F.count_if(is_high_volume(ip_threshold)).alias("high_volume_count"),
        F.count_if(is_high_error(error_rate_threshold, support_threshold)).alias("high_error_count"))


def flag_detectors(profile: DataFrame, ip_threshold: int = IP_THRESHOLD,
                   error_rate_threshold: float = ERROR_RATE_THRESHOLD,
                   support_threshold: int = SUPPORT_THRESHOLD) -> DataFrame:
    """Both detectors' results in one table with a ``detector`` column; an ip may appear under both.

    Each profile row is read once and emits zero, one or two rows.
    """
    names = F.array_compact(F.array(
        F.when(is_high_volume(ip_threshold), F.lit("high_volume")),
        F.when(is_high_error(error_rate_threshold, support_threshold), F.lit("high_error"))))
    return (profile.select(F.explode(names).alias("detector"), "ip", "total_requests",
                           "error_count", "error_rate"))


def threshold_sweep(profile: DataFrame, ip_thresholds: list[int] | None = None,
                    error_rate_thresholds: list[float] | None = None,
                    support_threshold: int = SUPPORT_THRESHOLD) -> DataFrame:
    """Flag counts for every pair of thresholds on a grid, from a single pass over the profile.

    All counts are conditional counts of one aggregate; the grid is then
    unpacked into one row per (ip_threshold, error_rate_threshold).
    """
    ips = ip_thresholds or SWEEP_IP_THRESHOLDS
    rates = error_rate_thresholds or SWEEP_ERROR_RATE_THRESHOLDS
    aggs, cells = [], []
    for i, t in enumerate(ips):
        aggs.append(F.count_if(is_high_volume(t)).alias(f"hv{i}"))
    for j, r in enumerate(rates):
        aggs.append(F.count_if(is_high_error(r, support_threshold)).alias(f"he{j}"))
    for i, t in enumerate(ips):
        for j, r in enumerate(rates):
            aggs.append(F.count_if(is_high_volume(t) & is_high_error(r, support_threshold)).alias(f"b{i}_{j}"))
            cells.append(F.struct(F.lit(t).cast("bigint").alias("ip_threshold"),
                                  F.lit(r).cast("double").alias("error_rate_threshold"),
                                  F.col(f"hv{i}").alias("high_volume_count"),
                                  F.col(f"he{j}").alias("high_error_count"),
                                  F.col(f"b{i}_{j}").alias("both_count")))
    return (profile.agg(*aggs)
            .select(F.explode(F.array(*cells)).alias("c"))
            .select("c.*"))


def hourly_ip_detection(requests: DataFrame, ip_threshold: int = IP_THRESHOLD,
                        error_rate_threshold: float = ERROR_RATE_THRESHOLD,
                        support_threshold: int = SUPPORT_THRESHOLD) -> DataFrame:
    """Both detectors per (UTC hour, ip); rows where either flag is set."""
    per_hour = (requests.where(F.col("timestamp").isNotNull())
                .groupBy(floor_to_seconds("timestamp", 3600).alias("window_start"), "ip")
                .agg(F.count(F.lit(1)).alias("total_requests"),
                     F.count_if(is_error()).alias("error_count"))
                .withColumn("error_rate", F.col("error_count") / F.col("total_requests"))
                .withColumn("high_volume", is_high_volume(ip_threshold))
                .withColumn("high_error", is_high_error(error_rate_threshold, support_threshold)))
    return per_hour.where(F.col("high_volume") | F.col("high_error"))


def _flagged(profile: DataFrame, which: str, **thresholds) -> DataFrame:
    if which == "high_volume":
        cond = is_high_volume(thresholds.get("ip_threshold", IP_THRESHOLD))
    elif which == "high_error":
        cond = is_high_error(thresholds.get("error_rate_threshold", ERROR_RATE_THRESHOLD),
                             thresholds.get("support_threshold", SUPPORT_THRESHOLD))
    else:
        cond = (is_high_volume(thresholds.get("ip_threshold", IP_THRESHOLD))
                | is_high_error(thresholds.get("error_rate_threshold", ERROR_RATE_THRESHOLD),
                                thresholds.get("support_threshold", SUPPORT_THRESHOLD)))
    return profile.where(cond).select("ip")


def flagged_ip_url_breakdown(requests: DataFrame) -> DataFrame:
    """Requests and errors per (ip, url) for addresses flagged by either detector.

    Requests are folded per (ip, url) first; the per-client profile is rolled
    up from that same aggregate, so the log is read and shuffled once and the
    semi join only sees folded rows.
    """
    per_url = (requests.groupBy("ip", "url")
               .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors")))
    profile = (per_url.groupBy("ip")
               .agg(F.sum("requests").alias("total_requests"), F.sum("errors").alias("error_count"))
               .withColumn("error_rate", F.col("error_count") / F.col("total_requests")))
    flagged = _flagged(profile, "either")
    return per_url.join(flagged, "ip", "left_semi").select("ip", "url", "requests", "errors")


def attack_timeline(requests: DataFrame) -> DataFrame:
    """Per UTC minute: requests, errors and active addresses among those the high-error detector flags.

    The log is read once, into per-(ip, minute) counts (unknown times in their
    own group); the profile is their per-ip sum, and a flagged hot client
    meets the semi join as one row per minute instead of one per request.
    """
    per_minute = (requests.groupBy("ip", floor_to_seconds("timestamp", 60).alias("minute_start"))
                  .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors")))
    profile = (per_minute.groupBy("ip")
               .agg(F.sum("requests").alias("total_requests"), F.sum("errors").alias("error_count"))
               .withColumn("error_rate", F.col("error_count") / F.col("total_requests")))
    flagged = _flagged(profile, "high_error")
    return (per_minute.where(F.col("minute_start").isNotNull()).join(flagged, "ip", "left_semi")
            .groupBy("minute_start")
            .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
                 F.count(F.lit(1)).alias("active_ips"))
            .orderBy("minute_start"))


def rate_limit_violations(requests: DataFrame, limit: int = 60) -> DataFrame:
    """(ip, UTC minute) pairs with more than ``limit`` requests, with their requests and errors."""
    return (requests.where(F.col("timestamp").isNotNull())
            .groupBy("ip", floor_to_seconds("timestamp", 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"))
            .where(F.col("requests") > limit))


def not_found_profile(requests: DataFrame) -> DataFrame:
    """Clients with at least one 404: 404 count, distinct URLs answered 404, all requests and the 404 share."""
    nf = F.col("status") == 404
    return (requests.groupBy("ip")
            .agg(F.count_if(nf).alias("not_found"),
                 F.count_distinct(F.when(nf, F.col("url"))).alias("distinct_not_found_urls"),
                 F.count(F.lit(1)).alias("requests"))
            .where(F.col("not_found") > 0)
            .withColumn("not_found_share", F.col("not_found") / F.col("requests")))


def anomalous_ip_report(detected: DataFrame, n: int = 10, sort_by: str = "total_requests") -> DataFrame:
    """Display table of the first n rows of a detector result.

    Rows are ordered by ``sort_by`` descending (ties by ip); counts print with
    thousands separators and the rate as a one-decimal percentage, NULL as 0.
    """
    top = detected.orderBy(F.desc(sort_by), F.asc("ip")).limit(n)
    rate = F.coalesce(F.col("error_rate"), F.lit(0.0)) * 100.0
    return top.select(
        F.col("ip").alias("IP Address"),
        F.format_number(F.coalesce(F.col("total_requests"), F.lit(0)), 0).alias("Total Requests"),
        F.format_number(F.coalesce(F.col("error_count"), F.lit(0)), 0).alias("Error Count"),
        F.concat(F.format_number(rate, 1), F.lit("%")).alias("Error Rate"))


def find_anomalies(requests: DataFrame, ip_threshold: int = IP_THRESHOLD,
                   error_rate_threshold: float = ERROR_RATE_THRESHOLD,
                   support_threshold: int = SUPPORT_THRESHOLD) -> dict[str, DataFrame]:
    """Both detector results under the keys ``high_volume_ips`` and ``high_error_ips``.

    The two results share one profile plan; persist ``requests`` (or the
    profile) first when both will be computed.
    """
    profile = ip_error_profile(requests)
    return {"high_volume_ips": high_volume_ips(profile, ip_threshold),
            "high_error_ips": high_error_ips(profile, error_rate_threshold, support_threshold)}
