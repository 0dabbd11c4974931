"""Approximate answers with bounded memory: distinct counts, heavy hitters, quantiles, samples.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with 2^14
  buckets: a relative standard error near 0.8%, so 5% is more than six
  standard errors, and small sets are counted exactly from the sketch's coupon
  list.  Sketches merge across tasks, so memory per group stays fixed.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) with
  a rank error of 1/10,000 of the group size.
* Heavy hitters come from a frequent-items sketch (``approx_top_k``) that tracks
  a fixed number of addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, floor_to_seconds, status_class

#: log2 of the HyperLogLog bucket count.
HLL_LG_K = 14
#: Rank accuracy of percentile_approx (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct values of ``col`` from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_ips_per_hour(requests: DataFrame) -> DataFrame:
    """Exact requests and estimated distinct client addresses per UTC hour."""
    return (requests.where(F.col("timestamp").isNotNull())
            .groupBy(floor_to_seconds("timestamp", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"), approx_distinct("ip").alias("approx_distinct_ips"))
            .orderBy("hour_start"))


def approx_distinct_urls_per_server(requests: DataFrame) -> DataFrame:
    """Exact requests and estimated distinct URLs per server (trimmed, lower-cased; no server left out)."""
    return (requests.where(F.col("server").isNotNull())
            .groupBy(clean_text("server").alias("server"))
            .agg(F.count(F.lit(1)).alias("requests"), approx_distinct("url").alias("approx_distinct_urls")))


def response_size_quantiles(requests: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile response size per status class, over known sizes."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (requests.where(F.col("bytes").isNotNull())
            .groupBy(status_class().alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select("status_class", "requests",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def response_time_percentiles(requests: DataFrame) -> DataFrame:
    """Response-time median, 95th and 99th percentile and maximum per server, from extended lines."""
    q = F.percentile_approx("response_time", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (requests.where(F.col("response_time").isNotNull() & F.col("server").isNotNull())
            .groupBy(clean_text("server").alias("server"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"), F.max("response_time").alias("max_seconds"))
            .select("server", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"), "max_seconds"))


#: Heavy-hitter report threshold as a share of all requests.
HEAVY_SHARE = 0.01
#: Addresses the sketch tracks; its counts are off by at most about 3.5 / this share of all requests.
HEAVY_TRACKED = 10_000


def heavy_hitter_ips(requests: DataFrame, share: float = HEAVY_SHARE, tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Client addresses sending at least ``share`` of all N requests, with approximate counts.

    One pass keeps a sketch of at most ``tracked`` addresses and the number of
    requests.  Every address with ``share * N`` requests is reported and none
    below ``share * N / 2`` is: the cut lies between, farther from both than the
    sketch's error.
    """
    most = int(2 / share)
    found = requests.agg(F.expr(f"approx_top_k(ip, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.explode("top").alias("top"))
            .where(F.col("top.count") >= 0.75 * share * F.col("total"))
            .select(F.col("top.item").alias("ip"), F.col("top.count").alias("approx_count"),
                    (F.col("top.count") / F.col("total")).alias("share")))


def sample_log_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of logged lines.

    A line is in the sample when a 64-bit hash of (seed, file, line) falls in
    the lowest ``fraction`` of its range, so the same seed gives the same lines
    under any partitioning, and each line is chosen independently.
    """
    h = F.xxhash64(F.lit(seed), "file_path", "line_no")
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return lines.where(u < fraction).select("file_path", "line_no", "value", "ingested_at")


def hourly_ip_sketches(requests: DataFrame) -> DataFrame:
    """``hour_start, ips``: a sketch of each UTC hour's client addresses, of bounded size."""
    return (requests.where(F.col("timestamp").isNotNull()).groupBy(floor_to_seconds("timestamp", 3600).alias("hour_start"))
            .agg(F.hll_sketch_agg("ip", HLL_LG_K).alias("ips")))


def rolling_distinct(sketches: DataFrame, days: int, name: str) -> DataFrame:
    """``hour_start, name``: distinct clients of the ``days`` times 24 hours that end with each stored hour.

    A range holds the rest of its first day, whole days and the beginning of its
    last.  Hours go into the ranges that end on their own day, and into those that
    cut their day; the days between go in as one sketch each.
    """
    hour, day = 3600, 86_400
    at = sketches.select(F.unix_seconds("hour_start").alias("at"), "ips").withColumn("day", F.floor(F.col("at") / day) * day)
    own = F.sequence(F.col("at"), F.col("day") + day - hour, F.lit(hour).cast("bigint"))
    cut = F.when(F.col("at") > F.col("day"), F.sequence(F.col("day") + days * day, F.col("at") + days * day - hour, F.lit(hour).cast("bigint")))
    parts = at.select("ips", F.explode(F.concat(own, F.coalesce(cut, F.array().cast("array<bigint>")))).alias("end"))
    if days > 1:
        whole = at.groupBy("day").agg(F.hll_union_agg("ips").alias("ips"))
        parts = parts.union(whole.select("ips", F.explode(F.sequence(F.col("day") + day, F.col("day") + days * day - hour, F.lit(hour).cast("bigint")))))
    return (parts.join(at.select(F.col("at").alias("end")), "end", "left_semi").groupBy("end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("ips")).alias(name)).select(F.timestamp_seconds("end").alias("hour_start"), name))
