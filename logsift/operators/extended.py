"""Reports over the extended fields of combined logs: user agents and referring hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, floor_to_seconds, is_error, referrer_host, utc_date


def user_agent_breakdown(requests: DataFrame) -> DataFrame:
    """Requests, distinct clients and error rate per user agent, exactly as written."""
    return (requests.where(F.col("user_agent").isNotNull())
            .groupBy("user_agent")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("ip").alias("distinct_ips"),
                 (F.count_if(is_error()) / F.count(F.lit(1))).alias("error_rate")))


def referrer_hosts(requests: DataFrame) -> DataFrame:
    """Requests and distinct clients per referring host; referrers without '://' share the NULL host."""
    return (requests.where(F.col("referrer").isNotNull())
            .groupBy(referrer_host("referrer").alias("host"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("distinct_ips")))


#: A path needs more requests than this to count as a slow endpoint.
SLOW_SUPPORT = 10


def slow_endpoints(requests: DataFrame, n: int = 20, support_threshold: int = SLOW_SUPPORT) -> DataFrame:
    """The ``n`` paths with the largest 95th-percentile response time, ties by path.

    Percentiles are exact response times of the path: the smallest that at least
    50, 95 or 99 percent of its requests do not exceed.
    """
    def percentile(p: float, name: str):
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY response_time)").alias(name)

    return (requests.where(F.col("response_time").isNotNull())
            .groupBy(F.substring_index("url", "?", 1).alias("path"))
            .agg(F.count(F.lit(1)).alias("requests"), percentile(0.5, "p50"), percentile(0.95, "p95"), percentile(0.99, "p99"))
            .where(F.col("requests") > support_threshold)
            .orderBy(F.desc("p95"), "path").limit(n))


def server_hourly_health(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Requests, 5xx share and mean response time per server and UTC hour, silent servers included.

    The fleet is every listed server and every other one found on a request;
    requests without a server share a NULL one.  Hours are those with any request.
    """
    per_hour = (requests.where(F.col("timestamp").isNotNull())
                .groupBy(clean_text("server").alias("server"), floor_to_seconds("timestamp", 3600).alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("failed"),
                     F.avg("response_time").alias("mean_response_seconds")))
    fleet = servers.select(clean_text("server").alias("server")).union(per_hour.select("server")).distinct()
    hours = per_hour.agg(F.collect_set("hour_start"))
    grid = fleet.select("server", F.explode(hours.scalar()).alias("hour_start")).alias("g")
    found = per_hour.alias("f")
    return (grid.join(found, F.col("g.server").eqNullSafe(F.col("f.server")) & (F.col("g.hour_start") == F.col("f.hour_start")), "left")
            .select("g.server", "g.hour_start", F.coalesce("requests", F.lit(0)).alias("requests"),
                    (F.col("failed") / F.col("requests")).alias("server_error_share"), "mean_response_seconds"))


def client_fingerprints(requests: DataFrame) -> DataFrame:
    """The distinct user agents of each client, and how often it switched between them.

    Requests are ordered by time, file and line; those without a time count for
    everything but switches.  A client's days are ordered apart and then joined
    at their ends, so a very busy client is spread over tasks.
    """
    place = F.struct("timestamp", "file_path", "line_no")
    in_day = Window.partitionBy("ip", "day").orderBy("timestamp", "file_path", "line_no")
    timed = F.col("timestamp").isNotNull()
    days = (requests.where(F.col("user_agent").isNotNull()).withColumn("day", utc_date("timestamp"))
            .withColumn("switched", timed & (F.col("user_agent") != F.lag("user_agent").over(in_day)))
            .groupBy("ip", "day")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("switched").alias("switches"),
                 F.collect_set("user_agent").alias("agents"),
                 F.min_by("user_agent", place).alias("first_agent"), F.max_by("user_agent", place).alias("last_agent")))
    before = F.lag("last_agent").over(Window.partitionBy("ip").orderBy("day"))
    had_time = F.lag("day").over(Window.partitionBy("ip").orderBy("day")).isNotNull()
    return (days.withColumn("switches", F.col("switches") + F.coalesce((had_time & (F.col("first_agent") != before)).cast("int"), F.lit(0)))
            .groupBy("ip").agg(F.sum("requests").alias("requests"), F.sum("switches").alias("switches"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_list("agents")))).alias("user_agents"))
            .select("ip", "requests", F.size("user_agents").cast("bigint").alias("distinct_user_agents"), "user_agents", "switches"))
