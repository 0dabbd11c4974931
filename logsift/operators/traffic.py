"""Traffic summaries over the request table.

Every summary is a hash aggregate with map-side partial aggregation, so a hot
key (one client sending a third of all requests) is folded before the shuffle.
Top-n lists sort by count and break ties by the group key in byte order, so a
limit always returns the same rows; ``orderBy(...).limit(n)`` plans as
``TakeOrderedAndProject``, which keeps only n rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, floor_to_seconds, is_error, status_class, url_path, utc_date


def count_requests(requests: DataFrame) -> DataFrame:
    """One row: ``request_count``, the number of parsed requests."""
    return requests.agg(F.count(F.lit(1)).alias("request_count"))


def status_distribution(requests: DataFrame) -> DataFrame:
    """Requests per exact status code, by ascending code; every code counts (no limit)."""
    return (requests.groupBy("status")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("status"))


def status_share(requests: DataFrame) -> DataFrame:
    """Each status code's count, percentage of all requests and a display label, busiest first.

    ``label`` reads like ``HTTP 399 — 1,728 (88.0%)``; the percentage is rounded
    half to even from its double value (1/16 shows 6.2).  The total is a window
    over the distribution itself, which has at most 1,000 rows (three-digit
    codes), so the unpartitioned window is bounded.
    """
    dist = requests.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    pct = F.coalesce(F.try_divide(F.col("count"), total) * 100.0, F.lit(0.0))
    return (dist.withColumn("pct", pct.cast("double"))
            .withColumn("label", F.concat(
                F.lit("HTTP "), F.col("status").cast("string"), F.lit(" — "),
                F.format_number("count", 0), F.lit(" ("), F.format_number("pct", 1), F.lit("%)")))
            .orderBy(F.desc("count"), F.asc("status")))


def _top(requests: DataFrame, key: str, n: int, count_name: str = "request_count") -> DataFrame:
    return (requests.groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(key))
            .limit(n))


def top_urls(requests: DataFrame, n: int = 20) -> DataFrame:
    """The n most requested URLs as written, ties by URL in byte order."""
    return _top(requests, "url", n)


def top_ips(requests: DataFrame, n: int = 20) -> DataFrame:
    """The n client addresses with the most requests, ties by address in byte order."""
    return _top(requests, "ip", n)


def method_distribution(requests: DataFrame) -> DataFrame:
    """Requests and errors per HTTP method, case kept."""
    return (requests.groupBy("method")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.count_if(is_error()).alias("error_count"))
            .orderBy(F.desc("request_count"), F.asc("method")))


def top_paths(requests: DataFrame, n: int = 20) -> DataFrame:
    """The n most requested URL paths (query string removed) and how many full URLs share each."""
    return (requests.withColumn("path", url_path("url"))
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.count_distinct("url").alias("distinct_urls"))
            .orderBy(F.desc("request_count"), F.asc("path"))
            .limit(n))


def bytes_per_url(requests: DataFrame) -> DataFrame:
    """Per URL: requests, total bytes (NULL if no size is known) and mean bytes over known sizes."""
    return (requests.groupBy("url")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("bytes").alias("total_bytes"),
                 F.avg("bytes").alias("avg_bytes")))


def top_urls_per_server(requests: DataFrame, n: int = 5) -> DataFrame:
    """Each server's n most requested URLs, ranked 1..n, ties by URL in byte order.

    The server is the line's server tag trimmed and lower-cased; requests with
    no server are left out.  ``row_number() <= n`` lets Spark insert a partial
    per-task group limit before the shuffle, so a server with millions of
    distinct URLs does not move them all to one task.
    """
    counts = (requests.where(F.col("server").isNotNull())
              .groupBy(clean_text("server").alias("server"), "url")
              .agg(F.count(F.lit(1)).alias("request_count")))
    w = Window.partitionBy("server").orderBy(F.desc("request_count"), F.asc("url"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("server", F.col("rank").cast("int").alias("rank"), "url", "request_count"))


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Requests, errors and distinct clients per UTC hour of day (0-23); unknown hours left out."""
    return (requests.where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.count_if(is_error()).alias("error_count"),
                 F.count_distinct("ip").alias("distinct_ips"))
            .orderBy("hour"))


def status_class_by_hour(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour and status class ('2xx', '4xx', ...)."""
    return (requests.where(F.col("timestamp").isNotNull())
            .groupBy(floor_to_seconds("timestamp", 3600).alias("hour_start"),
                     status_class().alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .orderBy("hour_start", "status_class"))


def daily_traffic_summary(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, errors, bytes, distinct clients and distinct URLs."""
    return (requests.where(F.col("timestamp").isNotNull())
            .groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_error()).alias("errors"),
                 F.sum("bytes").alias("total_bytes"),
                 F.count_distinct("ip").alias("distinct_ips"),
                 F.count_distinct("url").alias("distinct_urls"))
            .orderBy("day"))


def top_error_urls(requests: DataFrame, n: int = 20) -> DataFrame:
    """The n URLs with the most error responses, with requests and error rate; URLs without errors never appear."""
    return (requests.groupBy("url")
            .agg(F.count_if(is_error()).alias("errors"), F.count(F.lit(1)).alias("requests"))
            .where(F.col("errors") > 0)
            .withColumn("error_rate", F.col("errors") / F.col("requests"))
            .orderBy(F.desc("errors"), F.asc("url"))
            .limit(n))


def top_bandwidth_ips(requests: DataFrame, n: int = 20) -> DataFrame:
    """The n client addresses that received the most response bytes, ties by address."""
    return (requests.groupBy("ip")
            .agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
                 F.count(F.lit(1)).alias("requests"))
            .orderBy(F.desc("total_bytes"), F.asc("ip"))
            .limit(n))


def preview_requests(requests: DataFrame, n: int = 5) -> DataFrame:
    """The first n requests by time (unknown times last), then ip, method, url and status."""
    return (requests.select("ip", "timestamp", "method", "url", "status")
            .orderBy(F.asc_nulls_last("timestamp"), "ip", "method", "url", "status")
            .limit(n))


def site_traffic_summary(requests: DataFrame, servers: DataFrame) -> DataFrame:
    """Requests, errors, bytes and distinct clients per site.

    A request's site comes from the server list, matched on its line's server
    tag trimmed and lower-cased: 'unassigned' for a server with no site,
    'unknown' for a missing or unlisted server.  Requests are first folded per
    (server, ip), so the join sees one row per pair instead of one per request.
    """
    per_pair = (requests.groupBy(clean_text("server").alias("server_key"), "ip")
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.count_if(is_error()).alias("errors"),
                     F.sum("bytes").alias("total_bytes")))
    return (with_site(per_pair, servers)
            .groupBy("site")
            .agg(F.sum("requests").alias("requests"),
                 F.sum("errors").alias("errors"),
                 F.coalesce(F.sum("total_bytes"), F.lit(0)).alias("total_bytes"),
                 F.count_distinct("ip").alias("distinct_ips"))
            .orderBy("site"))


def with_site(df: DataFrame, servers: DataFrame, key: str = "server_key") -> DataFrame:
    """Add ``site`` to rows carrying a cleaned server name in ``key``.

    The server list is a small dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    dim = servers.select(F.col("server").alias("_server"), F.col("site").alias("_site"))
    joined = df.join(dim, df[key] == dim["_server"], "left")
    site = (F.when(F.col("_server").isNull(), F.lit("unknown"))
            .when(F.col("_site").isNull(), F.lit("unassigned"))
            .otherwise(F.col("_site")))
    return joined.withColumn("site", site).drop("_server", "_site")


def traffic_bundle(requests: DataFrame, n: int = 20) -> dict[str, DataFrame]:
    """The three summaries under the keys ``top_urls``, ``top_ips`` and ``status_distribution``."""
    return {"top_urls": top_urls(requests, n), "top_ips": top_ips(requests, n),
            "status_distribution": status_distribution(requests)}
