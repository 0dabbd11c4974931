"""Client sessions and URL transitions.

A session is a client's run of requests with no gap over 30 minutes.  Both
operators first fold requests to one row per (ip, second) and then look for gaps
within each client's day, so a task holds at most one row per second of a day,
however many requests a hot client sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import epoch_seconds, is_error, url_path
from logsift.operators.routes import MAX_VALUES, fold_routes
from logsift.session import stored_once

SESSION_GAP_SECONDS = 1800


def _timed(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("timestamp").isNotNull()).withColumn("sec", epoch_seconds("timestamp"))


def _by_day(per_second: DataFrame, gap: int) -> DataFrame:
    """Rows with their UTC day as ``_day``; a day's last ``gap`` seconds stand in the next day too, as ``_context``.

    Each row then finds the client's row before it, if it lies within ``gap``, in
    its own day, so one busy client is spread over its days.  ``gap`` is less than
    a day.
    """
    day = F.floor(F.col("sec") / 86400)
    days = F.array_distinct(F.array(day, F.floor((F.col("sec") + gap) / 86400)))
    return per_second.withColumn("_day", F.explode(days)).withColumn("_context", F.col("_day") != day)


def session_starts(per_second: DataFrame, gap: int = SESSION_GAP_SECONDS, previous: str | None = None) -> DataFrame:
    """Add ``session_start`` (epoch seconds) to rows keyed by (ip, sec), one row per pair.

    A session starts at a client's first second and after every gap of more
    than ``gap`` seconds; equal times never split.  With ``previous``, the name of
    a column, ``previous`` is its value in the row before of the same session.

    Days are stored in the shared checkpoint folder (an eager job) with the
    sessions that they open.  Only rows of a session that runs past midnight are
    joined, to the last day that opened one.
    """
    in_day = Window.partitionBy("ip", "_day").orderBy("sec")
    days_before = Window.partitionBy("ip").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    follows = F.col("sec") - F.lag("sec").over(in_day) <= gap
    linked = {} if previous is None else {"previous": F.when(follows, F.lag(previous).over(in_day))}
    days = stored_once(_by_day(per_second.where("ip is not null"), gap)
                       .withColumns({"_new": F.when(follows, None).otherwise(F.col("sec")), **linked})
                       .where(~F.col("_context"))
                       .withColumn("session_start", F.max("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
                       .drop("_new", "_context"))
    opened = (days.groupBy("ip", "_day").agg(F.max("session_start").alias("_open"))
              .withColumn("_open", F.max("_open").over(days_before)))
    carried = (days.where("session_start is null").join(opened, ["ip", "_day"])
               .withColumn("session_start", F.col("_open")).drop("_open"))
    return days.where("session_start is not null").unionByName(carried).drop("_day")


def ip_sessions(requests: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per client session: start, end, requests, errors, distinct URLs and duration in seconds.

    The log is read once.  Its requests are brought together by (ip, second), a key
    that splits even a hot client's rows, and stored in the shared checkpoint
    folder (an eager job) as the different URLs of each second.  The first one
    carries the second's counts and is given its session with the client's day;
    only the others are joined to it.
    """
    in_second = Window.partitionBy("ip", "sec").orderBy("url")
    whole = in_second.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    urls = stored_once(_timed(requests)
                       .select("ip", "sec", "url", F.row_number().over(in_second).alias("nth"),
                               F.col("url").eqNullSafe(F.lag("url").over(in_second)).alias("repeated"),
                               F.count(F.lit(1)).over(whole).alias("n"), F.count_if(is_error()).over(whole).alias("e"))
                       .where("nth = 1 or not repeated").drop("repeated"))
    starts = session_starts(urls.where("nth = 1").drop("nth"), gap)
    others = (urls.where("nth > 1").select("ip", "sec", "url", F.lit(0).alias("n"), F.lit(0).alias("e"))
              .join(starts.where("n > 1").select("ip", "sec", "session_start"), ["ip", "sec"]))
    return (starts.unionByName(others).groupBy("ip", "session_start")
            .agg(F.max("sec").alias("session_end"), F.sum("n").alias("requests"),
                 F.sum("e").alias("errors"), F.count_distinct("url").alias("distinct_urls"))
            .select("ip",
                    F.timestamp_seconds("session_start").alias("session_start"),
                    F.timestamp_seconds("session_end").alias("session_end"),
                    "requests", "errors", "distinct_urls",
                    (F.col("session_end") - F.col("session_start")).alias("duration_seconds")))


def unlikely_sessions(requests: DataFrame, gap: int = SESSION_GAP_SECONDS, max_values: int = MAX_VALUES) -> DataFrame:
    """How likely each session's way through the site is: ``ip, session_start, requests, mean_log_probability``.

    A step leads from one request's route to the next one's.  Over all sessions, its
    probability is that of a Markov chain in which every step was seen once more than
    it was.  Sessions of one request have no step and are left out; the lowest means are the most unusual.

    Requests are ordered within each second, and seconds within each client's day.
    Steps are counted by session before they meet their probabilities.  The log is
    read once, and so is each ordering: what several branches need is stored.
    """
    log = stored_once(requests.select("ip", epoch_seconds("timestamp").alias("sec"), "file_path", "line_no", url_path("url").alias("path")))
    routes = stored_once(fold_routes(log.select("path"), max_values))
    total_routes = routes.agg(F.count_distinct("route")).first()[0]
    in_second = Window.partitionBy("ip", "sec").orderBy("file_path", "line_no")
    whole = in_second.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = stored_once(log.where("sec is not null").join(routes, "path").select(
        "ip", "sec", "route", F.lag("route").over(in_second).alias("from_route"),
        F.last("route").over(whole).alias("last_route"), F.count(F.lit(1)).over(whole).alias("n")))
    starts = session_starts(marked.where("from_route is null").drop("from_route"), gap, previous="last_route")
    across = starts.where("previous is not null").select("ip", "session_start", F.col("previous").alias("from_route"), F.col("route").alias("to_route"))
    inside = (marked.where("from_route is not null").join(starts.where("n > 1").select("ip", "sec", "session_start"), ["ip", "sec"])
              .select("ip", "session_start", "from_route", F.col("route").alias("to_route")))
    steps = stored_once(inside.union(across).groupBy("ip", "session_start", "from_route", "to_route").agg(F.count(F.lit(1)).alias("steps")))
    pairs = steps.groupBy("from_route", "to_route").agg(F.sum("steps").alias("seen"))
    origins = pairs.groupBy("from_route").agg(F.sum("seen").alias("left"))
    chances = pairs.join(origins, "from_route").select("from_route", "to_route", F.ln((F.col("seen") + 1) / (F.col("left") + total_routes)).alias("log_chance"))
    return (steps.join(chances, ["from_route", "to_route"]).groupBy("ip", "session_start")
            .agg((F.sum("steps") + 1).alias("requests"), (F.sum(F.col("steps") * F.col("log_chance")) / F.sum("steps")).alias("mean_log_probability"))
            .select("ip", F.timestamp_seconds("session_start").alias("session_start"), "requests", "mean_log_probability"))


def url_transitions(requests: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Counts of consecutive URL pairs by the same client within a session, and how many clients made them.

    Requests are ordered by time, then file and line.  One window over
    (ip, second) gives the pairs inside each second and each second's first
    and last URL; pairs across seconds then link a second's last URL to the
    next second's first URL when the gap is at most ``gap``.  Neither step puts
    a client's whole history into one task, and the log is read once.
    """
    timed = _timed(requests).select("ip", "sec", "file_path", "line_no", "url")
    w_sec = Window.partitionBy("ip", "sec").orderBy("file_path", "line_no")
    whole = w_sec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = timed.select("ip", "sec", "url",
                          F.lag("url").over(w_sec).alias("from_url"),
                          F.row_number().over(w_sec).alias("rn"),
                          F.first("url").over(whole).alias("first_url"),
                          F.last("url").over(whole).alias("last_url"))
    inner = (marked.where(F.col("from_url").isNotNull())
             .select("ip", "from_url", F.col("url").alias("to_url")))
    ends = marked.where(F.col("rn") == 1).select("ip", "sec", "first_url", "last_url")
    in_day = Window.partitionBy("ip", "_day").orderBy("sec")
    across = (_by_day(ends, gap).withColumn("prev_sec", F.lag("sec").over(in_day))
              .withColumn("from_url", F.lag("last_url").over(in_day))
              .where(~F.col("_context") & F.col("prev_sec").isNotNull() & (F.col("sec") - F.col("prev_sec") <= gap))
              .select("ip", "from_url", F.col("first_url").alias("to_url")))
    return (inner.unionByName(across)
            .groupBy("from_url", "to_url")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("ip").alias("ips")))
