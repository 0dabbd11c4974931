"""Traffic over time: gap-filled series, spikes, error-rate surges and moving averages.

Buckets are aligned UTC intervals computed from epoch seconds.  A series has
one row per bucket from the first to the last bucket with a request, empty
buckets included, so its length grows with the time span, not with the number
of requests; the windows over it (previous 12 buckets, moving average) are
therefore small whatever the log volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.columns import clean_text, epoch_seconds, is_error

#: Buckets of the spike and surge detectors, and how many precede the baseline.
BUCKET_SECONDS = 300
BASELINE_BUCKETS = 12
DAY_SECONDS = 86_400
#: Days without a request that a series shows in full.
LONGEST_GAP_DAYS = 366


def bucket_counts(requests: DataFrame, step: int, keys: list[str] | None = None) -> DataFrame:
    """Requests, errors and known bytes per aligned bucket of ``step`` seconds (and per ``keys``).

    Only buckets with a request appear; ``bucket`` holds the bucket's start in epoch seconds.
    """
    keys = keys or []
    s = epoch_seconds("timestamp")
    return (requests.where(F.col("timestamp").isNotNull())
            .groupBy(*keys, (s - F.pmod(s, F.lit(step))).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_error()).alias("errors"),
                 F.sum("bytes").alias("total_bytes")))


def gap_filled(counts: DataFrame, step: int, keys: list[str] | None = None) -> DataFrame:
    """Fill in empty buckets (zeros) between each key's first and last bucket, in one pass.

    Each counted bucket emits itself and the empty buckets up to the next
    counted bucket of its key (``lead``), so no bounds aggregate has to be
    joined back and the counts are read once.  The window holds one row per
    counted bucket of a key.  A gap is cut into days and a day into buckets, so no
    array grows with it.

    A clock that is years off would stretch a series over all of them.  So of
    a gap longer than ``LONGEST_GAP_DAYS`` only the first and the last day are filled in.
    """
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy("bucket")
    last = F.coalesce(F.lead("bucket").over(w) - step, F.col("bucket"))
    from_day, to_day = F.floor(F.col("_counted") / DAY_SECONDS), F.floor(F.col("_last") / DAY_SECONDS)
    days = F.when(to_day - from_day <= LONGEST_GAP_DAYS, F.sequence(from_day, to_day)).otherwise(F.array(from_day, to_day))
    kept = ["_counted", "requests", "errors", "total_bytes"]
    by_day = (counts.withColumn("_last", last).withColumnRenamed("bucket", "_counted")
              .select(*keys, *kept, "_last", F.explode(days).alias("_day")))
    spread = by_day.select(*keys, *kept, F.explode(F.sequence(
        F.greatest("_counted", F.col("_day") * DAY_SECONDS), F.least("_last", (F.col("_day") + 1) * DAY_SECONDS - step),
        F.lit(step).cast("bigint"))).alias("bucket"))
    own = F.col("bucket") == F.col("_counted")
    return spread.select(
        *keys, "bucket",
        F.when(own, F.col("requests")).otherwise(F.lit(0)).alias("requests"),
        F.when(own, F.col("errors")).otherwise(F.lit(0)).alias("errors"),
        F.when(own, F.coalesce("total_bytes", F.lit(0))).otherwise(F.lit(0)).alias("total_bytes"))


def requests_per_minute(requests: DataFrame) -> DataFrame:
    """Requests, errors and known bytes for every UTC minute from the first to the last request."""
    series = gap_filled(bucket_counts(requests, 60), 60)
    return (series.select(F.timestamp_seconds("bucket").alias("minute_start"),
                          "requests", "errors", "total_bytes")
            .orderBy("minute_start"))


def _baseline_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("bucket").rowsBetween(-BASELINE_BUCKETS, -1)


def request_volume_spikes(requests: DataFrame, step: int = BUCKET_SECONDS) -> DataFrame:
    """Buckets whose request count exceeds mean + 3 standard deviations of the previous 12 buckets.

    The baseline is NULL for the first 12 buckets, and a bucket is then not a spike.
    """
    return spike_flags(gap_filled(bucket_counts(requests, step), step)).orderBy("bucket_start")


def spike_flags(series: DataFrame) -> DataFrame:
    """A gap-filled series with the mean and deviation of the 12 buckets before, and ``is_spike``."""
    w = _baseline_window([])
    full = F.count(F.lit(1)).over(w) == BASELINE_BUCKETS
    mean = F.when(full, F.avg("requests").over(w))
    sd = F.when(full, F.stddev_pop("requests").over(w))
    out = series.select(F.timestamp_seconds("bucket").alias("bucket_start"), "requests",
                        mean.alias("baseline_mean"), sd.alias("baseline_sd"))
    spike = F.coalesce(F.col("requests") > F.col("baseline_mean") + 3 * F.col("baseline_sd"), F.lit(False))
    return out.withColumn("is_spike", spike)


def surge_flags(series: DataFrame, keys: list[str], min_requests: int, rise: float) -> DataFrame:
    """A gap-filled series with error rates, the pooled rate of the 12 buckets before, and ``is_surge``."""
    w = _baseline_window(keys)
    full = F.count(F.lit(1)).over(w) == BASELINE_BUCKETS
    base_req = F.sum("requests").over(w)
    base_err = F.sum("errors").over(w)
    baseline = F.when(full & (base_req > 0), base_err / base_req)
    rate = F.when(F.col("requests") > 0, F.col("errors") / F.col("requests"))
    out = series.select(*keys, F.timestamp_seconds("bucket").alias("bucket_start"), "requests", "errors",
                        rate.alias("error_rate"), baseline.alias("baseline_rate"))
    surge = ((F.col("requests") >= min_requests) & F.col("baseline_rate").isNotNull()
             & (F.col("error_rate") >= F.col("baseline_rate") + rise))
    return out.withColumn("is_surge", F.coalesce(surge, F.lit(False)))


#: Requests that a bucket needs for a surge, over all servers and for a single one, and the rise of its error rate.
SURGE_REQUESTS = 50
SERVER_SURGE_REQUESTS = 20
SURGE_RISE = 0.2


def error_rate_surges(requests: DataFrame, step: int = BUCKET_SECONDS, min_requests: int = SURGE_REQUESTS,
                      rise: float = SURGE_RISE) -> DataFrame:
    """Every bucket with its error rate, the pooled rate of the previous 12 buckets and a surge flag.

    A surge needs at least ``min_requests`` requests and an error rate at least
    ``rise`` above the baseline.
    """
    series = gap_filled(bucket_counts(requests, step), step)
    return surge_flags(series, [], min_requests, rise).orderBy("bucket_start")


def server_error_surges(requests: DataFrame, step: int = BUCKET_SECONDS, min_requests: int = SERVER_SURGE_REQUESTS,
                        rise: float = SURGE_RISE) -> DataFrame:
    """Error-rate surges per server (trimmed, lower-cased; no server left out), surge buckets only.

    Each server's series runs from its own first to last request; the window is
    partitioned by server.
    """
    tagged = (requests.where(F.col("server").isNotNull())
              .withColumn("server", clean_text("server")))
    series = gap_filled(bucket_counts(tagged, step, ["server"]), step, ["server"])
    return (surge_flags(series, ["server"], min_requests, rise)
            .where("is_surge")
            .select("server", "bucket_start", "requests", "errors", "error_rate", "baseline_rate"))


#: Smoothing of the per-minute moving average, and the alert rule.
EWMA_ALPHA = 0.1
EWMA_ALERT_FACTOR = 3.0
EWMA_ALERT_MIN_REQUESTS = 20


def ewma_traffic_alerts(requests: DataFrame, alpha: float = EWMA_ALPHA,
                        factor: float = EWMA_ALERT_FACTOR,
                        min_requests: int = EWMA_ALERT_MIN_REQUESTS) -> DataFrame:
    """Per-minute exponentially weighted moving average of requests, and minutes far above it.

    ``ewma`` of the first minute is its count; later ``ewma = alpha * requests +
    (1 - alpha) * previous ewma``.  A minute alerts when its requests exceed
    ``factor`` times the previous minute's ewma and reach ``min_requests``.

    Within a day the average is a weighted sum of the day's minutes plus what the
    days before carry over, so days are computed apart and only their closing
    averages are chained.
    """
    keep = 1.0 - alpha
    in_day = Window.partitionBy("day").orderBy("bucket")
    series = (gap_filled(bucket_counts(requests, 60), 60)
              .select("bucket", "requests", F.floor(F.col("bucket") / 86400).alias("day"))
              .withColumn("i", F.row_number().over(in_day)))
    share = alpha * F.col("requests") * F.pow(F.lit(keep), -F.col("i"))
    days = (series.groupBy("day").agg(F.sum(share).alias("sum"), F.max("i").alias("minutes"),
                                      F.min_by("requests", "bucket").alias("first_requests"))
            .select("day", "first_requests", F.pow(F.lit(keep), "minutes").alias("kept"), "sum"))
    so_far = Window.orderBy("day")
    carried = days.select("day", F.aggregate(
        F.collect_list(F.struct("kept", "sum")).over(so_far.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("first_requests").over(so_far).cast("double"),
        lambda average, d: d["kept"] * (average + d["sum"])).alias("carried"),
        (F.row_number().over(so_far) == 1).alias("is_first_day"))
    before = F.coalesce(F.sum(share).over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    first = F.col("is_first_day") & (F.col("i") == 1)
    prev = F.when(~first, F.pow(F.lit(keep), F.col("i") - 1) * (F.col("carried") + F.col("before")))
    alert = F.coalesce((F.col("requests") > factor * prev) & (F.col("requests") >= min_requests), F.lit(False))
    return (series.withColumn("before", before).join(carried, "day")
            .select(F.timestamp_seconds("bucket").alias("minute_start"), "requests",
                    F.coalesce(alpha * F.col("requests") + keep * prev, F.col("requests").cast("double")).alias("ewma"),
                    alert.alias("is_alert"))
            .orderBy("minute_start"))
