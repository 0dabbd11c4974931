"""When attacks and outages began and ended: stretches of time in which many requests failed."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import epoch_seconds, is_error
from logsift.operators.anomalies import ERROR_RATE_THRESHOLD, SUPPORT_THRESHOLD
from logsift.session import stored_once

MINUTE, HOUR, DAY = 60, 3600, 86_400
#: A stretch of minutes: its first and last minute and its score.
Stretch = tuple[int, int, int]


def summarise(stretches: Iterable[Stretch]) -> list[Stretch]:
    """Joins stretches into those that score higher than every part of them, and what lies between.

    A stretch of positive score is joined with earlier ones back to the last that
    begins at a lower running total, if the total has risen since that one's end.
    What it leaves are the stretches that no longer one surpasses.  A summary can stand
    for its minutes in a longer series, since a stretch found in a part always
    lies whole within one of the whole.
    """
    # Kept stretches hold: first and last minute, running total before and after, and
    # the place of the last one before them that begins at a lower total.
    found: list[tuple[int, int, int, int, int]] = []
    total = 0
    for first, last, score in stretches:
        begins, total = total, total + score
        if score <= 0:
            continue
        at = len(found) - 1
        while at >= 0:
            start, _, before, after, lower = found[at]
            if before >= begins:
                at = lower
            elif after < total:
                first, begins = start, before
                del found[at:]
                at = lower
            else:
                break
        found.append((first, last, begins, total, at))
    return _with_gaps(found, total)


def _with_gaps(found: list[tuple[int, int, int, int, int]], total: int) -> list[Stretch]:
    """The stretches with their scores; the loss between two of them stands as a stretch of its own."""
    out, so_far = [], 0
    for first, last, before, after, _ in found:
        out += [(first, first, before - so_far), (first, last, after - before)]
        so_far = after
    return [*out, (0, 0, total - so_far)]


def attack_windows(requests: DataFrame, error_rate_threshold: float = ERROR_RATE_THRESHOLD, min_requests: int = SUPPORT_THRESHOLD) -> DataFrame:
    """Windows of minutes whose errors exceed the threshold's share of requests by the most.

    A run of minutes scores its errors less ``error_rate_threshold`` times its
    requests.  It is a window if it scores above 0 and above every shorter run inside
    it, and no larger run does.  Returns ``window_start, window_end, requests, errors,
    error_ips`` of windows with more than ``min_requests`` requests.

    Requests are folded to minutes and clients and stored once.  Each day is summarised
    in a task of its own, and only the days' summaries are brought together.
    """
    seconds = epoch_seconds("timestamp")
    folded = stored_once(requests.where(F.col("timestamp").isNotNull())
                         .groupBy((seconds - F.pmod(seconds, F.lit(MINUTE))).alias("minute"), "ip")
                         .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error()).alias("e")))
    share = Fraction(str(error_rate_threshold))
    minutes = folded.groupBy("minute").agg(F.sum("n").alias("n"), F.sum("e").alias("e")).select(
        F.floor(F.col("minute") / DAY).alias("part"), F.col("minute").alias("at"), F.col("minute").alias("first"), F.col("minute").alias("last"),
        (F.col("e") * share.denominator - F.col("n") * share.numerator).alias("score"))
    schema = "part bigint, at bigint, first bigint, last bigint, score bigint"

    def run(table: pa.Table) -> pa.Table:
        part, table = table.column("part")[0].as_py(), table.sort_by("at")
        found = summarise(zip(*(table.column(c).to_pylist() for c in ("first", "last", "score"))))
        return pa.Table.from_pylist([{"part": 0, "at": part * DAY + i, "first": a, "last": b, "score": s} for i, (a, b, s) in enumerate(found)],
                                    pa.schema([(c, pa.int64()) for c in ("part", "at", "first", "last", "score")]))

    windows = (minutes.groupBy("part").applyInArrow(run, schema).groupBy("part").applyInArrow(run, schema).where("score > 0")
               .withColumn("hour", F.explode(F.sequence(F.floor(F.col("first") / HOUR), F.floor(F.col("last") / HOUR)))).select("hour", "first", "last"))
    inside = folded.withColumn("hour", F.floor(F.col("minute") / HOUR)).join(windows, "hour").where("minute between first and last")
    return (inside.groupBy("first", "last", "ip").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
            .groupBy("first", "last").agg(F.sum("n").alias("requests"), F.sum("e").alias("errors"), F.count_if(F.col("e") > 0).alias("error_ips"))
            .where(F.col("requests") > min_requests)
            .select(F.timestamp_seconds("first").alias("window_start"), F.timestamp_seconds(F.col("last") + MINUTE).alias("window_end"),
                    "requests", "errors", "error_ips"))
