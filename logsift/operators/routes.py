"""URL paths folded to routes: parts that take many values, such as product ids, become ``{}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import is_error, url_path
from logsift.session import stored_once

#: Values that a part of a route may take before it is folded.
MAX_VALUES = 50
FOLDED = "{}"


def fold_routes(paths: DataFrame, max_values: int = MAX_VALUES) -> DataFrame:
    """``path, route`` for the distinct ``path`` values of a table.

    Paths are split at every '/' and followed like a prefix tree, one part at a
    time.  Paths whose parts so far were rewritten alike form a group.  If their next
    parts take more than ``max_values`` values, the part becomes ``{}`` in all of
    them.  A group of no more paths than that can't be folded any further and is done,
    so the number of passes depends on how deep large groups reach, not on the
    longest path.  Counts are folded before each shuffle, as the first groups hold
    nearly every path.
    """
    none = F.lit(None).cast("string")
    open_ = stored_once(paths.select("path", none.alias("route"), F.split("path", "/", -1).alias("rest")).distinct())
    done = []
    while True:
        part = F.get("rest", F.lit(0))
        groups = (open_.groupBy("route", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("route").agg(F.sum("n").alias("paths"), F.count("part").alias("values"))
                  .where(F.col("paths") > max_values).select(F.col("route").alias("_group"), (F.col("values") > max_values).alias("_fold")))
        marked = open_.join(groups, F.col("route").eqNullSafe(F.col("_group")), "left")
        ended = F.col("_fold").isNull() | (F.size("rest") == 0)
        step = F.when(F.col("_fold"), FOLDED).otherwise(part)
        moved = stored_once(marked.select(
            "path", ended.alias("ended"),
            F.when(ended, F.array_join(F.concat(F.array_compact(F.array("route")), "rest"), "/")).otherwise(F.concat_ws("/", "route", step)).alias("route"),
            F.when(~ended, F.slice("rest", 2, F.greatest(F.size("rest") - 1, F.lit(0)))).alias("rest")))
        done.append(moved.where("ended").select("path", "route"))
        open_ = moved.where("not ended").drop("ended")
        if open_.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def top_routes(requests: DataFrame, n: int = 20, max_values: int = MAX_VALUES) -> DataFrame:
    """The n busiest routes with their requests, errors and distinct paths, ties by route in byte order."""
    by_path = stored_once(requests.groupBy(url_path("url").alias("path"))
                          .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors")))
    return (by_path.join(fold_routes(by_path, max_values), "path").groupBy("route")
            .agg(F.sum("requests").alias("request_count"), F.sum("errors").alias("error_count"), F.count(F.lit(1)).alias("distinct_paths"))
            .orderBy(F.desc("request_count"), "route").limit(n))
