"""What blocking flagged clients would have stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import is_error, utc_date
from logsift.operators.anomalies import is_high_error, is_high_volume
from logsift.operators.labels import latest_ip_labels

#: Verdicts on clients whose requests should not be lost.
TRUSTED_VERDICTS = ["benign", "crawler"]


def blocklist_backtest(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Per UTC day: the traffic, and how much of it came from clients flagged on the day before.

    ``blocked_ips`` counts all clients that the block would hold that day;
    ``trusted_requests`` are the blocked requests of clients that analysts trust.
    Requests are folded per client and day first, and a flag then travels to the next
    day as a row of its own, so the log is read once and never joined with itself.
    """
    per_day = (requests.where(F.col("timestamp").isNotNull())
               .groupBy(utc_date("timestamp").alias("day"), "ip")
               .agg(F.count(F.lit(1)).alias("total_requests"), F.count_if(is_error()).alias("error_count"))
               .withColumn("error_rate", F.col("error_count") / F.col("total_requests")))
    none = F.lit(0).cast("bigint")
    sent = F.struct(F.col("day").alias("request_date"), F.col("total_requests").alias("n"), F.col("error_count").alias("bad"),
                    F.lit(False).alias("blocked"))
    block = F.struct(F.date_add("day", 1).alias("request_date"), none.alias("n"), none.alias("bad"), F.lit(True).alias("blocked"))
    days = (per_day.select("ip", F.explode(F.array_compact(F.array(sent, F.when(is_high_volume() | is_high_error(), block)))).alias("row"))
            .select("ip", "row.*").groupBy("request_date", "ip")
            .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.bool_or("blocked").alias("blocked")))
    trusted = latest_ip_labels(labels).where(F.col("verdict").isin(TRUSTED_VERDICTS)).select(F.col("ip").alias("trusted"))

    def total(value: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(value)).otherwise(0))

    return (days.join(trusted, F.lower("ip") == F.col("trusted"), "left").groupBy("request_date")
            .agg(F.sum("n").alias("requests"), F.sum("bad").alias("errors"), F.count_if("blocked").alias("blocked_ips"),
                 total("n", F.col("blocked")).alias("blocked_requests"), total("bad", F.col("blocked")).alias("blocked_errors"),
                 total("n", F.col("blocked") & F.col("trusted").isNotNull()).alias("trusted_requests"))
            .where("requests > 0").orderBy("request_date"))
