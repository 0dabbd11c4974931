"""Networks behind much of the traffic, though each of their addresses may stay small."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.addresses import ipv4_digits, ipv6_digits, network_name
from logsift.session import stored_once

#: Hex digits of the prefixes of each address version, longest first.
PREFIX_DIGITS = {4: (8, 6, 4, 2), 6: (32, 16, 12, 8)}


def heavy_networks(requests: DataFrame, percent: float = 1) -> DataFrame:
    """Networks that send at least ``percent`` of all requests beyond their reported smaller networks.

    Returns ``network, requests, own_requests, addresses``.  IPv4 networks have 32,
    24, 16 or 8 bits and IPv6 networks 128, 64, 48 or 32.  Spellings of one address
    count as one; clients that are no address lie in no network but count in the total.

    Requests are folded to addresses once.  Each level then folds the level below: a
    network that is reported passes on its requests but none as its parent's own.
    """
    ip = F.col("ip")
    per_ip = requests.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    v4, v6 = ipv4_digits(ip), ipv6_digits(ip)
    addresses = stored_once(per_ip.select(F.when(v4.isNotNull(), 4).when(v6.isNotNull(), 6).alias("version"), F.coalesce(v4, v6).alias("prefix"), "requests")
                            .groupBy("version", "prefix").agg(F.sum("requests").alias("requests")))
    total = addresses.agg(F.sum("requests")).first()[0] or 0
    below = addresses.where("version is not null").select("version", "prefix", "requests", F.col("requests").alias("own_requests"), F.lit(1).cast("bigint").alias("addresses"))
    reported = []
    for level in range(4):
        digits = F.when(F.col("version") == 4, PREFIX_DIGITS[4][level]).otherwise(PREFIX_DIGITS[6][level])
        networks = stored_once(below.groupBy("version", F.substring("prefix", F.lit(1), digits).alias("prefix"))
                               .agg(*(F.sum(c).alias(c) for c in ("requests", "own_requests", "addresses"))))
        heavy = F.col("own_requests") * 100 >= F.lit(percent) * total
        reported.append(networks.where(heavy).select(network_name(F.col("version"), F.col("prefix"), 4 * digits).alias("network"), "requests", "own_requests", "addresses"))
        below = networks.withColumn("own_requests", F.when(heavy, 0).otherwise(F.col("own_requests")))
    return reduce(DataFrame.union, reported)
