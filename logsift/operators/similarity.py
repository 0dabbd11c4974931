"""Groups of client addresses that request nearly the same URLs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.anomalies import SUPPORT_THRESHOLD
from logsift.session import stored_once


def linked_groups(links: DataFrame) -> DataFrame:
    """Maps every node of ``links`` (``a``, ``b``) to the smallest node linked to it, directly or through others.

    Returns ``node, root``.  In each round a node takes the smallest label among its
    neighbours and then that label's own label, so long chains shrink fast.
    """
    both = stored_once(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
    while True:
        near = (both.join(labels.select(F.col("a").alias("b"), "label"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        met = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("next"))
        jump = met.select(F.col("a").alias("next"), F.col("next").alias("root"))
        moved = stored_once(met.join(jump, "next").select("a", "label", "root"))
        if moved.where("root <> label").isEmpty():
            return moved.select(F.col("a").alias("node"), "root")
        labels = moved.select("a", F.col("root").alias("label"))


def alike_sets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs ``a, b`` of different sets that share at least ``similarity`` of all items in either.

    ``sets`` holds a row per item: ``name, item, size``.  Items are ranked from rare
    to common.  Two alike sets share an item among the first few of each, so only sets
    that meet there are compared, and common items bring hardly any together.
    """
    up, down = similarity.numerator, similarity.denominator
    holders = sets.groupBy("item").agg(F.count(F.lit(1)).alias("holders"))
    rarest_first = Window.partitionBy("name").orderBy("holders", "item")
    ranked = stored_once(sets.join(holders, "item").select(
        "name", "item", "size", (F.row_number().over(rarest_first) - 1).alias("place")))
    starts = ranked.where(F.expr(f"place <= size - ({up} * size + {down - 1}) div {down}"))
    a, b = (starts.select("item", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "size", "place")]) for side in "ab")
    needed = F.expr(f"{up} * (size_a + size_b)")
    met = (a.join(b, "item")
           .where("size_a < size_b or (size_a = size_b and name_a < name_b)")
           .where(F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) * (up + down) >= needed)
           .select("name_a", "name_b", "size_a", "size_b").distinct())
    items = ranked.select("name", "item")
    return (met.join(items.withColumnRenamed("name", "name_a"), "name_a")
            .join(items.withColumnRenamed("name", "name_b"), ["name_b", "item"])
            .groupBy("name_a", "name_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") * (up + down) >= needed)
            .select(F.col("name_a").alias("a"), F.col("name_b").alias("b")))


def similar_clients(requests: DataFrame, similarity: float = 0.8, support_threshold: int = SUPPORT_THRESHOLD) -> DataFrame:
    """Clients with more than ``support_threshold`` requests in groups that request nearly the same URLs.

    Two clients are alike if they share at least ``similarity`` of the distinct URLs
    that either requested; a group holds all clients joined by being alike, also
    through others.  Clients with equal URLs are folded into one before any are
    compared, so thousands that all request one page cost no pairs.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1: {similarity}")
    wanted = stored_once(requests.groupBy("ip", "url").agg(F.count(F.lit(1)).alias("n")))
    same_urls = ["distinct_urls", "mark", "second_mark"]
    clients = (wanted.groupBy("ip")
               .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("distinct_urls"),
                    F.bit_xor(F.xxhash64("url")).alias("mark"), F.bit_xor(F.xxhash64(F.lit(1), "url")).alias("second_mark"))
               .where(F.col("requests") > support_threshold))
    leaders = clients.groupBy(*same_urls).agg(F.min("ip").alias("leader"))
    members = stored_once(clients.join(leaders, same_urls).select("ip", "leader", "requests", "distinct_urls"))
    sets = (members.where("ip = leader").select("ip", F.col("distinct_urls").alias("size")).join(wanted, "ip")
            .select(F.col("ip").alias("name"), F.col("url").alias("item"), "size"))
    groups = linked_groups(alike_sets(sets, Fraction(str(similarity)))).withColumnRenamed("node", "leader")
    placed = members.join(groups, "leader", "left").withColumn("group_ip", F.coalesce("root", "leader"))
    sizes = placed.groupBy("group_ip").agg(F.count(F.lit(1)).alias("group_clients")).where("group_clients > 1")
    return placed.join(sizes, "group_ip").select("ip", "group_ip", "group_clients", "requests", "distinct_urls")
