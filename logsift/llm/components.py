"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.tables import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every node of ``links`` (``a``, ``b``: long) to the smallest node it is linked to.

    Returns ``node, root``; nodes that have no link to another node are absent.
    Each pass hangs every node's larger neighbours, then its smaller ones, on the
    smallest node in reach, until nothing changes.  A node with very many links is
    only ever joined with its own minimum, so its links can be split over tasks.
    """
    stars = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _checksum(stars)
    while True:
        stars = cut_lineage(_hang_smaller(_hang_larger(stars)))
        now = _checksum(stars)
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
