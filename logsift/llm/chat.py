"""Renders logged conversations for training, each once and at its full length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import cut_lineage

#: Turns that are ordered and rendered together, which bounds what one task holds.
SEGMENT_TURNS = 64
#: How a turn is written.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
UNKNOWN_ROLE = "unknown"


def _before(df: DataFrame, value: Column, combine, empty: int, name: str, order: list[str]) -> DataFrame:
    """Adds ``name``: ``value`` combined over the conversation's earlier turns.

    Turns are combined within segments of the log's own numbering and segments
    among each other, so a very long conversation is spread over tasks.
    """
    keys = ["conv_id", "segment"]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).agg(combine(value).alias("__all")).withColumn(
        "__start", F.coalesce(combine("__all").over(earlier), F.lit(empty))).drop("__all")
    both = df.withColumn("__within", F.coalesce(combine(value).over(within), F.lit(empty))).join(starts, keys)
    total = F.col("__start") + F.col("__within") if combine is F.sum else F.col("__start").bitwiseXOR(F.col("__within"))
    return both.withColumn(name, total).drop("__start", "__within")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, a, b, position, prefix_a, prefix_b`` for every turn.

    ``a`` and ``b`` are two hashes of the turn.  A prefix hash combines the turns
    up to here, each hashed with its position, so it depends on their order and
    grows with each turn.
    """
    order = ["turn", "a", "b"]
    numbered = cut_lineage(_before(turns, F.lit(1), F.sum, 0, "position", order))
    found = numbered
    for name in ("a", "b"):
        term = F.xxhash64("position", F.lit(name), "a", "b")
        found = _before(found, term, F.bit_xor, 0, f"prefix_{name}", ["position"]).withColumn(
            f"prefix_{name}", F.col(f"prefix_{name}").bitwiseXOR(term))
    return cut_lineage(found)


def render_conversations(log: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The maximal conversations of a log, rendered in segments of up to 64 turns.

    Returns ``conv_id, segment, turns, copies, text``; a conversation's text is
    its segments joined.  A chat logged after every turn appears as many growing
    snapshots: one whose turns begin a longer conversation is dropped, and of
    equal conversations the smallest id stays, with their number in ``copies``.

    Turns are ordered by number, null first, and by content where numbers tie.
    An exactly repeated row counts once.  A null role is "unknown", a null text
    is empty, and rows without a conversation id belong to no conversation and
    are left out.
    """
    clean = log.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.coalesce(F.col(turn_col), F.lit(-1)).alias("turn"),
        F.coalesce(F.lower(F.trim(role_col)), F.lit(UNKNOWN_ROLE)).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumns({"a": F.xxhash64("role", "text"), "b": F.xxhash64("text", F.lit(1), "role"),
                   "segment": F.floor(F.col("turn") / SEGMENT_TURNS)})
    prefixes = turn_prefixes(cut_lineage(clean.select("conv_id", "turn", "segment", "a", "b").distinct()))

    whole = cut_lineage(prefixes.groupBy("conv_id").agg(
        F.max(F.struct("position", "prefix_a", "prefix_b")).alias("end")).select("conv_id", "end.*"))
    same = ["position", "prefix_a", "prefix_b"]
    begun = prefixes.join(whole.select("conv_id", F.col("position").alias("last")), "conv_id").where(
        "position < last").select(*same).distinct()
    maximal = whole.groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")).join(
        begun, same, "left_anti").select("conv_id", "copies")

    placed = prefixes.join(maximal, "conv_id").select("conv_id", "copies", "turn", "a", "b", "position")
    written = F.concat(F.lit(TURN_START), "role", F.lit("\n"), "text", F.lit(TURN_END))
    return (clean.select("conv_id", "turn", "a", "b", written.alias("written")).join(placed, ["conv_id", "turn", "a", "b"])
            .groupBy("conv_id", F.floor(F.col("position") / SEGMENT_TURNS).alias("segment"))
            .agg(F.max("copies").alias("copies"), F.array_sort(F.collect_set(F.struct("position", "written"))).alias("parts"))
            .select("conv_id", "segment", F.size("parts").alias("turns"), "copies",
                    F.array_join(F.col("parts.written"), "").alias("text")))
