"""Finds faults in logged conversations and repairs their turns by the cheapest edits.

A repaired conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Edits form a lattice: a node is a
place in the log and the role of the last turn kept so far.  An auction finds the
cheapest way through it: node prices rise until each equals the cost that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.tables import cut_lineage

#: Cost of each edit, by its initial, and what a truncated turn costs if it stays.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5
#: Role of the last turn so far.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Why a turn is at fault, by its first reason; blank and repeated turns must go.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Turns of a segment, the part of a conversation that is repaired at once: 2 to this power.
SEGMENT_BITS = 10
#: A segment's turn: the initial of its role and its fault.  The last segment ends with this mark.
END = ("", SOUND)

Turn = tuple[str, int]
Arc = tuple[int, str, int]


def next_role(state: int) -> int:
    """Whose turn it is: the assistant's after the user's, else the user's."""
    return ASSISTANT if state == USER else USER


def arcs_onward(turn: Turn, state: int) -> list[Arc]:
    """The edits that deal with ``turn``: cost, initial and the state after it."""
    initial, fault = turn
    if turn == END:
        return [(0, "", START)] if state in (START, ASSISTANT) else []
    arcs = [(COSTS["D"], "D", state)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial == "s" and state == START:
            arcs.append((COSTS["K"] + extra, "K", SYSTEM))
        keeps = initial == ROLE_NAMES[next_role(state)][0]
        arcs.append((COSTS["K" if keeps else "R"] + extra, "K" if keeps else "R", next_role(state)))
    return arcs


def settle_prices(turns: Sequence[Turn], after: Sequence[float]) -> list[list[float]]:
    """The cost that is left at every node, by auction; ``after`` holds it behind the last turn.

    Places are dealt with from the last to the first, each state as the origin of
    a path.  A node whose price lies below its best arc takes that arc's price and
    the path contracts; else the path extends along the arc.  It ends where it
    reaches the next place, from which the way on is known.
    """
    prices = [list(after)]
    for turn in reversed(turns):
        onward = [min((cost + prices[-1][to] for cost, _, to in arcs_onward(turn, state)), default=inf) for state in range(4)]
        price = [0.0] * 4
        if onward[USER] == onward[ASSISTANT] == inf:
            price[USER] = price[ASSISTANT] = inf
        for origin in range(4):
            path = [origin]
            while True:
                state = path[-1]
                inserted = COSTS["I"] + price[next_role(state)]
                best = min(onward[state], inserted)
                if price[state] < best:
                    price[state] = best
                    if len(path) > 1:
                        path.pop()
                elif best == inf or onward[state] == best:
                    break
                else:
                    path.append(next_role(state))
        prices.append(price)
    return prices[::-1]


def trace_edits(turns: Sequence[Turn], prices: list[list[float]], state: int) -> tuple[str, int]:
    """The least of the cheapest edit strings from ``state``, and the state it ends in.

    Prices that have settled leave only arcs of cheapest ways tight, and every tight
    arc leads on to the end, so the least initial can be taken at each node.
    """
    edits, at = [], 0
    while at < len(turns):
        arcs = [(letter, 1, to) for cost, letter, to in arcs_onward(turns[at], state) if cost + prices[at + 1][to] == prices[at][state]]
        if COSTS["I"] + prices[at][next_role(state)] == prices[at][state]:
            arcs.append(("I", 0, next_role(state)))
        letter, step, state = min(arcs)
        edits.append(letter)
        at += step
    return "".join(edits), state


def apply_edits(edits: str, roles: Iterator[str], texts: Iterator[str], state: int) -> Iterator[str]:
    """The repaired turns, written as role and text."""
    for edit in edits:
        if edit == "I":
            state = next_role(state)
            yield f"{ROLE_NAMES[state]}:"
            continue
        role, text = next(roles), next(texts)
        if edit != "D":
            state = SYSTEM if edit == "K" and role[:1] == "s" else next_role(state)
            yield f"{role if edit == 'K' else ROLE_NAMES[state]}:{text}"


def ordered_turns(log: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, turn, role, text, at, segment, fault`` of every row, stored.

    ``at`` numbers the rows of all conversations in order.  The order comes from
    ranges over the whole log, so a conversation may span any number of tasks, and
    a segment never holds more than its fixed number of turns.
    """
    rows = log.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text")).withColumn("said", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    order = ["conv_id", "turn", "said", "row_id"]
    ranged = (rows.withColumn("row_id", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id()).drop("row_id"))
    placed = cut_lineage(ranged)
    firsts = placed.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    return placed.join(firsts, "at", "left").select(
        "conv_id", "turn", "role", "text", "at", F.shiftright("at", SEGMENT_BITS).alias("segment"), fault.alias("fault"))


def count_faults(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, turns by fault, and neighbours whose roles don't follow each other."""
    initial = F.substring("role", 1, 1)
    in_segment = Window.partitionBy("conv_id", "segment").orderBy("at")
    of_conversation = Window.partitionBy("conv_id").orderBy("segment")

    def breaks(before: Column, after: Column) -> Column:
        return F.coalesce(~F.concat(before, after).isin("su", "ua", "au"), F.lit(False)).cast("bigint")

    pairs = turns.select("conv_id", "segment", "at", initial.alias("initial"), breaks(F.lag(initial).over(in_segment), initial).alias("inside"))
    illegal = (pairs.groupBy("conv_id", "segment").agg(F.sum("inside").alias("inside"), F.min_by("initial", "at").alias("first"),
                                                       F.max_by("initial", "at").alias("last"))
               .select("conv_id", (F.col("inside") + breaks(F.lag("last").over(of_conversation), F.col("first"))).alias("illegal"))
               .groupBy("conv_id").agg(F.sum("illegal").alias("illegal")))
    faults = [F.sum(F.col(name)).alias(name) for name in ("blank", "duplicate", "truncated")]
    counted = (turns.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == f).alias(n) for n, f in (
                   ("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))))
               .groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"), *faults))
    return counted.join(illegal, "conv_id")


def _turns_of(table: pa.Table, is_last: bool) -> list[Turn]:
    return [*((role[:1], fault) for role, fault in zip(table.column("role").to_pylist(), table.column("fault").to_pylist())),
            *[END] * is_last]


def segment_prices(turns: DataFrame) -> DataFrame:
    """``conv_id, segment, is_last, state, after``: where each segment is entered, and the cost left behind it.

    Most conversations are one segment, which begins at the start and leaves no
    cost.  For the others every segment is priced once for each state it may end in,
    which gives a table of costs from state to state.  These tables are
    chained from the last segment to the first, and then the states that the edits
    pass through from the first to the last.
    """
    whole = Window.partitionBy("conv_id")
    spans = (turns.select("conv_id", "segment").distinct()
             .select("conv_id", "segment", (F.col("segment") == F.max("segment").over(whole)).alias("is_last"),
                     (F.min("segment").over(whole) == F.max("segment").over(whole)).alias("alone")))
    spans = cut_lineage(spans)
    after = [0.0, inf, inf, inf]
    single = spans.where("alone").select("conv_id", "segment", "is_last", F.lit(START).alias("state"), F.array(*map(F.lit, after)).alias("after"))
    small = turns.select("conv_id", "segment", "at", F.substring("role", 1, 1).alias("role"), "fault")
    several = small.join(spans.where("not alone").drop("alone"), ["conv_id", "segment"])

    def cross(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        row = table.slice(0, 1).select(["conv_id", "segment", "is_last"])
        found = _turns_of(table, row.column("is_last")[0].as_py())
        costs = [settle_prices(found, [0.0 if end == to else inf for end in range(4)])[0] for to in range(4)]
        return row.append_column("costs", pa.array([[costs[to][state] for state in range(4) for to in range(4)]], pa.list_(pa.float64())))

    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, segment bigint, is_last boolean"
    tables = several.groupBy("conv_id", "segment").applyInArrow(cross, f"{key}, costs array<double>")

    def chain_back(table: pa.Table) -> pa.Table:
        table, left, found = table.sort_by([("segment", "descending")]), after, []
        for costs in table.column("costs").to_pylist():
            found.append(left)
            left = [min(costs[4 * state + to] + left[to] for to in range(4)) for state in range(4)]
        return table.drop_columns("costs").append_column("after", pa.array(found, pa.list_(pa.float64())))

    priced = cut_lineage(tables.groupBy("conv_id").applyInArrow(chain_back, f"{key}, after array<double>"))

    def ways(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        row = table.slice(0, 1).select(["conv_id", "segment", "is_last", "after"])
        found = _turns_of(table, row.column("is_last")[0].as_py())
        prices = settle_prices(found, row.column("after")[0].as_py())
        ends = [trace_edits(found, prices, state)[1] if prices[0][state] < inf else START for state in range(4)]
        return row.append_column("ends", pa.array([ends], pa.list_(pa.int32())))

    def chain_on(table: pa.Table) -> pa.Table:
        table, state, found = table.sort_by("segment"), START, []
        for ends in table.column("ends").to_pylist():
            found.append(state)
            state = ends[state]
        return table.select(["conv_id", "segment", "is_last"]).append_column("state", pa.array(found, pa.int32())).append_column("after", table.column("after"))

    ends = (small.join(priced, ["conv_id", "segment"]).groupBy("conv_id", "segment")
            .applyInArrow(ways, f"{key}, after array<double>, ends array<int>"))
    return single.union(ends.groupBy("conv_id").applyInArrow(chain_on, f"{key}, state int, after array<double>"))


def repair_segments(turns: DataFrame) -> DataFrame:
    """``conv_id, segment, cost, audit, text``: the cheapest edits of every segment and the repaired turns, a line each."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        row = table.slice(0, 1).to_pylist()[0]
        found = _turns_of(table, row["is_last"])
        prices = settle_prices(found, row["after"])
        audit, end = trace_edits(found, prices, row["state"])
        lines = apply_edits(audit, iter(table.column("role").to_pylist()), iter(table.column("text").to_pylist()), row["state"])
        cost = int(prices[0][row["state"]] - row["after"][end])
        return table.slice(0, 1).select(["conv_id", "segment"]).append_column("cost", pa.array([cost])).append_column(
            "audit", pa.array([audit])).append_column("text", pa.array(["".join(f"{line}\n" for line in lines)]))

    return (turns.select("conv_id", "segment", "at", "role", "text", "fault").join(segment_prices(turns), ["conv_id", "segment"])
            .groupBy("conv_id", "segment").applyInArrow(
                run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, segment bigint, cost bigint, audit string, text string"))


def join_segments(segments: DataFrame) -> DataFrame:
    """``conv_id, cost, audit, repaired_sha256`` of whole conversations; the digest runs through their segments one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())
        for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
            digest, cost, audit, gap = hashlib.sha256(), 0, [], b""
            for part in parts:
                cost, audit = cost + part["cost"], [*audit, part["audit"]]
                if part["text"]:
                    digest.update(gap + part["text"][:-1].encode())
                    gap = b"\n"
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}],
                                             pa.schema([("conv_id", kind), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    name = segments.schema["conv_id"].dataType.simpleString()
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]
    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
            .mapInArrow(run, f"conv_id {name}, cost bigint, audit string, repaired_sha256 string"))


def repair_conversations(log: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the digest of what they leave.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.  ``audit`` lists the edits' initials: delete, insert, keep and
    rename the role; of equally cheap repairs it is the least.  ``repair_segments``
    gives the repaired turns themselves.

    Turns are ordered by number, null first, and by content where numbers tie.  A
    turn's first fault counts: it is blank, repeats role and text of an earlier
    one, or doesn't end in a full stop, question or exclamation mark.  A null role
    or text counts as one space; rows without a conversation id are left out.
    ``conversations`` may list ids that are reported also where the log has no row
    of them, with zeros and an empty repair.  An empty log gives an empty result.
    """
    turns = cut_lineage(ordered_turns(log, conv_col, turn_col, role_col, text_col))
    found = count_faults(turns).join(join_segments(repair_segments(turns)), "conv_id")
    if conversations is not None:
        found = conversations.select(F.col(conv_col).alias("conv_id")).where("conv_id is not null").distinct().join(found, "conv_id", "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("conv_id", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts),
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
