"""Packs tokenised documents into as few fixed-length training sequences as it can."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.arrow import row_slices
from logsift.llm.ordering import RANGES, running_total
from logsift.llm.tables import cut_lineage
from logsift.llm.tokens import default_vocabulary, load_encoding, text_ids

CAPACITY = 1024
END_OF_DOCUMENT = 2
#: Share of all tokens that the linear program may leave to the filling.
REST = 0.01
#: How much more a token of a long piece is worth than one of a short piece, and how
#: far the price of a length falls while its pieces are used.
LONG_BONUS, DECAY = 0.3, 0.3
#: Times that the program is solved at most, and how fast its weights follow the wasted room.
PASSES, LEARNING = 6, 1.0


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """The token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's ids and the end id.  One longer than ``capacity`` is
    cut into full pieces after a first piece that takes the remainder.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for ids, texts in row_slices(batches, "doc_id", "text"):
            rows = []
            for doc_id, text in zip(ids, texts):
                tokens = np.array([*text_ids(encoding, text), end_id], dtype="<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens), capacity), len(tokens)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(tokens[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))


def best_fill(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each length make the most valuable sequence (a knapsack).

    Lengths without a price are left out.
    """
    by_length = np.full(capacity + 1, -np.inf)
    by_length[lengths[prices > 0]] = prices[prices > 0]
    # The best value of each room, largest room first, so that a slice of it
    # lines up with the lengths from 1 upwards; taking nothing costs one room.
    by_length[1] = max(by_length[1], 0.0)
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        options = value[capacity - room + 1:] + by_length[1:room + 1]
        taken[room] = options.argmax() + 1
        value[capacity - room] = options[taken[room] - 1]
    copies = np.zeros(capacity + 1, dtype=np.int64)
    room = capacity
    while room > 0:
        copies[taken[room]] += 1
        room -= int(taken[room])
    return np.where(prices > 0, copies[lengths], 0)


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                         weights: np.ndarray | None = None) -> list[tuple[np.ndarray, float]]:
    """Fractional numbers of sequences per configuration that together fit into ``counts``.

    Each step of the configuration linear program finds the most valuable
    configuration at the current prices of the lengths and runs it until one of its
    lengths is used up.  The prices of what it used fall with it, so later steps turn
    to lengths that are still plentiful.  In the end less than ``REST`` of the tokens
    are left.
    """
    weights = first_weights(lengths, capacity) if weights is None else weights
    left, rest = counts.astype(float), REST * float(counts @ lengths)
    runs = []
    while left @ lengths > rest:
        prices = np.where(left > 0, weights * np.exp(DECAY * (left / counts - 1)), 0.0)
        copies = best_fill(lengths, prices, capacity)
        taken = copies > 0
        amount = float((left[taken] / copies[taken]).min())
        left -= amount * copies
        left[left < 1e-9 * counts] = 0.0
        runs.append((copies, amount))
    return runs


def first_weights(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """What a piece of each length is worth at first: its tokens, and a little more if it is long and so hard to place."""
    return lengths / capacity * (1 + LONG_BONUS * lengths / capacity)


def round_configurations(runs: list[tuple[np.ndarray, float]], lengths: np.ndarray, counts: np.ndarray,
                         capacity: int) -> list[tuple[np.ndarray, int]]:
    """Whole numbers of sequences that use every piece once.

    Fractions are rounded down; what stays is filled best-fit, the largest piece
    first, each filling repeated as often as its pieces last.
    """
    left, plan = counts.astype(np.int64).copy(), []

    def use(copies: np.ndarray, times: int) -> None:
        if times > 0:
            left[:] -= copies * times
            plan.append((copies, times))

    for copies, amount in sorted(runs, key=lambda run: -run[1]):
        taken = copies > 0
        use(copies, min(int(amount), int((left[taken] // copies[taken]).min())))
    while left.any():
        copies, room, at = np.zeros(len(lengths), dtype=np.int64), capacity, len(lengths) - 1
        while at >= 0:
            fit = min(int(left[at]), room // int(lengths[at]))
            copies[at], room = fit, room - fit * int(lengths[at])
            at = min(at, int(np.searchsorted(lengths, room, side="right"))) - 1
        taken = copies > 0
        use(copies, int((left[taken] // copies[taken]).min()))
    return plan


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """The fewest sequences found by rounding solutions of the linear program.

    Multiplicative weights: after each solution the weight of a length grows with
    the room that was wasted in the sequences of its pieces, so the next solution
    places them earlier and better.  It ends at the least number of sequences that
    the pieces can need, or after ``PASSES`` solutions.
    """
    if not len(lengths):
        return []
    least = max(-(-int(counts @ lengths) // capacity), int(counts[2 * lengths > capacity].sum()))
    weights, plans = first_weights(lengths, capacity), []
    for _ in range(PASSES):
        runs = solve_configurations(lengths, counts, capacity, weights)
        plans.append(round_configurations(runs, lengths, counts, capacity))
        if sum(times for _, times in plans[-1]) == least:
            break
        waste = sum(amount * copies * (1 - copies @ lengths / capacity) for copies, amount in runs)
        weights = weights * np.exp(LEARNING * waste / counts)
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def place_table(plan: list[tuple[np.ndarray, int]], lengths: np.ndarray) -> dict[int, np.ndarray]:
    """For each length, where its pieces go by rank.

    Rows hold: first rank, copies per sequence, first sequence, first offset.
    """
    table: dict[int, list[tuple[int, int, int, int]]] = {int(n): [] for n in lengths}
    ranks = dict.fromkeys(table, 0)
    sequence = 0
    for copies, times in plan:
        offset = 0
        for at in np.flatnonzero(copies)[::-1]:
            length, each = int(lengths[at]), int(copies[at])
            table[length].append((ranks[length], each, sequence, offset))
            ranks[length] += each * times
            offset += each * length
        sequence += times
    return {length: np.array(rows, dtype=np.int64).reshape(-1, 4) for length, rows in table.items()}


def pack_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Every token piece of every document with its place in a training sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Pieces fill a sequence from offset 0 without gaps.  Null text counts as empty
    and gives the end id alone; repeated rows are packed each; an empty table
    gives an empty result.  The driver only sees how many pieces have each length.
    """
    pieces = cut_lineage(token_pieces(docs, vocabulary or default_vocabulary(), id_col, text_col, capacity, end_id)
                         .withColumn("draw", F.xxhash64("doc_id", "piece")))
    sizes = sorted(tuple(row) for row in pieces.groupBy("length").count().collect())
    lengths, counts = np.array(sizes, dtype=np.int64).reshape(-1, 2).T
    table = place_table(plan_sequences(lengths, counts, capacity), lengths)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for n in np.unique(length):
                rows, at = table[int(n)], length == n
                first, each, start, shift = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1].T
                sequence[at] = start + (rank[at] - first) // each
                offset[at] = shift + (rank[at] - first) % each * n
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranges = max(RANGES, 1 << (int(counts.max(initial=0)) >> 20).bit_length())  # of about a million pieces at most
    ranked = running_total(pieces, ["length"], "draw", F.lit(1), "rank", ties=["doc_id", "piece"], ranges=ranges)
    return ranked.mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint")
