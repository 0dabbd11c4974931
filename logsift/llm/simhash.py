"""Near-duplicate documents by SimHash fingerprints and a general pigeonhole search."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.arrow import row_slices
from logsift.llm.components import connected_components
from logsift.llm.tables import cut_lineage, row_key, text_digest

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Shingles whose bits are counted at once, which bounds memory for long texts.
BLOCK_SHINGLES = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text in UTF-8, as a signed integer.

    A-Z are lower-cased and words split at ASCII white space.  A bit is 1 if it is
    set in over half of the shingles' XXH64 hashes (seed 42).  A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK_SHINGLES):
        block = hashes[start:start + BLOCK_SHINGLES].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_sha256, fp`` for every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, digests, texts in row_slices(batches, "doc_id", "text_sha256", "text"):
            prints = [fingerprint(t, shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.string()), pa.array(prints, pa.int64())], ["doc_id", "text_sha256", "fp"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text_digest(text_col).alias("text_sha256"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id bigint, text_sha256 string, fp bigint"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many of them bits i and j are both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS), dtype=np.int64), 0
        for batch in batches:
            raw = batch.column("fp").to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8)
            bits = np.unpackbits(raw).reshape(-1, BITS).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
            rows += len(bits)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(BITS * BITS + 1)), pa.array(np.append(total.ravel(), rows))], ["cell", "n"])

    cells = prints.select("fp").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1, dtype=np.int64)
    for cell, n in cells.collect():
        found[cell] = n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def group_bits(rows: int, together: np.ndarray, groups: int) -> list[list[int]]:
    """Cuts the bits into equally wide groups, correlated bits together.

    What correlated bits share is then spent in one group, and the other groups
    tell more fingerprints apart.
    """
    share = together / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    relation = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(relation, 0)
    left, found = list(range(BITS)), []
    for g in range(groups):
        width = len(left) // (groups - g)
        group = [max(left, key=lambda b: relation[b, left].sum())]
        left.remove(group[0])
        while len(group) < width:
            group.append(max(left, key=lambda b: relation[b, group].sum()))
            left.remove(group[-1])
        found.append(sorted(group))
    return found


def allocate_thresholds(rows: int, together: np.ndarray, groups: list[list[int]],
                        max_distance: int) -> tuple[float, list[int]]:
    """The cheapest threshold per group that still finds every pair, with its cost.

    Two fingerprints within ``max_distance`` differ in at most ``t`` bits of some
    group if the thresholds ``t`` add up to ``max_distance - groups + 1``; -1
    leaves a group out.  The cost of a threshold is its probes plus the pairs
    expected to agree so far, from how often each bit is set.
    """
    p = np.diag(together) / max(rows, 1)

    def cost(group: list[int], t: int) -> float:
        chance = np.zeros(max_distance + 1)
        chance[0] = 1.0
        for differ in 2 * p[group] * (1 - p[group]):
            chance = chance * (1 - differ) + np.append(0, chance[:-1]) * differ
        return rows * sum(comb(len(group), k) for k in range(t + 1)) + rows * rows / 2 * chance[:t + 1].sum()

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        options: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for t in range(-1, max_distance + 1):
                total = so_far + (cost(group, t) if t >= 0 else 0.0)
                if total < options.get(spent + t, (float("inf"),))[0]:
                    options[spent + t] = (total, [*chosen, t])
        best = options
    return best[max_distance - len(groups) + 1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The signed 64-bit integer with these bits set; bit 0 is the highest."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``."""
    return [_mask(c) for k in range(most + 1) for c in combinations(bits, k)]


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints within ``max_distance`` bits.

    Every link is within the distance, and fingerprints within it are linked
    directly or through others.  Buckets of fingerprints that agree on a group of
    bits are probed and each pair verified.  Where a bucket holds more
    fingerprints than one has neighbours at half the distance, its members are
    instead listed with those neighbours: two of them share one exactly if they
    are within the distance, so each neighbour links its members in a star and
    the work stays in proportion to the members.  ``max_distance`` must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    rows, together = bit_statistics(prints)
    plans = []
    for n in range(1, max_distance + 3):
        groups = group_bits(rows, together, n)
        plans.append((*allocate_thresholds(rows, together, groups, max_distance), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    used = [(i, group, t) for i, (group, t) in enumerate(zip(groups, thresholds)) if t >= 0]

    def keyed(flips: Callable[[list[int], int], list[int]]) -> DataFrame:
        return prints.select("fp", F.explode(F.array(*(
            F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(_mask(group)).bitwiseXOR(F.lit(flip)).alias("key"))
            for i, group, t in used for flip in flips(group, t)))).alias("k")).select("fp", "k.part", "k.key")

    index, probes = keyed(lambda group, t: [0]), keyed(_flips)
    around = _flips(list(range(BITS)), max_distance // 2)
    crowded = cut_lineage(index.groupBy("part", "key").count().where(F.col("count") > len(around)).select("part", "key"))
    pairs = (probes.withColumnRenamed("fp", "a")
             .join(index.join(crowded, ["part", "key"], "left_anti").withColumnRenamed("fp", "b"), ["part", "key"])
             .where((F.col("a") < F.col("b") if not any(thresholds[i] for i, _, _ in used) else F.col("a") != F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))
    members = probes.join(crowded, ["part", "key"], "left_semi").select("fp").distinct()
    listed = members.select("fp", F.explode(F.array(*map(F.lit, around))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("neighbour"))
    centres = listed.groupBy("neighbour").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = listed.join(centres, "neighbour").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(stars)


def near_groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int,
                max_distance: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows' fingerprints, the group ``root`` of each fingerprint, and each group's ``first`` row.

    The first row is the one of the smallest id; null ids come last.
    """
    by_doc = cut_lineage(simhash_fingerprints(docs, id_col, text_col, shingle_words))
    prints = cut_lineage(by_doc.groupBy("fp").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_sha256")).alias("first")))
    groups = connected_components(near_fingerprints(prints, max_distance))
    rooted = cut_lineage(prints.join(groups, F.col("fp") == F.col("node"), "left")
                         .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    return by_doc, rooted.select("fp", "root"), rooted.groupBy("root").agg(F.min("first").alias("first"))


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document with its near-duplicate group.

    Returns ``doc_id, fingerprint, component_id``: the fingerprint in 16 hex
    digits, and the smallest id that the document reaches over links of at most
    ``max_distance`` differing bits, itself included.  Documents without words
    share the fingerprint zero.  Rows that repeat an id or a text fall into one
    group; an empty table gives an empty result.
    """
    by_doc, rooted, firsts = near_groups(docs, id_col, text_col, shingle_words, max_distance)
    named = rooted.join(firsts, "root").select("fp", F.col("first.doc_id").alias("component_id"))
    return by_doc.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one of the smallest id."""
    _, _, firsts = near_groups(docs, id_col, text_col, shingle_words, max_distance)
    stay = firsts.select(row_key(F.col("first.text_sha256"), F.col("first.doc_id")).alias("__row"))
    return (docs.withColumn("__row", row_key(text_digest(text_col), F.col(id_col).cast("bigint")))
            .join(stay, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns))
