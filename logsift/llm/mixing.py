"""Mixes the sources of a corpus to target weights by a low-discrepancy schedule."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.arrow import row_slices
from logsift.llm.ordering import running_total
from logsift.llm.tables import cut_lineage, row_key, text_digest

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a source may be read through at most.
MOST_PASSES = 3
#: Words of a block at most, and blocks that a source's target has at least, if it has as many words.
BLOCK_WORDS = 4096
LEAST_BLOCKS = 256
#: 2^64 divided by the golden ratio: multiples of it, modulo 2^64, spread evenly over the 64-bit range.
GOLDEN_STEP = np.uint64(0x9E3779B97F4A7C15)


def source_row_key(id_col: str, text_col: str, source_col: str) -> Column:
    """A key that only rows equal in text, id and source share."""
    named = row_key(text_digest(text_col), F.coalesce(F.col(id_col).cast("bigint").cast("string"), F.lit("-")))
    return F.sha2(F.concat_ws(":", named, F.col(source_col).cast("string")), 256)


def count_words(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``doc_id, source, row_key, size`` with the words between ASCII white space of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sources, keys, texts in row_slices(batches, "doc_id", "source", "row_key", "text"):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sources, pa.string()), pa.array(keys, pa.string()),
                 pa.array([len(t.split()) for t in texts], pa.int64())],
                ["doc_id", "source", "row_key", "size"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                        source_row_key(id_col, text_col, source_col).alias("row_key"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id bigint, source string, row_key string, size bigint"))


def share_targets(sizes: Sequence[int], weights: Sequence[int], most_passes: int = MOST_PASSES) -> list[float]:
    """Each source's target: all words shared by weight, none above ``most_passes`` times its size."""
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most_passes * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most_passes * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def slots_for(target: float, size: int, block: int) -> int:
    """How many blocks, read round and round, come closest to ``target`` words."""
    if not size:
        return 0
    passes = int(target // size)
    return passes * -(-size // block) + min(round((target - passes * size) / block), -(-size // block))


def schedule(docs: DataFrame, quotas: Sequence[int]) -> DataFrame:
    """The order of the mix: ``slot, source_at, rank`` with ``quotas`` slots for each source.

    Slot t goes to the source in whose share of the range the t-th golden-ratio
    point falls, so any stretch of slots holds the sources close to their shares.
    The few slots by which a source misses its quota are taken from the last ones
    of the sources that exceed theirs.  A source without a quota gets no slot.
    """
    total = sum(quotas)
    if not total:
        return docs.sparkSession.createDataFrame([], "slot bigint, source_at int, rank bigint")
    drawable = np.array([i for i, quota in enumerate(quotas) if quota], dtype=np.int32)
    bounds = np.array([(sum(quotas[:i + 1]) << 64) // total - 1 for i in drawable], dtype=np.uint64)
    spread = np.uint64((1 << 64) // total if total > 1 else 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("id").to_numpy()
            with np.errstate(over="ignore"):
                point = (slot.astype(np.uint64) + np.uint64(1)) * GOLDEN_STEP
            order = (slot.astype(np.uint64) * spread ^ np.uint64(1 << 63)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot), pa.array(drawable[np.searchsorted(bounds, point)]), pa.array(order)],
                ["slot", "source_at", "order"])

    drawn = docs.sparkSession.range(total).mapInArrow(run, "slot bigint, source_at int, order bigint")
    ranked = cut_lineage(running_total(drawn, ["source_at"], "order", F.lit(1), "rank").select("slot", "source_at", "rank"))
    got = dict(ranked.groupBy("source_at").count().collect())
    missing = [(i, rank) for i, quota in enumerate(quotas) for rank in range(got.get(i, 0), quota)]
    limits = F.array(*map(F.lit, quotas))
    spare = ranked.where(F.col("rank") >= F.get(limits, F.col("source_at")))
    moved = [(slot, *to) for slot, to in zip(sorted(row.slot for row in spare.collect()), missing)]
    return ranked.where(F.col("rank") < F.get(limits, F.col("source_at"))).union(
        docs.sparkSession.createDataFrame(moved, "slot bigint, source_at int, rank bigint"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = WEIGHTS, most_passes: int = MOST_PASSES) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix that meets them.

    The first table has one row per document: ``row_id, doc_id, source, row_key,
    size, source_size, target``.  The second is the mix in order: ``slot, row_id,
    first_word, words``.  Each source's documents are shuffled by a hash of their
    id and cut into blocks of equally many words; the source's slots read them
    round and round.  A null source is a source of its own and comes last; null
    text has no words; repeated rows count each.  Sources are expected to be few
    enough to list on the driver.
    """
    spark = docs.sparkSession
    counted = cut_lineage(count_words(docs, id_col, text_col, source_col).withColumn("row_id", F.monotonically_increasing_id()))
    found = sorted(((r.source, r.size) for r in counted.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                   key=lambda s: (s[0] is None, s[0] or ""))
    sizes = [size for _, size in found]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most_passes)
    blocks = [int(min(BLOCK_WORDS, max(1, target // LEAST_BLOCKS))) for target in targets]
    quotas = [slots_for(*x) for x in zip(targets, sizes, blocks)]
    sources = spark.createDataFrame(
        [(i, name, size, target, block) for i, ((name, size), target, block) in enumerate(zip(found, targets, blocks))],
        "source_at int, name string, source_size bigint, target double, block bigint")
    sized = counted.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    placed = running_total(sized.where("size > 0").withColumn("draw", F.xxhash64("doc_id")),
                           ["source_at"], "draw", F.col("size"), "position", ties=["doc_id", "row_id"])
    parts = (placed.withColumn("block_at", F.explode(F.sequence(
                F.expr("position div block"), F.expr("(position + size - 1) div block"))))
             .withColumn("first_word", F.greatest(F.lit(0), F.col("block_at") * F.col("block") - F.col("position")))
             .withColumn("words", F.least(F.col("size"), (F.col("block_at") + 1) * F.col("block") - F.col("position")) - F.col("first_word"))
             .select("source_at", "block_at", "row_id", "first_word", "words"))
    counts = F.array(*(F.lit(max(1, -(-size // block))) for size, block in zip(sizes, blocks))) if found else F.array(F.lit(1))
    slots = schedule(docs, quotas).withColumn("block_at", F.col("rank") % F.get(counts, F.col("source_at"))).drop("rank")
    mix = slots.join(parts, ["source_at", "block_at"]).select("slot", "row_id", "first_word", "words")
    return sized.drop("source_at", "block"), mix


def taken_words(docs: DataFrame, **columns: str) -> DataFrame:
    """The first table of ``mix_sources`` with ``taken``: how many words of each row the mix takes."""
    sized, mix = mix_sources(docs, **columns)
    taken = mix.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_words(docs: DataFrame, **columns: str) -> DataFrame:
    """One row per document with how many of its words the mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``.
    """
    return taken_words(docs, **columns).select("doc_id", "size", "source_size", "target", "taken")


def repeat_to_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, to the nearest whole number.

    Only documents at the ends of the last pass are taken in part.  Rows equal in
    id, text and source each take one of their counts.
    """
    times = (taken_words(docs, id_col=id_col, text_col=text_col, source_col=source_col).where("taken > 0")
             .select(F.col("row_key").alias("__row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
             .where("times > 0").groupBy("__row").agg(F.collect_list("times").alias("__times")))
    nth = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return (docs.withColumn("__row", source_row_key(id_col, text_col, source_col)).join(times, "__row")
            .withColumn("__nth", nth)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.get("__times", F.col("__nth") - 1)))).select(*docs.columns))
