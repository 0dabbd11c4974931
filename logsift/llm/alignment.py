"""Aligns the tokens of two tokenizers and weighs which of them go together.

Tokens of both cover the same bytes.  Where two of them end at the same byte the
text can be cut, and the tokens between two cuts form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.arrow import row_slices
from logsift.llm.tables import cut_lineage
from logsift.llm.tokens import load_encoding

#: Characters of text that are aligned together, which bounds a task's memory beside its longest text.
BATCH_CHARS = 1 << 20
#: Distinct linked pairs, summed over documents, after which a new block begins.
BLOCK_PAIRS = 1 << 21
#: Bits of the second id in a pair of ids written as one number; the first stands above them.
SECOND_BITS = 22


@lru_cache(maxsize=2)
def _load_pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A sentencepiece model, the bytes that each of its pieces stands for, and their number."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
             for i in range(model.get_piece_size())]
    return model, known, np.array([len(x) for x in known])


@lru_cache(maxsize=2)
def _load_bytes(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level encoding and how many bytes each of its tokens has."""
    encoding = load_encoding(path)
    return encoding, np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def group_labels(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two tokenisations of the same bytes, by pointer jumping.

    Tokens are given by where they end.  Each points to the token farthest to the
    right that overlaps it, which is the one of the other tokenisation that covers
    its last byte, or itself.  All pointers then double their reach until none
    moves: every token has reached the last one of its group, which names it.
    """
    # Tokens stand by their ends, one of b after one of a that ends with it.
    place_a = np.arange(len(a_ends)) + np.searchsorted(b_ends, a_ends, side="left")
    place_b = np.arange(len(b_ends)) + np.searchsorted(a_ends, b_ends, side="right")
    reach = np.arange(len(a_ends) + len(b_ends))
    reach[place_a] = np.maximum(place_a, place_b[np.searchsorted(b_ends, a_ends, side="left")])
    reach[place_b] = np.maximum(place_b, place_a[np.searchsorted(a_ends, b_ends, side="left")])
    while True:
        farther = reach[reach]
        if (farther == reach).all():
            return reach[place_a], reach[place_b]
        reach = farther


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in a and in b of all pairs of tokens that share a byte."""
    first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), side="right")
    counts = np.searchsorted(b_ends, a_ends, side="left") - first + 1
    at = np.repeat(np.arange(len(a_ends)), counts)
    return at, first[at] + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)


@lru_cache(maxsize=2)
def written_ids(count: int) -> np.ndarray:
    """The ids below ``count`` in decimal, as rows of bytes with zeros in front and an empty place at the end."""
    width = len(str(count)) + 1
    return np.array([str(i).encode().rjust(width - 1, b"\0") + b"\1" for i in range(count)], dtype=f"S{width}").view(np.uint8).reshape(count, width)


def align_texts(texts: list[str], a_path: str, b_path: str) -> pa.RecordBatch:
    """The columns that ``align_tokens`` returns for ``texts``, without ids."""
    encoding, a_sizes = _load_bytes(a_path)
    model, b_bytes, b_sizes = _load_pieces(b_path)
    pairs = []
    for text, b in zip(texts, model.encode(texts, num_threads=1)):
        a = encoding.encode_ordinary(" " + text) if text else []
        whole = b"".join([b_bytes[i] for i in b])
        pairs.append((a, b) if text and whole == (" " + text).encode() else ([], []))
    n_a, n_b = (np.array([len(pair[side]) for pair in pairs]) for side in (0, 1))
    a, b = (np.array([i for pair in pairs for i in pair[side]], dtype=np.int64) for side in (0, 1))
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    doc_of_a, doc_of_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    groups_a, groups_b = group_labels(a_ends, b_ends) if len(a) else (a, b)

    # Groups are written in order, in each the ids of a before those of b.
    order = np.argsort(np.append(2 * groups_a, 2 * groups_b + 1), kind="stable")
    group, is_b = np.append(groups_a, groups_b)[order], order >= len(a)
    doc = np.append(doc_of_a, doc_of_b)[order]
    ends_group, ends_side = np.append(group[1:] != group[:-1], True), np.append(is_b[1:] != is_b[:-1], True)
    ends_doc = np.append(doc[1:] != doc[:-1], True)
    marks = np.where(ends_doc, 0, np.where(ends_group, ord(";"), np.where(ends_side, ord("|"), ord(","))))[:len(order)]
    written = written_ids(max(len(a_sizes), len(b_sizes)))[np.append(a, b)[order]]
    written[:, -1] = marks
    sizes = np.bincount(doc, weights=(written != 0).sum(axis=1), minlength=len(texts)).astype(np.int64)
    text_ends = np.append(0, np.cumsum(sizes)).astype(np.int32)

    at_a, at_b = linked_tokens(a_ends, b_ends) if len(a) else (a, b)
    found = np.sort(doc_of_a[at_a] << 2 * SECOND_BITS | a[at_a] << SECOND_BITS | b[at_b])
    link, link_doc = found & (1 << 2 * SECOND_BITS) - 1, found >> 2 * SECOND_BITS
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    pair_ends = np.append(0, np.cumsum(np.bincount(link_doc[starts], minlength=len(texts)))).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc[ends_group[:len(doc)]], minlength=len(texts))),
        pa.array(np.bincount(link_doc, minlength=len(texts))),
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(text_ends), pa.py_buffer(written[written != 0].tobytes())),
        pa.ListArray.from_arrays(pair_ends, pa.array(link[starts])),
        pa.ListArray.from_arrays(pair_ends, pa.array(np.diff(np.append(starts, len(link))).astype(np.int32)))],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align_tokens(docs: DataFrame, a_vocabulary: str, b_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of tokens that two tokenizers make of every whole text.

    ``a_vocabulary`` is a byte-level rank file, applied to a space and the text;
    ``b_model`` a sentencepiece model that adds the space itself.  Returns ``doc_id,
    n_a, n_b, n_groups, n_links, groups, pairs, times, block``.  ``groups`` lists
    ids as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the distinct pairs of ids that
    share a byte (the first above the 22 bits of the second), ``times`` how often each
    does.  Rows of a ``block`` are counted together.

    Null and empty texts, and those that a tokenizer changes, have no tokens.
    Repeated rows are aligned each; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = held = 0
        for ids, texts in row_slices(batches, "doc_id", "text"):
            start = 0
            while start < len(texts):
                end, chars = start + 1, len(texts[start])
                while end < len(texts) and chars + len(texts[end]) <= BATCH_CHARS:
                    end, chars = end + 1, chars + len(texts[end])
                found = align_texts(texts[start:end], a_vocabulary, b_model)
                yield pa.RecordBatch.from_arrays([pa.array(ids[start:end], pa.int64()), *found.columns, pa.array([block] * (end - start), pa.int64())],
                                                 ["doc_id", *found.schema.names, "block"])
                start, held = end, held + len(found.column("pairs").values)
                if held >= BLOCK_PAIRS:
                    block, held = block + 1, 0

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
                             "pairs array<bigint>, times array<int>, block bigint")
            .withColumn("block", F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + F.col("block")))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``block, pair, docs``: in how many documents of a block each pair of ids is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        current = None

        def counted() -> Iterator[pa.RecordBatch]:
            pairs, docs = np.unique(np.concatenate(held), return_counts=True)
            for at in range(0, len(pairs), 1 << 16):
                part = slice(at, at + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs[part]), current)), pa.array(pairs[part]), pa.array(docs[part])],
                                                 ["block", "pair", "docs"])

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                if block != current and held:
                    yield from counted()
                    held = []
                current = block
                held.append(batch.column("pairs").filter(pa.array(blocks == block)).flatten().to_numpy())
        if held:
            yield from counted()

    return aligned.select("block", "pairs").mapInArrow(run, "block bigint, pair bigint, docs bigint")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its pairs.

    A pair counts as often as documents hold it linked.  ``count_sum`` adds up the
    counts of a document's links, and ``n_best`` says how many have the highest
    count of their first id.  ``aligned`` is read twice, so it should be stored.

    Documents are counted in blocks of bounded size.  A pair so takes one row of a
    block however many documents hold it, both when counts are added up and
    when they come back to the block.
    """
    in_block = count_pairs(aligned)
    counts = in_block.groupBy("pair").agg(F.sum("docs").alias("count"))
    first = F.shiftright("pair", SECOND_BITS).alias("first")
    counts = cut_lineage(counts)
    highest = counts.groupBy(first).agg(F.max("count").alias("highest"))
    rated = counts.withColumn("first", first).join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = in_block.drop("docs").join(rated, "pair")
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times", "block")]

    def weigh(docs: pa.Table, table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("pair").to_numpy())
        pairs, count, best = (table.column(c).to_numpy()[order] for c in ("pair", "count", "best"))
        lists = docs.column("pairs").combine_chunks()
        doc = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        times = docs.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        sums = [np.zeros(len(docs), dtype=np.int64) for _ in range(2)]
        if len(at):
            np.add.at(sums[0], doc, times * best[at])
            np.add.at(sums[1], doc, times * count[at])
        return docs.select([f.name for f in kept]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best bigint, count_sum bigint"])
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(weigh, schema)
