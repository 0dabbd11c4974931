"""Materialises a corpus as token-id shards in training order.

A shard is a file of records of equal length, each holding the ids of one
sequence as unsigned 16-bit integers and a separator byte.  A reader finds any slot of the training
order by its shard and a multiplication, so training can resume anywhere.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logsift.llm.arrow import row_slices
from logsift.llm.tokens import default_vocabulary, load_encoding

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Characters of text that a shard should hold.
SHARD_CHARS = 1 << 24
FEISTEL_ROUNDS = 4
#: Slots that the shards share; far more than sequences, so hardly any two meet in one.
SLOTS = 1 << 61
#: Sets the seeds of a document's sequences apart; odd, so none repeats.
PIECE_STEP, SEEDS = 0x9E3779B97F4A7C15, (1 << 64) - 1
#: Spark's text writer puts this byte after each sequence.
SEPARATOR = "\n"


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed one-to-one shuffle of the numbers below ``size``.

    A Feistel network shuffles the next even power of two; a result outside the
    range walks on through the network until it falls inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out = values.astype(np.uint64)
    walking = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(walking):
            left, right = out[walking] >> half, out[walking] & low
            for turn in range(FEISTEL_ROUNDS):
                mixed = (right + np.uint64(key * 2 + 1) * np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
                left, right = right, left ^ (mixed >> np.uint64(32) & low)
            out[walking] = left << half | right
            walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def write_shards(docs: DataFrame, path: str, key: int = 1, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS, shard_chars: int = SHARD_CHARS) -> None:
    """Writes the token ids of all documents to the new folder ``path``.

    Each document, closed by the end id, is cut into sequences.  A permutation keyed
    by ``key`` gives every sequence a slot, and each shard takes an equal range of
    slots.  What remains of a document after its last full sequence gets a slot too
    and is joined there with the next remainders of the shard, so only a shard's last
    sequence is filled up with end ids.  A long document spreads over the whole order,
    which depends on ``key`` and the documents alone.

    Null text counts as empty, ids may be any 64-bit numbers and may repeat, and
    documents without id count as id 0.  An empty table gives a folder without sequences.
    """
    vocabulary = vocabulary or default_vocabulary()
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shards = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // shard_chars))
    width, record = SLOTS // shards, 2 * sequence_tokens

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for ids, texts in row_slices(batches, "doc_id", "text"):
            whole = ((i, np.array([*encoding.encode_ordinary(t), END_OF_DOCUMENT], dtype="<u2").tobytes()) for i, t in zip(ids, texts))
            pieces = ((i + at * PIECE_STEP & SEEDS, data[at:at + record]) for i, data in whole for at in range(0, len(data), record))
            while some := list(islice(pieces, 1024)):
                numbers = np.array([xxh64_intdigest(piece, seed) for seed, piece in some], dtype=np.uint64)
                slot = permute(numbers % np.uint64(shards * width), shards * width, key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((slot // width).astype(np.int32)), pa.array(slot), pa.array([piece for _, piece in some], pa.binary())],
                    ["shard", "slot", "ids"])

    def join_remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = b""
        for (pieces,) in row_slices(batches, "ids"):
            full = []
            for piece in pieces:
                if len(piece) < record:
                    held += piece
                    piece, held = (held[:record], held[record:]) if len(held) >= record else (None, held)
                if piece:
                    full.append(piece)
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.binary())], ["ids"])
        if held:
            held += np.full((record - len(held)) // 2, END_OF_DOCUMENT, dtype="<u2").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([held], pa.binary())], ["ids"])

    (texts.mapInArrow(encode, "shard int, slot bigint, ids binary")
     .repartitionById(shards, "shard").sortWithinPartitions("slot", "ids").select("ids")
     .mapInArrow(join_remainders, "ids binary").select(F.col("ids").cast("string"))
     .write.text(path, lineSep=SEPARATOR))


def read_slots(spark: SparkSession, path: str, first_slot: int = 0, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences from ``first_slot`` on: ``slot, shard, ids_crc32, ids``.

    ``ids`` holds the sequence's little-endian 16-bit ids.  Shards before the slot
    are not opened.
    """
    stride = 2 * sequence_tokens + len(SEPARATOR)
    files = sorted(spark.read.format("binaryFile").load(path).select("path", "length").collect(),
                   key=lambda file: int(file.path.rpartition("/part-")[2].partition("-")[0]))
    starts, slot = {}, 0
    for name, length in files:
        if length % stride:
            raise ValueError(f"{name} does not hold whole sequences")
        starts[name.rpartition("/")[2]] = slot
        slot += length // stride
    wanted = [name for name, length in files if starts[name.rpartition("/")[2]] + length // stride > first_slot]
    schema = "slot bigint, shard string, ids_crc32 bigint, ids binary"
    if not wanted:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                shard, data = path.rpartition("/")[2], content.as_py()
                rows = [(starts[shard] + i, shard, zlib.crc32(ids), ids)
                        for i in range(len(data) // stride) if starts[shard] + i >= first_slot
                        for ids in [data[i * stride:(i + 1) * stride - len(SEPARATOR)]]]
                for at in range(0, len(rows), 1024):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 1024]), (pa.int64(), pa.string(), pa.int64(), pa.binary()))],
                        ["slot", "shard", "ids_crc32", "ids"])

    return spark.read.format("binaryFile").load(wanted).select("path", "content").mapInArrow(run, schema)
