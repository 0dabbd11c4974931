"""Byte-level BPE by a sentencepiece model that is written straight from a rank file.

Every byte stands for one character, so a token's bytes are a piece of text that
sentencepiece can merge, and the vocabulary's ranks become the pieces' scores.
Ids equal those of the library that the rank file was made for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from logsift.llm.arrow import row_slices
from logsift.llm.tokens import read_ranks

#: How the vocabulary splits text before merging; the possessive forms accept the
#: same pieces as the published pattern and never backtrack.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?{letter}++| ?{number}++| ?[^\s{letter}{number}]++|\s++$|\s+(?!\S)|\s")
#: Byte b is written as the character b places after this one.  None of these is white space or a control character.
FIRST_CHARACTER = 0x100
#: Pre-tokens whose ids are kept at most.
KEPT_PIECES = 1 << 18
#: Pre-tokens merged in one go, and the byte between them, which UTF-8 never uses.
MERGED_PIECES = 64
BETWEEN = b"\xff"


def as_characters(raw: bytes) -> str:
    """The bytes as characters of a piece."""
    return "".join([chr(FIRST_CHARACTER + b) for b in raw])


def as_bytes(piece: str) -> bytes:
    """The bytes that a piece stands for."""
    return bytes([ord(c) - FIRST_CHARACTER for c in piece])


def _field(number: int, value: bytes | float | int) -> bytes:
    """One field of a protocol buffer: bytes, a 32-bit float or a small whole number."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    size, length = len(value), b""
    while size > 127:
        length, size = length + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + length + bytes([size]) + value


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model with the tokens of ``ranks`` at their own ids.

    A piece's score is its negative rank, so the pair of the lowest rank merges
    first, and text is taken as it is: no normalisation, no prefix, no change of
    white space.  Ranks must count from 0 without gaps.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must count from 0 without gaps")
    normal, unknown, bpe, no = 1, 2, 2, 0
    pieces = [_field(1, as_characters(t).encode()) + _field(2, float(-rank)) + _field(3, normal) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    return b"".join(_field(1, p) for p in pieces) + _field(2, _field(3, bpe)) + _field(
        3, _field(1, b"identity") + _field(3, no) + _field(4, no) + _field(5, no))


def split_patterns() -> tuple[regex.Pattern, set[str], regex.Pattern]:
    """The split pattern, the characters on which it errs, and a slower pattern for texts that hold them.

    The libraries know letters and numbers by different versions of Unicode, so
    the characters that only one of them knows are asked for once.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    one_byte = {bytes([b]): b for b in range(256)}
    strange, exact = set(), {}
    for name, kind in (("letter", r"\p{L}"), ("number", r"\p{N}")):
        known = set(bytes(tiktoken.Encoding(name, pat_str=kind, mergeable_ranks=one_byte, special_tokens={}).encode_ordinary(every)).decode())
        differing = known ^ set(regex.findall(kind, every))
        strange |= differing
        exact[name] = f"[{kind}--[{_ranges(differing - known)}]]" if differing - known else kind
        if differing & known:
            exact[name] = f"[{exact[name]}||[{_ranges(differing & known)}]]"
    return (regex.compile(SPLIT_PATTERN.format(letter=r"\p{L}", number=r"\p{N}")),
            strange, regex.compile("(?V1)" + SPLIT_PATTERN.format(**exact)))


def _ranges(characters: set[str]) -> str:
    """A set of characters as the inside of a character class."""
    runs = groupby(enumerate(sorted(map(ord, characters))), key=lambda x: x[1] - x[0])
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in ([c for _, c in found] for _, found in runs))


class ByteBpe:
    """Encodes and decodes texts by the ranks of a file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(self.ranks))
        self.token_bytes = [as_bytes(self.model.id_to_piece(i)) for i in range(len(self.ranks))]
        self.pattern, strange, self.exact_pattern = split_patterns()
        self.strange = regex.compile(f"[{_ranges(strange)}]" if strange else r"(?!)")
        self.first_strange = min(strange, default="\U0010ffff").encode()[0]
        self.kept: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text; together they are the whole text."""
        # The first byte of a character tells whether any that late can be there, which is much faster to find out.
        late = not text.isascii() and np.frombuffer(text.encode(), dtype=np.uint8).max() >= self.first_strange
        exact = late and self.strange.search(text)
        return (self.exact_pattern if exact else self.pattern).findall(text)

    def merge(self, pieces: list[str]) -> None:
        """Keeps the ids of some pre-tokens.

        They are merged in one go, with a character between them that no token holds.
        """
        raw = np.frombuffer(BETWEEN.join([piece.encode() for piece in pieces]), dtype=np.uint8)
        characters = np.stack([0xC0 | (raw >> 6) + (FIRST_CHARACTER >> 6), 0x80 | raw & 63], axis=1)
        characters[raw == BETWEEN[0]] = (0xC2, 0x80)
        ids = np.array(self.model.encode(characters.tobytes()), dtype="<i4")
        ends = 4 * np.append(np.flatnonzero(ids == len(self.ranks)), len(ids))
        stored = ids.tobytes()
        self.kept.update(zip(pieces, [stored[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; strings of special tokens are ordinary text."""
        pieces = self.split(text)
        if len(self.kept) > KEPT_PIECES:
            self.kept = {}
        new = list(set(pieces).difference(self.kept))
        for start in range(0, len(new), MERGED_PIECES):
            self.merge(new[start:start + MERGED_PIECES])
        return np.frombuffer(b"".join(map(self.kept.__getitem__, pieces)), dtype="<i4")

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join([self.token_bytes[i] for i in ids])


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteBpe:
    """The codec of a rank file, made once in each Python process."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` with the token ids of every row's whole text.

    ``vocabulary`` is the path of a rank file that every executor can read.  Null
    and empty texts have no ids, repeated rows are encoded each, other columns are
    left out, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_byte_bpe(vocabulary)
        for doc_ids, texts in row_slices(batches, "doc_id", "text"):
            ids = [codec.encode(t) for t in texts]
            starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(starts, np.concatenate(ids))], ["doc_id", "ids"])

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id bigint, ids array<int>"))


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its ids as a column ``name``, which takes the place of one so named; null ids give null.

    Bytes need not be text: ids that were cut apart may end within a character.
    """
    schema = StructType([f for f in encoded.schema if f.name != name]).add(name, BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_byte_bpe(vocabulary)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for (part,) in row_slices(iter([batch]), ids_col) for ids in part]
            columns = dict(zip(batch.schema.names, batch.columns)) | {name: pa.array(texts, pa.binary())}
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in schema], schema.names)

    return encoded.mapInArrow(run, schema)
