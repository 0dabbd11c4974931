"""Web archives of zstandard-compressed WARC records with a shared dictionary.

A file starts with a skippable frame that holds the dictionary.  Each record
follows as a frame of its own, so a reader can start at any of them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.arrow import row_slices

#: Skippable frame that holds the dictionary, and start of an ordinary frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
#: Spark's text writer puts this after each row: an empty skippable frame, which
#: readers pass over.  All of its bytes are ASCII, as the writer requires.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Copies of payloads from this size on are written as revisits.
REVISIT_BYTES = 1000
DICTIONARY_BYTES = 16_384
TRAINING_RECORDS, TRAINING_BYTES = 128, 1 << 19
#: The record ids that ``format_record`` gives, and a header line that goes on in the next.
PAGE_RECORD, FOLDED_LINE = re.compile(r"<urn:page:(-?\d+)>"), re.compile(r"\r\n[ \t]+")
#: Compressed bytes handed to the decoder at once.
READ_BYTES = 1 << 15
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
#: Compressed bytes after which a task begins another archive.  One is held in memory as a whole.
ARCHIVE_BYTES = 1 << 26


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response, or a revisit without payload if ``refers_to`` is given."""
    block = HTTP_HEADERS.format(len(payload)).encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def named_fields(lines: list[str]) -> dict[str, str]:
    """Header lines by lower-case name."""
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def sha1_digest(field: str) -> str | None:
    """A labelled SHA-1, written in base 32 or hexadecimal, as lower-case hexadecimal; None for anything else."""
    label, _, value = field.partition(":")
    if label.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def page_number(record_id: str) -> int | None:
    """The page id in a record id of ``format_record``; None in ids of other writers."""
    found = PAGE_RECORD.fullmatch(record_id)
    return int(found[1]) if found else None


def parse_record(record: bytes) -> dict:
    """The fields of a record of any type; a ``ValueError`` names what is wrong with a damaged one.

    The payload of an HTTP message is what follows its headers, else the whole block.
    A revisit has no payload; its length and digest are those that its headers state.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = FOLDED_LINE.sub(" ", head.decode("utf-8", "replace")).split("\r\n")
    headers = named_fields(lines)
    if not version.startswith("WARC/") or not gap:
        raise ValueError(f"no WARC record: {version[:40]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    name, kind, length = headers["warc-record-id"], headers["warc-type"], int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the block is not {length} bytes long")
    payload, http = rest[:length], {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = named_fields(start.decode("latin-1").split("\r\n")[1:])
    stated = sha1_digest(headers.get("warc-payload-digest", ""))
    if kind == "revisit":
        size, digest, payload = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None, stated, None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        # A chunked message's digest may leave out the lengths between the chunks.
        if stated not in (None, digest) and "transfer-encoding" not in http:
            raise ValueError(f"{name}: the payload does not match its digest")
    return {"page_id": page_number(name), "url": headers.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "record_type": kind, "refers_to": page_number(headers.get("warc-refers-to", "")), "payload": payload, "record_id": name}


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the records share; too few of them serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def encode_archive(records: Iterator[bytes], archive_bytes: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """The frames of an archive; the first records train the dictionary.

    Takes no more records once the frames hold ``archive_bytes``.
    """
    first: list[bytes] = []
    size = 0
    for record in records:
        first.append(record)
        size += len(record)
        if len(first) >= TRAINING_RECORDS or size >= TRAINING_BYTES:
            break
    if not first:
        return
    words = train_dictionary(first)
    yield struct.pack("<II", DICTIONARY_MAGIC, len(words.as_bytes())) + words.as_bytes()
    packer = zstandard.ZstdCompressor(dict_data=words, write_checksum=True)
    written = 0
    for frame in map(packer.compress, first):
        written += len(frame)
        yield frame
    while written < archive_bytes and (record := next(records, None)) is not None:
        frame = packer.compress(record)
        written += len(frame)
        yield frame


def decode_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one from each frame."""
    view, at, words = memoryview(data), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a frame")
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(view[8:8 + size])
                if raw[:4] == struct.pack("<I", FRAME_MAGIC):
                    raw = zstandard.ZstdDecompressor().decompress(raw)
                words = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=words).decompressobj(), []
        while not reader.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a frame")
            piece = view[at:at + READ_BYTES]
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Writes every page as a record into archives in the new folder ``path``.

    Of equal payloads of 1,000 or more bytes the page with the largest id is the
    response and the others revisit it; rows that repeat that id are responses too.
    Null pages have an empty payload, and an empty table gives no records.  A task
    begins another archive after ``archive_bytes``.  Archives go through Spark's own
    writer, so a lost task leaves nothing behind.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    keyed = rows.withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)))
    copies = (keyed.where("digest is not null").groupBy("digest")
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (format_record(*row, date) for columns in row_slices(batches, "page_id", "url", "payload", "refers_to")
                   for row in zip(*columns))
        while archive := b"".join(encode_archive(records, archive_bytes)):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["archive"])

    (keyed.join(copies, "digest", "left")
     .select("page_id", "url", "payload", F.when(F.col("page_id") != F.col("response_id"), F.col("response_id")).alias("refers_to"))
     .mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path, lineSep=EMPTY_FRAME))


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``path``, checked one by one.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to``,
    the payload of all but revisits, and ``record_id``.  Archives of other writers may
    hold records of any type; those have no ``page_id``.  Digests are SHA-1 in
    hexadecimal.  A damaged archive fails the read.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload, "record_id"]
    kinds = dict(page_id=pa.int64(), payload_bytes=pa.int64(), refers_to=pa.int64(), payload=pa.binary())
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for record in decode_archive(content.as_py()):
                    fields = parse_record(record)
                    held.append({n: fields[n] for n in names})
                    size += len(record) if with_payload else 256
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
             + ", payload binary" * with_payload + ", record_id string")
