"""WARC archives compressed with one shared Zstandard dictionary.

A dictionary is built from a sample of the records and stored in a skippable frame at the
head of every archive file; each record is then a Zstandard frame of its own, so a reader
can start at any record. Records whose payload was archived before become short revisit
records. Files are written by Spark's own writer, so any file system that Spark can write
to works and a retried task leaves no half-written file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers of skippable frames: the one that holds a dictionary, and any other.
DICTIONARY_FRAME, PLAIN_FRAME = 0x184D2A5D, 0x184D2A50
#: Spark's text writer ends each row with a newline; this frame header takes it as its one byte.
NEWLINE_FRAME = struct.pack("<II", PLAIN_FRAME, 1)
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_RECORDS = 400
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, revisit: bool, date: str) -> bytes:
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: <urn:page:{page_id}>")
    if url is not None:
        clean = "".join(c if c > " " and c != "%" and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
        head.append(f"WARC-Target-URI: {clean}")
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(pages: DataFrame, date: str, records: int = DICTIONARY_RECORDS) -> bytes:
    """A Zstandard dictionary from `records` archived records, chosen by hash; b'' without pages."""
    sample = pages.select("page_id", "url", "html").orderBy(F.xxhash64("page_id", "url"), "page_id").limit(records).collect()
    texts = [_record(r.page_id, r.url, r.html, None, False, date) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: the records themselves serve
        return b"".join(texts)[-DICTIONARY_BYTES:]


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Archive pages(page_id, url, html) as WARC files in the new folder `path`.

    Of rows with equal html (null counts as empty), the one with the smallest page_id is a
    response and the others revisit it; repeated rows of that id are all responses. A null
    page_id is larger than any other. Extra columns are ignored; an empty table gives files
    without records.
    """
    dictionary = build_dictionary(pages, date)
    digest = F.unhex(F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")))
    rows = pages.select("page_id", "url", "html", digest.alias("_digest"))
    repeated = (
        rows.groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    )
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    marked = rows.join(repeated, "_digest", "left").select("page_id", "url", "html", "_first", revisit.alias("_revisit"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        if dictionary:
            frame = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary + NEWLINE_FRAME
            yield pa.RecordBatch.from_pydict({"frame": pa.array([frame], pa.binary())})
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                frames = [
                    compressor.compress(_record(*row, date)) + NEWLINE_FRAME
                    for row in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns), strict=True)
                ]
                yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    frames = marked.mapInArrow(archive, "frame binary")
    writer = frames.select(F.col("frame").cast("string").alias("value")).write
    writer.option("compression", "none").option("maxRecordsPerFile", 0).option("lineSep", "\n").text(path)


def _dictionary_of(content: bytes) -> bytes:
    if len(content) >= 8:
        magic, size = struct.unpack_from("<II", content)
        if magic == DICTIONARY_FRAME:
            return content[8 : 8 + size]
    return b""


def _records_of(content: bytes) -> Iterator[tuple]:
    """Records of one archive file, decompressed as a stream."""
    dictionary = _dictionary_of(content)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    raw = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(content, read_across_frames=True)
    stream = io.BufferedReader(raw, 1 << 20)
    while stream.readline():  # the version line
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = head["WARC-Type"]
        page = lambda name: int(head[name][len("<urn:page:") : -1]) if name in head else None
        if kind == "revisit":
            size, digest, payload = int(http.rpartition(b"Content-Length: ")[2]), head["WARC-Payload-Digest"].partition(":")[2], None
        else:
            size, digest = len(payload), payload_digest(payload)
        url = head.get("WARC-Target-URI")
        yield page("WARC-Record-ID"), url and _unquoted(url), kind, page("WARC-Refers-To"), size, digest, payload


def _unquoted(url: str) -> str:
    from urllib.parse import unquote

    return unquote(url)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in `path`: RECORD_SCHEMA, payload null for revisits.

    Size and digest of a response are measured on the payload read; a revisit has those of its
    headers. payloads=False leaves the payload column out.
    """
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.removesuffix(", payload binary")
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = [types[field.split()[1]] for field in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))[: len(names)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in _records_of(content.as_py()):
                    rows.append(record)
                    if len(rows) == 256:
                        yield out(rows)
                        rows = []
                if rows:
                    yield out(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, schema)
