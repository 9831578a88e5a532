"""Web archives in which every record is compressed by itself, with a dictionary made for them.

A dictionary is built from some of the records. Each archive holds it in a
leading frame that other readers skip, followed by one Zstandard frame per WARC
record. Payloads that occur more than once are stored once: the other records
revisit the one that holds them.

Spark's text writer puts each archive into a file of its own, on any storage that
Spark can reach, and ends it with ``END_FRAME``, a frame without content.
"""

from __future__ import annotations

import io
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.tables import read, saved
from prudentia.sources.store import new_output_dir
from prudentia.sources.tables import counted_broadcast

#: Compressed size at which an archive is closed.
ARCHIVE_BYTES = 64 * 1024 * 1024
#: The dictionary is built from about this many records, of each payload its first characters.
SAMPLE_RECORDS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 8192, 64 * 1024
#: Starts the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: A frame of the kind that readers skip, with no bytes in it.
END_FRAME = "P*M\x18\0\0\0\0"
#: Payload bytes that a reader hands on at once.
BATCH_BYTES = 16 * 1024 * 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, url string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _urn(page: object) -> str:
    return f"<urn:page:{quote(str(page), safe='') if page is not None else ''}>"


def _page(urn: str | None) -> str | None:
    return unquote(urn[len("<urn:page:") : -1]) or None if urn else None


def _record(page: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A response with its payload, or a revisit that keeps only the HTTP headers."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def record_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary built from up to about ``SAMPLE_RECORDS`` records of ``pages``; empty if they are too few for one."""
    every = pages.count() // SAMPLE_RECORDS + 1
    some = pages.filter(F.pmod(F.xxhash64("page"), F.lit(every)) == 0).select("page", "url", F.substring("payload", 1, SAMPLE_CHARS).alias("payload"))
    samples = [_record(r.page, r.url, bytes(r.payload), None, date) for r in some.limit(2 * SAMPLE_RECORDS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads, the largest id, on all but that page.

    Payloads of fewer than ``least_bytes`` are never shared. Rows that repeat the
    largest id are no copies of it. A page without an id refers to one that has one.
    """
    digest = F.sha2("payload", 256)
    groups = pages.filter(F.octet_length("payload") >= least_bytes).groupBy(digest.alias("digest")).agg(F.max("page").alias("kept"), F.count(F.lit(1)).alias("n"))
    repeated = counted_broadcast(saved(groups.filter(F.col("n") > 1).select("digest", "kept")))
    found = pages.withColumn("digest", digest).join(repeated, "digest", "left")
    return found.select(*pages.columns, F.when(~F.col("page").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` to archives in the new folder ``path``.

    A null payload is empty, and a null url is left out. Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    dictionary = record_dictionary(rows, date)
    head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        archive = io.BytesIO()
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page", "url", "payload", "refers_to")), strict=True):
                archive.write(compressor.compress(_record(*(v.as_py() for v in row), date)) if archive.tell() else head + compressor.compress(_record(*(v.as_py() for v in row), date)))
                if archive.tell() >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([archive.getvalue()], pa.binary())], ["archive"])
                    archive = io.BytesIO()
        if archive.tell():
            yield pa.RecordBatch.from_arrays([pa.array([archive.getvalue()], pa.binary())], ["archive"])

    whole = with_first_copies(rows, least_bytes).mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    whole.write.option("lineSep", END_FRAME).option("maxRecordsPerFile", 1).text(path)


def _records(archive: bytes) -> Iterator[tuple]:
    """The records of an archive; a payload that doesn't match its digest is an error."""
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if magic == DICTIONARY_FRAME else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True))
    while stream.readline():
        headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        http, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and _digest(payload) != digest:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
        length = int(http.rpartition(b"Content-Length: ")[2])
        yield _page(headers["WARC-Record-ID"]), kind, headers.get("WARC-Target-URI"), length, digest, _page(headers.get("WARC-Refers-To")), payload if kind == "response" else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``; revisits have no payload. Without ``payloads`` that column is null."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in _records(archive.as_py()):
                    rows.append(record if payloads else (*record[:-1], None))
                    size += len(rows[-1][-1] or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list what the archives say about each."""
    pages, path = read(spark, root, "pages"), new_output_dir(spark, "web-archives")
    write_archives(pages, path)
    page = pages.schema["page_id"].dataType
    return read_archives(spark, path, payloads=False).select(F.col("record_id").cast(page).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(page).alias("refers_to"))
