"""Web archives: what is read back equals what was written."""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from prudentia.llm import warc


@pytest.mark.parametrize("archive_bytes", [2000, warc.ARCHIVE_BYTES])
def test_archives_give_back_all_pages(spark, scratch, texts, archive_bytes):
    rows = [(i, None if i == 3 else f"http://a.example/ü {i}\r\nx", t, "old") for i, t in enumerate([*texts, *texts[4:8], "WARC/1.1\r\n\r\n", *(f"<p>{i * i}</p>" * i for i in range(60))])]
    rows += [rows[-1], (None, "http://b.example/", texts[5], "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    warc.write_archives(pages.repartition(3), f"{scratch}/archives", archive_bytes=archive_bytes)
    got = warc.read_archives(spark, f"{scratch}/archives").collect()
    largest: dict = {}
    for i, _, text, _ in rows:
        largest[text or ""] = max(largest.get(text or "", -1), -1 if i is None else i)
    expected = []
    for i, _, text, _ in rows:
        payload, first = (text or "").encode(), largest[text or ""]
        kept = i == first
        expected.append((None if i is None else str(i), "response" if kept else "revisit", len(payload), b32encode(sha1(payload).digest()).decode(), None if kept else str(first), payload if kept else None))
    key = lambda r: (r[0] or "", r[1])
    assert sorted([(r.record_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got], key=key) == sorted(expected, key=key)
    assert {r.url for r in got if r.record_id in ("1", "3")} == {"http://a.example/%C3%BC%201%0D%0Ax", None}


def test_small_payloads_are_never_shared(spark):
    pages = spark.createDataFrame([(1, b"ab"), (2, b"ab"), (3, b"abc"), (4, b"abc")], "page long, payload binary")
    assert {r.page: r.refers_to for r in warc.with_first_copies(pages, least_bytes=3).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_archives_of_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    assert warc.read_archives(spark, f"{scratch}/archives").count() == 0


def test_dictionary_leads_each_archive(spark, scratch):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.concat(F.lit("<html><body class='main'>"), F.sha2(F.col("id").cast("string"), 256)).alias("html"))
    warc.write_archives(pages, f"{scratch}/archives")
    heads = spark.read.format("binaryFile").load(f"{scratch}/archives").select(F.hex(F.substring("content", 1, 4)).alias("h")).distinct().collect()
    assert [h.h for h in heads] == ["5D2A4D18"]
