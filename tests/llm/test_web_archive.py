"""Web archives: exact round trips. All pages are made up."""

from __future__ import annotations

import base64
import hashlib

from tessera.llm.web_archive import VERSION, chunks, read_chunks, read_records, record_table, write_archives
from tessera.session import scratch_path

SCHEMA = "page_id long, url string, html string, digest int"


def test_chunks_join_to_the_payload_and_never_hold_a_record_line():
    payload = ("é" * 101 + VERSION.decode() * 3 + "x\r\n\r\n").encode()
    for size in (4, 7, 64, 1000):
        parts = [bytes(p) for p in chunks(payload, size)]
        assert b"".join(parts) == payload and all(VERSION not in p and p.decode() is not None for p in parts)
    assert [bytes(p) for p in chunks(b"", 5)] == [b""]


def test_round_trip(spark):
    long = "<p>日本 text</p>\r\n\r\n" * 3000
    pages = [
        (1, "http://a.example/x y?q=é", "<p>same</p>", 0),
        (9, None, "<p>same</p>", 0),
        (4, "u", "<p>same</p>", 0),
        (5, "u", None, 0),
        (6, "u", "", 0),
        (7, "u", long, 0),
        (7, "u", long, 0),
        (7, "u", long + "!", 0),
        (8, "u", long, 0),
        (10, "u", f"{VERSION.decode()}Content-Length: 3\r\n\r\nabc\r\n\r\n{VERSION.decode()}", 0),
        (None, "u", "<p>no id</p>", 0),
        (11, "u", "\r\n\r\n", None),
    ]
    path = scratch_path(spark, "test-archives")
    write_archives(record_table(spark.createDataFrame(pages, SCHEMA).repartition(3), chunk_bytes=5000), path)
    largest = {}
    for page_id, _, html, _ in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html, _ in pages:
        data, top = (html or "").encode(), largest[html or ""]
        revisit = page_id != top and top >= 0
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers_to = f"urn:page:{top}" if revisit else None
        expected.append((f"urn:page:{'' if page_id is None else page_id}", "revisit" if revisit else "response", refers_to, digest, len(data), True))
    got = read_records(spark, path).select("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "intact").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    stored = [r for r in read_chunks(spark, path).where("record_id = 'urn:page:10'").orderBy("chunk").collect()]
    assert b"".join(r.payload for r in stored).decode() == pages[9][2]


def test_no_pages(spark):
    path = scratch_path(spark, "test-archives")
    write_archives(record_table(spark.createDataFrame([], SCHEMA)), path)
    assert read_records(spark, path).count() == 0
