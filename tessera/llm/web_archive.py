"""Web archives (WARC 1.1) written from and read into tables, without holding a record's file form whole.

A payload over ``CHUNK_BYTES`` is written as a segmented record: rows of record id and chunk number,
each a WARC record of its own (the first of the record's type, the others ``continuation``). Reading
brings a record's chunks together in order and updates one digest chunk by chunk.

Pages with equal payloads are stored once; the others are ``revisit`` records that refer to it.
Archives are written and read by Spark's text source, so they may lie in any store it knows. A chunk
never holds the line that begins a record, so records can be told apart by that line alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_scan import filled
from tessera.session import scratch_path

CHUNK_BYTES = 1 << 20
VERSION = b"WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest_text(digest: bytes) -> str:
    """Bare upper-case base32, as archives write digests."""
    return base64.b32encode(digest).decode()


def chunks(payload: bytes, size: int = CHUNK_BYTES) -> Iterator[memoryview]:
    """Parts of ``payload`` of at most ``size`` bytes, cut between characters, and inside every
    occurrence of the line that begins a record. An empty payload is one empty part."""
    view, start = memoryview(payload), 0
    while start < len(payload) or start == 0:
        stop = min(len(payload), start + size)
        while stop < len(payload) and payload[stop] & 0xC0 == 0x80:
            stop -= 1
        line = payload.find(VERSION, start, min(len(payload), stop + len(VERSION)))
        if line >= 0:
            stop = min(stop, line + 4)
        yield view[start:stop]
        if stop == len(payload):
            return
        start = stop


def _header(**fields) -> str:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return VERSION.decode() + "\r\n".join(lines) + END


def _record_chunks(page_id, url, payload: bytes, digest: str, refers_to, run: str, date: str, size: int) -> Iterator[tuple[str, int, str]]:
    """``(record id, chunk number, record text)`` of one page. ``run`` tells a segmented record from
    others of the same id."""
    name = f"urn:page:{'' if page_id is None else page_id}"
    common = {"WARC_Date": date, "WARC_Target_URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None}
    whole = {"WARC_Payload_Digest": f"sha1:{digest}", "Payload_Length": len(payload), "Content_Type": "application/http; msgtype=response"}
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        own = {"WARC_Type": "revisit", "WARC_Record_ID": f"<{name}>", "WARC_Refers_To": f"<urn:page:{refers_to}>", "WARC_Profile": profile}
        yield name, 1, _header(**own, **common, **whole, Content_Length=len(HTTP)) + HTTP.decode()
        return
    parts = chunks(payload, size)
    number, part = 1, next(parts)
    while part is not None:
        following = next(parts, None)
        body = b"".join([HTTP if number == 1 else b"", part])
        own = {"WARC_Type": "response", "WARC_Record_ID": f"<{name}>", **whole}
        if number > 1:
            own = {"WARC_Type": "continuation", "WARC_Record_ID": f"<{name}:{run}:{number}>", "WARC_Segment_Origin_ID": f"<{name}>"}
            if following is None:
                own["WARC_Segment_Total_Length"] = len(HTTP) + len(payload)
        if number > 1 or following is not None:
            own |= {"WARC_Segment_Number": number, "Segment_Run": run, "WARC_Block_Digest": f"sha1:{digest_text(hashlib.sha1(body).digest())}"}
        yield name, number, _header(**own, **common, Content_Length=len(body)) + body.decode()
        number, part = number + 1, following


def record_table(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``record_id, chunk, record``: the archive form of ``pages`` (``page_id, url, html``) in rows.

    Of pages with equal payloads, that with the largest ``page_id`` is the response and the others
    revisit it. A null ``html`` is an empty payload. Rows that repeat the largest ``page_id`` and its
    payload are responses too. A page without an id is a response unless a page with one is equal.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only pages that revisit another are joined to the payloads; these rows are few and small.
    copies = pages.select("page_id", "digest").distinct().checkpoint()
    largest = copies.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    revisits = copies.join(largest, "digest").where("NOT page_id <=> refers_to")
    same = (F.col("p.digest") == F.col("r.digest")) & F.col("p.page_id").eqNullSafe(F.col("r.page_id"))
    rows = pages.alias("p").join(revisits.alias("r"), same, "left").select("p.page_id", "url", "html", "p.digest", "refers_to")

    def records(batches):
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (c[i].as_py() for c in batch.columns)
                n += 1
                yield from _record_chunks(page_id, url, html.encode(), digest_text(bytes.fromhex(digest)), refers_to, f"{task}-{n}", date, chunk_bytes)

    def run(batches):
        return _batches(records(batches), CHUNKS)

    return rows.mapInArrow(run, "record_id string, chunk int, record string")


CHUNKS = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("record", pa.string())])


def write_archives(records: DataFrame, path: str) -> None:
    """Write the rows of :func:`record_table` as compressed archives into the new folder ``path``."""
    records.select("record").write.option("lineSep", END).option("compression", "gzip").text(path)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of a few chunks each; the last column is the one that may be large."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or "")
        if size > 4 * CHUNK_BYTES:
            yield filled(schema, **dict(zip(schema.names, zip(*held, strict=True), strict=True)))
            held, size = [], 0
    if held:
        yield filled(schema, **dict(zip(schema.names, zip(*held, strict=True), strict=True)))


PARTS = pa.schema(
    [
        ("record_id", pa.string()),
        ("run", pa.string()),
        ("chunk", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("digest", pa.string()),
        ("length", pa.int64()),
        ("payload", pa.binary()),
    ]
)
PARTS_SQL = "record_id string, run string, chunk long, url string, record_type string, refers_to string, digest string, length long, payload binary"


def _parse(text: str) -> tuple:
    """A row of ``PARTS`` from a record without its first line."""
    head, _, body = text.encode().removeprefix(VERSION).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    body = body[: int(fields["Content-Length"])]
    kind = fields["WARC-Type"]
    return (
        fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]).strip("<>"),
        fields.get("Segment-Run"),
        int(fields.get("WARC-Segment-Number", 1)),
        fields.get("WARC-Target-URI"),
        kind,
        fields.get("WARC-Refers-To", "").strip("<>") or None,
        fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
        int(fields["Payload-Length"]) if "Payload-Length" in fields else None,
        {"revisit": None, "continuation": body}.get(kind, body.partition(b"\r\n\r\n")[2]),
    )


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives under ``path``, continuations included:
    ``record_id, run, chunk, url, record_type, refers_to, digest, length, payload``."""
    lines = spark.read.option("lineSep", END + VERSION.decode()).text(path)
    return lines.where("length(value) > 0").mapInArrow(
        lambda batches: _batches((_parse(v.as_py()) for b in batches for v in b.column(0)), PARTS), PARTS_SQL
    )


RECORDS = pa.schema(
    [(name, pa.string()) for name in ("record_id", "url", "record_type", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("intact", pa.bool_())]
)
RECORDS_SQL = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, intact boolean"


def _digests(rows: Iterator[dict]) -> Iterator[dict]:
    """Records from their chunks, which come in order: digest and length grow chunk by chunk."""
    first = digest = size = None

    def record():
        stored = first["record_type"] != "revisit"
        found = (digest_text(digest.digest()), size) if stored else (first["digest"], first["length"])
        own = {name: first[name] for name in ("record_id", "url", "record_type", "refers_to")}
        return own | {"payload_digest": found[0], "payload_bytes": found[1], "intact": found == (first["digest"], first["length"])}

    for row in rows:
        if row["chunk"] == 1:
            if first:
                yield record()
            first, digest, size = row, hashlib.sha1(), 0
        digest.update(row["payload"] or b"")
        size += len(row["payload"] or b"")
    if first:
        yield record()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, url, record_type, refers_to, payload_digest, payload_bytes, intact`` of every
    response and revisit under ``path``.

    Digest and length are computed from the payload as stored, and ``intact`` says whether they equal
    those in the record's header; a revisit has no payload and takes them from there.
    """

    def records(batches):
        for batch in batches:
            names = batch.schema.names
            found = [*_digests(dict(zip(names, (c[i].as_py() for c in batch.columns), strict=True)) for i in range(batch.num_rows))]
            yield pa.RecordBatch.from_pylist(found, RECORDS)

    def segmented(batches):
        rows = (dict(zip(b.schema.names, (c[i].as_py() for c in b.columns), strict=True)) for b in batches for i in range(b.num_rows))
        for record in _digests(rows):
            yield pa.RecordBatch.from_pylist([record], RECORDS)

    parts = read_chunks(spark, path)
    whole = parts.where("run IS NULL").mapInArrow(records, RECORDS_SQL)
    in_order = parts.where("run IS NOT NULL").repartition("record_id", "run").sortWithinPartitions("record_id", "run", "chunk")
    return whole.unionByName(in_order.mapInArrow(segmented, RECORDS_SQL))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and list their records: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to, intact``."""
    path = scratch_path(spark, "archives")
    write_archives(record_table(spark.read.parquet(f"{root}/pages.parquet")), path)
    number = lambda column: F.nullif(F.substring_index(column, ":", -1), F.lit("")).cast("long")
    return read_records(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "intact"
    )
