"""Web archives: write pages as WARC records and put segmented, chunked records together again."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table
from .frames import map_batches, staged

#: Bytes of a record's block; a longer one goes on in continuation records.
SEGMENT_BYTES = 1 << 15
#: Bytes of a chunk in chunked transfer framing.
CHUNK_BYTES = 1 << 13
#: Payloads of at least so many bytes are stored once; later pages with the same one refer to it.
REVISIT_BYTES = 0

_END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunk_payload(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    pieces = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP message, without chunked framing if it has that; None if the message is broken."""
    head, found, body = block.partition(_END)
    if not found:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    pieces, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            return None
        try:
            size = int(body[at:line].split(b";")[0].strip(), 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(pieces)
        at = line + 2
        if size < 0 or body[at + size : at + size + 2] != b"\r\n":
            return None
        pieces.append(body[at : at + size])
        at += size + 2


def _header(fields: dict[str, object]) -> bytes:
    return b"WARC/1.1\r\n" + b"".join(f"{k}: {v}\r\n".encode() for k, v in fields.items() if v is not None) + b"\r\n"


def page_records(name: str, key: str | None, url: str | None, payload: bytes, refers_to: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the two line ends behind each: a revisit, or a response and what continues it."""
    common = {
        "WARC-Type": "revisit" if refers_to is not None else "response", "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": "2026-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-Key": None if key is None else quote(key), "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        block = _HTTP.replace(b"Transfer-Encoding: chunked\r\n", b"")
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _header(common | {"WARC-Profile": profile, "Refers-To-Page": quote(refers_to), "Content-Length": len(block)}) + block
        return
    block = _HTTP + chunk_payload(payload)
    pieces = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(pieces) == 1:
        yield _header(common | {"Content-Length": len(block)}) + block
        return
    yield _header(common | {"WARC-Segment-Number": 1, "Content-Length": len(pieces[0])}) + pieces[0]
    for i, piece in enumerate(pieces[1:], 2):
        fields = {
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{name}:{i}>", "WARC-Date": common["WARC-Date"], "WARC-Segment-Origin-ID": common["WARC-Record-ID"],
            "WARC-Segment-Number": i, "WARC-Segment-Total-Length": len(block) if i == len(pieces) else None, "Content-Length": len(piece),
        }
        yield _header(fields) + piece


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one response or revisit for each page to gzip-compressed WARC files in the new folder ``path``.

    Of pages with equal payloads the one with the smallest key is the response that the
    others refer to. A null payload is empty; null keys and addresses are left out of the
    record. Repeated rows get a record each.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("sha"))
    same = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("sha").agg(F.min("key").alias("origin"), F.count("*").alias("n"))
    # Only payloads that occur again; its size decides how Spark joins it.
    again = staged(same.where("n > 1 and origin is not null").drop("n"), "repeated-payloads")
    refers = F.when(F.coalesce(F.col("key") > F.col("origin"), F.lit(True)), F.col("origin"))
    rows = rows.join(again, "sha", "left").select(F.col("key").cast("string").alias("key"), "url", "payload", refers.cast("string").alias("refers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, len(batch), 256):
                records = []
                for row in batch.slice(first, 256).to_pylist():
                    records += page_records(str(number), row["key"], row["url"], row["payload"], row["refers"], segment_bytes)
                    number += 1
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The writer puts the two line ends that close a record behind each row.
    records = map_batches(rows, run, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


_RECORD = pa.schema([
    ("name", pa.string()), ("kind", pa.string()), ("key", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
    ("segment", pa.int64()), ("total", pa.int64()), ("block", pa.binary()),
])


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an uncompressed archive. A record without a valid length ends it."""
    at = 0
    while (end := data.find(_END, at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        length = fields.get("content-length", "")
        if not lines[0].startswith("WARC/") or not length.isdecimal():
            return
        number = lambda name: int(fields[name]) if fields.get(name, "").isdecimal() else None
        text = lambda name: unquote(fields[name]) if name in fields else None
        first = end + len(_END)
        yield {
            "name": fields.get("warc-segment-origin-id", fields.get("warc-record-id")), "kind": fields.get("warc-type"), "key": text("page-key"),
            "refers_to": text("refers-to-page"), "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "segment": number("warc-segment-number"), "total": number("warc-segment-total-length"), "block": data[first : first + int(length)],
        }
        at = first + int(length) + len(_END)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zlib

    for batch in batches:
        for content in batch.column(0):
            data, pieces = content.as_py(), []
            while data:  # archives may have a gzip member for each record
                member = zlib.decompressobj(31)
                pieces.append(member.decompress(data))
                data = member.unused_data
            rows: list[dict] = []
            for row in parse_records(b"".join(pieces)):
                rows.append(row)
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit in the gzip-compressed WARC files of folder ``path``.

    Continuation records are grouped by the record that they continue and joined in the
    order of their segment numbers. A response is ``whole`` if its segments run from 1
    without a gap and add up to the total length that the last one names, and if its payload,
    freed of chunked framing, has the digest of its header. ``payload`` is null if framing is broken.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = map_batches(files, _read_files, "name string, kind string, key string, refers_to string, digest string, segment long, total long, block binary")
    single = records.where("segment is null").select("kind", "key", "refers_to", "digest", "block", F.lit(True).alias("whole"))
    parts = records.where("segment is not null").groupBy("name").agg(
        *(F.max(c).alias(c) for c in ("key", "refers_to", "total")), F.max(F.when(F.col("segment") == 1, F.col("kind"))).alias("kind"),
        F.max(F.when(F.col("segment") == 1, F.col("digest"))).alias("digest"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("segments"),
    )
    block = F.expr("aggregate(segments, cast('' as binary), (a, x) -> concat(a, x.block))")
    gapless = F.expr("transform(segments, x -> x.segment) = transform(segments, (x, i) -> cast(i + 1 as bigint))")
    joined = parts.withColumn("block", block).select(
        "kind", "key", "refers_to", "digest", "block", F.coalesce(gapless & (F.octet_length("block") == F.col("total")), F.lit(False)).alias("whole")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                payloads, whole = [], []
                for kind, digest, body, complete in zip(*(part.column(c).to_pylist() for c in ("kind", "digest", "block", "whole"))):
                    payload = None if kind == "revisit" else http_payload(body)
                    payloads.append(payload)
                    whole.append(complete and (kind == "revisit" or payload is not None and payload_digest(payload) == digest))
                names = ["kind", "key", "refers_to", "digest", "payload", "whole"]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(payloads, pa.binary()), pa.array(whole)], names)

    return map_batches(single.union(joined), decode, "kind string, key string, refers_to string, digest string, payload binary, whole boolean")


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archive back and give every page's record.

    A revisit has the size of the payload that it refers to.
    """
    path = work_path(spark, "archive")
    write_archive(read_table(spark, base, "pages"), path)
    records = staged(read_archive(spark, path).select(
        F.col("key").cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"), "whole",
    ), "archive-records")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes")
    # One size per digest that a revisit names.
    sizes = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    return records.where("record_type = 'response'").unionByName(revisits.join(sizes, "payload_digest", "left"))
