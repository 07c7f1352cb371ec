"""WARC archives of crawled pages, written in bounded chunks and read as a stream of them.

A payload over the chunk size becomes several WARC records (the format's segments), so reading never holds a large
record in one piece. Writing holds one whole payload at a time and gives it out in chunks. The reader returns a table of chunks; each row carries the byte count and digest of
the payload up to and with that chunk, so a payload's last row describes it whole. A page whose payload another page
has already is written as a revisit of that page.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.session import shared_dir

CHUNK_BYTES = 1 << 20
GAP = b"\r\n\r\n"
CHUNK_SCHEMA = ("record_id string, url string, record_type string, refers_to string, chunk int, payload binary, "
                "payload_bytes long, payload_digest string, last boolean")


def digest_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _block(*lines: str) -> bytes:
    return "\r\n".join(lines).encode()


def _records(record_id: str, url: str, payload: bytes, refers_to: str | None, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, without the blank lines that end them."""
    name = f"<urn:record:{record_id}>"
    digest = digest_text(hashlib.sha1(payload).digest())
    reply = _block("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}") + GAP
    common = [f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}",
              "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head = _block("WARC/1.1", "WARC-Type: revisit", f"WARC-Record-ID: {name}",
                      f"WARC-Refers-To: <urn:record:{refers_to}>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      *common, f"Content-Length: {len(reply)}")
        yield head + GAP + reply
        return
    start, number = 0, 1
    while start < len(payload) or number == 1:
        stop = min(start + chunk_bytes, len(payload))
        while start < stop < len(payload) and payload[stop] & 0xC0 == 0x80:
            stop -= 1
        part, done = payload[start:stop], stop == len(payload)
        block = reply + part if number == 1 else part
        kind = ["WARC-Type: response", f"WARC-Record-ID: {name}"] if number == 1 else [
            "WARC-Type: continuation", f"WARC-Record-ID: <urn:record:{record_id}:{number}>", f"WARC-Segment-Origin-ID: {name}"]
        segment = [] if number == 1 and done else [f"WARC-Segment-Number: {number}"]
        total = [f"WARC-Segment-Total-Length: {len(reply) + len(payload)}"] if done and number > 1 else []
        yield _block("WARC/1.1", *kind, *common, *segment, *total, f"Content-Length: {len(block)}") + GAP + block
        start, number = stop, number + 1


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a gzipped archive per partition to a new folder at path; one page's records stay together and in order.

    Of the pages with equal payloads of at least least_revisit bytes, that with the smallest id gets the response
    record and the others revisit it. Null payloads and addresses are empty. Rows without an id are always responses;
    rows that repeat an id and a payload are written each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    equal = rows.where(F.octet_length("payload") >= least_revisit).select("digest", "id")
    first = equal.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("other"))
    first = first.where("first != other").select("digest", "first")
    revisits = equal.join(first, "digest").where("id != first").distinct()
    joined = rows.join(revisits, ["id", "digest"], "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", F.col("first").cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, url, payload, refers_to in zip(*batch.columns):
                page = (name.as_py() or "", url.as_py(), payload.as_py().encode(), refers_to.as_py())
                for record in _records(*page, chunk_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["value"])

    lines = joined.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", GAP.decode()).option("compression", "gzip").text(path)


def _fields(block: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in block.decode().split("\r\n"))
    return {name.lower(): value for name, _, value in lines}


def _parts(lines: Iterator[bytes], size: int) -> Iterator[bytes]:
    """The next size bytes of a stream that was cut at blank lines."""
    while True:
        line = next(lines)
        if len(line) >= size:
            yield line
            return
        line += GAP
        yield line[:size]
        if len(line) > size:
            return
        size -= len(line)


def _chunks(lines: Iterator[bytes], keep_payload: bool) -> Iterator[tuple]:
    """Rows of the chunk table from an archive's stream."""
    page, digest, size, chunk = (), hashlib.sha1(), 0, 0
    for head in lines:
        if not head.strip():
            continue
        fields = _fields(head.lstrip())
        parts, kind = _parts(lines, int(fields["content-length"])), fields["warc-type"]
        segment = int(fields.get("warc-segment-number", 0))
        if kind != "continuation":
            reply = _fields(next(parts).removesuffix(GAP))
            page = (_record(fields["warc-record-id"]), fields["warc-target-uri"], kind, _record(fields.get("warc-refers-to")))
            digest, size, chunk = hashlib.sha1(), 0, 0
            if kind == "revisit":
                for _ in parts:
                    pass
                told = fields["warc-payload-digest"].removeprefix("sha1:")
                yield (*page, 0, None, int(reply["content-length"]), told, True)
                continue
        kept = []
        for part in parts:
            digest.update(part)
            size += len(part)
            if keep_payload:
                kept.append(part)
        last = not segment or "warc-segment-total-length" in fields
        yield (*page, chunk, b"".join(kept) if keep_payload else None, size, digest_text(digest.digest()), last)
        chunk += 1


def _record(name: str | None) -> str | None:
    return name and (name.removeprefix("<urn:record:").removesuffix(">") or None)


def read_archives(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """Chunk table of all archives in a folder; keep_payload=False leaves the payload column null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line.as_py() for batch in batches for line in batch.column(0))
        rows, held = [], 0
        for row in _chunks(lines, keep_payload):
            rows.append(row)
            held += 200 + len(row[5] or b"")
            if held > 4 * CHUNK_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    lines = spark.read.option("lineSep", GAP.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(read, CHUNK_SCHEMA)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all crawled pages, read the archives back, and list what each record holds."""
    path = f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    whole = read_archives(spark, path, keep_payload=False).where("last")
    return whole.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))
