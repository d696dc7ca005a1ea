"""Web captures as WARC files, and WARC files as one nested row per capture.

A capture is written as three records: the response (or, if another capture has
the same payload, a revisit that refers to it), the request, and metadata.  The
latter two name the first in ``WARC-Concurrent-To``.  Reading finds all records
in the files and joins them through that field.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.files import read_files, write_bytes
from stratum.session import fresh_location

RECORD_SCHEMA = (
    "type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "http_head string, payload_bytes long, payload_digest string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as upper-case base32, 32 characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, fields: list[tuple[str, Column]], block: Column) -> Column:
    """Bytes of one record without the two line breaks that end it; null fields are left out."""
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Type: {kind}"),
        *(F.concat(F.lit(f"{name}: "), value) for name, value in fields),
        F.concat(F.lit("Content-Length: "), F.length(block).cast("string")),
    )
    return F.concat(F.encode(F.concat(head, F.lit("\r\n\r\n")), "UTF-8"), block)


def write_captures(captures: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write captures as gzipped WARC files below ``path``.

    ``captures`` has ``id`` (integer), ``uri`` and ``payload`` (binary).  Of
    captures with equal payloads of at least ``min_revisit_bytes``, that with the
    largest id is written as response and the others as revisits without the
    payload.  A null payload is empty, a null address is left out, and white
    space in addresses is removed.  Captures with a null id are left out; rows
    that repeat id and payload are read back as one.
    """
    payload = F.coalesce("payload", F.lit(b"").cast("binary"))
    rows = captures.where("id IS NOT NULL").select("id", F.regexp_replace("uri", r"\s+", "").alias("uri"), payload.alias("payload"))
    named = rows.select("id", base32_sha1(F.col("payload")).alias("digest"), F.length("payload").alias("size"), F.xxhash64("payload").alias("mark"))
    same = ("digest", "size", "mark")
    latest = named.where(F.col("size") >= min_revisit_bytes).groupBy(*same).agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
    revisits = (
        named.join(latest.where("n > 1"), list(same))
        .where("id != original")
        .select(F.col("id").alias("id"), "digest", "original")
        .distinct()
    )
    # Only the ids of revisits meet the payloads, so equal payloads never gather in one task.
    ready = rows.withColumn("digest", base32_sha1(F.col("payload"))).join(revisits, ["id", "digest"], "left")

    def record_id(kind: str, key: Column, digest: Column) -> Column:
        name = F.md5(F.concat_ws(" ", F.lit(kind), key.cast("string"), digest))
        cuts = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(name, a, n) for a, n in cuts)), F.lit(">"))

    main = record_id("capture", F.col("id"), F.col("digest"))
    shared = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("uri"))]
    http = F.encode(
        F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
            F.length("payload").cast("string"), F.lit("\r\n\r\n"),
        ), "UTF-8",
    )
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    response = _record("response", [("WARC-Record-ID", main), *shared, digest, ("Content-Type", F.lit("application/http; msgtype=response"))], F.concat(http, F.col("payload")))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    revisit = _record(
        "revisit",
        [("WARC-Record-ID", main), *shared, digest, ("WARC-Profile", F.lit(profile)), ("WARC-Refers-To", record_id("capture", F.col("original"), F.col("digest"))), ("Content-Type", F.lit("application/http; msgtype=response"))],
        http,
    )
    asked = F.encode(F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")), "UTF-8")
    request = _record("request", [("WARC-Record-ID", record_id("request", F.col("id"), F.col("digest"))), *shared, ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/http; msgtype=request"))], asked)
    facts = F.encode(F.concat_ws("\r\n", F.concat(F.lit("captureId: "), F.col("id").cast("string")), F.concat(F.lit("originalCaptureId: "), F.col("original").cast("string")), F.lit("")), "UTF-8")
    metadata = _record("metadata", [("WARC-Record-ID", record_id("metadata", F.col("id"), F.col("digest"))), *shared, ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/warc-fields"))], facts)
    end = F.lit(b"\r\n\r\n")
    records = F.concat(F.when(F.col("original").isNull(), response).otherwise(revisit), end, request, end, metadata)
    write_bytes(ready.select(records.alias("records")), "records", path, ending="\r\n\r\n", compression="gzip")


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, gzipped or not; payloads are those of HTTP blocks, or whole blocks."""
    data = memoryview(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content)
    at = 0
    while at < len(data):
        end = bytes(data[at : at + 65536]).find(b"\r\n\r\n")
        lines = bytes(data[at : at + end]).decode("utf-8").split("\r\n")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        start = at + end + 4
        at = start + int(fields["content-length"])
        block = data[start:at]
        at += 4
        head = b""
        if fields.get("content-type", "").startswith("application/http"):
            head = bytes(block[: bytes(block[:65536]).find(b"\r\n\r\n")])
            block = block[len(head) + 4 :]
        yield {
            "type": fields["warc-type"], "record_id": fields["warc-record-id"], "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "http_head": head.decode("utf-8", "replace") or None, "digest": fields.get("warc-payload-digest"), "payload": block,
        }


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files below ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload.  They are
    taken from the payload itself; for a revisit, which has none, from its HTTP
    header and its digest field.  Without ``with_payload`` responses' payloads
    are read and digested but not returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema(
            [(n, pa.string()) for n in ("type", "record_id", "concurrent_to", "refers_to", "target_uri", "date", "http_head")]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    payload, told = record.pop("payload"), record.pop("digest")
                    if record["type"] == "revisit":
                        sizes = [x.split(":")[1] for x in record["http_head"].split("\r\n") if x.lower().startswith("content-length:")]
                        record |= {"payload_bytes": int(sizes[0]), "payload_digest": told.removeprefix("sha1:")}
                    else:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        record |= {"payload_bytes": len(payload), "payload_digest": digest}
                    if with_payload or record["type"] == "metadata":
                        record["payload"] = bytes(payload)
                        held += len(payload)
                    rows.append(record)
                    if len(rows) >= 5000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return read_files(spark, path).select("content").mapInArrow(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit record, with the request and metadata records made for it.

    Records are joined through ``concurrent_to``.  Of several records of a kind
    for one capture, or of repeated ones, that with the smallest record id is
    taken; a missing one is null.  Requests and metadata without a capture are
    left out.
    """
    captures = records.where(F.col("type").isin("response", "revisit")).dropDuplicates(["record_id"])
    for kind in ("request", "metadata"):
        found = (
            records.where(F.col("type") == kind)
            .groupBy(F.col("concurrent_to").alias("record_id"))
            .agg(F.min_by(F.struct("record_id", "date", "http_head", "payload"), "record_id").alias(kind))
        )
        captures = captures.join(found, "record_id", "left")
    return captures.drop("concurrent_to")


def archived_page_digests(pages: DataFrame) -> DataFrame:
    """Write pages as an archive, read it back and describe each page's payload."""
    spark = pages.sparkSession
    path = fresh_location(spark, "web-archive")
    write_captures(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")), path)
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    facts = F.decode("metadata.payload", "UTF-8")

    def number(name: str) -> Column:
        return F.nullif(F.regexp_extract(facts, rf"(?m)^{name}: (-?\d+)", 1), F.lit("")).cast("long")

    return captures.select(
        number("captureId").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), number("originalCaptureId").alias("refers_to"),
        "target_uri",
    )
