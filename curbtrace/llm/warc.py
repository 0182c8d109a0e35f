"""Write web captures as WARC archives and read them back as one row per capture.

A capture is a transaction of three records: the response (or a revisit record, if an equal payload is already stored),
the request and the metadata, which name the first through WARC-Concurrent-To.  In archives of other writers the first can
name the others instead.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtrace.llm.frames import map_arrow, saved, shared_folder, table

#: Payload bytes from which on a repeated payload is stored once.
REVISIT_BYTES = 0
#: Captures in one archive; a reader task holds one archive at a time.
ARCHIVE_CAPTURES = 2000
#: Repeated payloads, of some 60 bytes each, up to which their list is broadcast.
BROADCAST_ROWS = 100_000

_RECORD = "record_id string, kind string, target string, concurrent_to array<string>, refers_to string, payload binary, payload_bytes long, payload_digest string, fields map<string,string>"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each 20 bits of the hash are four digits."""
    hexed = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexed, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, headers: list[Column], block: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.array_join(F.array_compact(F.array(*lines)), "\r\n"), F.lit("\r\n\r\n"), block)


def write_archives(captures: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``captures`` (capture_id, url, body) as WARC files below ``folder``.

    Of captures with equal bodies of ``REVISIT_BYTES`` or more, that with the largest id becomes the response and the
    others revisit it; among equal ids the last row does.  Null bodies are empty, null urls are left out of the records.
    """
    rows = captures.select(F.col("capture_id").cast("long").alias("capture"), F.regexp_replace("url", "[\\r\\n]", " ").alias("url"), F.coalesce("body", F.lit("")).alias("body"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("digest", payload_digest(F.col("body")))
    latest = rows.where(F.octet_length("body") >= REVISIT_BYTES).groupBy("digest").agg(F.max(F.struct("capture", "row")).alias("latest"), F.count("*").alias("n"))
    latest = saved(latest.where("n > 1").drop("n"))
    # Few payloads repeat as a rule; with a short list of them, no body needs to be shuffled.
    rows = rows.join(F.broadcast(latest) if latest.count() <= BROADCAST_ROWS else latest, "digest", "left").withColumn("latest", F.coalesce("latest", F.struct("capture", "row")))
    record_id = lambda part, row: F.concat(F.lit("<urn:capture:"), row.cast("string"), F.lit(f":{part}>"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    own, url = record_id("response", F.col("row")), F.col("url")
    common = lambda part: [field("WARC-Record-ID", record_id(part, F.col("row"))), F.lit(f"WARC-Date: {date}"), field("WARC-Target-URI", url)]
    to = [field("WARC-Concurrent-To", own)]
    digest = [field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))]
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    refers = [field("WARC-Refers-To", record_id("response", F.col("latest.row"))), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    kind = F.lit("Content-Type: application/http; msgtype=")
    response = F.when(F.col("latest.row") == F.col("row"), _record("response", [*common("response"), *digest, F.concat(kind, F.lit("response"))], F.concat(http, "body"))).otherwise(
        _record("revisit", [*common("response"), *digest, *refers, F.concat(kind, F.lit("response"))], http))
    path = F.coalesce(F.regexp_extract(url, "^[a-z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract(url, "^[a-z]+://([^/?#]*)", 1), F.lit(""))
    asked = F.concat(F.lit("GET "), F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.lit("/"), path)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    request = _record("request", [*common("request"), *to, F.concat(kind, F.lit("request"))], asked)
    notes = F.concat(F.lit("capture-id: "), F.coalesce(F.col("capture").cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = _record("metadata", [*common("metadata"), *to, F.lit("Content-Type: application/warc-fields")], notes)
    # One text row per capture; the writer's line end is the blank lines that end a record.
    rows.select(F.concat_ws("\r\n\r\n", response, request, metadata)).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", ARCHIVE_CAPTURES).text(folder)


def _parse(archive: bytes) -> Iterator[tuple]:
    """Fields, concurrent records and block of each record of one archive, plain or gzipped; Content-Length alone decides where a block ends."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        pairs = [(name.strip().lower(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
        fields = dict(pairs)
        block = memoryview(archive)[end + 4 : end + 4 + int(fields["content-length"])]
        at = end + 4 + len(block)
        # The only field that can be repeated.
        yield fields, [value for name, value in pairs if name == "warc-concurrent-to"], block


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files below ``folder``; the payload of HTTP messages comes without their head."""

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        for archive in batch["content"]:
            out = []
            for fields, concurrent, block in _parse(archive.as_py()):
                kind = fields.get("warc-type")
                payload = bytes(block)
                if fields.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(b"\r\n\r\n")[2]
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                out.append((fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), concurrent, fields.get("warc-refers-to"), payload, len(payload), digest, list(fields.items())))
            yield dict(zip(("record_id", "kind", "target", "concurrent_to", "refers_to", "payload", "payload_bytes", "payload_digest", "fields"), map(list, zip(*out, strict=True)) if out else [[]] * 9, strict=True))

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content")
    return map_arrow(files, run, _RECORD)


def transactions(records: DataFrame, bodies: bool = True) -> DataFrame:
    """One nested row per capture: (record_id, target, response, request, metadata).

    The request and metadata records join the response or revisit record that they name in WARC-Concurrent-To, or that
    names them there.
    ``response`` has the record's kind, its payload's size and digest, for revisits the record referred to, and with
    ``bodies`` the payload.  A capture without a request or metadata record has null there; records without a
    stored response are left out.
    """
    own = F.col("kind").isin("response", "revisit")
    only = lambda condition, value: F.first(F.when(condition, value), ignorenulls=True)
    note = F.struct(F.col("record_id"), F.col("payload").cast("string").alias("text"), F.col("fields"))
    response = F.struct("kind", "payload_bytes", "payload_digest", "refers_to", *(["payload"] if bodies else []))
    named = records.where(own).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("named_by"))
    named = saved(named.groupBy("record_id").agg(F.collect_set("named_by").alias("named_by")))
    # Most archives have no such names; with a short list of them, no payload needs to be shuffled.
    records = records.join(F.broadcast(named) if named.count() <= BROADCAST_ROWS else named, "record_id", "left")
    captures = F.array_distinct(F.concat("concurrent_to", F.coalesce("named_by", F.array().cast("array<string>"))))
    whole = records.where("kind in ('response', 'revisit', 'request', 'metadata')").select(
        F.explode(F.when(own, F.array("record_id")).otherwise(captures)).alias("capture"), "kind", F.when(own, F.col("target")).alias("target"),
        F.when(own, response).alias("response"), F.when(~own, note).alias("note"))
    whole = whole.groupBy("capture").agg(F.first("target", ignorenulls=True).alias("target"), F.first("response", ignorenulls=True).alias("response"), *(only(F.col("kind") == k, F.col("note")).alias(k) for k in ("request", "metadata")))
    return whole.where("response is not null").withColumnRenamed("capture", "record_id")


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """The pages table written as archives in the shared folder, read back and assembled."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, root, "pages").select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("body")), folder)
    number = F.regexp_extract("metadata.text", "capture-id: (-?[0-9]+)", 1).try_cast("long")
    found = saved(transactions(read_records(spark, folder), bodies=False).select("record_id", number.alias("page_id"), "response.*"))
    # A revisit record holds no payload; its size and digest are those of the response that it refers to.
    stored = found.where("kind = 'response'").select(F.col("record_id").alias("refers_to"), *(F.col(c).alias(f"stored_{c}") for c in ("page_id", "payload_bytes", "payload_digest")))
    full = lambda c: F.coalesce(f"stored_{c}", c).alias(c)
    return found.join(stored, "refers_to", "left").select("page_id", full("payload_bytes"), full("payload_digest"), F.col("kind").alias("record_type"), F.col("stored_page_id").alias("refers_to"))
