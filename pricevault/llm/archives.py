"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block that tells how the header lines after it
read; each header line declares the length of the record that follows.  The
converter follows those lengths and makes up what WARC wants besides:
identifiers, timestamps, record types and digests.  Records whose payload another
one has too become revisits of it.

Archives are read as whole files, so keep each at a size that fits a task; they
are unpacked as a stream, one record at a time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of the header lines of each version; the length is always last.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORDS = "record_id string, record_type string, date string, uri string, ip string, content_type string, head binary, payload binary, payload_digest string, payload_bytes bigint, refers_to string, fault string"
ARROW = pa.schema([(n, {"binary": pa.binary(), "bigint": pa.int64()}.get(t, pa.string())) for n, t in (c.split() for c in RECORDS.split(", "))])
BYTES_AT_ONCE = 1 << 23
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Status line and headers with the blank line, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head + gap, payload) if gap else (block, b"")


def header_fields(text: str, fields: tuple[str, ...]) -> dict[str, str] | None:
    """The fields of an ARC header line, or None if it is not one."""
    found = dict(zip(fields, parts := text.rsplit(" ", len(fields) - 1)))
    whole = len(parts) == len(fields) and ":" in parts[0] and found["date"].isdecimal() and found["length"].isdecimal()
    return found if whole else None


def arc_records(file: BinaryIO, name: str) -> Iterator[dict]:
    """Records of an ARC file; a version block in its midst, as in joined files, counts from there on.

    Damage is told in `fault`: 'truncated' if the file ends before the declared length,
    'version' for a version block of an unknown version, after which lines read as before it,
    and 'header' for a record of type unreadable.  That has as its payload all lines from one that is no
    header up to the next header.  Headers have a date and a length in digits."""
    fields, place, unread = ARC_FIELDS["1"], 0, []

    def record(kind: str, found: dict, block: bytes, fault: str | None) -> dict:
        nonlocal place
        place += 1
        head, payload = split_http(block)
        day = found["date"].ljust(14, "0")
        return {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place - 1}')}",
            "record_type": kind,
            "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z" if found["date"] else None,
            "uri": found["url"],
            "ip": found["ip"],
            "content_type": "application/http;msgtype=response" if head else found["type"],
            "head": head,
            "payload": payload,
            "payload_digest": digest(payload),
            "payload_bytes": len(payload),
            "refers_to": None,
            "fault": fault,
        }

    def unreadable() -> Iterator[dict]:
        if unread:
            yield record("unreadable", dict.fromkeys(ARC_FIELDS["1"]) | {"date": ""}, b"".join(unread), "header")
            unread.clear()

    while line := file.readline():
        if not line.strip() and not unread:
            continue
        text = line.decode("utf-8", "replace").strip()
        about = text.startswith("filedesc:")
        found = header_fields(text, ARC_FIELDS["1"] if about else fields)
        if found is None:
            unread.append(line)
            continue
        yield from unreadable()
        length = int(found["length"])
        block = file.read(length)
        fault = "truncated" if len(block) < length else None
        if about:
            version = block.split(None, 1)[0].decode("utf-8", "replace") if block.strip() else ""
            fault = fault or (None if version in ARC_FIELDS else "version")
            fields = ARC_FIELDS.get(version, fields)
        yield record("warcinfo" if about else "response" if block.startswith(b"HTTP/") else "resource", found, block, fault)
    yield from unreadable()


def warc_records(file: BinaryIO, name: str) -> Iterator[dict]:
    """Records of a WARC file.  A revisit has no payload; its digest is the declared one."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = split_http(file.read(int(fields["content-length"])))
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "date": fields["warc-date"],
            "uri": fields.get("warc-target-uri"),
            "ip": fields.get("warc-ip-address"),
            "content_type": fields.get("content-type"),
            "head": head,
            "payload": None if revisit else payload,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
            "payload_bytes": None if revisit else len(payload),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "fault": "truncated" if "warc-truncated" in fields else None,
        }


def _read(spark: SparkSession, path: str, parse) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for name, content in zip(*batch.columns):
                data = io.BytesIO(content.as_buffer())
                packed = data.getbuffer()[:2] == b"\x1f\x8b"
                for record in parse(io.BufferedReader(gzip.GzipFile(fileobj=data)) if packed else data, name.as_py()):
                    rows.append(record)
                    size += len(record["head"]) + len(record["payload"] or b"")
                    if size > BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORDS)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files in a folder, with what WARC asks for."""
    return _read(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, warc_records)


def mark_revisits(records: DataFrame, rank: Column, least_bytes: int = 0) -> DataFrame:
    """Of response records with equal payloads, all but the one of highest rank
    become revisits of it.  Payloads of fewer than least_bytes bytes, and damaged
    records, don't count."""
    ranked = records.withColumn("rank_", rank)
    counts = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes) & F.col("fault").isNull()
    best = F.max(F.struct("rank_", "record_id")).alias("best_")
    groups = ranked.where(counts).groupBy("payload_digest", "payload_bytes").agg(best, F.count("*").alias("n_")).where("n_ > 1").select("payload_digest", "payload_bytes", F.col("best_.record_id").alias("kept_"))
    revisit = counts & F.col("kept_").isNotNull() & (F.col("record_id") != F.col("kept_"))
    return (
        records.join(groups, ["payload_digest", "payload_bytes"], "left")
        .withColumn("refers_to", F.when(revisit, F.col("kept_")))
        .withColumn("record_type", F.when(F.col("refers_to").isNotNull(), F.lit("revisit")).otherwise(F.col("record_type")))
        .select(*records.columns)
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write gzipped WARC 1.1 files, one per task.  Revisits keep their headers only;
    truncated records say so, and unreadable ones are left out."""
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("uri"))),
        line("WARC-IP-Address", F.when(F.col("record_type") != "warcinfo", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        line("WARC-Refers-To", F.when(revisit, F.format_string("<%s>", "refers_to"))),
        line("WARC-Truncated", F.when(F.col("fault") == "truncated", F.lit("unspecified"))),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Two line breaks end a record, which is how the text writer ends its rows.
    records.where("record_type != 'unreadable'").select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
