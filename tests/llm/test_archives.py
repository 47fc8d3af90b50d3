"""ARC archives, made up for these tests, parsed, converted to WARC and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os

from pyspark.sql import functions as F

from pricevault.llm import archives

HTTP = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"


def arc(version: int, *blocks: bytes) -> bytes:
    about = f"{version} 0 made-up\n".encode()
    opening = f"filedesc://x.arc 0.0.0.0 20240101000000 text/plain {len(about)}\n".encode() + about + b"\n"
    extra = "200 - - 0 x.arc " if version == 2 else ""
    return opening + b"".join(f"http://a.example/{i} 192.0.2.7 20240102030405 text/html {extra}{len(b)}\n".encode() + b + b"\n" for i, b in enumerate(blocks))


def test_versions_and_declared_lengths():
    for version in (1, 2):
        about, *rows = archives.arc_records(io.BytesIO(arc(version, HTTP + b"a\n\nb", b"plain", HTTP)), "x")
        assert about["record_type"] == "warcinfo"
        assert [r["record_type"] for r in rows] == ["response", "resource", "response"]
        assert [r["payload"] for r in rows] == [b"a\n\nb", b"plain", b""]
        assert {(r["date"], r["ip"]) for r in rows} == {("2024-01-02T03:04:05Z", "192.0.2.7")}
        assert rows[0]["payload_digest"] == base64.b32encode(hashlib.sha1(b"a\n\nb").digest()).decode()


def test_version_block_in_the_midst():
    joined = arc(1, HTTP + b"one") + arc(2, HTTP + b"two")
    assert [r["payload"] for r in archives.arc_records(io.BytesIO(joined), "x") if r["record_type"] == "response"] == [b"one", b"two"]


def test_round_trip(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "arc"), os.path.join(scratch_dir, "warc")
    os.mkdir(folder)
    bodies = [b"same", b"other \xff\x00\r\n\r\n", b"same", b"", b""]
    for name, data in (("1.arc", arc(1, *[HTTP + b for b in bodies])), ("2.arc.gz", gzip.compress(arc(2, HTTP + b"same")))):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)
    marked = archives.mark_revisits(archives.read_arc(spark, folder), rank=F.col("uri"), least_bytes=1)
    archives.write_warc(marked, out)

    def rows(df, *columns):
        return sorted(map(tuple, df.where("record_type != 'warcinfo'").select("record_id", "record_type", "date", "uri", "ip", "payload_digest", "refers_to", *columns).collect()), key=str)

    back = archives.read_warc(spark, out)
    assert rows(back) == rows(marked) and back.count() == 8
    assert sorted(bytes(r.payload) for r in back.where("record_type = 'response'").collect()) == sorted([b"same", bodies[1], b"", b""])
    revisits = back.where("record_type = 'revisit'").collect()
    kept = back.where("record_type = 'response' and uri like '%/2'").first()
    assert len(revisits) == 2 and {r.refers_to for r in revisits} == {kept.record_id}


def test_no_records(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "arc"), os.path.join(scratch_dir, "warc")
    os.mkdir(folder)
    with open(os.path.join(folder, "1.arc"), "wb"):
        pass
    records = archives.read_arc(spark, folder)
    archives.write_warc(archives.mark_revisits(records, rank=F.col("uri")), out)
    assert records.count() == archives.read_warc(spark, out).count() == 0


def test_damaged_records_are_told(spark, scratch_dir):
    whole = arc(1, HTTP + b"one", HTTP + b"two")
    short = archives.arc_records(io.BytesIO(whole[:-2]), "x")
    assert [(r["payload"], r["fault"]) for r in short][1:] == [(b"one", None), (b"tw", "truncated")]
    broken = whole.replace(b" text/html 28\n", b" text/html many\n", 1)
    rows = list(archives.arc_records(io.BytesIO(broken), "x"))
    assert [(r["record_type"], r["fault"]) for r in rows] == [("warcinfo", None), ("unreadable", "header"), ("response", None)]
    assert b"many" in rows[1]["payload"] and rows[1]["payload"].endswith(b"one\n") and rows[2]["payload"] == b"two"
    later = list(archives.arc_records(io.BytesIO(whole.replace(b"\n1 0 made-up", b"\n9 0 made-up")), "x"))
    assert [r["fault"] for r in later] == ["version", None, None]

    folder, out = os.path.join(scratch_dir, "arc"), os.path.join(scratch_dir, "warc")
    os.mkdir(folder)
    for name, data in (("1.arc", arc(1, HTTP + b"same")[:-1]), ("2.arc", arc(1, HTTP + b"sameness")[:-5]), ("3.arc", broken)):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)
    archives.write_warc(archives.mark_revisits(archives.read_arc(spark, folder), rank=F.col("uri")), out)
    back = archives.read_warc(spark, out).where("record_type != 'warcinfo'").collect()
    assert sorted(((bytes(r.payload), r.record_type, r.fault) for r in back), key=str) == [(b"same", "response", "truncated"), (b"same", "response", None), (b"two", "response", None)]
