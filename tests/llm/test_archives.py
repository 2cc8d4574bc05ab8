"""Archives written and read back; damaged ones are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from concourse.llm import warc

LONG = "é" * 600
PAGES = [(1, "http://a.example/x y", LONG, 0), (2, None, LONG, 0), (5, "http://b.example/\n", LONG, 0), (3, "u", "short", 0),
         (4, "u", "short", 0), (6, "u", None, 0), (7, "u", "", 0), (8, "u", "x\r\n\r\n" * 5_000, 0)]
SCHEMA = "page_id long, url string, html string, record_type int"


def test_pages_survive_the_round_trip(spark, tmp_path):
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = {row[0]: tuple(row[1:]) for row in warc.archived_pages(spark, str(tmp_path)).collect()}
    for page, _, html, _ in PAGES:
        payload = (html or "").encode()
        refers_to = 5 if page in (1, 2) else None
        assert got[page] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers_to else "response", refers_to)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def test_damage_is_reported():
    record = warc.make_record(1, "u", b"payload", None)
    assert warc.parse_record(record)[-1] == b"payload"
    for damaged in (record[:-1], record.replace(b"payload", b"pAyload"), record.replace(b"WARC/1.1", b"WARC/9.1")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    frame = warc.zstandard.ZstdCompressor().compress(record)
    assert [row[0] for row in warc.read_records(frame + frame)] == [1, 1]
    with pytest.raises(ValueError):
        list(warc.read_records(frame + frame[:-2]))


def test_archives_of_other_writers(spark, tmp_path):
    """Records as crawlers write them, made up for the test; some share a frame and one spans two."""
    def record(kind: str, block: bytes, *fields: str) -> bytes:
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *fields, f"Content-Length: {len(block)}"]
        return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"

    http, sha = "Content-Type: application/http; msgtype=", hashlib.sha256(b"Hello, world").hexdigest()
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nHello\r\n7;x=y\r\n, world\r\n0\r\n\r\n"
    records = [record("warcinfo", b"software: a crawler\r\n", "Content-Type: application/warc-fields"),
               record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", http + "request"),
               record("response", chunked, http + "response", f"WARC-Payload-Digest: sha256:{sha}"),
               record("metadata", b"", "WARC-Refers-To: <urn:uuid:response>"),
               record("revisit", b"", "WARC-Refers-To: <urn:uuid:response>", f"WARC-Payload-Digest: sha256:{sha}")]

    def frame(data: bytes) -> bytes:
        stream = warc.zstandard.ZstdCompressor().compressobj()  # states no content size
        return stream.compress(data) + stream.flush()

    parts = [records[0], records[1] + records[2][:90], records[2][90:], records[3] + records[4]]
    (tmp_path / "crawl.warc.zst").write_bytes(b"".join(map(frame, parts)))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [(row.record_type, row.payload and bytes(row.payload), row.payload_bytes) for row in rows] == [
        ("warcinfo", b"software: a crawler\r\n", 21), ("request", b"", 0), ("response", b"Hello, world", 12),
        ("metadata", b"", 0), ("revisit", None, None)]
    assert [row.record_id for row in rows] == [f"<urn:uuid:{row.record_type}>" for row in rows]
    assert [row.refers_to_id for row in rows] == [None] * 3 + ["<urn:uuid:response>"] * 2
    assert rows[2].payload_digest == rows[4].payload_digest == f"sha256:{sha}"
