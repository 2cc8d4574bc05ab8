"""WARC archives compressed with Zstandard: one frame per record, with a shared dictionary.

An archive begins with a skippable frame that holds its dictionary; each record is a frame
of its own. Spark's own writers and readers move the files, so archives can lie in any
store that Spark reaches. The writer ends each line of its text files with an empty
skippable frame, which decoders pass over, so the files are plain ``.warc.zst`` content.

The reader takes archives of other writers too: all record types, with or without HTTP
headers, chunked bodies, frames of unstated size and records that share or span frames.
"""

from __future__ import annotations

import re
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import md5, sha1, sha256, sha512
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from concourse.session import bounded_broadcast, job_dir
from concourse.llm.common import saved, whole_text

FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable frame of no bytes
LEAST_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 16_384
SAMPLES = 400
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HASHES = {"md5": md5, "sha1": sha1, "sha256": sha256, "sha-256": sha256, "sha512": sha512, "sha-512": sha512}
RECORD = "page_id long, record_id string, url string, record_type string, refers_to long, refers_to_id string, " \
         "payload_bytes long, payload_digest string, payload binary"


def make_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on some records, or one of them where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return max(samples, key=len)[:DICTIONARY_BYTES]


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit of another page's, which has headers only."""
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def frames(archive: bytes) -> Iterator[tuple[bytes, memoryview]]:
    """The magic number and the bytes of each frame; skippable ones without their header."""
    view, at = memoryview(archive), 0
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic[1:] == DICTIONARY[1:] and magic[0] >> 4 == 5:
            end = at + 8 + int.from_bytes(view[at + 4:at + 8], "little")
            if end > len(view):
                raise ValueError(f"the frame at byte {at} is cut off")
            yield magic, view[at + 8:end]
        elif magic == FRAME:
            end, last = at + zstandard.frame_header_size(view[at:at + 18]), 0
            while not last:
                block = int.from_bytes(view[end:end + 3], "little")
                last, kind, size = block & 1, block >> 1 & 3, block >> 3
                end += 3 + (1 if kind == 1 else size)
                if end > len(view):
                    raise ValueError(f"the frame at byte {at} is cut off")
            end += 4 * zstandard.get_frame_parameters(view[at:at + 18]).has_checksum
            yield magic, view[at:end]
        else:
            raise ValueError(f"no frame begins at byte {at}")
        at = end


def _headers(lines: bytes) -> dict[str, str]:
    """The fields below the first line, by lower-case name; indented lines continue a field."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    pairs = (line.partition(":") for line in re.split(r"\r?\n", unfolded)[1:])
    return {key.strip().lower(): value.strip() for key, _, value in pairs}


def _digest(stated: str) -> tuple[str, str]:
    """The algorithm and the hex digits of a digest, which may be written in hex or base 32."""
    kind, _, value = stated.partition(":")
    kind = kind.lower()
    if kind in HASHES and len(value) != 2 * HASHES[kind]().digest_size:
        value = b32decode(value.upper().rstrip("=") + "=" * (-len(value.rstrip("=")) % 8)).hex()
    return kind, value.lower() if kind in HASHES else value


def _unchunked(body: bytes) -> bytes:
    """The joined chunks of an HTTP body; a body that is not chunked, whatever its header says, stays."""
    parts, at = [], 0
    while head := re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        size = int(head[1], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[head.end():head.end() + size])
        at = head.end() + size + 2
        if body[at - 2:at] != b"\r\n":
            break
    return body


def _page(name: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(number[1]) if number else None


def _record_size(data: bytearray) -> int | None:
    """The bytes of the first record, or None where its header does not end in ``data``."""
    end = data.find(b"\r\n\r\n")
    if end < 0:
        return None
    return end + 8 + _content_length(_headers(bytes(data[:end])))


def _content_length(fields: dict[str, str]) -> int:
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", length):
        raise ValueError(f"{fields.get('warc-record-id')}: the header states no length")
    return int(length)


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD``; raises ValueError where headers, lengths or digests disagree.

    The payload is the body of an HTTP message, without chunk marks, and the whole block of
    any other record. A revisit has none; its size and digest are those that it states.
    Digests are in hex, with their algorithm before them unless it is SHA-1. Payloads that
    were cut short or split over records are not held against theirs.
    """
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not (gap and head.startswith(b"WARC/1.")):
        raise ValueError("a record has no WARC header")
    fields = _headers(head)
    name, length = fields.get("warc-record-id"), _content_length(fields)
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{name}: the block has not the {length} bytes that its header states")
    stored = payload = rest[:length]
    kind, http = fields.get("warc-type"), {}
    if fields.get("content-type", "").lower().startswith("application/http") and kind != "continuation":
        lines, *body = re.split(rb"\r?\n\r?\n", stored, maxsplit=1)
        http, stored = _headers(lines), body[0] if body else b""
        payload = _unchunked(stored) if http.get("transfer-encoding", "").lower().endswith("chunked") else stored
    algorithm, digest = _digest(fields.get("warc-payload-digest", f"sha1:{sha1(payload).hexdigest()}"))
    whole = kind != "revisit" and not fields.keys() & {"warc-truncated", "warc-segment-number"}
    # Some writers take the digest of a chunked body with its chunk marks.
    if whole and algorithm in HASHES and digest not in (HASHES[algorithm](data).hexdigest() for data in (payload, stored)):
        raise ValueError(f"{name}: the payload is not the one that its header states")
    size, refers_to = len(payload), fields.get("warc-refers-to")
    if kind == "revisit":
        size = int(http["content-length"]) if http.get("content-length", "").isdecimal() else None
        payload, digest = None, digest if "warc-payload-digest" in fields else None
    if digest is not None and algorithm != "sha1":
        digest = f"{algorithm}:{digest}"
    return _page(name), name, fields.get("warc-target-uri"), kind, _page(refers_to), refers_to, size, digest, payload


def read_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, decoded frame by frame."""
    decoder, held = zstandard.ZstdDecompressor(), bytearray()
    for at, (magic, content) in enumerate(frames(archive)):
        if magic == FRAME:
            held += decoder.decompressobj().decompress(content)
            while held and (size := _record_size(held)) is not None and size <= len(held):
                yield parse_record(bytes(held[:size]))
                del held[:size]
        elif at == 0 and magic == DICTIONARY:
            dictionary = bytes(content)
            if dictionary[:4] == FRAME:
                dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    if held:
        raise ValueError("the last record is cut off")


def _write_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = None
    for batch in batches:
        for at in range(0, batch.num_rows, SAMPLES):
            records = [make_record(*(value.as_py() for value in row)) for row in zip(*batch.slice(at, SAMPLES).columns)]
            out = []
            if compressor is None:
                dictionary = make_dictionary(records)
                compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
                out = [DICTIONARY + len(dictionary).to_bytes(4, "little") + dictionary]
            out += map(compressor.compress, records)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])


def revisits(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload a page with a larger id also has."""
    payload = whole_text("html")
    keyed = saved(pages.filter(F.octet_length(payload) >= LEAST_REVISIT_BYTES).select("page_id", F.sha2(payload, 256).alias("digest")),
                  "payload_digests")
    kept = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("held")).filter("held > 1")
    return keyed.join(kept, "digest").filter("page_id != refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> None:
    """One archive per partition of ``pages`` (``page_id``, ``url``, ``html``).

    A null html is an empty payload, a null url leaves its header out. A page without an id
    is a response. Repeated rows become repeated records. Other columns are not written.
    """
    known = bounded_broadcast(saved(revisits(pages), "revisits"))
    rows = pages.select("page_id", "url", F.encode(whole_text("html"), "utf-8").alias("payload")).join(known, "page_id", "left") \
        .select("page_id", "url", "payload", "refers_to")
    rows.mapInArrow(_write_frames, "frame binary").select(F.col("frame").cast("string")) \
        .write.option("lineSep", EMPTY_FRAME).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, with the columns of ``RECORD``.

    One task reads an archive at a time and holds it whole; its records leave in small batches.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = zip(*(column.split() for column in RECORD.split(", ")))
        kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind] for kind in types]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for record in read_records(archive.as_buffer()):
                    rows.append(record)
                    if len(rows) == SAMPLES:
                        yield packed(rows)
                        rows = []
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Writes all pages to archives and lists the records read back from them."""
    folder = job_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{path.rstrip('/')}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
