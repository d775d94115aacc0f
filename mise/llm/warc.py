"""Write web pages as WARC archives and read archives in parallel ranges.

Every record is its own gzip member. A reading task gets a byte range, looks
for gzip magic bytes in it, accepts those that open a member whose text
starts with a WARC header, and owns the records that start inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.llm.common import open_shared, written
from mise.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
PAGE_ID = "urn:mise:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER = 4 << 20


def record(page_id: int | None, url: str | None, payload: bytes, date: str,
           refers_to: int | None = None) -> bytes:
    """One response, or a revisit without its payload, as a gzip member."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{PAGE_ID}{'' if page_id is None else page_id}>",
              f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response"]
    if url:
        fields.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{PAGE_ID}{refers_to}>", f"WARC-Profile: {REVISIT}"]
    body = head + payload if refers_to is None else head
    fields.append(f"Content-Length: {len(body)}")
    text = "\r\n".join(fields).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(text) + packer.flush()


def _digest() -> Column:
    return F.sha1(F.col("html").cast("binary")).alias("digest")


def revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """(page_id, digest, refers_to) for payloads that a page with a larger id has too."""
    long = pages.where(F.octet_length(F.col("html").cast("binary")) >= min_bytes).select(
        "page_id", _digest())
    last = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (long.join(last.where("n > 1"), "digest").where("page_id < refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_warc(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html); returns the files (path, size).

    Of pages with equal payloads of 1000 bytes or more the one with the
    largest id is stored, the others refer to it. A null html is an empty
    payload; pages without an id are always stored, and of rows that repeat
    an id each payload is judged on its own. Only files that the
    returned table names are complete: tasks that were lost or repeated may
    leave others.
    """
    folder = folder or new_work_dir(pages.sparkSession, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html", _digest()).join(
        revisits(pages), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, size = None, 0
        for rows in batches:
            out = out or open_shared(path, write=True)
            for page_id, url, html, refers_to in zip(*rows.columns, strict=True):
                data = record(page_id.as_py(), url.as_py(),
                              (html.as_py() or "").encode("utf-8", "surrogatepass"), date,
                              refers_to.as_py())
                out.write(data)
                size += len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "size": size}])

    return written(pages.select("page_id", "url", "html", "refers_to")
                   .mapInArrow(write, "path string, size bigint"), "warc-files")


class _Window:
    """Reads a file at any place through one buffer."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.data = file, file.size(), 0, b""

    def read(self, at: int, count: int) -> bytes:
        count = min(count, self.size - at)
        if count <= 0:
            return b""
        if at < self.at or at + count > self.at + len(self.data):
            self.at, self.data = at, self.file.read_at(min(max(count, _BUFFER), self.size - at), at)
        return self.data[at - self.at:at - self.at + count]


def member(window: _Window, at: int) -> tuple[bytes, int] | None:
    """The record that starts at ``at`` and its end, or None if there is none."""
    unpacker, place, parts, step = zlib.decompressobj(31), at, [], 1 << 13
    try:
        while not unpacker.eof:
            data = window.read(place, step)
            if not data:
                return None
            place += len(data)
            step = min(2 * step, 1 << 20)
            parts.append(unpacker.decompress(data))
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), place - len(unpacker.unused_data)


def records(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(offset, text) of each record that starts in [start, end)."""
    window, at = _Window(file), start
    while at < min(end, window.size):
        data = window.read(at, 1 << 16)
        found = data.find(MAGIC)
        if found < 0:
            at += max(1, len(data) - len(MAGIC) + 1)
            continue
        at += found
        if at >= end:
            return
        whole = member(window, at)
        if whole:
            yield at, whole[0]
            at = whole[1]
        else:
            at += 1


def parse(text: bytes) -> dict:
    """Type, ids, address, payload and its length and SHA-1 of one record."""
    head, _, body = text.partition(b"\r\n\r\n")
    fields = dict(line.split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    fields = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, v in fields.items()}
    kind = fields.get(b"warc-type", "")
    body = body[:int(fields.get(b"content-length", 0))]
    payload, size = body, len(body)
    if fields.get(b"content-type", "").startswith("application/http"):
        http, _, payload = body.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            told = [v for k, _, v in (x.partition(b":") for x in http.split(b"\r\n"))
                    if k.strip().lower() == b"content-length"]
            size = int(told[0]) if told else None
    digest = hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        stated = fields.get(b"warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(stated).hex() if len(stated) == 32 else stated.lower() or None
    return {"record_type": kind, "record_id": fields.get(b"warc-record-id"),
            "refers_to_id": fields.get(b"warc-refers-to"),
            "target_uri": fields.get(b"warc-target-uri"), "payload_bytes": size,
            "payload_digest": digest, "payload": None if kind == "revisit" else payload}


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of ``files`` (path, size).

    Files are cut into ranges of ``spark.sql.files.maxPartitionBytes``, one
    task each, whatever records they hold; a record longer than a range is
    read by the task in whose range it starts. Revisits state the length
    and digest of the payload they refer to. Without ``payloads`` the
    payload column stays null. Files without records give no rows.
    """
    spark = files.sparkSession
    step = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    ranges = files.where("size > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(step))).alias("start"))
    schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()),
                        ("record_id", pa.string()), ("refers_to_id", pa.string()),
                        ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for x in rows.to_pylist():
                with open_shared(x["path"]) as file:
                    out, held = [], 0
                    for offset, text in records(file, x["start"], x["start"] + step):
                        row = parse(text) | {"path": x["path"], "offset": offset}
                        out.append(row if payloads else row | {"payload": None})
                        held += len(text)
                        if held > _BUFFER:
                            yield pa.RecordBatch.from_pylist(out, schema)
                            out, held = [], 0
                    yield pa.RecordBatch.from_pylist(out, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(
        read, "path string, offset bigint, record_type string, record_id string, "
              "refers_to_id string, target_uri string, payload_bytes bigint, "
              "payload_digest string, payload binary")
