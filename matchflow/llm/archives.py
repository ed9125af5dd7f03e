"""Web archives (WARC 1.1) of pages: written with one gzip member per record, and read back
sequentially with incremental decompression, content-length framing and digest checks.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import stored
from matchflow.session import work_dir

SMALLEST_REVISIT = 1000
FILE_BYTES = 1 << 30
CHUNK = 1 << 16
GZIP = 31  # window bits that make zlib write and read gzip members
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("file string, record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes bigint, payload_digest string, payload binary, error string")


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind: str, name: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date, **fields,
            "WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    lines = "".join(f"{key}: {value}\r\n" for key, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {"WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else _name(page_id)[1:-1],
              "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": _digest(payload)}
    if refers_to is None:
        return _record("response", _name(page_id), date, fields, http.encode() + payload)
    fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}
    return _record("revisit", _name(page_id), date, fields, http.encode())


def member(record: bytes, level: int = 3) -> bytes:
    """A record as a gzip member of its own."""
    packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return packer.compress(record) + packer.flush()


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task writes files of its own, named anew at every attempt: only files that a finished
    task reports count, so repeated tasks do no harm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, size, paths = None, 0, []
        try:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                    page_id, url, html, refers_to = (x.as_py() for x in row)
                    if out is None or size > FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                        paths.append(f"{folder}/{name}")
                        out.write(member(_record("warcinfo", f"<{uuid.uuid4().urn}>", date,
                                                 {"Content-Type": "application/warc-fields"}, b"format: WARC 1.1\r\n")))
                    data = member(page_record(page_id, url, (html or "").encode(), refers_to, date))
                    size += len(data)
                    out.write(data)
        finally:
            if out is not None:
                out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], names=["file"])
    return run


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Records of an archive in order. Damage is told in ``error``; reading stops where the
    member structure is lost."""
    data = stream.read(CHUNK)
    while data:
        unpacker, record = zlib.decompressobj(GZIP), bytearray()
        try:
            while not unpacker.eof and data:
                record += unpacker.decompress(data)
                data = unpacker.unused_data if unpacker.eof else stream.read(CHUNK)
        except zlib.error as e:
            yield {"error": f"not a gzip member: {e}"}
            return
        if not unpacker.eof:
            yield {"error": "the file ends within a record"}
            return
        yield _parsed(record)
        data = data or stream.read(CHUNK)


def _parsed(record: bytearray) -> dict:
    head_end = record.find(b"\r\n\r\n")
    first, *lines = bytes(record[:max(head_end, 0)]).decode(errors="replace").split("\r\n")
    fields = {key.lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
    out = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
    length = fields.get("content-length", "")
    if not first.startswith("WARC/") or not length.isdecimal():
        return out | {"error": "no record header"}
    block = bytes(memoryview(record)[head_end + 4:head_end + 4 + int(length)])
    if len(block) != int(length) or record[head_end + 4 + int(length):] != b"\r\n\r\n":
        return out | {"error": "the content does not have the stated length"}
    if fields.get("warc-block-digest", _digest(block)) != _digest(block):
        return out | {"error": "the content does not match its digest"}
    if not fields.get("content-type", "").startswith("application/http"):
        return out
    http, _, payload = block.partition(b"\r\n\r\n")
    said = fields.get("warc-payload-digest", _digest(payload))
    out["payload_digest"] = base64.b32decode(said.removeprefix("sha1:")).hex()
    if out["record_type"] == "revisit":
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        return out | {"payload_bytes": int(sizes[0]) if sizes else None}
    if said != _digest(payload):
        return out | {"error": "the payload does not match its digest"}
    return out | {"payload_bytes": len(payload), "payload": payload}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names=names)

    for batch in batches:
        for path in batch.column("file").to_pylist():
            store, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for record in read_records(stream):
                    rows.append(record | {"file": path})
                    held += len(record.get("payload", b""))
                    if held > 8 << 20 or len(rows) == 10_000:
                        yield batch_of(rows)
                        rows, held = [], 0
            yield batch_of(rows)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page to archives in ``folder`` (shared storage) and return their paths.

    ``pages`` has page_id (unique, not null), url and html; other columns are ignored, null
    html is empty. Of pages with equal content of at least 1000 bytes, the one with the
    largest page_id is stored as a response and the others revisit it.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    kept = (pages.where(F.octet_length("html") >= SMALLEST_REVISIT).groupBy(F.col("digest").alias("_digest"))
            .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    linked = pages.join(kept, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(linked.mapInArrow(_write(folder, date), "file string"), "archive-list")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives listed in the column file, with its checked payload.

    ``error`` tells what is wrong with a damaged record. A revisit has the size and digest of
    the payload it refers to, and no payload.
    """
    return files.select("file").repartition(max(1, files.count())).mapInArrow(_read, RECORDS)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, error) per page, as read
    back from archives written to the shared checkpoint folder."""
    files = write_archives(pages, work_dir(pages.sparkSession, "archives"))
    number = r"^<urn:page:(-?\d+)>$"
    return read_archives(files).where("record_type is null or record_type <> 'warcinfo'").select(
        F.regexp_extract("record_id", number, 1).cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", number, 1).cast("bigint").alias("refers_to"), "error")
