"""Web archives packaged as ZIP files: writing them, and reading single records by range.

A package holds ``archive/data.warc.gz`` (records compressed one by one) and
``indexes/index.cdxj`` (one line per record), both stored without further compression, so a
record lies at the member's start plus its indexed offset.  The reader needs only the end of
the file, the directories and the ranges it wants; nothing is extracted.  Packages live in
any folder that pyarrow's file systems reach.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import checkpoint_dir, materialize

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
DATE = "1970-01-01T00:00:00Z"
ID = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PACKAGE_BYTES = 256 << 20
READ_BYTES = 8 << 20
SAME_PAYLOAD = 1000
MANY = 0xFFFFFFFF  # a ZIP field with this value is in the ZIP64 record instead


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


# --- writing


def record(key: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, whose length tells that of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID}{key}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def write_package(uri: str, records: Iterator[tuple[int, str | None, bytes, int | None]], most: int) -> int:
    """Write records to one package until it holds ``most`` bytes or they end; returns their number."""
    system, path = file_system(uri)
    index, at = [], 0
    with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
            for key, url, payload, refers_to in records:
                member = gzip_member(record(key, url, payload, refers_to))
                data.write(member)
                index.append(json.dumps({"id": key, "offset": at, "length": len(member)}))
                at += len(member)
                if at >= most:
                    break
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
    return len(index)


def first_copies(pages: DataFrame, least: int = SAME_PAYLOAD) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload, of ``least`` bytes or more, has a copy with a larger id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    seen = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= least)
    kept = seen.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return seen.join(kept, ["digest", "size"]).where("page_id < refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str | None = None, most: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages; returns their ``package`` paths.

    Pages with equal payloads of at least 1,000 bytes are stored once, under the largest
    ``page_id``; the others become revisits.  A null page is empty.  Packages go to a new folder
    under ``folder``, by default the shared checkpoint folder.  Every attempt of a task writes
    files of its own names and only those of the attempt that ended well are returned, so
    a lost executor leaves no half of a package in the result.
    """
    target = f"{(folder or checkpoint_dir(pages.sparkSession)).rstrip('/')}/archives-{uuid.uuid4()}"
    system, path = file_system(target)
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (r["page_id"], r["url"], (r["html"] or "").encode("utf-8", "replace"), r["refers_to"])
            for batch in batches for small in slices(batch, 64) for r in small.to_pylist()
        )
        for first in rows:
            name = f"{target}/{uuid.uuid4()}.wacz"
            write_package(name, chain_one(first, rows), most)
            yield pa.RecordBatch.from_arrays([pa.array([name])], names=["package"])

    later = first_copies(pages).withColumnRenamed("page_id", "_page")
    rows = pages.select("page_id", "url", "html").join(later, F.col("page_id") == F.col("_page"), "left").drop("_page")
    return materialize(rows.mapInArrow(write, "package string"))


def chain_one(first, rest: Iterator) -> Iterator:
    yield first
    yield from rest


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


# --- reading


class Member(NamedTuple):
    """A file in a package: its name, how it is stored, its size there and where its header is."""

    name: str
    method: int
    size: int
    header: int


def members(file) -> dict[str, Member]:
    """The central directory of a ZIP file opened for random access."""
    total = file.size()
    tail = file.read_at(min(total, 65_557), max(0, total - 65_557))  # the end record and the longest comment
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a ZIP directory")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or MANY in (size, start):
        if tail[end - 20 : end - 16] != b"PK\x06\x07":
            raise ValueError("no locator of the ZIP64 directory")
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        size, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory, at, found = file.read_at(size, start), 0, {}
    while at < size:
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("a damaged ZIP directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, n, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n].decode("utf-8" if flags & 0x800 else "cp437")
        if MANY in (packed, full, header):
            packed, header = large_fields(directory[at + 46 + n : at + 46 + n + extra], full, packed, header)
        found[name] = Member(name, method, packed, header)
        at += 46 + n + extra + comment
    return found


def large_fields(extra: bytes, full: int, packed: int, header: int) -> tuple[int, int]:
    """Size and header position from the ZIP64 extra field, which holds only those that did not fit."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            _, packed, header = (next(values) if x == MANY else x for x in (full, packed, header))
            break
        at += 4 + size
    return packed, header


def data_start(file, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed, so its parts cannot be read by range")
    name, extra = struct.unpack_from("<HH", file.read_at(30, member.header), 26)
    return member.header + 30 + name + extra


def locate_records(packages: DataFrame) -> DataFrame:
    """``package``, ``offset`` and ``length`` of every indexed record of the ``package`` files."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("package").to_pylist():
                system, path = file_system(uri)
                with system.open_input_file(path) as file:
                    found = members(file)
                    start = data_start(file, found[DATA])
                    index = file.read_at(found[INDEX].size, data_start(file, found[INDEX]))
                rows = [json.loads(line) for line in index.splitlines()]
                columns = [[uri] * len(rows), [start + r["offset"] for r in rows], [r["length"] for r in rows]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], names=["package", "offset", "length"])

    return packages.select("package").mapInArrow(locate, "package string, offset long, length long")


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record; a revisit's payload length and digest are those it declares."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, rest = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    declared = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    if not revisit and (hashlib.sha1(rest).hexdigest(), len(rest)) != (declared, size):
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name][1:-1].removeprefix(ID)) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": declared,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None if revisit else rest,
    }


RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the ``package`` files, each read by its own range.

    Result: ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full
    payload, ``record_type`` (``response`` or ``revisit``), ``refers_to`` and ``payload`` (null for
    revisits).  Neighbouring records are fetched together, up to 8 MB at once.  A package whose
    directory is damaged or whose payload differs from its digest raises an error.
    """
    schema = RECORD if with_payload else RECORD.remove(len(RECORD) - 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(*(batch.column(c).to_pylist() for c in ("package", "offset", "length")), strict=True))
            at = 0
            while at < len(rows):
                uri, start, length = rows[at]
                end, until = start + length, at + 1
                while until < len(rows) and rows[until][0] == uri and rows[until][1] == end and end - start < READ_BYTES:
                    end, until = end + rows[until][2], until + 1
                system, path = file_system(uri)
                with system.open_input_file(path) as file:
                    data = file.read_at(end - start, start)
                found = [parse_record(zlib.decompress(data[o - start : o - start + n], wbits=31)) for _, o, n in rows[at:until]]
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in schema.names} for r in found], schema=schema)
                at = until

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    located = locate_records(packages).repartition("package", F.floor(F.col("offset") / READ_BYTES))
    return located.mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))
