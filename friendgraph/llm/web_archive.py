"""Write web pages as WARC records inside ZIP packages, and read such packages by ranges.

A package is a ZIP archive that holds its members as they are, without another
compression: ``archive/data.warc.gz``, in which every record is a gzip stream of
its own, and ``indexes/index.cdxj`` with a line per record that says where it
lies.  A reader takes the place of the members from the ZIP directory (in
its 64-bit form for large packages), the places of the records from the index, and
then reads stretches of records straight from the package.  Nothing is extracted,
and a package of any size is read by many tasks.

Pages with the same payload are stored once.  The others become ``revisit``
records that refer to it.

Tasks open packages through ``pyarrow.fs``, so packages may lie in a shared folder,
in HDFS or in an object store.  A task that is run again writes new files; the
returned table lists those that count.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zipfile
from array import array
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from friendgraph.llm.spread import read_table, settled
from friendgraph.session import new_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes after which a new package begins, and bytes of records that are read together.
PACKAGE_BYTES, STRETCH_BYTES = 64 << 20, 4 << 20
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema({"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(),
                     "refers_to": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                     "payload": pa.binary()})

ReadAt = Callable[[int, int], bytes]


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", uri)))


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


# ------------------------------------------------------------------- writing

def warc_record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record in WARC 1.1 format; a revisit keeps the HTTP header and leaves the payload out."""
    own = f"{RECORD_ID}{page or ''}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else own,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        **({} if refers_to is None else {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_package(out, records: Iterator[tuple[str | None, bytes]], most_bytes: int) -> int:
    """Write one package of up to ``most_bytes`` of records (URL and content) to ``out``; the number of records."""
    index, size = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as member:
            for url, record in records:
                packed = gzip.compress(record, 6, mtime=0)
                member.write(packed)
                index.append(json.dumps({"url": url, "filename": ARCHIVE.rpartition("/")[2], "offset": str(size),
                                         "length": str(len(packed))}))
                size += len(packed)
                if size >= most_bytes:
                    break
        with package.open(INDEX, "w") as member:
            for line in index:
                member.write(f"- 0 {line}\n".encode())
    return len(index)


def same_payloads(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest ``page_id`` of the pages with the same ``payload``, null for that page.

    Payloads under ``min_bytes`` are never shared.  Only digests that occur
    twice are joined back, and adaptive execution can split a frequent one.
    """
    pages = pages.withColumn("__digest", F.sha1("payload"))
    long = pages.where(F.octet_length("payload") >= min_bytes)
    repeated = settled(long.groupBy("__digest").agg(F.max("page_id").alias("__kept"), F.count("*").alias("__n"))
                       .where("__n > 1").drop("__n"))
    other = (F.octet_length("payload") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("__kept"))
    return (pages.join(repeated, "__digest", "left")
            .withColumn("refers_to", F.when(other, F.col("__kept"))).drop("__digest", "__kept"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, package_bytes: int = PACKAGE_BYTES,
                   date: datetime | None = None) -> DataFrame:
    """Write every row of ``pages`` as a record to packages in ``folder``; their ``path`` and number of ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  A null page is an empty
    payload.  Rows that repeat a ``page_id`` are records of their own.  A null
    ``page_id`` gives a record without a number, to which others refer only if
    no page with the same payload has one; then each keeps its payload.  A null
    ``url`` is replaced by the record's id, and characters that a header cannot
    hold are percent-encoded.  No rows give no packages.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((url.as_py(), warc_record(page.as_py(), url.as_py(), payload.as_py(), other.as_py(), when))
                for batch in batches for page, url, payload, other in zip(*batch.columns, strict=True))
        store, root = open_store(folder)
        store.create_dir(root)
        for first in rows:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as out:
                # A generator around the rows would close them when a full package leaves it unfinished.
                count = write_package(out, chain([first], rows), package_bytes)
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], names=["path", "records"])

    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    marked = same_payloads(pages, min_bytes)
    return settled(marked.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
                   .mapInArrow(write, "path string, records long"))


# ------------------------------------------------------------------- reading

class Member(NamedTuple):
    """Where a member's content lies in its package."""
    offset: int
    size: int
    stored: bool


def _large(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and offset of a directory entry, those of 32 set bits taken from its 64-bit field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = struct.iter_unpack("<Q", extra[at + 4:at + 4 + size // 8 * 8])
            return [next(wide)[0] if value == 0xFFFFFFFF else value for value in values]
        at += 4 + size
    return values


def package_members(read_at: ReadAt, size: int) -> dict[str, Member]:
    """The members of a ZIP package of ``size`` bytes, from its central directory."""
    tail_at = max(0, size - 22 - 0xFFFF - 20)
    tail = read_at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)  # those bytes may also stand in the comment
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        record = read_at(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if record[:4] != b"PK\6\6":
            raise ValueError("the ZIP64 directory record is missing")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read_at(start, length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, unpacked, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        key = directory[at + 46:at + 46 + name].decode("utf-8" if flags & 0x800 else "cp437")
        _, packed, header = _large(directory[at + 46 + name:at + 46 + name + extra], [unpacked, packed, header])
        # The local header repeats the name; its extra field may have another length.
        skip = sum(struct.unpack("<HH", read_at(header + 26, 4)))
        members[key] = Member(header + 30 + skip, packed, method == 0)
        at += 46 + name + extra + comment
    return members


class Stretch(io.RawIOBase):
    """A range of a file as a file of its own."""

    def __init__(self, read_at: ReadAt, offset: int, size: int):
        self._read_at, self._at, self._end = read_at, offset, offset + size

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        data = self._read_at(self._at, min(len(into), self._end - self._at))
        into[:len(data)] = data
        self._at += len(data)
        return len(data)


def record_stretches(read_at: ReadAt, size: int, stretch_bytes: int) -> Iterator[tuple[int, int]]:
    """Offsets and lengths of whole records, about ``stretch_bytes`` each, that cover a package's archive members.

    They end where an index of the package says that a record begins.  An archive
    without an index is one stretch.
    """
    members = package_members(read_at, size)
    begins: dict[str, array] = {}
    for name, member in members.items():
        if member.stored and re.search(r"^indexes/.*\.cdxj?$", name):
            for line in io.BufferedReader(Stretch(read_at, member.offset, member.size), 1 << 20):
                entry = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
                if "offset" in entry:
                    begins.setdefault(entry.get("filename", ""), array("q")).append(int(entry["offset"]))
    for name, member in members.items():
        if not re.search(r"\.warc(\.gz)?$", name):
            continue
        if not member.stored:
            raise ValueError(f"{name} is compressed in its package; only stored archives can be read by ranges")
        last = 0
        for begin in sorted(begins.get(name.rpartition("/")[2], ())):
            if begin - last >= stretch_bytes:
                yield member.offset + last, begin - last
                last = begin
        if member.size > last:
            yield member.offset + last, member.size - last


def warc_records(read_at: ReadAt, offset: int, size: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a stretch, gzipped or not: header fields with names in lower case, and the block."""
    file = io.BufferedReader(Stretch(read_at, offset, size), 1 << 20)
    if file.peek(2)[:2] == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields.get("content-length", 0)))


def _row(fields: dict[str, str], block: bytes) -> dict[str, object]:
    def named(field: str) -> str | None:
        return fields.get(field, "").strip("<>").removeprefix(RECORD_ID) or None

    kind, payload, digest, size = fields.get("warc-type"), block, None, None
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"^content-length:\s*(\d+)", head, re.I | re.M)
        size = int(stated[1]) if stated else None
    if kind == "revisit":
        payload, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), digest_of(payload)
    return {"record_id": named("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": named("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": payload}


def read_archives(packages: DataFrame, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """Every record of the packages at ``path``.

    Columns: ``record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest, payload``.  The digest is the SHA-1 in base 32 of the payload
    as it was read.  A revisit has no payload; its size and digest are those that it
    states.  A package may hold several archives, and any record types.  No packages
    give no records; a file that is no ZIP archive, or one with compressed archives, fails.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = open_store(path)
                with store.open_input_file(at) as file:
                    found = list(record_stretches(lambda o, n, f=file: f.read_at(n, o), file.size(), stretch_bytes))
                offsets, sizes = zip(*found, strict=True) if found else ((), ())
                yield pa.record_batch([pa.array([path] * len(found), pa.string()), pa.array(offsets, pa.int64()),
                                       pa.array(sizes, pa.int64())], names=["path", "offset", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, at = open_store(path)
                with store.open_input_file(at) as file:
                    rows, held = [], 0
                    for fields, block in warc_records(lambda o, n, f=file: f.read_at(n, o), offset, size):
                        rows.append(_row(fields, block))
                        held += len(block)
                        if held > STRETCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    stretches = settled(packages.select("path").mapInArrow(find, "path string, offset long, size long"))
    spark = packages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, stretches.count() // 4)
    return stretches.repartition(tasks).mapInArrow(read, from_arrow_schema(RECORDS))


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``path`` of every package in ``folder``; the files themselves are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").option("recursiveFileLookup", True)
            .load(folder).select("path"))


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive the folder's pages and list what the archives hold: each page's payload size, digest and kind of record."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    packages = write_archives(pages, folder or new_folder(spark, "web_archive"))
    return read_archives(packages).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
