"""WARC archives (`.warc.gz`) as a Spark data source named ``warc``.

Every record is a gzip member of its own, as the format asks.  The writer notes
the member's length in the gzip header (extra field ``sl``).  A reader then
inflates the record's headers first and, if filters or options don't want the
record's payload, goes on at the next member without inflating the rest.
Archives of other programs, without that note, are read through.

Filters on ``warc_type``, ``record_id``, ``target_uri``, ``refers_to`` and
``payload_digest`` are checked on the headers.  Option ``payload=false`` leaves
payloads out.  Small files share a partition.

A record without length is left out, and so is what follows in an archive that
is cut short; the log of the task names them.

Tasks write hidden files that the commit makes visible, so failed or repeated
tasks leave no records behind.
"""

from __future__ import annotations

import logging
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter,
                                    In, InputPartition, WriterCommitMessage)

SCHEMA = ("warc_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
HEADERS = {"warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
LOG = logging.getLogger(__name__)
PARTITION_BYTES = 128 << 20
CHUNK = 1 << 16
LEAST_REVISIT = 100         # bytes: shorter payloads are always stored


def _header_text(value: str) -> str:
    """Control characters would break the header's line, so they are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)


def encode_record(row: dict, now: str) -> bytes:
    """A gzip member holding the record; ``payload`` None writes HTTP headers only."""
    payload = row["payload"]
    length = len(payload) if payload is not None else row["payload_bytes"] or 0
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"")
    values = row | {"date": row["date"] or now}
    lines = [f"{name}: {_header_text(values[column])}" for column, name in HEADERS.items() if values[column] is not None]
    if row["warc_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http;msgtype=response",
                        f"Content-Length: {len(block)}", "", ""])
    record = head.encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    return (struct.pack("<4sIBBH2sHII", b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(record))
            + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


class _Member:
    """A gzip member at ``start``, inflated as far as asked."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.plain = file, start, b""
        file.seek(start)
        first = file.read(CHUNK)
        self.inflate = zlib.decompressobj(31)
        noted = len(first) >= 20 and first[:4] == b"\x1f\x8b\x08\x04" and first[12:14] == b"sl"
        self.size = struct.unpack("<I", first[16:20])[0] if noted else None
        self.packed = first
        self.read = len(first)

    def upto(self, done) -> None:
        """Inflate until ``done(plain)``; raises ``EOFError`` if the member ends before."""
        parts, seen = [self.plain], self.plain
        while not done(seen):
            if self.inflate.eof:
                raise EOFError
            packed = self.packed or self.file.read(CHUNK)
            if not packed:
                raise EOFError
            self.read += 0 if self.packed else len(packed)
            parts.append(self.inflate.decompress(packed, 1 << 20))
            self.packed = self.inflate.unconsumed_tail
            seen = b"".join(parts)
            parts = [seen]
        self.plain = seen

    def end(self) -> int:
        """Where the next member starts."""
        if self.size:
            return self.start + self.size
        while not self.inflate.eof:
            packed = self.packed or self.file.read(CHUNK)
            if not packed:
                return self.start + self.read
            self.read += 0 if self.packed else len(packed)
            self.inflate.decompress(packed, 1 << 20)
            self.packed = self.inflate.unconsumed_tail
        return self.start + self.read - len(self.inflate.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column in HEADERS and isinstance(f, EqualTo | EqualNullSafe | In):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = sorted((f for f in files.get_file_info(fs.FileSelector(root))
                        if f.is_file and f.base_name[0] not in "._"), key=lambda f: (f.size, f.path))
        parts, room = [], 0
        for f in found:
            if f.size > room:
                parts.append(ArchiveFiles([]))
                room = PARTITION_BYTES
            parts[-1].paths.append(f.path)
            room -= f.size
        return parts or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        files, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with files.open_input_file(path) as file:
                try:
                    yield from self._records(file, path)
                except (EOFError, zlib.error) as error:
                    LOG.warning("%s is cut short or damaged, its further records are left out: %r", path, error)

    def _records(self, file: pa.NativeFile, path: str) -> Iterator[tuple]:
        start, size = 0, file.size()
        while start < size:
            member = _Member(file, start)
            member.upto(lambda plain: b"\r\n\r\n" in plain)
            head, _, _ = member.plain.partition(b"\r\n\r\n")
            fields = _fields(head)
            values = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
            if not fields.get("content-length", "").isdigit():
                LOG.warning("%s has a record without length at byte %d, which is left out", path, start)
            elif all(values[column] in wanted for column, wanted in self.wanted.items()):
                yield (*values.values(), *self._body(member, len(head) + 4, int(fields["content-length"])))
            start = member.end()

    def _body(self, member: _Member, start: int, length: int) -> tuple[int | None, bytes | None]:
        """Payload length, and the payload if it is wanted and stored."""
        whole = start + length
        member.upto(lambda plain: len(plain) >= whole or b"\r\n\r\n" in plain[start:start + CHUNK])
        http, found, _ = member.plain[start:start + CHUNK].partition(b"\r\n\r\n")
        if not found or not http.startswith(b"HTTP/"):
            http, skip, size = b"", 0, length
        else:
            skip, size = len(http) + 4, int(_fields(http).get("content-length", length - len(http) - 4))
        if not self.payload or skip == length and size:
            return size, None
        member.upto(lambda plain: len(plain) >= whole)
        return size, member.plain[start + skip:whole]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path, self.now = path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/.{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(encode_record(row, self.now))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            files.move(f"{root}/.{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Hidden files of a failed job stay; no reader sees them."""


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as records to write.  Of equal payloads of ``LEAST_REVISIT`` bytes
    or more the page with the smallest id is a ``response``, as are all rows that
    repeat this id; the others are ``revisit`` records without payload.  A null
    page is an empty payload; without any id, all copies are responses."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    hashed = pages.select(F.col(page_id).alias("page"), F.col(url).alias("target_uri"), payload.alias("payload")).select(
        "*", F.unhex(F.sha2("payload", 256)).alias("digest"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    copies = (hashed.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("page").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    return hashed.join(copies, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("warc_type"), name(F.col("page")).alias("record_id"),
        "target_uri", F.lit(None).cast("string").alias("date"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))).alias("payload_digest"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder; turns on filter pushdown for Python sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
