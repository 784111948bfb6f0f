"""ZIP archive expansion on the executors.

Spark cannot read inside ZIP files, so this is the one step that runs Python
in tasks: ``mapInArrow`` opens each archive of a partition with ``zipfile``
and yields its member lines block by block.  Archives are independent and
dealt over the tasks by their id, however few files they are stored in; an
archive value is limited to 2 GB by Spark's binary type.  Members are inflated
as streams, so a task holds a few archives and one block of lines.  Inflating one member is sequential, so a single
very large member is one task's work; many archives spread over all tasks.
Expand once and store the lines as Parquet when the same archives feed
several jobs.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

MEMBER_LINES_SCHEMA = StructType([
    StructField("archive_id", LongType()),
    StructField("path", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("member", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

UNREADABLE_SCHEMA = StructType([
    StructField("archive_id", LongType()),
    StructField("path", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("error", StringType()),
])

_DAMAGED = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, OSError, EOFError, ValueError,
            NotImplementedError, RuntimeError)


def _open_members(content: bytes, pattern: re.Pattern | None):
    """(archive, members to read) if the archive opens, None if it does not.
    Members that cannot be inflated or fail their CRC check are left out.

    Only the members that will be read are checked, so a pass over one
    member type does not inflate the others.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _DAMAGED:
        return None
    return archive, [m for m in archive.infolist()
                     if not m.is_dir() and (pattern is None or pattern.search(m.filename))
                     and _damage(archive, m) is None]


def _damage(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> str | None:
    """Name of the error that reading the whole member raises, or None."""
    try:
        with archive.open(member) as raw:
            while raw.read(_BLOCK_BYTES):
                pass
    except _DAMAGED as exc:
        return type(exc).__name__
    return None


# Inflated at a time; the lines of one block are handed to Spark together.
_BLOCK_BYTES = 4 * 1024 * 1024


def iter_member_blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[list[str]]:
    """Lines of one member in blocks, streamed: split at LF, CRs before the LF removed.

    The member is inflated a few megabytes at a time; a piece without its
    line ending is carried into the next block.  Text after the last LF is a
    last line; a final LF adds no empty line.
    """
    tail = b""
    with archive.open(member) as raw:
        while True:
            block = raw.read(_BLOCK_BYTES)
            if not block:
                break
            parts = (tail + block).split(b"\n")
            tail = parts.pop()
            if parts:
                # Carriage returns directly before the LF belong to the ending.
                yield [p.rstrip(b"\r").decode("iso-8859-1") for p in parts]
    if tail:
        yield [tail.decode("iso-8859-1")]


def iter_member_lines(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[str]:
    """Lines of one member, one at a time (see :func:`iter_member_blocks`)."""
    for block in iter_member_blocks(archive, member):
        yield from block


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Scalar], bytes]]:
    """([archive_id, path, fetched_at], content) of every archive."""
    for batch in batches:
        for row in range(batch.num_rows):
            *about, content = (column[row] for column in batch.columns)
            yield about, content.as_py()


def _member_lines(member_pattern: str | None):
    pattern = re.compile(member_pattern) if member_pattern else None

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for about, content in _contents(batches):
            opened = _open_members(content, pattern)
            if opened is None:
                continue
            archive, members = opened
            text = about[1].type
            for member in members:
                line_no = 0
                for block in iter_member_blocks(archive, member):
                    n = len(block)
                    same = [pa.repeat(value, n) for value in (*about, pa.scalar(member.filename, text))]
                    numbers = pa.array(range(line_no + 1, line_no + n + 1), pa.int64())
                    yield pa.RecordBatch.from_arrays([*same, numbers, pa.array(block, text)],
                                                     names=MEMBER_LINES_SCHEMA.names)
                    line_no += n

    return expand


def _unreadable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for about, content in _contents(batches):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                errors = [f"corrupt member {m.filename}"
                          for m in archive.infolist() if not m.is_dir() and _damage(archive, m)]
        except Exception as exc:  # any failure to open means unreadable
            errors = [type(exc).__name__]
        if errors:
            yield pa.RecordBatch.from_arrays(
                [*(pa.repeat(value, len(errors)) for value in about), pa.array(errors, about[1].type)],
                names=UNREADABLE_SCHEMA.names)


def _dealt(archives: DataFrame) -> DataFrame:
    """The archives' columns, spread over the tasks: many large ones may lie in one file."""
    return archives.select(F.col("archive_id").cast("bigint"), "path", "fetched_at", "content").repartition("archive_id")


def expand_archives(archives: DataFrame, member_pattern: str | None = None) -> DataFrame:
    """One row per line of each member of every readable archive.

    Columns: archive_id, path, fetched_at, member, line_no (1-based), line
    (decoded as ISO-8859-1, line ending removed).  ``member_pattern`` is a
    regular expression on member names, applied before decompression, so
    jobs that need one member type do not inflate the others.  Archives that
    cannot be opened and damaged members yield nothing; see :func:`unreadable_archives`.
    """
    return _dealt(archives).mapInArrow(_member_lines(member_pattern), MEMBER_LINES_SCHEMA)


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Archives that cannot be opened as ZIP files, and damaged members, with the error."""
    return _dealt(archives).mapInArrow(_unreadable, UNREADABLE_SCHEMA)


def archive_member_lines(archives: DataFrame) -> DataFrame:
    """Every line of every member: archive_id, path, member, line_no, line."""
    return expand_archives(archives).select("archive_id", "path", "member", "line_no", "line")


GEO_MEMBER = r"(^|/)[A-Za-z]{2}geo\.upl$"
SEGMENT1_MEMBER = r"(^|/)[A-Za-z]{2}00001\.upl$"


def member_lines(archives: DataFrame, member_pattern: str) -> DataFrame:
    """Lines of the members matching ``member_pattern`` (regex on the stored name)."""
    lines = expand_archives(archives, member_pattern)
    return lines.where(F.col("member").rlike(member_pattern))
