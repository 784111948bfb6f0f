"""Helpers shared by the text operators: Arrow-batched text functions, bounded
samples of rated texts, and tables written for rereading."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from decennial.session import work_root

Texts = list[bytes | None]
WORD_BLOCK = 1 << 20        # bytes whose words are split at once
_SPACE = re.compile(rb"[ \t-\r]")


def utf8(column: pa.Array | pa.ChunkedArray) -> Texts:
    """A string or binary Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def add_text_columns(docs: DataFrame, text: str, keep: list[str], added: str,
                     compute: Callable[[Texts], dict[str, np.ndarray | list]]) -> DataFrame:
    """The ``keep`` columns of every row, then the columns that ``compute``
    makes of its text; ``added`` declares these as a DDL string."""
    rows = docs.select(*keep, F.col(text).cast("binary").alias("_text"))
    names = StructType.fromDDL(added).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(utf8(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(made[n]) for n in names],
                                             names=[*keep, *names])

    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(added).fields)
    return rows.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, text: str, accept: Callable[[Texts], np.ndarray]) -> DataFrame:
    """Rows whose text ``accept`` marks true, with all their columns as they are."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.asarray(accept(utf8(batch.column(at))), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)


def rated_texts(docs: DataFrame, ratings: DataFrame, rating: str, size: int,
                doc_id: str = "doc_id", text: str = "text") -> tuple[Texts, np.ndarray]:
    """Whole texts and ratings of at most ``size`` rated documents.

    The sample takes the ids with the smallest hashes, so it is the same in
    every run.  Rows without id or rating are left out; a repeated id counts
    once, with its highest rating and its first text in byte order.
    """
    chosen = (ratings.where(F.col(doc_id).isNotNull() & F.col(rating).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(rating).cast("int").alias("_rating"))
              .orderBy(F.xxhash64("_id"), "_id").limit(size))
    found = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
             .join(F.broadcast(chosen), "_id").groupBy("_id", "_rating").agg(F.min("_text").alias("_text"))
             .orderBy("_id").select("_rating", F.col("_text").cast("binary")).collect())
    return [None if r[1] is None else bytes(r[1]) for r in found], np.array([r[0] for r in found], dtype=np.int64)


def hash_part(key: str, parts: int) -> Column:
    """CRC-32 of the key as text, modulo ``parts``; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a folder of its own below the shared checkpoint folder."""
    return os.path.join(work_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it
    back: later plans start from the files, which outlive any executor."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def with_row_ids(df: DataFrame, name: str, row: str = "_row") -> DataFrame:
    """``df`` as a stored table with a unique number per row in column ``row``;
    rows can then be told apart even if their ids are null or repeat."""
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name)


def shingle_hashes(words: list[bytes], size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words, joined by spaces; of all words if
    there are fewer, and nothing if there are none."""
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends)]
    spans = zip(starts, ends[min(size, len(words)) - 1:])
    return np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], np.uint64)


def word_blocks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, parted by ASCII white space, as a list for every
    megabyte or so: a long text never becomes one huge list."""
    start, text = 0, text or b""
    while start < len(text):
        space = _SPACE.search(text, start + WORD_BLOCK)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit number for every word of a text."""
    blocks = [np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)) for words in word_blocks(text)]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint64)
