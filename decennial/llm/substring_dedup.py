"""Passages that an earlier document has already, cut out of the later ones.

Every run of ``window`` words (50) is a window, known by its Rabin-Karp hash.
A window is repeated if a document with a smaller id has the same words; all
words of repeated windows go.

1. Exact copies of a whole text need no windows: only the first copy goes on.
2. Of the short grams in a window the one with the smallest hash stands for it.
   Equal windows choose the same gram, and neighbouring windows mostly share
   theirs, so one row for about 16 words is enough to count in how many
   documents each gram occurs.  Windows whose gram has only one document are unique.
3. The other windows are hashed whole (128 bits), and Spark finds the first
   document of every hash.
4. Repeated windows of a document merge into maximal intervals of words.

Ids are integers; a null id counts as greater than all others, and rows with the
same id don't repeat each other.  Null, empty and shorter texts have no windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decennial.llm.common import stored, utf8, with_row_ids, word_blocks, word_hashes
from decennial.llm.notes import Notes, write_notes

WINDOW = 50
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)    # odd, so they have inverses modulo 2**64
LAST_ID = (1 << 63) - 1
ROWS_OUT = 1 << 18


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def rolling_hashes(words: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of every run of ``size`` words given as numbers."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    room = 1 << (n - 1).bit_length()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * _powers(base, room)[:n], out=sums[1:])
    return (sums[size:] - sums[:-size]) * _powers(pow(base, -1, 1 << 64), room)[:n - size + 1]


def _grams_in(window: int) -> int:
    """How many grams of a window compete: a power of two, about two thirds of its words."""
    return 1 << max((2 * window // 3).bit_length() - 1, 0)


def window_grams(words: np.ndarray, window: int) -> np.ndarray:
    """For every window the smallest hash of its grams."""
    grams = _grams_in(window)
    least = rolling_hashes(words, window - grams + 1)
    step = 1
    while step < grams and len(least):
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return least


def _later_copies(numbered: DataFrame) -> DataFrame:
    """Rows whose whole text a smaller id has as well."""
    prints = stored(numbered.select("_row", "_id", F.unhex(F.md5("_text")).alias("print")), "text-prints")
    firsts = stored(prints.groupBy("print").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
                    .where("first < last").drop("last"), "copied-texts")
    return prints.join(firsts, "print").where("_id > first").select("_row")


def _document_grams(numbered: DataFrame, copies: Notes, window: int) -> DataFrame:
    """The different grams that stand for windows, of every text that is no later copy."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, end, _ = copies.find(batch.column(0).to_numpy())
            new = first == end
            grams = [np.unique(window_grams(word_hashes(text), window)).view(np.int64)
                     for text in utf8(batch.column(2).filter(pa.array(new)))]
            kept = batch.select([0, 1]).filter(pa.array(new))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(grams, pa.list_(pa.int64()))],
                                             names=["_row", "_id", "grams"])

    rows = numbered.select("_row", "_id", "_text").mapInArrow(run, "_row bigint, _id bigint, grams array<bigint>")
    return stored(rows.select("_row", "_id", F.explode("grams").alias("gram")), "window-grams")


def _doubtful_windows(numbered: DataFrame, shared: Notes, window: int) -> DataFrame:
    """Place and hashes of every window whose gram occurs in several documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []

        def rows_out() -> pa.RecordBatch:
            columns = np.concatenate(parts, axis=1)
            parts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_row", "_id", "at", "h1", "h2"])

        for batch in batches:
            rows, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            first, end, notes = shared.find(rows)
            grams = notes.column("gram").to_numpy().view(np.uint64)
            for i in np.flatnonzero(first < end).tolist():
                words = word_hashes(utf8(batch.column(2).slice(i, 1))[0])
                at = np.flatnonzero(np.isin(window_grams(words, window), grams[first[i]:end[i]]))
                hashes = [rolling_hashes(words, window, base)[at].view(np.int64) for base in BASES]
                parts.append(np.stack([np.full(len(at), rows[i]), np.full(len(at), ids[i]), at, *hashes]))
                if sum(p.shape[1] for p in parts) >= ROWS_OUT:
                    yield rows_out()
            if parts:
                yield rows_out()

    found = numbered.select("_row", "_id", "_text").mapInArrow(
        run, "_row bigint, _id bigint, at bigint, h1 bigint, h2 bigint")
    return stored(found, "doubtful-windows")


def repeated_intervals(numbered: DataFrame, copies: Notes, window: int = WINDOW) -> DataFrame:
    """``_row``, ``first_word`` and ``end_word`` of every maximal stretch of repeated windows,
    in a table of ``_row``, ``_id`` and ``_text``; later copies of whole texts are left out."""
    grams = _document_grams(numbered, copies, window)
    several = stored(grams.groupBy("gram").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
                     .where("first < last").select("gram"), "shared-grams")
    shared = write_notes(grams.join(several, "gram").select("_row", "gram"), "_row", "shared-gram-notes")
    windows = _doubtful_windows(numbered, shared, window)
    firsts = stored(windows.groupBy("h1", "h2").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
                    .where("first < last").drop("last"), "repeated-windows")
    repeated = windows.join(firsts, ["h1", "h2"]).where("_id > first").select("_row", "at")
    in_text = Window.partitionBy("_row").orderBy("at")
    starts = F.coalesce(F.col("at") > F.lag("at").over(in_text) + window, F.lit(True)).cast("int")
    return (repeated.withColumn("starts", starts).withColumn("stretch", F.sum("starts").over(in_text))
            .groupBy("_row", "stretch").agg(F.min("at").alias("first_word"), (F.max("at") + window).alias("end_word"))
            .drop("stretch"))


def drop_repeats(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text",
                 window: int = WINDOW) -> DataFrame:
    """The ``keep`` columns of every document, its number of words (``n_words``), how many of them
    went (``n_removed``), and the ``kept`` words joined by spaces."""
    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    numbered = with_row_ids(docs.select(*kept, F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("_id"),
                                        F.coalesce(F.col(text), F.lit("")).alias("_text")), "numbered-documents")
    copies = write_notes(_later_copies(numbered), "_row", "later-copies")
    cuts = write_notes(repeated_intervals(numbered, copies, window), "_row", "repeated-intervals")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("_row").to_numpy()
            copy = np.less(*copies.find(rows)[:2])
            first, end, notes = cuts.find(rows)
            starts, ends = (notes.column(c).to_numpy() for c in ("first_word", "end_word"))
            out = [_without(text, copy[i], starts[first[i]:end[i]], ends[first[i]:end[i]], window)
                   for i, text in enumerate(utf8(batch.column("_text")))]
            words, removed, left = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(words, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.binary()).cast(pa.string())], names=[*keep, "n_words", "n_removed", "kept"])

    rows = numbered.select(*[f"_{i}" for i in range(len(keep))], "_row", "_text")
    return rows.mapInArrow(run, StructType(docs.select(*keep).schema.fields + StructType.fromDDL(
        "n_words bigint, n_removed bigint, kept string").fields))


def _without(text: bytes, copy: bool, starts: np.ndarray, ends: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Number of words, of removed ones, and the text without the words from each start to its end."""
    left, n = [], 0
    for words in word_blocks(text):
        keep = np.ones(len(words), bool)
        for start, end in zip(starts - n, ends - n, strict=True):
            keep[max(start, 0):max(end, 0)] = False
        left.append(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])
        n += len(words)
    if copy and n >= window:
        return n, n, b""
    return n, n - sum(map(len, left)), b" ".join(b" ".join(words) for words in left if words)
