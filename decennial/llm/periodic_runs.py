"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that equals itself shifted by its ``period`` (the
smallest such number), holds at least four periods and ``LEAST`` words, and
can't be extended.  Periods may be as long as a quarter of the text.

1. Periods are handled by octave: 1, 2-3, 4-7, and so on.  For each octave a text
   is laid out in overlapping tiles, eight times as long as the octave's first
   period.  A run has the centre of some tile in it, with two periods to follow.
2. Every tile is solved by itself.  Z-functions to both sides of its centre say
   how far the text agrees with itself at each distance, in time that grows with
   the tile, not with its square.  Most tiles are settled before that: nothing
   at the centre recurs at any of the octave's distances.
3. Spark brings the fragments together by document and period and stitches those
   that overlap by a period or more; they belong to the same run.

Null and empty texts have no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decennial.llm.common import utf8, with_row_ids, word_blocks, word_hashes
from decennial.llm.notes import write_notes

TIMES, LEAST = 4, 6         # periods in a run, words in a run
PROBES = 8                  # words at a tile's centre that are compared before its Z-functions


def z_function(words: list) -> list[int]:
    """For every place how many words from there on equal the first ones."""
    n = len(words)
    z = [0] * n
    if n:
        z[0] = n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


@cache
def _prime_factors(n: int) -> tuple[int, ...]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return (*found, n) if n > 1 else tuple(found)


def _centres(words: np.ndarray, octave: int) -> dict[int, list[int]]:
    """Tile centres, and the periods of the octave at which the next words may recur."""
    n, step = len(words), 2 * octave
    blocks = np.concatenate([words, np.zeros(-n % step, words.dtype)]).reshape(-1, step)
    # A tile's centre starts a block; the octave's distances are the block's second half.
    tile, distance = np.nonzero(blocks[:, octave:] == blocks[:, :1])
    centre, period = tile * step, distance + octave
    inside = centre + 2 * period <= n
    centre, period = centre[inside], period[inside]
    for i in range(1, PROBES):
        same = (i >= period) | (words[np.minimum(centre + i, n - 1)] == words[np.minimum(centre + period + i, n - 1)])
        centre, period = centre[same], period[same]
    found: dict[int, list[int]] = {}
    for c, p in zip(centre.tolist(), period.tolist(), strict=True):
        found.setdefault(c, []).append(p)
    return found


def _solve_tile(words: np.ndarray, centre: int, periods: list[int], octave: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of every stretch of two periods or more around the tile's centre."""
    step = 2 * octave
    before, after = words[max(centre - step, 0):centre], words[centre:centre + 3 * step]
    ahead = z_function(after.tolist())
    periods = [p for p in periods if ahead[p] >= p
               and all(ahead[p // f] < p - p // f for f in _prime_factors(p))]      # else a shorter period is the smallest
    if not periods:
        return
    near = after[:step]
    behind = z_function([*before[::-1].tolist(), None, *near[::-1].tolist(), *before[::-1].tolist()])
    for p in periods:
        back = behind[len(before) + 1 + len(near) - p]
        yield p, centre - back, centre + p + ahead[p]


def fragments(words: np.ndarray) -> np.ndarray:
    """Period, start and end (three rows) of the stretches found in the tiles of a text."""
    found, octave = [], 1
    while octave * TIMES <= len(words):
        for centre, periods in _centres(words, octave).items():
            found += _solve_tile(words, centre, periods, octave)
        octave *= 2
    return np.array(found, np.int64).reshape(-1, 3).T


def _runs(numbered: DataFrame) -> DataFrame:
    """``_row``, ``start``, ``length`` and ``period`` of every run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                found = fragments(word_hashes(text))
                if found.size:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(found.shape[1], row)), *[pa.array(np.ascontiguousarray(c)) for c in found]],
                        names=["_row", "period", "start", "end"])

    parts = numbered.select("_row", "_text").mapInArrow(run, "_row bigint, period bigint, start bigint, end bigint")
    same = Window.partitionBy("_row", "period").orderBy("start", "end")
    reached = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    length = F.col("end") - F.col("start")
    return (parts.withColumn("new", new).withColumn("run", F.sum("new").over(same))
            .groupBy("_row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .where(length >= F.greatest(F.lit(LEAST), TIMES * F.col("period")))
            .select("_row", "start", length.alias("length"), "period"))


def find_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document, its ``runs`` by start and period (words are
    numbered from 0), and the ``collapsed`` text: its words joined by spaces, of each run
    only the first period."""
    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    numbered = with_row_ids(docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text")), "numbered-documents")
    runs = write_notes(_runs(numbered), "_row", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, end, notes = runs.find(batch.column("_row").to_numpy())
            table = np.stack([notes.column(c).to_numpy() for c in ("start", "length", "period")], axis=1)
            lists, texts = [], []
            for a, b, text in zip(first, end, utf8(batch.column("_text")), strict=True):
                own = table[a:b]
                own = own[np.lexsort((own[:, 2], own[:, 0]))]
                lists.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
                texts.append(_collapsed(text, own))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(lists, RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                names=[*keep, "runs", "collapsed"])

    rows = numbered.select(*[f"_{i}" for i in range(len(keep))], "_row", "_text")
    return rows.mapInArrow(run, StructType(docs.select(*keep).schema.fields + StructType.fromDDL(
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string").fields))


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    left, n = [], 0
    for words in word_blocks(text):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[max(start + period - n, 0):max(start + length - n, 0)] = False
        left.append(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])
        n += len(words)
    return b" ".join(b" ".join(words) for words in left if words)
