"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix and written as
``<P>prefix<S>suffix<M>middle`` (psm) or ``<S>suffix<P>prefix<M>middle`` (spm).
Cuts lie between units: words of A-Z letters, or other single characters.  Which
form a text gets and where it is cut follows from its id and the seed alone.

Cuts are found by a learned rank index.  It replaces the list of all units'
offsets by straight lines from unit number to offset, none of which is off by
more than 127, and one byte for every unit that corrects the line exactly.

Texts that are empty or hold a marker stay plain, as does a share of the others.
A null text is an empty one, a null id the text "null".
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decennial.llm.common import utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MOST_OFF = 127
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
BLOCK = 1 << 22             # bytes of short texts that share an index


@dataclass
class RankIndex:
    """Exact offsets of numbered units from lines and small corrections."""

    first: np.ndarray       # unit at which each line starts
    offset: np.ndarray      # offset there
    slope: np.ndarray
    correction: np.ndarray  # of every unit, as a signed byte

    def __getitem__(self, units: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, units, "right") - 1
        return _on_line(units - self.first[line], self.offset[line], self.slope[line]) + self.correction[units]


def _on_line(steps: np.ndarray, offset: np.ndarray, slope: np.ndarray) -> np.ndarray:
    return offset + np.rint(steps * slope).astype(np.int64)


def fit_index(offsets: np.ndarray) -> RankIndex:
    """Lines through ``offsets`` (ascending), each halved until it is off by ``MOST_OFF`` at most."""
    n = len(offsets)
    correction = np.zeros(n, np.int8)
    done = [np.zeros((2, 0))]
    first, end = np.array([0] if n else [], np.int64), np.array([n] if n else [], np.int64)
    while len(first):
        size = end - first
        slope = (offsets[end - 1] - offsets[first]) / np.maximum(size - 1, 1)
        starts = np.cumsum(size) - size
        steps = np.arange(size.sum()) - np.repeat(starts, size)
        units = steps + np.repeat(first, size)
        off = offsets[units] - _on_line(steps, np.repeat(offsets[first], size), np.repeat(slope, size))
        good = np.maximum.reduceat(np.abs(off), starts) <= MOST_OFF
        settled = np.repeat(good, size)
        correction[units[settled]] = off[settled]
        done.append(np.stack([first[good], slope[good]]))
        first, end = first[~good], end[~good]
        half = (first + end) // 2
        first, end = np.concatenate([first, half]), np.concatenate([half, end])
    lines = np.concatenate(done, axis=1)
    lines = lines[:, np.argsort(lines[0])]
    first = lines[0].astype(np.int64)
    return RankIndex(first, offsets[first], lines[1], correction)


def _draws(seed: int, doc_id: object) -> tuple[int, ...]:
    """Four even numbers below 2**32 for a document."""
    digest = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def _characters(text: bytes) -> int:
    return len(text) - np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)


def _rearranged(texts: list[bytes], ids: list, seed: int, plain: int, spm: int) -> Iterator[tuple]:
    """Number of units, form, characters of prefix and middle, and the result for each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    letter = _LETTER[data]
    unit = data & 0xC0 != 0x80
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[starts[sizes > 0]] = True
    offsets = np.flatnonzero(unit)
    index = fit_index(offsets)
    first = np.searchsorted(offsets, starts)
    units = np.append(first[1:], len(offsets)) - first
    draws = [_draws(seed, doc_id) for doc_id in ids]
    cuts = np.sort([[a % (n + 1), b % (n + 1)] for (a, b, _, _), n in zip(draws, units.tolist(), strict=True)], axis=1)
    inside = cuts < units[:, None]
    places = np.where(inside, index[np.where(inside, cuts + first[:, None], 0)] - starts[:, None], sizes[:, None]) \
        if len(offsets) else np.zeros_like(cuts)
    for text, n, (a, b), (_, _, form, order) in zip(texts, units.tolist(), places.tolist(), draws, strict=True):
        if not text or form % 100 >= 100 - plain or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            yield n, "plain", None, None, text
            continue
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if order % 100 < spm:
            made = (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
        else:
            made = (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
        yield n, "spm" if order % 100 < spm else "psm", _characters(prefix), _characters(middle), b"".join(made)


def _blocks(sizes: list[int]) -> Iterator[slice]:
    """Slices of texts that have ``BLOCK`` bytes together, or one longer text."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > BLOCK:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def fill_in_middle(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   plain: int = 10, spm: int = 20) -> DataFrame:
    """The ``keep`` columns of every document, its number of ``units``, ``form`` (plain, psm or
    spm), characters in the prefix and the middle (null if plain), and the ``output``.
    ``plain`` is the percentage of texts that stay as they are, ``spm`` that of the others with suffix first."""
    added = "units bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    fields = StructType.fromDDL(added).fields
    names, types = [*keep, *[f.name for f in fields]], [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in utf8(batch.column(len(keep) + 1))]
            ids = batch.column(len(keep)).to_pylist()
            for part in _blocks([len(t) for t in texts]):
                made = zip(*_rearranged(texts[part], ids[part], seed, plain, spm), strict=True)
                columns = [pa.array(values, kind) for values, kind in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(part.start, part.stop - part.start) for c in batch.columns[:len(keep)]],
                     *columns[:-1], columns[-1].cast(pa.string())], names=names)

    kept = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    rows = docs.select(*kept, F.col(doc_id).cast("string").alias("_id"), F.col(text).cast("binary").alias("_text"))
    return rows.mapInArrow(run, StructType(docs.select(*keep).schema.fields + fields))


def restored(form: Column, output: Column) -> Column:
    """The text that was rearranged into ``output``."""
    p, s, m = (F.locate(mark.decode(), output) for mark in (PREFIX, SUFFIX, MIDDLE))
    between = lambda start, end: F.substring(output, start + 3, end - start - 3)
    middle = F.substring(output, m + 3, F.length(output))
    return (F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
            .when(form == "spm", F.concat(between(p, m), middle, between(s, p))).otherwise(output))
