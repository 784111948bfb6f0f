"""Packing tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most the sequence length.  Packing then
works on the histogram of piece lengths alone: lengths are placed longest
first, always into the pattern of packs with the most room left (the shortest
pack), and a whole group of equal pieces is placed in one step.  The result is a
short table of patterns and how often each is used; its size depends on the
sequence length, not on the number of documents.  Every piece has a rank among
those of its length, and its rank tells its sequence and its place in there.

Ranks come from the tables' own partitions: pieces are numbered while they are
written, and the counts of earlier partitions are added afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from decennial.llm.common import stored, utf8

# Word splitting of the byte-level BPE tokenizer files that `Encoder` reads.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """A byte-level BPE tokenizer file (JSON).  It gives the same ids as the
    library of that format, several times faster.  Pickled, it holds the file's
    content, so tasks need no access to the path."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = file.read()
        self._encoding = None
        self._slow = None

    def __getstate__(self) -> dict:
        return {"content": self.content, "_encoding": None, "_slow": None}

    def __call__(self, text: str) -> list[int]:
        if self._encoding is None:
            parsed = json.loads(self.content)
            special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
            byte = _byte_characters()
            ranks = {bytes(byte[c] for c in token): number for token, number in parsed["model"]["vocab"].items()
                     if token not in special}
            self._encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks,
                                               special_tokens=special)
        try:
            return self._encoding.encode(text, allowed_special="all")
        except ValueError:      # its pattern gives up on very long white space
            self._slow = self._slow or Tokenizer.from_str(self.content)
            return self._slow.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, encoder: Encoder, end_id: int, keep: list[str], text: str = "text",
                 size: int = 2048) -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of at most
    ``size``: the ``keep`` columns, ``start`` (ids before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).  A null or empty
    text has the end id alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, totals, ids = [], [], [], []
            for row, text in enumerate(utf8(batch.column(len(keep)))):
                tokens = np.array([*encoder((text or b"").decode("utf-8", "replace")), end_id], "<u4")
                for start in range(0, len(tokens), size):
                    rows.append(row)
                    starts.append(start)
                    totals.append(len(tokens))
                    ids.append(tokens[start:start + size].tobytes())
            kept = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(starts, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                names=[*keep, "start", "length", "doc_tokens", "ids"])

    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, ids binary").fields)
    return docs.select(*keep, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema)


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (the lengths in a pack, in order) and how many packs use each."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                by_room.setdefault(size - length, []).append(((length,), left))
                break
            pattern, packs = by_room[room].pop()
            used = min(left, packs)
            if packs > used:
                by_room[room].append((pattern, packs - used))
            if not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - length, []).append(((*pattern, length), used))
            left -= used
    return [p for room in sorted(by_room) for p in by_room[room]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset): pieces of that
    length with these ranks go to consecutive sequences, at that offset."""
    rank: dict[int, int] = {}
    slots, sequence = [], 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            first = rank.get(length, 0)
            slots.append((length, first, first + packs, sequence, offset))
            rank[length] = first + packs
            offset += length
        sequence += packs
    return slots


def _numbered(pieces: DataFrame) -> DataFrame:
    """``_part`` and ``_nth``: the partition, and the count of earlier pieces of the same length in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            nth = []
            for length in batch.column("length").to_pylist():
                nth.append(seen.get(length, 0))
                seen[length] = nth[-1] + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(nth), pa.int64()), pa.array(nth, pa.int64())],
                names=[*batch.schema.names, "_part", "_nth"])

    return pieces.mapInArrow(run, StructType(pieces.schema.fields + StructType.fromDDL("_part bigint, _nth bigint").fields))


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` (any table with a ``length`` from 1 to ``size``) with the
    ``sequence_id`` and the ``offset`` of each piece in its sequence."""
    spark = pieces.sparkSession
    pieces = stored(_numbered(pieces), "numbered-pieces")
    counts = stored(pieces.groupBy("length", "_part").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(shortest_pack_first(histogram, size)),
                                  "length bigint, first bigint, end bigint, sequence bigint, offset bigint")
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)))
    # The slots' number is bounded by the sequence length, so they fit a broadcast at any size.
    placed = (ranked.join(F.broadcast(slots), "length")
              .where("first < before + pieces and end > before")
              .select("length", "_part", (F.col("first") - F.col("before")).alias("_from"),
                      (F.col("end") - F.col("before")).alias("_to"), "sequence", "offset"))
    return (pieces.join(stored(placed, "piece-places"), ["length", "_part"])
            .where("_nth >= _from and _nth < _to")
            .withColumn("sequence_id", F.col("sequence") + F.col("_nth") - F.col("_from"))
            .select(*[c for c in pieces.columns if c not in ("_part", "_nth")], "sequence_id", "offset"))
