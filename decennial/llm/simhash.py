"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if more than half of the document's word shingles
have that bit set in their hash, so similar texts differ in few bits.  Texts
link when at most ``max_bits`` (3) of the 64 bits differ, and linked texts form
components.

Candidates come from the pigeonring principle.  The fingerprint is a ring of
eight 8-bit segments.  If the whole ring differs in at most 3 bits, some run of
consecutive segments keeps within its proportional share all along: no
difference in its first two segments, at most one in the first five.  So the
first two segments agree, and so do two of the next three.  These four segments
are a 32-bit join key, 24 of them for each fingerprint, which leaves few false
candidates even among billions of fingerprints; the chain and then the full
distance are checked on the joined pairs.

Equal fingerprints are merged before any join, so a group of copies costs as
much as one document.  Null and empty texts have fingerprint 0 and are linked
like all others.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decennial.llm.common import Texts, add_text_columns, free_name, shingle_hashes, stored, with_row_ids
from decennial.llm.components import component_of
from decennial.llm.notes import has_note, write_notes

SEGMENTS, WIDTH, MAX_BITS = 8, 8, 3
# Segments of a chain that a join key holds, counted from the chain's start.
KEY_SEGMENTS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))


def fingerprints(texts: Texts, shingle: int = 3) -> np.ndarray:
    """64-bit fingerprints of lower-cased (A-Z) texts, as signed integers."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = shingle_hashes((text or b"").lower().split(), shingle)
        if len(hashes):
            bits = np.zeros(64, np.int64)
            for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
                bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            out[i] = np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0]
    return out.view(np.int64)


def add_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    return add_text_columns(docs, text, keep, "fingerprint long",
                            lambda texts: {"fingerprint": fingerprints(texts, shingle)})


def _segment(fingerprint: Column, k: int) -> Column:
    return F.shiftrightunsigned(fingerprint, WIDTH * (k % SEGMENTS)).bitwiseAND((1 << WIDTH) - 1)


def _keys(fingerprint: Column) -> Column:
    """The join keys: which chain start and segments (high bits), and their values."""
    def key(number: int, start: int, chosen: tuple[int, ...]) -> Column:
        values = [F.shiftleft(_segment(fingerprint, start + s), WIDTH * i) for i, s in enumerate(chosen)]
        return reduce(Column.bitwiseOR, values, F.lit(number << 32))

    return F.array(*[key(start * len(KEY_SEGMENTS) + n, start, chosen)
                     for start in range(SEGMENTS) for n, chosen in enumerate(KEY_SEGMENTS)])


def _within_budgets(difference: Column, start: Column, max_bits: int) -> Column:
    """Whether every run of segments from ``start`` on differs in at most its share of ``max_bits``."""
    turned = F.call_function("shiftrightunsigned", difference, start * WIDTH).bitwiseOR(
        F.call_function("shiftleft", difference, (SEGMENTS - start) * WIDTH % 64))
    return reduce(Column.__and__, [
        F.bit_count(turned.bitwiseAND((1 << WIDTH * n) - 1)) <= max_bits * n // SEGMENTS for n in range(1, SEGMENTS)])


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints that differ in at most ``max_bits`` (up to 3) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    keyed = prints.select("fingerprint", F.explode(_keys(F.col("fingerprint"))).alias("key"))
    a, b = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    start = F.floor(F.shiftright("key", 32) / len(KEY_SEGMENTS)).cast("int")
    return (a.join(b, "key").where(F.col("a") < F.col("b"))
            .where(_within_budgets(difference, start, max_bits) & (F.bit_count(difference) <= max_bits))
            .select("a", "b").distinct())


def components(printed: DataFrame, doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """``component_id``, the smallest document id of the component, for every
    fingerprint.  A component whose documents all lack an id has a null one."""
    prints = stored(printed.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "fingerprints")
    members = component_of(near_pairs(prints, max_bits), "simhash-links")
    labelled = (prints.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return stored(labelled.select("fingerprint", "component").join(firsts, "component"), "components")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's id, fingerprint and ``component_id``."""
    printed = stored(add_fingerprints(docs, [doc_id], text, shingle), "document-fingerprints")
    groups = components(printed, doc_id, max_bits)
    return printed.join(groups.drop("component"), "fingerprint").select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every component, with all its columns: that with the
    smallest id (null ids last), and of repeated ids the first row."""
    row = free_name(docs, "_row")
    numbered = with_row_ids(docs, "numbered-documents", row)
    printed = stored(add_fingerprints(numbered, [row, doc_id], text, shingle), "document-fingerprints")
    groups = components(printed, doc_id, max_bits)
    rank = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col(row))
    firsts = printed.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    kept = (firsts.join(groups, "fingerprint").groupBy("component").agg(F.min("rank").alias("rank"))
            .select(f"rank.{row}"))
    return numbered.where(has_note(row, write_notes(kept, row, "kept-rows"))).drop(row)
