"""Benchmark passages in training documents, also edited or paraphrased ones.

1. Test items are cut into windows of up to 64 words that overlap by half.
   Their runs of five words are the seeds.
2. One pass over the documents keeps the passages (192 words, overlapping by
   half) that hold a seed.  A bitmap of fixed size, whatever the number of
   items, tells most other passages apart; a join on the seeds does the rest.
3. A rare seed, held by at most ``RARE`` windows, is reason enough to compare a
   passage with a window.  Stock phrases of test items give common seeds; these
   count only together with one of the window's rarest words.  An alignment that
   reaches the least score leaves out so few words that it matches at least one
   of them, so the condition loses no copy, however edited.
4. Smith-Waterman alignment scores each proposed passage against the window:
   1 for a matching word, -0.5 for a changed, missing or added one, divided by
   the window's length.  From 0.5 on the document counts as contaminated.

Words are lower-cased (A-Z) and parted by white space and ASCII punctuation.
Null and empty texts never match.  An item of fewer than five words only
matches a document that consists of just these words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decennial.llm.common import free_name, shingle_hashes, stored, utf8, with_row_ids, word_hashes
from decennial.llm.notes import has_note, write_notes

SEED_WORDS = 5
WINDOW = 64
PASSAGE = 192
PENALTY = 0.5
RARE = 16
BITMAP_BITS = 1 << 26           # 8 MB
_TO_SPACE = bytes(ord(" ") if not chr(b).isalnum() and b < 128 else b for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_TO_SPACE).split()


def _item_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words_out, hashes, seeds = [], [], [], []
            for row, text in enumerate(utf8(batch.column(1))):
                words = words_of(text)
                last = max(len(words) - WINDOW, 0)
                for start in sorted({*range(0, last, WINDOW // 2), last}) if words else ():
                    part = words[start:start + WINDOW]
                    rows.append(row)
                    words_out.append(b" ".join(part))
                    hashes.append(word_hashes(words_out[-1]).view(np.int64))
                    seeds.append(np.unique(shingle_hashes(part, SEED_WORDS)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(words_out, pa.binary()),
                 pa.array(hashes, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64()))],
                names=["_item", "_window_words", "_hashes", "_seeds"])

    found = items.select(F.col(item_id).alias("_item"), F.col(text).cast("binary").alias("_text"))
    schema = StructType([found.schema["_item"], *StructType.fromDDL(
        "_window_words binary, _hashes array<bigint>, _seeds array<bigint>")])
    return with_row_ids(found.mapInArrow(run, schema), "item-windows", "_window")


def _window_keys(windows: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Keys that propose a window (``_window``, ``key``), and the common seeds (``key``).

    A rare seed is a key by itself.  A common one is combined with each of the
    window's rarest words: one more than an alignment can leave unmatched.
    """
    seeds = windows.select("_window", F.explode("_seeds").alias("key"))
    common = stored(seeds.groupBy("key").count().where(F.col("count") > RARE).select("key"), "common-seeds")
    stock = seeds.join(common, "key", "left_semi")
    words = windows.join(stock.select("_window").distinct(), "_window", "left_semi").select(
        "_window", F.size("_hashes").alias("length"), F.explode("_hashes").alias("word"))
    uses = words.groupBy("word").agg(F.count_distinct("_window").alias("uses"))
    left_out = F.floor(F.col("length") * ((1 - least) / (1 + PENALTY)) + 1e-9).cast("int")
    rarest = (words.join(uses, "word").groupBy("_window", "length")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("words"))
              .select("_window", F.explode(F.array_distinct(F.slice("words.word", F.lit(1), left_out + 1))).alias("word")))
    combined = stock.join(rarest, "_window").select("_window", F.col("key").bitwiseXOR(F.col("word")).alias("key"))
    return stored(seeds.join(common, "key", "left_anti").select("_window", "key").union(combined), "window-keys"), common


def _bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for every key modulo ``BITMAP_BITS``."""
    parts = (keys.select((F.pmod("key", F.lit(BITMAP_BITS)) + 1).alias("bit"))
             .groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part in parts:
        start = (part["part"] - 1) * len(part["bits"])
        bits[start:start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return bits


def _in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % np.uint64(BITMAP_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _passages(docs: DataFrame, keep: list[str], text: str, key_bits: np.ndarray, common_bits: np.ndarray) -> DataFrame:
    """Passages that hold a key of some window, with these ``_keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = PASSAGE // 2
        for batch in batches:
            rows, starts, passages, keys = [], [], [], []
            for row, text in enumerate(utf8(batch.column(len(keep)))):
                words = words_of(text)
                hashes = shingle_hashes(words, SEED_WORDS)
                alone, common = _in_bitmap(key_bits, hashes), _in_bitmap(common_bits, hashes)
                at = np.flatnonzero(alone | common)
                for tile in np.union1d(at // step, np.maximum(at // step - 1, 0)).tolist():
                    start = tile * step
                    inside = at[(at >= start) & (at <= start + PASSAGE - SEED_WORDS)]
                    passage = b" ".join(words[start:start + PASSAGE])
                    found = hashes[inside[alone[inside]]]
                    stock = np.unique(hashes[inside[common[inside]]])
                    if len(stock):
                        combined = (stock[:, None] ^ np.unique(word_hashes(passage))).ravel()
                        found = np.append(found, combined[_in_bitmap(key_bits, combined)])
                    if len(found):
                        rows.append(row)
                        starts.append(start)
                        passages.append(passage)
                        keys.append(np.unique(found).view(np.int64))
            kept = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(starts, pa.int64()), pa.array(passages, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=[*keep, "_start", "_words", "_keys"])

    schema = StructType(docs.select(*keep).schema.fields
                        + StructType.fromDDL("_start bigint, _words binary, _keys array<bigint>").fields)
    return with_row_ids(docs.select(*keep, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema),
                        "seeded-passages", "_passage")


def proposed_pairs(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", least: float = 0.5) -> DataFrame:
    """Passages beside the windows that they share a key with, ready for the alignment."""
    windows = _item_windows(items, item_id, item_text)
    keys, common = _window_keys(windows, least)
    passages = _passages(docs, keep, text, _bitmap(keys), _bitmap(common))
    hits = passages.select("_passage", F.explode("_keys").alias("key"))
    proposed = stored(hits.join(keys, "key").select("_passage", "_window").distinct(), "proposed-pairs")
    return (proposed.join(passages.drop("_keys"), "_passage").join(windows.drop("_hashes", "_seeds"), "_window")
            .drop("_passage", "_window"))


def _best_end(a: np.ndarray, b: np.ndarray) -> tuple[float, int, int]:
    """Score of the best local alignment, and where it ends in ``a`` and ``b``."""
    slope = PENALTY * np.arange(len(b))
    before = np.zeros(len(b) + 1)
    best = (0.0, 0, 0)
    for i, word in enumerate(a):
        line = np.maximum(before[:-1] + np.where(b == word, 1.0, -PENALTY), before[1:] - PENALTY)
        line = np.maximum.accumulate(np.maximum(line, 0) + slope) - slope
        end = int(line.argmax())
        if line[end] > best[0]:
            best = (float(line[end]), i + 1, end + 1)
        before[1:] = line
    return best


def align(item: list[bytes], passage: list[bytes]) -> tuple[float, int, int]:
    """Smith-Waterman score per word of ``item``, and the aligned span of ``passage``."""
    number: dict[bytes, int] = {}
    a, b = (np.array([number.setdefault(w, len(number)) for w in words]) for words in (item, passage))
    score, end_a, end_b = _best_end(a, b)
    _, _, back = _best_end(a[:end_a][::-1], b[:end_b][::-1])
    return score / max(len(item), 1), end_b - back, end_b


def _scored(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs that score ``least`` or more, with the score and the matching words."""
    names = [c for c in pairs.columns if c not in ("_window_words", "_words")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (item, passage) in enumerate(zip(batch.column("_window_words").to_pylist(),
                                                      batch.column("_words").to_pylist(), strict=True)):
                words, wanted = passage.split(), item.split()
                # No alignment scores more than the item's words that occur at all.
                if sum(map(set(words).__contains__, wanted)) < least * len(wanted):
                    continue
                score, start, end = align(wanted, words)
                if score >= least:
                    rows.append(row)
                    found.append((score, start, end, b" ".join(words[start:end])))
            kept = batch.select(names).take(pa.array(rows, pa.int64()))
            score, start, end, passage = zip(*found, strict=True) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(score, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                 pa.array([p.decode("utf-8", "replace") for p in passage], pa.string())],
                names=[*names, "score", "first_word", "end_word", "passage"])

    schema = StructType(pairs.select(*names).schema.fields + StructType.fromDDL(
        "score double, first_word bigint, end_word bigint, passage string").fields)
    return pairs.mapInArrow(run, schema)


def find_leaks(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
               item_text: str = "text", least: float = 0.5) -> DataFrame:
    """For every document and test item that it holds: the ``keep`` columns,
    the item's id (as ``item_id``), ``score`` (0 to 1), the span of words and
    the ``passage`` of the best match.  Rows with equal ``keep`` columns count as one document."""
    pairs = proposed_pairs(docs, items, keep, text, item_id, item_text, least)
    place = F.struct("score", -F.col("_start"), (F.col("_start") + F.col("first_word")).alias("first_word"),
                     (F.col("_start") + F.col("end_word")).alias("end_word"), "passage")
    return (_scored(pairs, least).groupBy(*keep, "_item").agg(F.max(place).alias("best"))
            .select(*keep, F.col("_item").alias("item_id"), "best.score", "best.first_word", "best.end_word",
                    "best.passage"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text",
                      least: float = 0.5) -> DataFrame:
    """Documents that hold no test item, with all their columns."""
    row = free_name(docs, "_row")
    numbered = with_row_ids(docs, "numbered-documents", row)
    leaks = find_leaks(numbered, items.select(F.lit(0).alias("item_id"), item_text), [row], text,
                       item_text=item_text, least=least)
    return numbered.where(~has_note(row, write_notes(leaks.select(row), row, "contaminated-rows"))).drop(row)
