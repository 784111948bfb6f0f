"""Language-model scores from a hashed maximum-entropy model.

Every word belongs to one of 16 classes and, within it, to one of 16 endings, by
its last three bytes; a hash of the whole word then picks one of 16 groups.  The
probability of a word is factored:

    P(class | context) * P(ending | class, context)
        * P(group | ending, context) * P(word | group)

The first three factors are softmaxes over 16 outcomes.  Their weights are sums
of hashed feature rows: the last word and the last two words (n-grams), the last
word's ending, and the ending of the word before it (a skip).  Endings carry over
to words that are rare.  Groups are hashes, so only the last word and its ending
help to tell them apart.  The last factor comes from the words' counts in the
corpus; words never seen in training share a probability per group, as
large as the share of words there that were seen once.  How many they are is
estimated from the words that were seen once and twice (Chao's estimator).

Training runs over the whole corpus in ``ROUNDS`` passes, each over other
documents.  Every task makes gradient steps on its own copy of the weights; the
copies are then averaged, each row by how often the tasks met it.  Small partitions
share a task, so that the copies grow in number with the corpus alone.  Scoring runs
over blocks of tokens in numpy.  The counts of the ``FREQUENT`` most frequent
words go along to the tasks; all other words are joined with the table of
counts, so the vocabulary may grow with the corpus.

Texts are lower-cased (A-Z) and cut at ASCII white space, and an end token
follows.  Null and empty texts consist of that token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from decennial.llm.common import Texts, stored, utf8, with_row_ids

CLASSES = 16
LEVELS = 3                  # softmaxes: class, ending, group
GROUPS = CLASSES ** LEVELS
ROWS = 1 << 16              # hashed feature rows of each softmax
BLOCK = 256                 # rows that travel together when copies are averaged
FEATURES = [0, 1, 2, 3, 4], [0, 1, 2, 3, 4], [0, 1, 3]      # columns of the contexts that each softmax uses
ROUNDS = 2
RATE = 0.5
COPY_TOKENS = 1 << 20       # tokens that a copy of the weights learns from, at least
STEP = 8192                 # tokens in a gradient step or a scoring block
FREQUENT = 1 << 18
CACHED_WORDS = 300_000
END = b""


class _Codes(dict):
    """Word -> 64-bit number: its group in the lowest bits, a hash above."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ending = int.from_bytes(word[-3:]) * 0x9E3779B1 >> 16 & CLASSES * CLASSES - 1
        whole = xxh64_intdigest(word)
        self[word] = code = whole & -GROUPS | ending * CLASSES | whole >> 60
        return code


_codes = _Codes()           # kept by the worker process from batch to batch


def token_blocks(texts: Texts, size: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of the tokens of whole texts, and the text that each belongs to,
    in blocks of about ``size`` tokens; a longer text is a block of its own."""
    parts, rows, n = [], [], 0
    for row, text in enumerate(texts):
        words = (text or b"").lower().split()
        words.append(END)
        parts.append(np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words)))
        rows.append(np.full(len(words), row))
        n += len(words)
        if n >= size or row == len(texts) - 1:
            yield np.concatenate(parts), np.concatenate(rows)
            parts, rows, n = [], [], 0


def _contexts(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of the features before each token: none, the last word, the last two
    words, the last word's ending, and that of the word before it."""
    word, ending = np.zeros((3, len(codes)), np.uint64), np.zeros((3, len(codes)), np.uint64)
    for k in (1, 2):
        same = rows[k:] == rows[:-k]
        word[k, k:] = np.where(same, codes[:-k], 0)
        ending[k, k:] = np.where(same, codes[:-k] % np.uint64(GROUPS) // np.uint64(CLASSES) + np.uint64(1), 0)
    pair = word[1] * np.uint64(0xD6E8FEB86659FD93) + word[2]
    found = np.stack([word[0], word[1], pair, ending[1], ending[2]], 1)
    kind = np.arange(1, found.shape[1] + 1, dtype=np.uint64)
    found = (found + kind) * (np.uint64(0x9E3779B97F4A7C15) * (np.uint64(2) * kind + np.uint64(1)))
    return found ^ (found >> np.uint64(31))


def _rows_of(contexts: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Feature rows of a softmax, where ``given`` is what the softmaxes before it chose."""
    mixed = contexts + (given.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))[:, None]
    return (((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int64)


def _choices(codes: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each softmax the feature rows and the outcomes of a block of tokens."""
    group = (codes % np.uint64(GROUPS)).astype(np.int64)
    for level in range(LEVELS):
        chosen = group // CLASSES ** (LEVELS - 1 - level)
        yield _rows_of(contexts[:, FEATURES[level]], chosen // CLASSES), chosen % CLASSES


def _chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Softmax over the sums of the feature rows."""
    logits = weights.take(features[:, 0], 0)
    for k in range(1, features.shape[1]):
        logits += weights.take(features[:, k], 0)
    chances = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    chances /= (chances @ np.ones(CLASSES, np.float32))[:, None]
    return chances


def train_on(weights: np.ndarray, met: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> None:
    """Gradient steps on a block; ``met`` counts how often each feature row occurred.
    A row's rate falls with the root of its count.  The rows without context keep the
    corpus shares that they start with."""
    contexts = _contexts(codes, rows)
    for start in range(0, len(codes), STEP):
        part = slice(start, start + STEP)
        for level, (features, outcome) in enumerate(_choices(codes[part], contexts[part])):
            own, seen = weights[level], met[level]
            error = _chances(own, features)
            error[np.arange(len(outcome)), outcome] -= 1
            trained = features.shape[1] - 1
            flat = features[:, 1:].astype(np.uint16).ravel()
            order = np.argsort(flat, kind="stable")
            flat = flat.take(order)
            first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
            found, count = flat.take(first).astype(np.int64), np.diff(first, append=len(flat))
            slope = np.add.reduceat(np.ascontiguousarray(error.T).take(order // trained, 1), first, 1)
            seen[found] = times = seen.take(found) + count
            slope *= (RATE / np.sqrt(times * count + 1.0)).astype(np.float32)
            own[found] = own.take(found, 0) - slope.T


def group_scores(weights: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log10 P(group | context) of every token."""
    contexts = _contexts(codes, rows)
    out = np.zeros(len(codes))
    for start in range(0, len(codes), STEP):
        part = slice(start, start + STEP)
        for own, (features, outcome) in zip(weights, _choices(codes[part], contexts[part]), strict=True):
            out[part] += np.log10(_chances(own, features)[np.arange(len(outcome)), outcome])
    return out


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``code`` and ``uses`` of every distinct token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [codes for codes, _ in token_blocks(utf8(batch.column(0)))]
            if found:
                code, uses = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(uses)], names=["code", "uses"])

    rows = docs.select(F.col(text).cast("binary").alias("_text")).mapInArrow(run, "code bigint, uses bigint")
    return stored(rows.groupBy("code").agg(F.sum("uses").alias("uses")), "word-counts")


def _averaged(docs: DataFrame, text: str, weights: np.ndarray, met: np.ndarray,
              copies: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights after one pass over ``docs``, in at most ``copies`` tasks."""
    columns = "block int, met binary, change binary"

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = weights.copy(), met.copy()
        for batch in batches:
            for codes, rows in token_blocks(utf8(batch.column(0))):
                train_on(own, seen, codes, rows)
        new, change = (seen - met).ravel(), (own - weights).reshape(-1, CLASSES)
        for block in np.unique(np.flatnonzero(new) // BLOCK).tolist():
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            yield _block(block, new[part], change[part])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, count, change in _blocks(batch.to_pylist()):
                total, weighted = sums.get(block, (0.0, 0.0))
                sums[block] = total + count, weighted + change * count[:, None]
        for block, (total, weighted) in sums.items():
            yield _block(block, total, weighted / np.maximum(total, 1)[:, None])

    changes = docs.select(F.col(text).cast("binary").alias("_text")).coalesce(copies).mapInArrow(train, columns)
    total, change = np.zeros(met.size), np.zeros((met.size, CLASSES))
    for block, *parts in _blocks(changes.repartition("block").mapInArrow(average, columns).toLocalIterator()):
        part = slice(block * BLOCK, (block + 1) * BLOCK)
        total[part], change[part] = parts
    return (weights + change.reshape(weights.shape)).astype(np.float32), (met + total.reshape(met.shape)).astype(np.float32)


def _block(block: int, met: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    """Changes travel in half precision: every task sends its whole copy."""
    parts = met.astype(np.float32), np.clip(change, -6e4, 6e4).astype(np.float16)
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in parts]],
                                      names=["block", "met", "change"])


def _blocks(rows: Iterable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in rows:
        yield (row["block"], np.frombuffer(row["met"], np.float32).astype(np.float64),
               np.frombuffer(row["change"], np.float16).astype(np.float64).reshape(-1, CLASSES))


@dataclass
class LanguageModel:
    weights: np.ndarray
    counts: DataFrame           # code, uses
    tokens: int                 # in training
    types: int

    def groups(self) -> DataFrame:
        """log10 of the factor for a known word's count, and of an unseen word's probability, per group."""
        uses = (self.counts.groupBy(F.col("code").bitwiseAND(GROUPS - 1).alias("group"))
                .agg(F.sum("uses").alias("uses"), F.count_if(F.col("uses") == 1).alias("once"),
                     F.count_if(F.col("uses") == 2).alias("twice")))
        once = F.coalesce("once", F.lit(0)).cast("double")
        unseen = (once + 0.5) / (F.coalesce("uses", F.lit(0)) + 1)
        others = 1 + once * F.greatest(once - 1, F.lit(0.0)) / (2 * (F.coalesce("twice", F.lit(0)) + 1))
        return self.counts.sparkSession.range(GROUPS).withColumnRenamed("id", "group").join(uses, "group", "left").select(
            "group", F.log10((1 - unseen) / F.coalesce("uses", F.lit(1))).alias("known"),
            F.log10(unseen / others).alias("unseen"))


def _start(counts: DataFrame) -> np.ndarray:
    """Weights that give every group its share of all tokens, whatever the context."""
    uses = np.full(GROUPS, 0.5)
    for row in counts.groupBy(F.col("code").bitwiseAND(GROUPS - 1).alias("g")).agg(F.sum("uses").alias("n")).collect():
        uses[row["g"]] += row["n"]
    weights = np.zeros((LEVELS, ROWS, CLASSES), np.float32)
    always = _contexts(np.zeros(1, np.uint64), np.zeros(1))[:, :1]
    for level in range(LEVELS):
        table = np.log(uses.reshape(CLASSES ** level, CLASSES, -1).sum(2))
        rows = _rows_of(always, np.arange(len(table)))[:, 0]
        weights[level, rows] = table - table.mean(1, keepdims=True)
    return weights


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    counts = word_counts(docs, text)
    total = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    weights, met = _start(counts), np.zeros((LEVELS, ROWS), np.float32)
    copies = 1 + total["tokens"] // (ROUNDS * COPY_TOKENS)
    for k in range(ROUNDS):
        weights, met = _averaged(docs.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == k), text, weights, met, copies)
    return LanguageModel(weights, counts, total["tokens"], total["types"])


def _table(rows: DataFrame, *names: str) -> list[np.ndarray]:
    found = rows.toArrow()
    return [found[n].to_numpy() for n in names]


def score(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``n_tokens``, ``n_known`` (seen in training),
    ``base_score`` (by word counts alone) and ``score``, the log10 probability."""
    code, uses = _table(model.counts.orderBy(F.desc("uses"), "code").limit(FREQUENT), "code", "uses")
    order = np.argsort(code)
    code, uses = np.append(code[order], np.iinfo(np.int64).max), np.append(uses[order], 0)
    groups = stored(model.groups(), "word-groups")
    known = _table(groups.orderBy("group"), "known")[0]
    weights = model.weights
    scale = float(np.log10(model.tokens + 0.5 * (model.types + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            totals, rare = np.zeros((4, n)), []
            for codes, rows in token_blocks(utf8(batch.column(len(keep)))):
                signed = codes.view(np.int64)
                at = np.searchsorted(code, signed)
                found = (code[at] == signed) & (uses[at] > 0)
                count = np.where(found, uses[at], 1)
                values = [np.ones(len(codes)), found, np.where(found, np.log10(count + 0.5) - scale, 0),
                          group_scores(weights, codes, rows)
                          + np.where(found, np.log10(count) + known[signed & (GROUPS - 1)], 0)]
                totals += [np.bincount(rows, v, n) for v in values]
                ends = np.cumsum(np.bincount(rows[~found], minlength=n)[np.unique(rows)])
                rare += np.split(signed[~found], ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *[pa.array(t.astype(np.int64)) for t in totals[:2]],
                 *[pa.array(t) for t in totals[2:]], pa.array(rare, pa.list_(pa.int64()))],
                names=[*keep, "n_tokens", "n_known", "base_score", "score", "_rare"])

    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(
        "n_tokens bigint, n_known bigint, base_score double, score double, _rare array<bigint>").fields)
    texts = docs.select(*keep, F.col(text).cast("binary").alias("_text"))
    scored = with_row_ids(texts.mapInArrow(run, schema), "scored-documents")
    rare = (scored.select("_row", F.explode("_rare").alias("code")).join(model.counts, "code", "left")
            .withColumn("group", F.col("code").bitwiseAND(GROUPS - 1)).join(F.broadcast(groups), "group"))
    seen = F.col("uses").isNotNull()
    added = rare.groupBy("_row").agg(
        F.count("uses").alias("_known"), F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.5) - scale).alias("_base"),
        F.sum(F.when(seen, F.log10("uses") + F.col("known")).otherwise(F.col("unseen"))).alias("_score"))
    plus = lambda name, more: (F.col(name) + F.coalesce(F.col(more), F.lit(0))).alias(name)
    return scored.drop("_rare").join(added, "_row", "left").select(
        *keep, "n_tokens", plus("n_known", "_known"), plus("base_score", "_base"), plus("score", "_score"))
