"""Toxicity scores from subword-bag embeddings.

Words are bags of hashed character n-grams, and every n-gram has a small
embedding vector.  A window of text is the average of its n-grams' vectors,
and a linear softmax over that average gives the probability that the window
is toxic.  Embeddings and softmax are trained together, so a misspelling never
seen in training is scored through the n-grams it shares with known words.

An insult in a long text would vanish in one average, so a text has the score
of its most toxic window; the windows cover the whole text and overlap by
half.  Training labels texts, not windows: each round picks the window that
scores highest in every training text and learns from those.

Words are cut at ASCII white space and lower-cased for A-Z; n-grams are taken
over UTF-8 bytes.  Null and empty texts score like a window without any known
n-gram.  Without labels of both classes every text gets the labelled share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decennial.llm.common import add_text_columns, keep_texts, rated_texts

BUCKET_BITS = 17
DIMENSIONS = 8
WINDOW = 192        # bytes
STEP = WINDOW // 2
PART = STEP << 12   # bytes of a text that are scored at once
# Texts in a gradient step, and the least number of steps in a training round.
BATCH, BATCHES = 32, 150
# Strength of the damping of rare n-grams, and of the softmax, at the start.
DAMPING, START = 0.3, 2.0
# Odd multipliers that hash n-grams of 4 and 5 bytes to separate buckets.
MULTIPLIERS = {4: 0x9E3779B97F4A7C15, 5: 0xC2B2AE3D27D4EB4F}


def normalised(text: bytes | None) -> bytes:
    """Lower-cased words between single spaces, padded to whole windows.  A word
    said several times in a row counts once, so repetition has no weight."""
    words = (text or b"").lower().split()
    joined = b" " + b" ".join([w for w, before in zip(words, [b"", *words]) if w != before]) + b" "
    steps = max(2, -(-len(joined) // STEP))
    return joined.ljust(steps * STEP + 5, b" ")


def subword_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of the n-grams that start at each byte (last axis); 0 where a
    word ends inside the n-gram.  The result is five bytes shorter."""
    length = data.shape[-1] - 5
    part = [data[..., i:i + length].astype(np.uint64) for i in range(5)]
    space = [p == 32 for p in part]
    inner = space[1] | space[2]
    code = part[0] | part[1] << 8 | part[2] << 16 | part[3] << 24
    out = []
    for n in (4, 5):
        if n == 5:
            inner = inner | space[3]
            code = code | part[4] << 32
        bucket = (code * np.uint64(MULTIPLIERS[n])) >> np.uint64(64 - BUCKET_BITS)
        out.append(np.where(inner, 0, bucket).astype(np.int32))
    return np.stack(out, -1)


@dataclass
class ToxicityModel:
    """``weights[b]``: bucket b's embedding applied to the softmax's difference."""

    weights: np.ndarray
    bias: float

    def best_window(self, text: bytes) -> tuple[float, int]:
        """Logit and first byte of the most toxic window of a normalised text."""
        best, place = -np.inf, 0
        # Part by part, overlapping by a step, so that memory doesn't grow with the text.
        for start in range(0, len(text) - 5 - STEP, PART):
            part = np.frombuffer(text, np.uint8)[start:start + PART + STEP + 5]
            steps = self.weights[subword_buckets(part)].sum(-1).reshape(-1, STEP).sum(1)
            windows = steps[:-1] + steps[1:]
            if windows.max() > best:
                best, place = float(windows.max()), start + int(windows.argmax()) * STEP
        return best / WINDOW + self.bias, place

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        logits = np.array([self.best_window(normalised(t))[0] for t in texts])
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -500, 500)))


def fit(texts: list[bytes | None], toxic: np.ndarray, rounds: int = 8, rate: float = 0.1,
        seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly by stochastic gradient steps."""
    toxic = np.asarray(toxic, dtype=np.int64)
    if len(np.unique(toxic)) < 2:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    texts = [normalised(t) for t in texts]
    # Start: how much more often toxic texts hold an n-gram, damped for rare ones.
    held = np.zeros((2, 1 << BUCKET_BITS))
    for text, label in zip(texts, toxic, strict=True):
        held[label, np.unique(subword_buckets(np.frombuffer(text, np.uint8)))] += 1
    held = held / np.bincount(toxic, minlength=2)[:, None] + DAMPING / np.sqrt(np.bincount(toxic).min())
    emb = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    emb[:, 0] = np.log(held[1] / held[0])
    soft = np.zeros((DIMENSIONS, 2), np.float32)
    soft[0] = -START, START
    bias = np.array([START, -START], np.float32)
    emb[0] = 0
    start = [ToxicityModel(emb[:, 0], 0.0).best_window(t)[1] for t in texts]
    class_weight = len(toxic) / (2 * np.bincount(toxic, minlength=2))
    for r in range(rounds):
        windows = np.stack([np.frombuffer(t, np.uint8, WINDOW + 5, s) for t, s in zip(texts, start, strict=True)])
        passes = -(-BATCHES * BATCH // len(texts))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(passes)])
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            ids = subword_buckets(windows[batch]).reshape(len(batch), -1)
            mean = emb[ids].sum(1) / WINDOW
            logits = mean @ soft + bias
            prob = np.exp(logits - logits.max(1, keepdims=True))
            prob /= prob.sum(1, keepdims=True)
            error = ((prob - np.eye(2)[toxic[batch]]) * class_weight[toxic[batch], None]).astype(np.float32)
            back = (error @ soft.T) * rate
            soft -= rate * mean.T @ error
            bias -= 0.01 * rate * error.sum(0)
            np.subtract.at(emb, ids.ravel(), np.repeat(back, ids.shape[1], 0) / 8)
            emb[0] = 0
        model = ToxicityModel(emb @ (soft[:, 1] - soft[:, 0]), float(bias[1] - bias[0]))
        start = np.array([model.best_window(t)[1] for t in texts])
    return model


def train(docs: DataFrame, ratings: DataFrame, label: str = "toxic", per_class: int = 3000) -> ToxicityModel:
    """A model from at most ``per_class`` rated documents of either class."""
    texts, toxic = [], []
    for value in (0, 1):
        some, _ = rated_texts(docs, ratings.where(F.col(label) == value), label, per_class)
        texts += some
        toxic += [value] * len(some)
    return fit(texts, np.array(toxic))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and ``score`` (0 to 1) of every document."""
    return add_text_columns(docs, text, keep, "score double", lambda texts: {"score": model.scores(texts)})


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Documents that score below ``threshold``, with all their columns."""
    return keep_texts(docs, text, lambda texts: model.scores(texts) < threshold)
