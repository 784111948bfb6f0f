"""Text quality as an ordinal grade (cumulative-link regression).

Raters grade texts 0, 1, ..., K-1.  One weight vector over hashed text features
is shared by all grades, and K-1 ordered thresholds cut its score:
P(grade >= k) = sigmoid(score - threshold_k).  The expected grade is the sum of
these tail probabilities, and a tail probability decides which texts to keep.

Features describe how a text is written, not what it says, so that they hold
for any language: letters and digits are replaced by their class, a word that
repeats the one before it by a mark, and the shares of the resulting character
trigrams are hashed to ``BUCKETS`` features.  Null and empty texts have no
features; they get the grade that the thresholds alone give.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from decennial.llm.common import add_text_columns, keep_texts, rated_texts

BUCKETS = 4096
REPEAT = b"\x01"
# Upper case, lower case (and all non-ASCII bytes), digits; other signs stay.
SHAPE = bytes(ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b > 127 else
              ord("0") if 48 <= b <= 57 else b for b in range(256))


def features(text: bytes | None) -> np.ndarray:
    """Shares of the hashed shape trigrams of a whole UTF-8 text, scaled by 10."""
    words = (text or b"").split()
    shape = b" ".join([w if w != before else REPEAT for w, before in zip(words, [b"", *words])]).translate(SHAPE)
    if len(shape) < 3:
        return np.zeros(BUCKETS, np.float32)
    codes = np.frombuffer(shape, np.uint8).astype(np.uint32)
    grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
    hashed = (grams * np.uint32(2654435761)) >> np.uint32(20)
    return np.sqrt(np.bincount(hashed, minlength=BUCKETS) / len(grams)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray      # ascending, one per grade above 0

    def tails(self, texts: list[bytes | None]) -> np.ndarray:
        """P(grade >= k) for k = 1..K-1, one row per text."""
        score = np.array([features(t) @ self.weights for t in texts], float).reshape(-1, 1)
        return _sigmoid(score - self.thresholds)


def fit(texts: list[bytes | None], grades: np.ndarray, n_grades: int, steps: int = 400,
        rate: float = 0.05, penalty: float = 1e-4) -> GradeModel:
    """Maximum-likelihood fit with Adam steps over all rows.

    Thresholds are a first value plus positive gaps, so they stay ordered.
    Without any rating all grades are equally likely.
    """
    grades = np.asarray(grades, dtype=np.int64)
    at_least = [(np.sum(grades >= k) + 0.5) / (len(grades) + 1) for k in range(1, n_grades)]
    first = -np.log(at_least[0] / (1 - at_least[0]))
    gaps = np.full(n_grades - 2, 0.0)
    weights = np.zeros(BUCKETS)
    if len(np.unique(grades)) < 2:
        at_least = np.minimum.accumulate(np.array(at_least) - 1e-6 * np.arange(n_grades - 1))
        return GradeModel(weights.astype(np.float32), -np.log(at_least / (1 - at_least)))
    x = np.stack([features(t) for t in texts])
    params = np.concatenate([weights, [first], gaps])
    m, v = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, thresholds = params[:BUCKETS], np.cumsum(np.concatenate([params[BUCKETS:BUCKETS + 1],
                                                                          np.exp(params[BUCKETS + 1:])]))
        tail = _sigmoid((x @ weights.astype(np.float32))[:, None] - thresholds)
        tail = np.pad(tail, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = tail * (1 - tail)
        share = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        d_score = -(slope[rows, grades] - slope[rows, grades + 1]) / share / len(grades)
        d_cut = np.zeros_like(tail)
        d_cut[rows, grades] += slope[rows, grades] / share / len(grades)
        d_cut[rows, grades + 1] -= slope[rows, grades + 1] / share / len(grades)
        d_cut = d_cut[:, 1:-1].sum(0)
        later = np.cumsum(d_cut[::-1])[::-1]
        grad = np.concatenate([d_score.astype(np.float32) @ x + penalty * weights, later[:1],
                               later[1:] * np.exp(params[BUCKETS + 1:])])
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad * grad
        params = params - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    thresholds = np.cumsum(np.concatenate([params[BUCKETS:BUCKETS + 1], np.exp(params[BUCKETS + 1:])]))
    return GradeModel(params[:BUCKETS].astype(np.float32), thresholds)


def train(docs: DataFrame, ratings: DataFrame, grade: str, n_grades: int, size: int = 4000) -> GradeModel:
    """A model from at most ``size`` rated documents; grades run from 0 to ``n_grades`` - 1."""
    return fit(*rated_texts(docs, ratings, grade, size), n_grades)


def grade_texts(docs: DataFrame, model: GradeModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns, ``expected_grade`` and ``tails`` (P(grade >= 1), P(grade >= 2), ...)."""
    def compute(texts: list[bytes | None]) -> dict:
        tails = model.tails(texts)
        return {"expected_grade": tails.sum(1), "tails": tails.tolist()}

    return add_text_columns(docs, text, keep, "expected_grade double, tails array<double>", compute)


def keep_good(docs: DataFrame, model: GradeModel, grade: int = 1, least: float = 0.5,
              text: str = "text") -> DataFrame:
    """Documents that reach ``grade`` with probability ``least``, with all their columns."""
    return keep_texts(docs, text, lambda texts: model.tails(texts)[:, grade - 1] >= least)
