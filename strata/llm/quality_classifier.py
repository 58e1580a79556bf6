"""Text quality by a naive Bayes support vector machine.

Each text becomes the set of its word n-grams and of n-grams over word shapes (symbols,
capitals, repeats). An indicator is scaled by how much more often its n-gram occurs in good
than in bad texts (log-count ratio), and a linear hinge-loss model is fitted to the scaled
indicators by dual coordinate descent. A logistic curve turns the margin into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import SPACES, Words, filter_texts, labelled_texts, map_texts, mix, runs, share

BUCKETS = 1 << 18
PER_CLASS = 4000
THRESHOLD = 0.7

_UPPER = np.array([chr(i).isascii() and chr(i).isupper() for i in range(256)])
_LOWER = np.array([i >= 128 or chr(i).islower() for i in range(256)])
_MARKS = np.array([i < 128 and not chr(i).isalnum() and not SPACES[i] for i in range(256)])


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each text's n-grams, with repeats, and where each text's begin."""
    words = Words(texts)
    n = len(words.starts)
    own = words.hashes(lower=False)
    text = words.texts_of_words()
    marks = words.count(_MARKS)
    repeat = np.zeros(n, bool)
    repeat[1:] = (own[1:] == own[:-1]) & (text[1:] == text[:-1])
    shape = (np.minimum(marks, 3) + 4 * (words.count(_UPPER) > 1) + 8 * (words.count(_LOWER) > 0)
             + 16 * repeat).astype(np.uint64)
    pair, triple = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    pair[1:] = own[:-1] * np.uint64(3) + own[1:]
    triple[2:] = (shape[:-2] * np.uint64(1024) + shape[1:-1] * np.uint64(32) + shape[2:]
                  + np.uint64(1 << 20))
    place = np.arange(n) - words.offsets[:-1][text] if n else np.zeros(0, np.int64)
    pair[place < 1] = 1
    triple[place < 2] = 2
    grams = np.stack([own, mix(pair), mix(triple)], axis=1) % np.uint64(BUCKETS)
    return grams.reshape(-1).astype(np.int64), words.offsets * 3


@dataclass
class QualityModel:
    """Weights per bucket, with the log-count ratios multiplied in, and the logistic curve."""
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        grams, offsets = _buckets(texts)
        last = np.zeros(BUCKETS, np.int64)
        out = np.full(len(texts), self.bias)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            own = grams[a:b]
            at = np.arange(b - a)
            last[own] = at
            out[i] += self.weights[own[last[own] == at]].sum()
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 (bad) to 1 (good); a null or empty text is scored by the bias alone."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def _logistic(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0]))
    return float(max(beta[0], 1e-3)), float(beta[1])


def fit(texts: pa.Array, labels: np.ndarray, cost: float = 0.1, epochs: int = 12,
        smoothing: float = 1.0) -> QualityModel:
    """Fit the model; a fifth of the texts only serve to fit the logistic curve.

    With labels of one class only (or none) the model scores every text 1.
    """
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), 1.0, 1.0, 30.0)
    rows: list[np.ndarray] = []
    for _, run in runs(texts):
        grams, offsets = _buckets(run)
        rows += [np.unique(grams[a:b]).astype(np.int32)
                 for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    order = np.random.default_rng(7).permutation(len(rows))
    held = order[:len(rows) // 5] if len(rows) >= 50 else order
    used = order[len(rows) // 5:] if len(rows) >= 50 else order
    counts = np.full((2, BUCKETS), smoothing)
    for i in used:
        counts[labels[i]][rows[i]] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    ratio = np.log(counts[1] / counts[0])

    weights, bias = np.zeros(BUCKETS), 0.0
    alpha = np.zeros(len(rows))
    norms = np.array([(ratio[r] ** 2).sum() + 1 for r in rows])
    sign = np.where(labels == 1, 1.0, -1.0)
    shuffle = np.random.default_rng(11)
    for _ in range(epochs):
        for i in shuffle.permutation(used):
            own, r = rows[i], ratio[rows[i]]
            slope = sign[i] * (weights[own] @ r + bias) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            step = (new - alpha[i]) * sign[i]
            if step:
                weights[own] += step * r
                bias += step
                alpha[i] = new
    model = QualityModel((weights * ratio).astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.bias + model.weights[rows[i]].sum() for i in held])
    model.slope, model.shift = _logistic(margins, labels[held])
    return model


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Learn from at most about ``per_class`` labelled texts of each class.

    Texts whose doc_id falls in the held-out quarter are never learned from.
    """
    return fit(*labelled_texts(docs, labels.filter(share("doc_id", 4) != 2), "quality", per_class))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    Reads doc_id and text only; other columns are ignored. Null and empty texts get the score
    of a text without n-grams, repeated rows are scored each, an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": shared.value.score(batch.column("text"))}

    scored = map_texts(docs.select("doc_id", "text"), run, "doc_id long, score double")
    return scored.select("doc_id", (share("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda texts: shared.value.score(texts) >= THRESHOLD)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the labelled documents and score every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_quality(docs, train(docs, labels))
