"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only documents are labelled. Every sentence gets a probability from its words; a document is
toxic unless all its sentences are clean (noisy-or). Fitting the documents' labels through
that rule teaches the model which sentences offend.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import NON_WORD, Words, filter_texts, labelled_texts, map_texts, runs, share

BUCKETS = 1 << 18
PER_CLASS = 4000
THRESHOLD = 0.7
# log-odds of a sentence without telling words: low, but with a slope to learn from
PLAIN = -9.0

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


class Sentences:
    """Word features of the sentences of several texts.

    A sentence ends after ``.``, ``!``, ``?`` or a line break. Features are the word without
    punctuation and its first four and five bytes, which catch inflected forms.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts, NON_WORD)
        self.words = words
        ends = np.cumsum(_ENDS[words.data])
        text = words.texts_of_words()
        number = ends[words.starts] if len(words.starts) else np.zeros(0, np.int64)
        fresh = np.ones(len(number), bool)
        fresh[1:] = (number[1:] != number[:-1]) | (text[1:] != text[:-1])
        self.first_word = np.flatnonzero(fresh)
        self.text = text[self.first_word]
        self.features = np.stack([words.hashes(), words.hashes(first=4), words.hashes(first=5)],
                                 axis=1) % np.uint64(BUCKETS)
        self.features = self.features.astype(np.int32)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each sentence's feature weights."""
        if not len(self.first_word):
            return np.zeros(0)
        return np.add.reduceat(weights[self.features].sum(axis=1, dtype=np.float64), self.first_word)


def _beyond_plain(logits: np.ndarray, bias: float) -> np.ndarray:
    """What each sentence adds to its text's noisy-or, less what one without telling words would.

    So plain sentences add nothing, however many a text has.
    """
    return np.logaddexp(0, logits) - np.logaddexp(0, bias)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_logits(self, sentences: Sentences) -> np.ndarray:
        return sentences.sums(self.weights) + self.bias

    def text_scores(self, sentences: Sentences, logits: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic, from its sentences' log-odds.

        """
        added = _beyond_plain(logits, self.bias)
        return -np.expm1(-np.bincount(sentences.text, weights=added, minlength=len(sentences.words)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic; 0 for a text without words."""
        sentences = Sentences(texts)
        return self.text_scores(sentences, self.sentence_logits(sentences))


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 150, rate: float = 0.5,
        least_texts: int = 3, sparsity: float = 0.1) -> ToxicityModel:
    """Fit by projected gradient steps with a step size per weight.

    Only features found in ``least_texts`` toxic texts (and in 1 of 200) may count, and their
    weights cannot be negative: an insult offends whatever stands beside it. ``sparsity`` is
    the price of a weight. With labels of one class only (or none) every text scores near 0.
    """
    weights, bias = np.zeros(BUCKETS), PLAIN
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(weights.astype(np.float32), -30.0)
    toxic = labels == 1
    found = np.zeros((2, BUCKETS), np.int64)  # clean and toxic texts with each feature
    for at, run in runs(texts):
        s = Sentences(run)
        once = np.unique(np.repeat(s.words.texts_of_words(), s.features.shape[1]) * BUCKETS
                         + s.features.reshape(-1))
        kind = labels[at + once // BUCKETS]
        found += np.bincount(kind * BUCKETS + once % BUCKETS, minlength=2 * BUCKETS).reshape(2, -1)
    telling = ((found[1] >= max(least_texts, toxic.sum() / 200))
               & (found[1] / toxic.sum() > 2 * found[0] / (~toxic).sum()))
    sentences, buckets, owners, count = [], [], [], 0
    for at, run in runs(texts):
        s = Sentences(run)
        lengths = np.diff(np.append(s.first_word, len(s.features)))
        word, column = np.nonzero(telling[s.features])
        sentences.append(count + np.repeat(np.arange(len(lengths)), lengths)[word])
        buckets.append(s.features[word, column])
        owners.append(at + s.text)
        count += len(lengths)
    sentence, bucket, text = map(np.concatenate, (sentences, buckets, owners))
    seen = np.full(BUCKETS, 1e-2)
    weights[telling] = 1.0
    for _ in range(epochs):
        logits = np.bincount(sentence, weights=weights[bucket], minlength=count) + bias
        p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        total = np.bincount(text, weights=_beyond_plain(logits, bias), minlength=len(labels))[text]
        slope = np.where(toxic[text], -p / np.expm1(np.clip(total, 1e-9, 50)), p)
        gradient = np.bincount(bucket, weights=slope[sentence], minlength=BUCKETS)
        gradient[telling] += sparsity
        seen += gradient ** 2
        weights = np.maximum(weights - rate * gradient / np.sqrt(seen), 0)
    return ToxicityModel(weights.astype(np.float32), bias)


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from at most about ``per_class`` labelled texts of each class.

    Texts whose doc_id falls in the held-out third are never learned from.
    """
    return fit(*labelled_texts(docs, labels.filter(share("doc_id", 3) != 1), "toxic", per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted, n_offending and worst_sentence.

    ``n_offending`` counts sentences that are likelier toxic than not, ``worst_sentence`` is the
    text of the likeliest one (null if none offends). Reads doc_id and text only. Null and
    empty texts score 0, repeated rows are scored each, an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text")
        n = len(texts)
        sentences = Sentences(texts)
        logits = shared.value.sentence_logits(sentences)
        offending = np.flatnonzero(logits > 0)
        worst: list[str | None] = [None] * n
        words = sentences.words
        last = np.append(sentences.first_word[1:], len(words.starts)) - 1
        for i in offending[np.argsort(logits[offending], kind="stable")]:
            a, b = words.starts[sentences.first_word[i]], words.ends[last[i]]
            worst[sentences.text[i]] = words.data[a:b].tobytes().decode("utf-8", "replace")
        return {"doc_id": batch.column("doc_id"), "score": shared.value.text_scores(sentences, logits),
                "n_offending": np.bincount(sentences.text[offending], minlength=n),
                "worst_sentence": pa.array(worst, pa.string())}

    scored = map_texts(docs.select("doc_id", "text"), run,
                       "doc_id long, score double, n_offending long, worst_sentence string")
    return scored.select("doc_id", (share("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                         "n_offending", "worst_sentence")


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that the model does not call toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda texts: shared.value.score(texts) < THRESHOLD)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the labelled documents and score every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_toxicity(docs, train(docs, labels))
