"""Language of whole texts, with the spans of texts that mix languages.

The script of a word leaves the languages written in it as candidates. Each word then scores
every candidate by its hashed form, beginning and ending. The Viterbi path through these
scores, with a penalty for switching, labels each word; the language with most letters wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import NON_WORD, Words, bounded_sample, map_texts, runs, share

BUCKETS = 1 << 16
FEATURES = 4
PER_LANGUAGE = 2000
MOST_CHARS = 200_000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"

# First code points of the ranges that tell scripts apart: Latin, Greek, Cyrillic, Armenian,
# Hebrew, Arabic, Indic, Thai and Lao, other, Georgian, Hangul, other, Latin again, other,
# kana, Han, Hangul, other.
SCRIPT_STARTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xF00, 0x10A0,
                          0x1100, 0x1200, 0x1E00, 0x2000, 0x3040, 0x3400, 0xAC00, 0xD7B0])
SCRIPTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 8, 0, 8, 11, 12, 10, 8])

# the first byte of each character but digits; separators are no part of words
_LETTERS = np.array([not 0x80 <= i < 0xC0 and not 0x30 <= i < 0x3A for i in range(256)])


def _scripts(words: Words) -> np.ndarray:
    """The script of each word's first character."""
    data = np.append(words.data, np.zeros(4, np.uint8)).astype(np.int64)
    a, b, c, d = (data[words.starts + i] for i in range(4))
    point = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(
        a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63,
        (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63)))
    return SCRIPTS[np.searchsorted(SCRIPT_STARTS, point, side="right") - 1]


def _features(words: Words) -> np.ndarray:
    return np.stack([words.hashes(), words.hashes(first=2), words.hashes(first=4),
                     words.hashes(last=3)], axis=1).astype(np.int64) % BUCKETS


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels, one per row, with the highest sum of scores less ``penalty`` per switch."""
    n, k = scores.shape
    total = scores.sum(axis=0)
    steady = int(total.argmax())
    if k == 1 or n == 0:
        return np.full(n, steady)
    # no run of other labels gains more than one switch costs: the path never leaves
    others = np.delete(scores, steady, axis=1).max(axis=1) - scores[:, steady]
    gain = np.concatenate([[0.0], np.cumsum(others)])
    if (gain - np.minimum.accumulate(gain)).max() <= penalty:
        return np.full(n, steady)
    back = []
    best = scores[0].tolist()
    for row in scores[1:].tolist():
        top = max(range(k), key=best.__getitem__)
        entry = best[top] - penalty
        back.append([top if entry > b else i for i, b in enumerate(best)])
        best = [max(b, entry) + r for b, r in zip(best, row, strict=True)]
    label = max(range(k), key=best.__getitem__)
    path = [label]
    for step in reversed(back):
        label = step[label]
        path.append(label)
    return np.array(path[::-1])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray      # buckets x languages
    written_in: np.ndarray   # scripts x languages

    def label(self, texts: pa.Array) -> tuple[list[str], np.ndarray, list[list[dict]]]:
        """Language, its share of the letters, and the spans of each text."""
        words = Words(texts, NON_WORD)
        letters = words.count(_LETTERS)
        scores = np.zeros((len(words.starts), len(self.languages)), np.float32)
        features = _features(words)
        for i in range(features.shape[1]):
            scores += self.weights[features[:, i]]
        possible = self.written_in[_scripts(words)]
        scores[~possible & possible.any(axis=1, keepdims=True)] = -50.0
        scores[letters == 0] = 0
        found, shares, spans = [], np.zeros(len(words)), []
        for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:], strict=True)):
            if not letters[a:b].any() or not self.languages or not _has_letter(texts, i):
                found.append(UNKNOWN)
                spans.append([])
                continue
            path = best_path(scores[a:b], SWITCH_PENALTY)
            held = np.bincount(path, weights=letters[a:b], minlength=len(self.languages))
            found.append(self.languages[int(held.argmax())])
            shares[i] = held.max() / held.sum()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [b - a]])
            spans.append([{"first_word": int(x), "n_words": int(y - x),
                           "lang": self.languages[path[x]]}
                          for x, y in zip(cuts[:-1], cuts[1:], strict=True)])
        return found, shares, spans


def _has_letter(texts: pa.Array, i: int) -> bool:
    text = texts[i].as_py()
    return text[:1].isalpha() or any(map(str.isalpha, text))


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Learn word scores of the languages given, one per text; no texts give only ``und``."""
    names = sorted(set(languages))
    own = np.array([names.index(x) for x in languages], np.int64)
    counts = np.full((BUCKETS, len(names)), 0.5)
    scripts = np.zeros((SCRIPTS.max() + 1, len(names)))
    for at, run in runs(texts) if names else ():
        words = Words(run, NON_WORD)
        label = own[at + words.texts_of_words()]
        for column in _features(words).T:
            counts += np.bincount(column * len(names) + label,
                                  minlength=BUCKETS * len(names)).reshape(BUCKETS, -1)
        np.add.at(scripts, (_scripts(words), label), 1)
    weights = np.log(counts / counts.sum(axis=0, keepdims=True)) / FEATURES
    written_in = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(names, weights.astype(np.float32), written_in)


def train(docs: DataFrame, per_language: int = PER_LANGUAGE, most_chars: int = MOST_CHARS) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, none longer than ``most_chars``.

    Both bound what the driver receives; texts of any length are labelled.
    Texts whose doc_id falls in the held-out quarter are never learned from.
    """
    known = docs.filter((share("doc_id", 4) != 2) & F.col("lang").isNotNull()
                        & (F.length("text") <= most_chars))
    rows = (bounded_sample(known.select("doc_id", "lang", "text"), "doc_id", "lang", per_language)
            .toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return fit(rows.column("text").combine_chunks(), rows.column("lang").to_pylist())


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score and spans.

    The language with most letters wins, the first by name of equal ones. ``score`` is its share of
    the letters; ``spans`` lists runs of words
    in one language. Reads doc_id and text only. A null text or one without letters gets
    ``und``, score 0 and no spans; repeated rows are labelled each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()),
                               ("lang", pa.string())]))

    def run(batch: pa.RecordBatch) -> dict:
        found, shares, spans = shared.value.label(batch.column("text"))
        return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(found, pa.string()),
                "score": shares, "spans": pa.array(spans, span)}

    labelled = map_texts(
        docs.select("doc_id", "text"), run, "doc_id long, lang_pred string, score double, "
        "spans array<struct<first_word: long, n_words: long, lang: string>>")
    return labelled.select("doc_id", (share("doc_id", 4) == 2).alias("held_out"),
                           "lang_pred", "score", "spans")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Learn from the documents with a known language and label every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return label_languages(docs, train(docs))
