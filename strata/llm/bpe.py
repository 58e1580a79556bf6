"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

Texts are split into words at white space, which no token of these vocabularies spans. Tasks
number the distinct words of each run of documents. Equal words of all runs meet in one place,
are encoded once, and their ids are joined back to the run and from there to every position.
Decoding joins each id with its piece. ``WordTable`` serves jobs that encode as they go, without
moving texts or words: it keeps the distinct words that one Python worker has met.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from strata.llm.texts import pieces

MOST_WORDS = 1_000_000
# larger pieces than usual: their words repeat more
PIECE_BYTES = 6 << 20
RUN_BYTES = 32 << 20
BUCKETS = 2048


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of several runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer without truncation and padding, loaded once per Python worker."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def vocabulary(path: str) -> pa.Array:
    """The piece of each id."""
    tokenizer = load_tokenizer(path)
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())


def encode_distinct(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in one array, and the bounds of each word's.

    Many words go into one call; offsets tell which word an id belongs to.
    """
    ids, ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for i in range(0, len(words), 1000):
        part = words[i:i + 1000]
        encoded = tokenizer.encode("\n".join(part), add_special_tokens=False)
        at = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
        begins = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        ends.append(ends[-1][-1] + np.searchsorted(at, begins))
        ids.append(np.array(encoded.ids, np.uint32))
    return np.concatenate(ids), np.concatenate(ends)


def decode(vocabulary: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts of several id sequences: each id joined with its piece, then put together by spaces."""
    found = vocabulary.take(pa.array(ids))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), " ")


class WordTable:
    """The ids of distinct words, filled as texts bring new ones.

    It holds at most about ``MOST_WORDS`` words besides those of the texts at hand and then
    starts afresh, so its memory does not grow with the corpus.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = load_tokenizer(tokenizer)
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _rows(self, words: list[str]) -> np.ndarray:
        """The row of each word, after adding those that are new."""
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > MOST_WORDS and self.rows:
            self._clear()
            new = words
        if new:
            ids, ends = encode_distinct(self.tokenizer, new)
            first = len(self.rows)
            self.rows.update(zip(new, range(first, first + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, ends[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        rows = self._rows(words)
        lengths = self.starts[rows + 1] - self.starts[rows]
        return self.ids[gather(self.starts[rows], lengths)], lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin; a null text has none."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        bounds = split.offsets.to_numpy()
        words = split.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
        # a small table of the words at hand first, then every place where they stand
        ids, lengths = self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        starts, codes = np.cumsum(lengths) - lengths, words.indices.to_numpy()
        lengths = lengths[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids[gather(starts[codes], lengths)], before[bounds - bounds[0]]


@lru_cache(maxsize=1)
def word_table(tokenizer: str) -> WordTable:
    """One table per Python worker, kept from task to task."""
    return WordTable(tokenizer)


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers from 0 to 2**32 - 1, compressed for their way between tasks."""
    return zstandard.compress(numbers.astype("<u4").tobytes())


def widen(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4")


def split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Cut a task's documents into runs and number the distinct words of each run.

    Words are numbered by bucket, a share of all possible words. Yields the run's key, its
    doc_ids, the number of words of each, these words as numbers, the distinct words in the
    order of their numbers, and the bounds of each bucket in them. The key covers the task, the
    place of the run in it and its words, so two readings of the same rows agree on it.
    """
    task, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        for piece in pieces(batch, "text", RUN_BYTES):
            texts = pc.fill_null(piece.column("text").cast(pa.large_string()), "")
            split = pc.ascii_split_whitespace(texts)
            bounds = split.offsets.to_numpy()
            words = split.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()),
                                 np.uint64, len(words.dictionary))
            buckets = (hashes % np.uint64(BUCKETS)).astype(np.int64)
            order = np.argsort(buckets, kind="stable")
            numbers = np.empty(len(order), np.int64)
            numbers[order] = np.arange(len(order))
            key = xxhash.xxh3_64_intdigest(hashes[order].tobytes() + f" {task} {place}".encode())
            place += 1
            yield (key - (1 << 63), piece.column("doc_id"), np.diff(bounds),
                   numbers[words.indices.to_numpy()], words.dictionary.take(pa.array(order)),
                   np.searchsorted(buckets[order], np.arange(BUCKETS + 1)))


def numbered_texts(docs: DataFrame) -> DataFrame:
    """One row per run: its doc_ids, their numbers of words, and the words as numbers."""
    def run(batches):
        for key, doc_ids, sizes, numbers, words, _ in split_words(batches):
            yield pa.RecordBatch.from_pylist([{
                "run": key, "doc_ids": doc_ids.to_pylist(), "sizes": squeeze(sizes),
                "numbers": squeeze(numbers), "distinct": len(words)}], pa.schema({
                    "run": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.binary(),
                    "numbers": pa.binary(), "distinct": pa.int64()}))

    return docs.select("doc_id", "text").mapInArrow(
        run, "run long, doc_ids array<long>, sizes binary, numbers binary, distinct long")


def distinct_words(docs: DataFrame) -> DataFrame:
    """The distinct words of each run, one row per bucket, with line feeds between them."""
    def run(batches):
        for key, _, _, _, words, bounds in split_words(batches):
            filled = np.flatnonzero(np.diff(bounds))
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(bounds[filled], len(words)), pa.int32()), words.cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(key, pa.int64()), len(filled)), pa.array(filled.astype(np.int32)),
                 pc.binary_join(lists, "\n")], ["run", "bucket", "words"])

    return docs.select("doc_id", "text").mapInArrow(run, "run long, bucket int, words string")


def encode_words(words: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of each row's words, and how many each word has.

    Equal words meet in one task, bucket after bucket, and are encoded once.
    """
    def run(batches):
        table = word_table(tokenizer)
        for batch in batches:
            split = pc.split_pattern(batch.column("words"), "\n")
            found, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy()
            known, lengths = table.look_up(found.dictionary.to_pylist())
            starts, numbers = np.cumsum(lengths) - lengths, found.indices.to_numpy()
            ids, sizes = [], []
            for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0], strict=True):
                own = numbers[a:b]
                ids.append(squeeze(known[gather(starts[own], lengths[own])]))
                sizes.append(squeeze(lengths[own]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("run"), batch.column("bucket"), pa.array(ids, pa.binary()),
                 pa.array(sizes, pa.binary())], ["run", "bucket", "ids", "sizes"])

    return (words.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "run long, bucket int, ids binary, sizes binary"))


def join_ids(docs: DataFrame, tokenizer: str, finish: Callable[[np.ndarray, np.ndarray], dict],
             schema: str) -> DataFrame:
    """Encode each distinct word of the corpus once and join its ids back by position.

    ``finish`` makes the columns besides doc_id from the ids of some documents and their
    bounds. ``docs`` is read twice and must give the same rows in the same order, as files do;
    otherwise the job fails.
    """
    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket").to_pydict()
        ids = np.concatenate([np.zeros(0, np.uint32), *map(widen, words["ids"])])
        lengths = np.concatenate([np.zeros(0, np.int64), *map(widen, words["sizes"])]).astype(np.int64)
        if texts.column("distinct").to_pylist() != [len(lengths)]:
            raise ValueError("the documents changed between two readings; write them first")
        starts = np.cumsum(lengths) - lengths
        doc_ids = texts.column("doc_ids").combine_chunks().flatten()
        numbers = widen(texts.column("numbers")[0].as_py())
        bounds = np.concatenate([[0], np.cumsum(widen(texts.column("sizes")[0].as_py()).astype(np.int64))])
        parts, at = [], 0
        while at < len(doc_ids):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + MOST_WORDS, side="right")) - 1)
            own = numbers[bounds[at]:bounds[to]]
            ends = np.concatenate([[0], np.cumsum(lengths[own])])
            columns = finish(ids[gather(starts[own], lengths[own])], ends[bounds[at:to + 1] - bounds[at]])
            parts.append(pa.table({"doc_id": doc_ids.slice(at, to - at)} | columns))
            at = to
        return pa.concat_tables(parts)

    words = encode_words(distinct_words(docs), tokenizer)
    return (numbered_texts(docs).groupBy("run").cogroup(words.groupBy("run"))
            .applyInArrow(run, f"doc_id long, {schema}"))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: doc_id and ids, empty for a null text or one of white space only.

    Reads doc_id and text only; repeated rows are encoded each. ``tokenizer`` is a vocabulary
    file that every executor can open. ``docs`` is read twice, so it must come from files or a
    checkpoint.
    """
    def run(ids: np.ndarray, bounds: np.ndarray) -> dict:
        return {"ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))}

    return join_ids(docs, tokenizer, run, "ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode each document, and return doc_id, n_tokens and two SHA-256 digests.

    ``ids_sha256`` covers the ids as little-endian 32-bit numbers, ``decoded_sha256`` the
    decoded text in UTF-8. Documents are treated as in ``encode_texts``.
    """
    def digests(data: memoryview, bounds: np.ndarray) -> pa.Array:
        return pa.array([hashlib.sha256(data[a:b]).hexdigest()
                         for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string())

    def run(ids: np.ndarray, bounds: np.ndarray) -> dict:
        _, ends, data = decode(vocabulary(tokenizer), ids, bounds).buffers()
        return {"n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "ids_sha256": digests(memoryview(ids.astype("<u4").tobytes()), bounds * 4),
                "decoded_sha256": digests(memoryview(data or b""),
                                          np.frombuffer(ends, np.int32)[:len(bounds)] if ends else bounds)}

    return join_ids(docs, tokenizer, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return round_trip_digests(docs, tokenizer or default_tokenizer())
