"""Helpers for tasks that read whole texts: batches of bounded size and flat word arrays.

A task receives Arrow batches of documents. ``pieces`` cuts them so that the arrays made
from one piece stay small, and ``Words`` holds the words of a piece as positions in one byte
array, so that hashing and counting need no loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 2 << 20

# ASCII white space: space and the control characters from tab to carriage return
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# everything in ASCII that is neither a letter nor a digit
NON_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and of its inverse."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, PIECE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = inverse
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket number."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of several texts: byte ranges ``starts`` to ``ends`` in ``data``.

    Text i owns bytes ``text_offsets[i]`` to ``text_offsets[i + 1]`` and words
    ``offsets[i]`` to ``offsets[i + 1]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.text_offsets = bounds - bounds[0]
        n = len(self.data)
        gap = separators[self.data]
        opens, closes = np.ones(n, bool), np.ones(n, bool)
        opens[1:] = gap[:-1]
        closes[:-1] = gap[1:]
        filled = self.text_offsets[1:] > self.text_offsets[:-1]
        opens[self.text_offsets[:-1][filled]] = True
        closes[self.text_offsets[1:][filled] - 1] = True
        self.starts = np.flatnonzero(~gap & opens)
        self.ends = np.flatnonzero(~gap & closes) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self._sums = None

    def __len__(self) -> int:
        return len(self.text_offsets) - 1

    def texts_of_words(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each word are flagged; ``flags`` has one entry per byte value."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags[self.data], out=total[1:])
        return total[self.ends] - total[self.starts]

    def hashes(self, first: int | None = None, last: int | None = None,
               lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, or of its ``first`` or ``last`` bytes."""
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._sums is None or self._sums[0] != lower:
            data = LOWER[self.data] if lower else self.data
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
            self._sums = lower, sums
        sums = self._sums[1]
        starts, ends = self.starts, self.ends
        if first is not None:
            ends = np.minimum(ends, starts + first)
        if last is not None:
            starts = np.maximum(starts, ends - last)
        salt = np.uint64((first or 0) * 31 + (last or 0) * 1009)
        return mix((sums[ends] - sums[starts]) * inverses[starts] + salt)


def pieces(batch: pa.RecordBatch, text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def runs(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts likewise; yields where each run begins, and the run."""
    at = 0
    for piece in pieces(pa.record_batch([texts], ["text"]), "text"):
        yield at, piece.column(0)
        at += len(piece)


def map_texts(docs: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str,
              text: str = "text", most: int = PIECE_BYTES) -> DataFrame:
    """Apply ``fn`` to pieces of the rows; it returns the columns of ``schema``, in that order."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, text, most):
                columns = fn(piece)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()],
                                                 list(columns))

    return docs.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray],
                 text: str = "text") -> DataFrame:
    """The rows whose text ``keep`` accepts, with all their columns."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, text):
                yield piece.filter(pa.array(keep(piece.column(text))))

    return docs.mapInArrow(run, docs.schema)


def share(key: str, parts: int) -> Column:
    """A stable number from 0 to parts - 1 for each row: CRC-32 of the key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each group, chosen by a hash of the key; all if fewer.

    Only the group sizes reach the driver, so groups must be few (labels or languages).
    """
    grain = 1_000_000
    sizes = rows.groupBy(group).count().collect()
    rates = F.create_map(*[F.lit(x) for r in sizes if r[0] is not None
                           for x in (r[0], min(grain, -(-grain * per_group // r["count"])))])
    if all(r[0] is None for r in sizes):
        return rows.limit(0)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(grain)) < rates[F.col(group)])


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   most_chars: int = 200_000) -> tuple[pa.Array, np.ndarray]:
    """A bounded sample of labelled texts for fitting a classifier, and their 0/1 labels.

    ``labels`` has doc_id and the label column. At most about ``per_class`` texts of each
    class are drawn, none longer than ``most_chars``; this bounds what the driver receives.
    """
    known = (labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.max(label).cast("int").alias("_label")))
    chosen = bounded_sample(known, "doc_id", "_label", per_class)
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .filter(F.length(F.coalesce("text", F.lit(""))) <= most_chars)
             .select("doc_id", "text", "_label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return (found.column("text").combine_chunks(),
            found.column("_label").to_numpy().astype(np.int64))
