"""Find periodic runs of words in texts, and collapse each run to its first period.

A run is a stretch in which every word equals the one a period earlier, long enough and not
extended by either neighbour. A run of period p holds a point of any grid of step p at which the
words ahead agree with those p later, so only these points of each period's grid are tried: a
harmonic sum over all periods.

How far a candidate reaches is answered exactly by a grammar of the text, built by recompression.
In turn, blocks of one symbol and pairs of neighbouring symbols are replaced by new symbols until
hardly any are left. Equal stretches are replaced alike except near their ends, so two positions
are compared by climbing to large symbols and coming down again where they part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import Words, map_texts, mix

LEAST_WORDS = 24
LEAST_PERIODS = 3
AHEAD = 8  # words that agree at any candidate: half of what the shortest runs have to compare
RUNS = "array<struct<start: long, length: long, period: long>>"


class Grammar:
    """A run-length grammar of a sequence whose first and last symbols occur only once.

    Level 0 is the sequence. Symbol k of level i + 1 stands for the symbols ``first[i][k]`` up to
    ``first[i][k + 1]`` of level i, and ``parent[i]`` leads back.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels, self.first, self.parent, self.blocks = [symbols], [], [], []
        self.fresh = int(symbols.max(initial=0)) + 1
        while len(symbols) > max(16, len(self.levels[0]) >> 8):
            for starts in (self._blocks, self._pairs):
                symbols = self._replace(symbols, starts(symbols), starts == self._blocks)

    @staticmethod
    def _blocks(symbols: np.ndarray) -> np.ndarray:
        """True where a block of one repeated symbol begins."""
        return np.append(True, symbols[1:] != symbols[:-1])

    def _pairs(self, symbols: np.ndarray) -> np.ndarray:
        """True except at the second symbol of each pair that is replaced.

        Symbols are split into those that open a pair and those that close one. Of a few splits
        by hash, the one that forms most pairs is taken.
        """
        best = None
        for salt in range(4):
            opens = mix(symbols.astype(np.uint64) + np.uint64((len(self.levels) * 4 + salt) << 40)) & np.uint64(1) == 1
            second = np.append(False, opens[:-1] & ~opens[1:])
            if best is None or second.sum() > best.sum():
                best = second
        return ~best

    def _replace(self, symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> np.ndarray:
        first = np.flatnonzero(starts)
        sizes = np.diff(first, append=len(symbols))
        new = symbols[first].copy()
        long = np.flatnonzero(sizes > 1)
        other = sizes[long] if blocks else symbols[first[long] + 1]
        _, names = np.unique(new[long] * np.int64(max(self.fresh, len(symbols) + 1)) + other, return_inverse=True)
        new[long] = self.fresh + names
        self.fresh += len(long)
        self.levels.append(new)
        self.first.append(np.append(first, len(symbols)))
        self.parent.append(np.cumsum(starts) - 1)
        self.blocks.append(blocks)
        return new

    def extend(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from positions a and b on, forwards (step 1) or backwards (-1)."""
        near, far = (0, 1) if step > 0 else (1, 0)

        def edge(level: int, nodes: np.ndarray, side: int) -> np.ndarray:
            return self.first[level][nodes + side] - side

        top = len(self.first)
        i, j = a.copy(), b.copy()
        stopped = np.full(len(a), top)
        climbing = np.arange(len(a))
        for h in range(top):
            x, y = i[climbing], j[climbing]
            same = self.levels[h][x] == self.levels[h][y]
            stopped[climbing[~same]] = h
            climbing, x, y = climbing[same], x[same], y[same]
            p, q = self.parent[h][x], self.parent[h][y]
            inside = (edge(h, p, near) != x) | (edge(h, q, near) != y)
            if self.blocks[h]:
                left, right = np.abs(edge(h, p, far) - x) + 1, np.abs(edge(h, q, far) - y) + 1
                move = np.where(inside, np.minimum(left, right), 0)
                parts = inside & (left != right)  # one block ends first: they part right here
            else:
                move, parts = inside.astype(np.int64), np.zeros(len(x), bool)
            x, y = x + step * move, y + step * move
            stopped[climbing[parts]] = h
            up = ~parts
            i[climbing], j[climbing] = np.where(up, self.parent[h][x], x), np.where(up, self.parent[h][y], y)
            climbing = climbing[up]
        for h in range(top, -1, -1):
            here = np.flatnonzero(stopped >= h)
            if h < top:
                down = here[stopped[here] > h]
                i[down], j[down] = edge(h, i[down], near), edge(h, j[down], near)
            while len(here):
                here = here[self.levels[h][i[here]] == self.levels[h][j[here]]]
                move = 1
                if h < top and self.blocks[h]:
                    x, y = i[here], j[here]
                    move = 1 + np.minimum(np.abs(edge(h, self.parent[h][x], far) - x),
                                          np.abs(edge(h, self.parent[h][y], far) - y))
                i[here] += step * move
                j[here] += step * move
        return np.abs(i - a)


def find_runs(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts that follow each other in ``ids``.

    ``ids`` numbers the words and ``sizes`` counts those of each text. Rows ascend by start and period.
    """
    order = np.argsort(-sizes, kind="stable")  # for long periods, only the first texts matter
    ends = np.cumsum(sizes)
    n, texts = len(ids), len(sizes)
    # a symbol of its own before each text and after the last keeps texts apart
    place = np.cumsum(sizes[order]) - sizes[order] + np.arange(texts) + 1
    origin = np.repeat((ends - sizes)[order] - place, sizes[order])
    at = np.arange(n) + np.repeat(np.arange(texts) + 1, sizes[order])
    text = int(ids.max(initial=0)) + 1 + np.arange(n + texts + 1)
    text[at] = ids[at + origin]
    shift = np.zeros(n + texts + 1, np.int64)
    shift[at] = origin

    ahead = np.zeros(len(text), np.uint64)
    spread = mix(text.astype(np.uint64) + np.uint64(1))
    for k in range(min(AHEAD, len(text))):
        ahead[:len(text) - k] = ahead[:len(text) - k] * np.uint64(0x9E3779B97F4A7C15) + spread[k:]

    grammar, found = None, [np.zeros((0, 3), np.int64)]
    known_end, known_period = np.zeros(len(text), np.int64), np.ones(len(text), np.int64)
    descending = sizes[order]
    shortest = 1
    while texts and max(LEAST_WORDS, LEAST_PERIODS * shortest) <= descending[0]:
        periods = np.arange(shortest, min(2 * shortest, descending[0] // LEAST_PERIODS + 1))
        # a run compares this many words at least; every stretch of them has a grid point in its first half
        steps = np.maximum(LEAST_WORDS - periods, (LEAST_PERIODS - 1) * periods) // 2
        fitting = np.searchsorted(-descending, -np.maximum(LEAST_WORDS, LEAST_PERIODS * periods), side="right")
        reach = np.append(place, len(text))[fitting] - periods
        counts = np.maximum(-(-reach // steps), 0)
        period = np.repeat(periods, counts)
        point = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * np.repeat(steps, counts)
        agree = ahead[point] == ahead[point + period]
        point, period = point[agree], period[agree]
        # inside a known run, a multiple of its period finds that run again
        again = (known_end[point] > point + period) & (period % known_period[point] == 0)
        point, period = point[~again], period[~again]
        if len(point):
            grammar = grammar or Grammar(text)
            end = point + period + grammar.extend(point, point + period, 1)
            start = point + 1 - grammar.extend(point, point + period, -1)
            long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            runs = np.unique(np.stack([start, end, period], axis=1)[long], axis=0)
            found.append(runs)
            spans = runs[:, 1] - runs[:, 0]
            inside = np.arange(spans.sum()) + np.repeat(runs[:, 0] - np.cumsum(spans) + spans, spans)
            known_end[inside], known_period[inside] = np.repeat(runs[:, 1], spans), np.repeat(runs[:, 2], spans)
        shortest *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # one stretch found with several periods has the least of them
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    runs[:, :2] += shift[runs[:, 0]][:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats, joined by single spaces."""
    words = Words(texts)
    sizes = np.diff(words.offsets)
    _, ids = np.unique(words.hashes(lower=False), return_inverse=True)
    runs = find_runs(ids, sizes)
    bounds = np.searchsorted(runs[:, 0], words.offsets)
    # +1 where a repeat begins and -1 where it ends
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    # each kept word with one byte after it, which becomes a space but for the last of a text
    lengths = words.ends - words.starts
    starts, lengths, owner = words.starts[kept], lengths[kept] + 1, words.texts_of_words()[kept]
    to = np.cumsum(lengths)
    source = np.arange(lengths.sum()) + np.repeat(starts - to + lengths, lengths)
    data = np.append(words.data, np.uint8(0x20))[source]
    data[to - 1] = 0x20
    last = np.append(owner[1:] != owner[:-1], True)[:len(owner)]
    keep = np.ones(len(data), bool)
    keep[to[last] - 1] = False
    sums = np.bincount(owner, weights=lengths - last, minlength=len(words)).astype(np.int64)
    text = pa.Array.from_buffers(pa.large_string(), len(words), [
        None, pa.py_buffer(np.append(0, np.cumsum(sums))), pa.py_buffer(data[keep])])
    columns = [runs[:, 0] - np.repeat(words.offsets[:-1], np.diff(bounds)), runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows), text.cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its runs, and its text with each run collapsed.

    A run has at least 24 words and three periods; ``start`` counts words from 0 and ``period`` is
    the run's smallest. Runs come by start, then period. ``collapsed`` joins the words by single
    spaces, without those that some run holds after its first period. Null and empty texts have no
    runs and collapse to an empty text. Repeated rows are answered each; other columns are not read.
    """
    def run(batch: pa.RecordBatch) -> dict:
        runs, text = _collapse(batch.column("text"))
        return {"doc_id": batch.column("doc_id"), "runs": runs, "collapsed": text}

    return map_texts(docs.select("doc_id", "text"), run, f"doc_id long, runs {RUNS}, collapsed string")


def _strongest(runs: Column) -> Column:
    """The run with most periods, compared exactly; the first of equal ones."""
    return F.aggregate(runs, runs[0], lambda best, r: F.when(
        r.length * best.period > best.length * r.period, r).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the one with most periods, and digests.

    ``exponent_milli`` counts thousandths of periods, rounded down. ``runs_sha256`` covers a line
    ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    best = F.when(F.size("runs") > 0, _strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
