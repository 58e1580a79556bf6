"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into fewer segments than the usual pigeonhole rule takes, so that two
close ones have a segment that differs by one bit at most. Each segment is indexed once per
bit with that bit left out; close fingerprints then share an index key, and those that meet
under a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components, forest
from strata.llm.texts import map_texts
from strata.sources.store import checkpoint_folder

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
MANY = 4096  # fingerprints under one index key from which their other bits are indexed too


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def _digest() -> Column:
    """Tells texts apart whose rows share a doc_id or have none."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the binary columns ``keys`` and the fingerprint as a signed long."""
    def run(batch: pa.RecordBatch) -> dict:
        found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
        return {k: batch.column(k) for k in ("doc_id", *keys)} | {
            "fingerprint": np.array(found, np.uint64).view(np.int64)}

    return map_texts(docs.select("doc_id", *keys, "text"), run,
                     ", ".join(["doc_id long", *[f"{k} binary" for k in keys], "fingerprint long"]))


def _index_keys(most_bits: int) -> Column:
    """For each segment and each of its bits: the segment's number, that bit, and the rest."""
    segments = (most_bits + 2) // 2  # then one of them differs by one bit at most
    width = -(-64 // segments)
    keys = []
    for s in range(segments):
        size = min(width, 64 - s * width)
        segment = F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(F.lit((1 << size) - 1 if size < 64 else -1))
        for bit in range(size):
            rest = segment.bitwiseAND(F.lit(((1 << min(size, 63)) - 1) & ~(1 << bit)))
            keys.append(F.xxhash64(F.lit(s * width + bit), rest))
    return F.array(*keys)


def _close_pairs(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of fingerprints that share a key and differ in few bits; keys come sorted."""
    first, step = np.arange(len(keys)), 0
    while len(first):
        step += 1
        first = first[first + step < len(keys)]
        first = first[keys[first] == keys[first + step]]
        close = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= most_bits]
        if len(close):
            yield close, close + step


def _close_pairs_of_many(prints: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for many distinct fingerprints under one key, by an index of their other bits.

    Bits are dealt to segments from the most evenly spread to those that all share, so each
    segment tells fingerprints apart. One segment differs by one bit at most, as in the first index.
    """
    spread = [abs(np.count_nonzero(prints & np.uint64(1 << bit)) * 2 - len(prints)) for bit in range(64)]
    bits, segments = np.argsort(spread, kind="stable").tolist(), (most_bits + 2) // 2
    for s in range(segments):
        segment = sum(1 << bit for bit in bits[s::segments])
        for bit in bits[s::segments]:
            keys = prints & np.uint64(segment & ~(1 << bit))
            order = np.argsort(keys)
            for a, b in _close_pairs(keys[order], prints[order], most_bits):
                yield order[a], order[b]


def _links(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints that share a key; rows come sorted by key.

    Yields a spanning forest of the links found, not every pair.
    """
    def pairs(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(keys)])
        few = np.flatnonzero(np.repeat(sizes <= MANY, sizes))
        for a, b in _close_pairs(keys[few], prints[few], most_bits):
            yield few[a], few[b]
        for start, size in zip(starts[sizes > MANY], sizes[sizes > MANY], strict=True):
            for a, b in _close_pairs_of_many(prints[start:start + size], most_bits):
                yield start + a, start + b

    def link(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        nodes, at = np.unique(prints, return_inverse=True)
        root = np.arange(len(nodes))
        for a, b in pairs(keys, prints.view(np.uint64)):
            a, b = root[at[a]], root[at[b]]
            if (a != b).any():
                root = forest(len(nodes), np.concatenate([np.arange(len(nodes)), a]),
                              np.concatenate([root, b]))
        tied = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[root[tied]])], ["a", "b"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch.column(0).to_numpy())
        prints = np.append(prints, batch.column(1).to_numpy())
        if len(keys) > 200_000:
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if whole:
                yield link(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
    yield link(keys, prints)


def _groups(prints: DataFrame, first: Column, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The component of each distinct fingerprint, and the least ``first`` of each component."""
    distinct = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))
    keyed = distinct.select(F.explode(_index_keys(most_bits)).alias("key"), "fingerprint")
    edges = (keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
             .mapInArrow(lambda batches: _links(batches, most_bits), "a long, b long"))
    found = components(edges)
    grouped = (distinct.join(found, distinct.fingerprint == found.node, "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    return grouped, grouped.groupBy("component").agg(F.min("first").alias("least"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits;
    component_id is the smallest doc_id reachable over links. Equal fingerprints are handled
    once however many documents have them. Null and empty texts have fingerprint zero. Rows
    with a null doc_id link like others but do not name a component, unless all are null.
    """
    checkpoint_folder(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    grouped, least = _groups(prints, F.col("doc_id"), most_bits)
    named = grouped.join(least, "component").select("fingerprint", F.col("least").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     most_bits: int = MOST_BITS) -> DataFrame:
    """The documents with one of each group of near-duplicates: that of the smallest doc_id.

    All columns stay. Unlike texts are all kept, also if they share a doc_id or have none. Of
    repeated rows, one is kept.
    """
    checkpoint_folder(docs.sparkSession)
    marked = docs.withColumn("_digest", _digest())
    prints = fingerprints(marked, shingle_words, ("_digest",)).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_digest")
    kept = _groups(prints, row, most_bits)[1].select(
        F.col("least.doc_id").alias("_kept"), F.col("least._digest").alias("_kept_digest"))
    same = marked.doc_id.eqNullSafe(kept._kept) & (marked._digest == kept._kept_digest)
    return (marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"])
            .select(*[f"`{c}`" for c in docs.columns]))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
