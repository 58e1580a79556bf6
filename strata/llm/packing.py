"""Packing of tokenised documents into sequences of one length, by best-fit decreasing.

Documents longer than a sequence are first cut into full windows. What is left of each
document goes, longest first, into the open window that it fills most tightly. A segment tree
over remaining capacities finds that window.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import PIECE_BYTES, default_tokenizer, word_table
from strata.llm.texts import map_texts
from strata.sources.store import checkpoint_folder

LENGTH = 2048
END_ID = 1
GROUP_ROWS = 5000


class OpenWindows:
    """Windows with room left, found by the least capacity that still holds a piece."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def add(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._change(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the tightest window with ``size`` or more left; None if there is none."""
        node = size + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; sizes are 1 to ``length``, the largest first."""
    windows, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened, count = OpenWindows(length), 0
    for i, size in enumerate(sizes.tolist()):
        found = opened.take(size)
        if found is None:
            found, count = (count, length), count + 1
        windows[i], offsets[i] = found[0], length - found[1]
        opened.add(found[0], found[1] - size)
    return windows, offsets


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH,
                  end_id: int = END_ID) -> DataFrame:
    """Tokenise documents, end each with ``end_id``, and cut off full windows.

    One row per piece: doc_id, start, length, ids_crc32 and doc_tokens.
    """
    def run(batch: pa.RecordBatch) -> dict:
        ids, offsets = word_table(tokenizer).encode(batch.column("text"))
        out: dict[str, list] = {k: [] for k in ("row", "start", "length", "crc", "tokens")}
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
            data = memoryview(own.tobytes())
            for start in range(0, len(own), length):
                size = min(length, len(own) - start)
                for k, v in zip(out, (row, start, size, zlib.crc32(data[4 * start:4 * (start + size)]),
                                      len(own)), strict=True):
                    out[k].append(v)
        return {"doc_id": batch.column("doc_id").take(pa.array(out["row"], pa.int64())),
                "start": pa.array(out["start"], pa.int64()),
                "length": pa.array(out["length"], pa.int64()),
                "ids_crc32": pa.array(out["crc"], pa.int64()),
                "doc_tokens": pa.array(out["tokens"], pa.int64())}

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, start long, length long, "
                     "ids_crc32 long, doc_tokens long", most=PIECE_BYTES)


def pack(pieces: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` tokens.

    Pieces are dealt by hash into groups of about ``group_rows``, each packed on its own, so
    no task grows with the corpus; a group leaves about one window part empty. Repeated rows
    are packed each, a null doc_id is a value like others, an empty table gives no rows.
    """
    checkpoint_folder(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_rows))
    columns = pieces.columns

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", *columns], ascending=False, kind="stable",
                                  ignore_index=True)
        windows, offsets = best_fit(group["length"].to_numpy(), length)
        number = group["_group"].iloc[0]
        return group[columns].assign(sequence_id=(number << 32) + windows, offset=offsets)

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    key = F.pmod(F.xxhash64(*columns), F.lit(groups))
    return pieces.withColumn("_group", key).groupBy("_group").applyInPandas(run, schema)


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return pack(cut_documents(docs, tokenizer or default_tokenizer()))
