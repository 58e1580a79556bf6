"""Where each delivered file's rows stand, kept in a ledger that only grows.

A delivered file may reach the landing folder in several stored files, over several runs. The
ledger holds, for every chunk of a stored file, how many rows of the delivered file come before
it. A stored file gets its place once, after all that came earlier, so row numbers never change
and never repeat, whatever arrives later. Stored files first seen together follow their paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import TableStore

CHUNK = ["file_name", "_path", "_chunk"]


class PositionLedger:
    """The offsets of one feed's chunks, written in numbered entries under ``name``."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name, self.entries = store, name, 0

    def _stored(self) -> DataFrame | None:
        while self.store.is_written(f"{self.name}/entry={self.entries + 1}"):
            self.entries += 1
        parts = [self.store.read(f"{self.name}/entry={i}") for i in range(1, self.entries + 1)]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def offsets(self, landed: DataFrame) -> DataFrame:
        """The offset of every chunk seen so far; stored files new to the ledger are added first.

        ``landed`` has file_name, _path, _chunk and _pos for each row of whole stored files. Each
        chunk also tells its first position, and whether the file's rows there stand side by side.
        """
        known = self._stored()
        new = landed.select(*CHUNK, "_pos")
        if known is not None:
            new = new.join(known.select("_path").distinct(), "_path", "left_anti")
        counts = new.groupBy(*CHUNK).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"), (
            F.max("_pos") - F.min("_pos") + 1 == F.count(F.lit(1))).alias("_together"))
        before = F.sum("_rows").over(Window.partitionBy("file_name").orderBy("_path", "_chunk")
                                     .rowsBetween(Window.unboundedPreceding, -1))
        placed = counts.withColumn("_offset", F.coalesce(before, F.lit(0)))
        if known is not None:
            if new.isEmpty():
                return known.drop("_rows")
            ends = known.groupBy("file_name").agg(F.max(F.col("_offset") + F.col("_rows")).alias("_end"))
            placed = placed.join(ends, "file_name", "left").withColumn(
                "_offset", F.col("_offset") + F.coalesce("_end", F.lit(0))).drop("_end")
        self.store.write(f"{self.name}/entry={self.entries + 1}", placed)
        return self._stored().drop("_rows")
