"""Structured Streaming versions of ingest and signature deduplication.

* ``FeedStream`` reads a feed as a stream of arriving files and writes the clean rows of every
  micro-batch to its own epoch folder with overwrite, so a replayed micro-batch rewrites the same
  rows instead of adding them. Progress is checkpointed, so a restart resumes with the next unseen
  file. Rows are numbered by a ledger of positions that the batch load shares, so both give a row
  the same number, however the files of a delivery arrive.
* ``stream_dedup`` keeps, per row signature, what it returns of the least sale line ever seen, in
  streaming state that has no watermark and therefore never expires: a late replay can never load
  twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.retail import clean as clean_mod
from strata.retail import mapping as mp
from strata.retail import spec
from strata.sources import feeds
from strata.sources.positions import PositionLedger
from strata.sources.store import TableStore

CHANNELS = ("offline", "online")

# Signatures never expire, so their state must be able to outgrow memory; checkpoints write only changes.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedStream:
    """One channel's feed files, streamed from a landing folder into a clean table.

    ``files`` is the path pattern of the stored files, ``done`` lists the names of delivered files
    that must not load again. Progress, clean rows and row positions live under ``name``, so a new
    object with the same arguments goes on where the last one stopped.
    """

    def __init__(self, store: TableStore, name: str, channel: str, files: str, done: DataFrame,
                 run_ts: dt.datetime, positions: PositionLedger, base_path: str | None = None,
                 files_per_batch: int = 64):
        self.store, self.name, self.channel, self.files = store, name, channel, files
        self.done, self.run_ts, self.positions = done, run_ts, positions
        self.files_per_batch = files_per_batch
        self.options = {"basePath": base_path} if base_path else {}

    def _load(self, batch: DataFrame, epoch: int) -> None:
        landed = feeds.stored_rows(batch, spec.FEED_COLUMNS[self.channel])
        # most stored files got their place before the run; one that landed since gets it here
        offsets = self.positions.offsets(landed)
        admitted = landed.select("file_name").distinct().join(self.done, "file_name", "left_anti")
        raw = feeds.raw_rows(landed, admitted, spec.FEED_COLUMNS[self.channel], self.run_ts, spec.BATCH_OF_FILE, offsets)
        self.store.write(f"{self.name}/clean_{self.channel}/epoch={epoch}", clean_mod.clean_rows(raw, self.channel))

    def run(self) -> DataFrame:
        """Load all files that have landed since the last run; returns the clean table."""
        spark = self.store.spark
        landed = spark.read.options(**self.options).parquet(self.files)
        self.positions.offsets(feeds.stored_rows(landed, []))
        stream = spark.readStream.schema(landed.schema).options(
            maxFilesPerTrigger=self.files_per_batch, **self.options).parquet(self.files)
        query = (stream.select("*", "_metadata").writeStream.foreachBatch(self._load)
                 .option("checkpointLocation", self.store.path(f"{self.name}/_checkpoint_{self.channel}"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.clean()

    def clean(self) -> DataFrame:
        return self.store.read(f"{self.name}/clean_{self.channel}").drop("epoch")

    def rows_per_file(self, count: str) -> DataFrame:
        return self.clean().groupBy(F.lit(self.channel).alias("source_system"), F.col("source_file_name").alias(
            "file_name")).agg(F.count(F.lit(1)).alias(count))


def stream_ingest(wh) -> DataFrame:
    """Clean rows per admitted file after streaming both feeds; one row per file."""
    parts = []
    for channel in CHANNELS:
        done = wh.source("file_registry").filter((F.col("status") == "DONE") & (F.col("source_system") == channel))
        stream = FeedStream(wh.store, "stream_ingest", channel, f"{wh.tables_dir}/{channel}_feed*.parquet",
                            done.select("file_name"), wh.run_ts, wh.positions(channel), wh.tables_dir)
        stream.run()
        parts.append(stream.rows_per_file("rows_loaded"))
    return parts[0].unionByName(parts[1])


# Lines are ordered by id and time first, and a signature names its channel. So the least of these
# columns are those of the least line, and the state, which only grows, need not hold the other forty.
LINE = ["row_sig", "transaction_id", "transaction_dt", "source_system"]


def stream_dedup(wh) -> DataFrame:
    """One row per signature over the streamed clean rows of both channels."""
    spark = wh.spark
    base = wh.store.path("stream_dedup")
    for ch in CHANNELS:
        wh.clean(ch)
    streams = []
    for ch in CHANNELS:
        path = wh.store.path(f"ingest/clean_{ch}")
        schema = spark.read.parquet(path).schema
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
        streams.append(mp._transaction_lines(s, ch, wh.run_ts))
    lines = streams[0].unionByName(streams[1]).select(*LINE)
    state = mp.least_lines(lines)

    def write_batch(batch: DataFrame, epoch_id: int):
        wh.store.write(f"stream_dedup/updates/epoch={epoch_id}", batch)

    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        q = (state.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{base}/_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    updates = spark.read.parquet(f"{base}/updates").drop("epoch")
    return mp.least_lines(updates).select(*LINE)
