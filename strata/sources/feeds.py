"""Feed sources: reading delivered files, admitting them once, and landing raw rows.

A feed is a set of delivered files with all-text columns, kept as a Parquet table that carries
the delivered ``file_name``. Each row gets ``_path``, ``_chunk`` and ``_pos`` columns that fix
its stored order, from which the 1-based row number within its file is computed without ever
sending a whole file to one task. ``csv_files`` reads deliveries that are CSV files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.positions import CHUNK

# Rows per ordering chunk: numbering windows never hold more than this many rows, and
# the raw table is written by many tasks even when one file holds most of the rows.
CHUNK_ROWS = 1 << 15


def read_feed_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A feed stored as Parquet with a ``file_name`` column, in stored order."""
    return stored_rows(spark.read.parquet(path), columns)


def stored_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Feed rows as text, with the place where each is stored."""
    return df.select(
        "file_name", *[F.col(c).cast("string").alias(c) for c in columns],
        F.col("_metadata.file_path").alias("_path"),
        F.floor(F.col("_metadata.row_index") / F.lit(CHUNK_ROWS)).alias("_chunk"),
        F.col("_metadata.row_index").alias("_pos"))


def with_row_numbers(feed: DataFrame, offsets: DataFrame, out: str = "source_row_num") -> DataFrame:
    """1-based position of each row within its delivered file, in stored order.

    ``feed`` is made of whole chunks, and ``offsets`` comes from their ``PositionLedger``. Where a
    chunk holds a file's rows side by side, as usual, positions follow from the first one, and rows
    stay where they are. Elsewhere a window bounded by the chunk size ranks them.
    """
    placed = feed.join(offsets, CHUNK)
    number = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    numbered = placed.withColumn(out, number)
    if not offsets.filter("not _together").isEmpty():
        rank = F.row_number().over(Window.partitionBy(*CHUNK).orderBy("_pos"))
        numbered = numbered.filter("_together").unionByName(
            placed.filter("not _together").withColumn(out, (F.col("_offset") + rank).cast("long")))
    return numbered.drop("_offset", "_first", "_together", "_path", "_chunk", "_pos")


def content_hash(columns: list[str]) -> Column:
    """Aggregate: a hash of all rows that ignores their order and counts repeated ones.

    It adds up two hashes per row, so files with equal rows have equal hashes however they are
    stored. A null differs from an empty text.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.sha2(F.concat_ws(",", F.count(F.lit(1)), *sums), 256)


def feed_files(feed: DataFrame, source_system: str) -> DataFrame:
    """One row per delivered file with its row count (repeated rows included)."""
    return feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")) \
               .select(F.lit(source_system).alias("source_system"), "file_name", "rows")


def file_intake(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Decide which delivered files may load: those not registered as DONE.

    ``files`` has (source_system, file_name, rows). Names compare exactly. FAILED and
    IN_PROGRESS runs did not finish, so those files load again.
    """
    reg = registry.select("source_system", "file_name", F.col("status").alias("registry_status"))
    j = files.join(reg, ["source_system", "file_name"], "left")
    return j.select("source_system", "file_name", F.col("rows").cast("long").alias("rows"),
                    F.coalesce(F.col("registry_status") != F.lit("DONE"), F.lit(True))
                    .alias("admitted"),
                    "registry_status")


def batch_of_file(name_col, rules) -> tuple:
    """(batch_id, load_type) columns from fragments of the file name."""
    bid = None
    lt = None
    for frag, b, t in rules:
        cond = F.col(name_col).contains(frag)
        bid = F.when(cond, F.lit(b)) if bid is None else bid.when(cond, F.lit(b))
        lt = F.when(cond, F.lit(t)) if lt is None else lt.when(cond, F.lit(t))
    return bid.cast("long"), lt


def raw_rows(feed: DataFrame, admitted: DataFrame, columns: list[str], run_ts: dt.datetime,
             batch_rules, offsets: DataFrame) -> DataFrame:
    """Rows of admitted files, copied unchanged, with batch, load type, file name, load time
    and row number. ``admitted`` has a ``file_name`` column of admitted files; ``offsets`` is
    as in ``with_row_numbers``."""
    feed = feed.join(admitted.select("file_name").distinct(), "file_name", "left_semi")
    numbered = with_row_numbers(feed, offsets)
    bid, lt = batch_of_file("file_name", batch_rules)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return numbered.select(*columns, ts.alias("insert_dt"), bid.alias("batch_id"),
                           lt.alias("load_type"), F.col("file_name").alias("source_file_name"),
                           ts.alias("load_dts"), "source_row_num")
