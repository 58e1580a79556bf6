"""Reading delivered CSV files in parallel, line breaks inside quotes included.

A line break ends a record only outside quotes, which no task can tell from its own part of a
file. So quotes are counted per block first. Their sums over the blocks before tell whether a block
begins inside quotes, and the same holds for numbering records. Only lines of records that span
lines are gathered; all other records stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import TableStore

BLOCK = ["_path", "_block"]
# Doubled quotes stand for one; a backslash is a character like any other.
DIALECT = {"sep": ",", "quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true",
           "maxCharsPerColumn": "-1", "nullValue": "", "emptyValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _before(value: str | Column, *order: str) -> Column:
    """The sum over a file's earlier blocks."""
    window = Window.partitionBy("_path").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def _records(lines: DataFrame) -> DataFrame:
    """One row per record: _path, its number in the file from 1, and its text."""
    odd = F.col("_quotes") % 2 == 1
    blocks = lines.groupBy(*BLOCK).agg(F.min("_line").alias("_first"), F.count("*").alias("_lines"),
                                       F.sum("_quotes").alias("_quoted"), F.count_if(odd).alias("_odd"))
    blocks = blocks.withColumn("_open", _before("_quoted", "_block") % 2)
    plain = (F.col("_odd") == 0) & (F.col("_open") == 0)
    # elsewhere a line begins a record if an even number of quotes stands before it
    earlier = Window.partitionBy(*BLOCK).orderBy("_line").rowsBetween(Window.unboundedPreceding, -1)
    quotes_before = F.col("_open") + F.coalesce(F.sum("_quotes").over(earlier), F.lit(0))
    mixed = lines.join(blocks.filter(~plain).select(*BLOCK, "_open"), BLOCK).withColumn(
        "_starts", (quotes_before % 2 == 0).cast("int"))
    starts = mixed.groupBy(*BLOCK).agg(F.sum("_starts").alias("_begun"))
    blocks = blocks.join(starts, BLOCK, "left").withColumn("_plain", plain).withColumn(
        "_records", F.coalesce("_begun", "_lines")).withColumn("_offset", _before("_records", "_block"))
    whole = lines.join(blocks.filter("_plain").select(*BLOCK, "_first", "_offset"), BLOCK).select(
        "_path", (F.col("_offset") + F.col("_line") - F.col("_first") + 1).alias("_record"), "value")
    so_far = Window.partitionBy(*BLOCK).orderBy("_line")
    numbered = mixed.withColumn("_begun", F.sum("_starts").over(so_far)).join(
        blocks.select(*BLOCK, "_offset"), BLOCK).withColumn("_record", F.col("_offset") + F.col("_begun"))
    single = (F.col("_starts") == 1) & ~odd
    spanning = numbered.filter(~single).groupBy("_path", "_record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_block", "_line", "value"))),
                                 lambda part: part["value"]), "\n").alias("value"))
    return whole.unionByName(numbered.filter(single).select("_path", "_record", "value")).unionByName(spanning)


def read_csv_files(store: TableStore, name: str, files: str, columns: list[str]) -> DataFrame:
    """The records of CSV files: source_file_name, source_row_num and the columns as text.

    ``files`` is a folder or a path pattern. Columns bind by position; the first record of a file is its header.
    Text arrives as it is, and an empty field is null. A record with too few or too many fields
    fails the load. Lines end with a line feed. They are kept as table ``name`` of the store.
    """
    read = store.spark.read.text(files, lineSep="\n", recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"))
    store.write(name, read.withColumn("_quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))))
    schema = ", ".join(f"`{c}` string" for c in columns)
    # a delivery is a file or a folder of that name
    file_name = F.url_decode(F.regexp_extract("_path", r"([^/]+\.csv)(?:/[^/]*)?$", 1))
    return _records(store.read(name)).filter("_record > 1").select(
        file_name.alias("source_file_name"), (F.col("_record") - 1).cast("long").alias("source_row_num"),
        F.from_csv("value", F.lit(schema), DIALECT).alias("_fields")).select(
            "source_file_name", "source_row_num", "_fields.*")
