"""Parquet table storage for the warehouse layers.

Every layer is written as a Parquet directory under a warehouse root. A table counts as
written only when Spark's commit marker (``_SUCCESS``) is present, so a run that stops
midway leaves the previous state readable and can resume by re-running only unfinished
steps. Reading a written table back also cuts the lineage between layers.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


# Session settings that a load of wide tables needs, each with Spark's default, which they replace.
WIDE_TABLES = {
    # the JVM never compiles methods above this size, so Spark must split up projections of many columns
    "spark.sql.codegen.hugeMethodLimit": ("65535", "8000"),
    # rows take about ten times their Parquet size in memory; a join must not broadcast them by file size
    "spark.sql.sources.fileCompressionFactor": ("1.0", "10.0"),
    # else the shuffle files of finished steps fill the disks until the driver happens to collect its garbage
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": ("false", "true"),
}


def prepare_session(spark: SparkSession) -> None:
    """Apply the settings for wide tables where the session still has Spark's defaults."""
    for name, (default, value) in WIDE_TABLES.items():
        if spark.conf.get(name) == default:
            spark.conf.set(name, value)


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder for checkpoints, which all executors must share.

    This is the one that the session names in ``spark.checkpoint.dir``. Where it names none, a
    local session gets a new temporary folder; on a cluster that is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint location, the same for every session that names it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_folder(spark)
    return "/".join([base.rstrip("/"), *parts])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the listed inputs' names, sizes and modification times."""
    h = hashlib.sha1()
    for path in sorted(paths):
        h.update(path.encode())
        fs, p = _hadoop_fs(spark, path)
        if not fs.exists(p):
            h.update(b"missing")
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            h.update(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


# Signatures and keys fill most of the tables, and it packs them far better than the default.
COMPRESSION = "zstd"


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def is_written(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def write(self, name: str, df: DataFrame, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> None:
        w = df.write.mode(mode).option("compression", COMPRESSION)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def materialize(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Return the written table, building and writing it first if it is not complete."""
        if not self.is_written(name):
            self.write(name, build(), partition_by=partition_by)
        return self.read(name)
