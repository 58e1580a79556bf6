"""Restarting a stopped ingest-and-load run.

Every step of ``Warehouse`` writes its table and Spark's commit marker; a restart skips the
steps whose marker exists and reruns the rest, so a run stopped before any write completes as
if it had never stopped and no file is loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.warehouse import Warehouse
from strata.sources.store import TableStore


class StopRequested(BaseException):
    """Ends a run the way a kill does: no step handles it or logs it as a failure."""


class StoppingStore(TableStore):
    """A table store whose run ends when it asks for one write more than ``writes``."""

    def __init__(self, spark: SparkSession, root: str, writes: int):
        super().__init__(spark, root)
        self.writes = writes

    def write(self, name, df, mode="overwrite", partition_by=None):
        if self.writes == 0:
            raise StopRequested(f"stopped before writing {name}")
        self.writes -= 1
        super().write(name, df, mode, partition_by)


def interrupted_run(spark: SparkSession, tables_dir: str, writes: int = 30) -> DataFrame:
    """Run ingest and the single-load warehouse, stop it after some writes, restart it to completion.

    Each call works in a new folder. Returns the clean rows per admitted file of the finished run.
    """
    root = Warehouse(spark, tables_dir).store.path(f"resume_trial/{uuid.uuid4().hex}")
    first = Warehouse(spark, tables_dir, root=root)
    first.store = StoppingStore(spark, root, writes)
    try:
        first.ingest()
        first.load("one")
    except StopRequested:
        pass
    again = Warehouse(spark, tables_dir, root=root)
    again.ingest()
    again.load("one")
    parts = []
    for ch in ("offline", "online"):
        files = again.admitted(ch).select("source_system", "file_name")
        counts = again.clean(ch).groupBy(F.col("source_file_name").alias("file_name")) \
                      .agg(F.count(F.lit(1)).alias("rows_in_clean"))
        parts.append(files.join(counts, "file_name", "left").select(
            "source_system", "file_name",
            F.coalesce("rows_in_clean", F.lit(0)).cast("long").alias("rows_in_clean")))
    return parts[0].unionByName(parts[1])
