"""Constraints catch seeded faults, and only a sound state is published. All rows are made up."""

import pytest
from pyspark.sql import functions as F
from strata.plans.warehouse import Warehouse
from strata.sources import feeds


def test_content_hash_tells_files_apart(spark):
    rows = [("a", "1", None), ("a", "1", None), ("a", None, "1"), ("a", "", "x")]
    same = spark.createDataFrame(rows + [("b", *r[1:]) for r in reversed(rows)], "file string, x string, y string")
    hashes = {r.file: r.h for r in same.groupBy("file").agg(feeds.content_hash(["x", "y"]).alias("h")).collect()}
    assert hashes["a"] == hashes["b"]
    seen = {hashes["a"]}
    for changed in (rows[1:], [*rows, rows[0]], [("a", None, "1"), *rows[1:]], [*rows[:3], ("a", None, "x")]):
        df = spark.createDataFrame(changed, "file string, x string, y string")
        seen.add(df.agg(feeds.content_hash(["x", "y"]).alias("h")).first().h)
    assert len(seen) == 5


def test_registry_keeps_the_hash_of_loaded_files(spark, data_dir, tmp_path):
    wh = Warehouse(spark, f"{data_dir}/sf0.001", root=str(tmp_path))
    loaded = wh.ingest().select("source_system", "file_name")
    registered = wh.store.read("ingest/file_registry").join(loaded, ["source_system", "file_name"])
    assert registered.count() == registered.filter(F.length("file_hash") == 64).count() > 0
