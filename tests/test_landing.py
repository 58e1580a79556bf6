"""Landing runs: each file once, also after a stop, and the same row numbers in a stream."""

import os

import pytest
from pyspark.sql import functions as F
from strata.plans.recovery import StoppingStore, StopRequested
from strata.plans.warehouse import SOURCE_TABLES, Warehouse
from strata.streaming.ingest import FeedStream


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("writes", [2, 5, 8, 9])
def test_stopped_ingest_completes_on_restart(spark, folder, tmp_path, writes):
    stopped = Warehouse(spark, folder, root=str(tmp_path))
    stopped.store = StoppingStore(spark, str(tmp_path), writes)
    with pytest.raises(StopRequested):
        stopped.ingest()
    status = stopped.store.read("ingest/file_registry").filter("batch_id = 1 and rows_read is not null")
    again = Warehouse(spark, folder, root=str(tmp_path))
    if writes < 8:
        assert status.filter("status = 'IN_PROGRESS'").count() == again.intake_table().filter("admitted").count()
    outcomes = again.ingest().collect()
    assert outcomes and all(r.rows_read == r.rows_loaded for r in outcomes)
    assert again.store.read("ingest/file_registry").filter("batch_id = 1 and status <> 'DONE'").count() == 0
    assert again.store.read("ingest/batch_run").first().file_count == len(outcomes)


def linked_tables(folder, tables):
    """A folder with all source tables but the online feed."""
    tables.mkdir()
    for name in SOURCE_TABLES:
        if name != "online_feed":
            os.symlink(f"{folder}/{name}.parquet", tables / f"{name}.parquet")
    return tables / "online_feed.parquet"


def online_stream(wh, **options):
    done = wh.source("file_registry").filter("status = 'DONE' and source_system = 'online'").select("file_name")
    return FeedStream(wh.store, "arrivals", "online", f"{wh.tables_dir}/online_feed.parquet/*.parquet", done, wh.run_ts,
                      wh.positions("online"), **options)


@pytest.mark.parametrize("arrivals", [[[2], [0, 3], [1]], [[0, 1, 2, 3]], [[3], [2, 1, 0]]])
def test_parts_of_a_delivery_arrive_in_any_order(spark, folder, tmp_path, arrivals):
    """Rows are numbered once and without gaps, and the batch load gives them the same numbers."""
    feed = linked_tables(folder, tmp_path / "tables")
    spark.read.parquet(f"{folder}/online_feed.parquet").repartition(4).write.parquet(str(tmp_path / "parts"))
    parts = sorted((tmp_path / "parts").glob("*.parquet"))
    feed.mkdir()
    for run in arrivals:
        for part in run:
            os.symlink(parts[part], feed / parts[part].name)
        streamed = online_stream(Warehouse(spark, str(tmp_path / "tables"), root=str(tmp_path / "warehouse")),
                                 files_per_batch=1 + len(run) // 2).run()
    batch = Warehouse(spark, str(tmp_path / "tables"), root=str(tmp_path / "warehouse")).clean("online")
    assert streamed.count() == batch.count() > 0
    assert streamed.select(batch.columns).exceptAll(batch).count() == 0
    for r in streamed.groupBy("source_file_name").agg(F.count("*"), F.countDistinct("source_row_num"),
                                                      F.max("source_row_num")).collect():
        assert r[1] == r[2] == r[3]


def test_a_part_landing_during_the_run_gets_its_place(spark, folder, tmp_path):
    """Stored files that the stream meets before the ledger knows them lose no rows."""
    feed = linked_tables(folder, tmp_path / "tables")
    spark.read.parquet(f"{folder}/online_feed.parquet").repartition(2).write.parquet(str(feed))
    wh = Warehouse(spark, str(tmp_path / "tables"), root=str(tmp_path / "warehouse"))
    stream = online_stream(wh, files_per_batch=1)
    placed, calls = stream.positions.offsets, []

    def late(landed):
        """As if nothing had landed yet when the run began."""
        calls.append(1)
        return placed(landed.limit(0) if len(calls) == 1 else landed)

    stream.positions.offsets = late
    streamed = stream.run()
    assert streamed.select(wh.clean("online").columns).exceptAll(wh.clean("online")).count() == 0
    assert streamed.count() == wh.clean("online").count() > 0
