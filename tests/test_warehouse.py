"""Properties of a warehouse built end to end from the smallest data folder."""

import re
import time

import pytest
from pyspark.sql import functions as F

from strata.plans import queries as q
from strata.plans.warehouse import DIM_TABLES, NF_TABLES, Warehouse, replace_months, write_months
from strata.retail import normalized, star
from strata.retail.clean import clean_rows
from strata.retail.normalized import load_transactions


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_row_counts_agree_with_reports(spark, folder):
    rows = {r.table_name: r.rows for r in q.warehouse_full_load(spark, folder).collect()}
    assert rows["mapping_transactions"] == q.map_transactions(spark, folder).count()
    assert rows["nf_transactions"] == rows["mapping_transactions"]
    assert rows["fct_transactions"] == q.fact_transactions(spark, folder).count()


def test_measures_reconcile(spark, folder):
    r = q.recon_measures(spark, folder).first()
    assert r.sales_delta == 0 and r.quantity_delta == 0


def test_one_unknown_member_per_dimension(spark, folder):
    assert {r.unknown_rows for r in q.dim_unknown_members(spark, folder).collect()} == {1}


def test_no_orphans_and_unique_keys(spark, folder):
    assert all(r.orphans == 0 for r in q.dq_orphans(spark, folder).collect())
    m = q.dq_orphan_matrix(spark, folder).first()
    assert all(v == 0 for v in m)
    u = q.dq_uniqueness(spark, folder)
    assert u.filter(F.col("key_column") != "transaction_id").count() == 0


def test_increment_keeps_ids_and_adds_above(spark, folder):
    wh = q.warehouse(spark, folder)
    wh.load("b2")
    b1 = wh.table("b1", "nf_customers").select("customer_src_id", F.col("customer_id").alias("a"))
    b2 = wh.table("b2", "nf_customers").select("customer_src_id", F.col("customer_id").alias("b"))
    j = b1.join(b2, "customer_src_id")
    assert j.filter("a != b").count() == 0 and j.count() == b1.count()
    top = b1.agg(F.max("a")).first()[0]
    new = b2.join(b1, "customer_src_id", "left_anti")
    assert new.filter(F.col("b") <= top).count() == 0


def test_late_months_are_rebuilt(spark, folder):
    months = q.fact_incremental_months(spark, folder).collect()
    wh = q.warehouse(spark, folder)
    nf = wh.table("b2", "nf_transactions").groupBy(
        F.date_format("transaction_dt", "yyyy-MM").alias("m")).count()
    counts = {r.m: r["count"] for r in nf.collect()}
    for r in months:
        assert r.fact_rows == counts[r.txn_month]


def test_single_active_version(spark, folder):
    assert q.dq_single_active(spark, folder).count() == 0


def test_audit_log_reports_both_batches(spark, folder):
    log = q.load_audit_log(spark, folder).collect()
    assert {r.batch_id for r in log} == {1, 2}
    first = {r.table_name: r for r in log if r.batch_id == 1}
    assert first["mapping_transactions"].inserted_rows > 0
    assert first["mapping_transactions"].status == "SUCCESS"


def test_replayed_increment_changes_nothing(spark, folder):
    rows = q.batch_replay_noop(spark, folder).collect()
    assert len(rows) == 31 and {(r.rows_inserted, r.rows_updated, r.rows_closed) for r in rows} == {(0, 0, 0)}
    wh = q.warehouse(spark, folder)
    for table in ("nf_customers", "nf_employees_scd", "dim_products", "fct_transactions"):
        before, after = wh.table("b2", table), wh.table("replay", table)
        assert before.count() == after.count() and after.exceptAll(before).count() == 0


def test_sales_are_read_by_month(spark, folder, capsys):
    def plan(df):
        df.explain("formatted")  # the only form that never cuts filters off
        return capsys.readouterr().out

    assert re.search(r"PartitionFilters: \[[^\]]*txn_month[^\]]* >= 2024-06", plan(q.recent_transactions(spark, folder)))
    wh = q.warehouse(spark, folder)
    wh.load("one")
    rows = star.fact_rows({t: wh.table("one", t) for t in NF_TABLES}, {t: wh.table("one", t) for t in DIM_TABLES},
                          wh.run_ts, ["2024-05"])
    assert re.search(r"PartitionFilters: \[[^\]]*txn_month[^\]]* = 2024-05", plan(rows))
    months = {r.txn_month for r in rows.select("txn_month").distinct().collect()}
    assert months == {"2024-05"}


def test_replaced_months_leave_others_alone(spark, tmp_path):
    path, schema = str(tmp_path / "fact"), "line int, txn_month string"
    write_months(spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, "2024-03")], schema), path)
    replace_months(spark.createDataFrame([(4, "2024-02")], schema), path, ["2024-02", "2024-03"])
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).collect())) == [(1, "2024-01"), (4, "2024-02")]


def test_streamed_lines_keep_one_per_signature(spark, folder):
    streamed = q.stream_transaction_dedup(spark, folder)
    stored = q.map_transactions(spark, folder).select(*streamed.columns)
    assert streamed.count() == stored.count() and streamed.exceptAll(stored).count() == 0


def test_rebuilt_month_equals_the_loaded_one(spark, folder):
    fact = q.fact_transactions(spark, folder)
    before, rows = {r.row_sig: r for r in fact.filter("txn_month = '2024-05'").collect()}, fact.count()
    assert {r.row_sig: r for r in q.fact_month_rebuild(spark, folder).collect()} == before
    assert q.warehouse(spark, folder).table("one", "fct_transactions").count() == rows


def test_a_table_is_built_without_those_it_does_not_need(spark, folder, tmp_path):
    wh = Warehouse(spark, folder, root=str(tmp_path))
    wh.ensure("one", "nf_stores")
    built = {t for t in NF_TABLES if wh.is_written("one", t)}
    assert built == {"nf_states", "nf_cities", "nf_addresses", "nf_stores"}
    assert not wh.is_written("one", "mapping_transactions")
    stores, whole = wh.table("one", "nf_stores"), q.nf_stores(spark, folder)
    assert stores.count() == whole.count() and stores.exceptAll(whole).count() == 0


def test_lines_stay_where_they_are_for_small_dimensions(spark, folder):
    wh = q.warehouse(spark, folder)
    wh.load("one")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nf, dims = ({t: wh.table("one", t) for t in tables} for tables in (NF_TABLES, DIM_TABLES))
        lines = wh.added("one", "mapping_transactions")
        for rows in (load_transactions(lines, nf, wh.run_ts), star.fact_rows(nf, dims, wh.run_ts)):
            assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_fact_lines_stay_where_they_are_for_large_dimensions(spark, folder, monkeypatch):
    wh = q.warehouse(spark, folder)
    wh.load("one")
    nf, dims = ({t: wh.table("one", t) for t in tables} for tables in (NF_TABLES, DIM_TABLES))
    usual = star.few_members
    # customers and products count as too many to send to every task
    monkeypatch.setattr(star, "few_members", lambda tables: usual(tables) - {"dim_customers", "dim_products"})
    rows = star.fact_rows(nf, dims, wh.run_ts)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "REBALANCE" not in plan
    assert rows.exceptAll(wh.table("one", "fct_transactions")).count() == 0


def test_sale_lines_are_the_same_with_large_tables(spark, folder, monkeypatch):
    wh = q.warehouse(spark, folder)
    wh.load("one")
    monkeypatch.setattr(normalized, "few_members", lambda tables: {"nf_stores"})
    lines = load_transactions(wh.added("one", "mapping_transactions"), {t: wh.table("one", t) for t in NF_TABLES}, wh.run_ts)
    stored = wh.table("one", "nf_transactions").select(*normalized.COLUMNS["nf_transactions"])
    assert lines.count() == stored.count() and lines.select(*stored.columns).exceptAll(stored).count() == 0


def test_only_channels_that_a_table_reads_are_landed(spark, folder, tmp_path):
    wh = Warehouse(spark, folder, root=str(tmp_path))
    wh.ensure("b2", "nf_employees_scd")
    assert wh.store.is_written("ingest/clean_offline") and not wh.store.is_written("ingest/raw_online")
    versions, whole = wh.table("b2", "nf_employees_scd"), q.warehouse(spark, folder)
    whole.ensure("b2", "nf_employees_scd")
    whole = whole.table("b2", "nf_employees_scd")
    assert versions.count() == whole.count() and versions.exceptAll(whole).count() == 0


def test_clean_rows_need_no_stored_raw_rows(spark, folder, tmp_path):
    wh = Warehouse(spark, folder, root=str(tmp_path))
    direct = wh.clean("online")
    assert not wh.store.is_written("ingest/raw_online")
    landed = clean_rows(wh.raw("online"), "online")
    assert direct.count() == landed.count() and direct.exceptAll(landed).count() == 0


def test_stream_keeps_only_what_it_returns(spark, folder):
    streamed = q.stream_transaction_dedup(spark, folder)
    updates = q.warehouse(spark, folder).store.read("stream_dedup/updates")
    assert set(updates.columns) == {*streamed.columns, "epoch"}


def test_shuffle_files_go_when_a_table_is_written(spark, folder, tmp_path):
    def shuffled():
        files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
        return {name for name in re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" "))}

    store, before = Warehouse(spark, folder, root=str(tmp_path)).store, shuffled()
    store.write("numbers", spark.range(1000).repartition(4, "id"))
    until = time.time() + 20  # they are removed in the background
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
