from itertools import combinations

import pandas as pd
import pytest

from strata.plans import analytics
from strata.plans.queries import warehouse


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_affinity_equals_pairs_counted_in_plain_python(spark, folder):
    got = {(r.product_a, r.product_b): r for r in analytics.product_affinity(spark, folder).collect()}
    wh = warehouse(spark, folder)
    names = {r.product_id: r.product_src_id for r in wh.table("one", "nf_products").collect()}
    baskets = {}
    for r in wh.table("one", "nf_transactions").collect():
        if r.product_id != -1:
            baskets.setdefault((r.source_system, r.transaction_id), set()).add(names[r.product_id])
    want = {}
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            want[pair] = want.get(pair, 0) + 1
    assert {k: r.baskets for k, r in got.items()} == want
    for (a, b), r in list(got.items())[:50]:
        n_a, n_b = (sum(x in p for p in baskets.values()) for x in (a, b))
        assert (r.baskets_a, r.baskets_b) == (n_a, n_b)
        assert r.lift == pytest.approx(r.baskets * len(baskets) / (n_a * n_b))


def test_monthly_sales_add_up_and_look_back_a_year(spark, folder):
    months = analytics.monthly_sales(spark, folder).toPandas()
    fact = warehouse(spark, folder).table("one", analytics.FACT).toPandas()
    assert months["lines"].sum() == len(fact) and months["sales"].sum() == fact["total_sales"].sum()
    known = {(r.txn_month, r.source_system, r.product_category): r.sales for r in months.itertuples()}
    for r in months.itertuples():
        before = known.get((f"{int(r.txn_month[:4]) - 1}{r.txn_month[4:]}", r.source_system, r.product_category))
        assert (r.sales_year_ago == before) if before is not None else pd.isna(r.sales_year_ago)


def test_one_month_reads_one_partition(spark, folder):
    days = analytics.sales_of_month(spark, folder)
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_month" in plan
    assert all(str(r.transaction_date).startswith("2024-05") for r in days.collect())


def test_redelivered_files_match_multisets(spark, folder):
    rows = analytics.redelivered_file_changes(spark, folder).collect()
    assert rows
    for r in rows:
        old, new = (pd.read_parquet(f"{folder}/{r.source_system}_{kind}.parquet") for kind in ("loaded", "feed"))
        a, b = (t[t.file_name == r.file_name].fillna("\0null").value_counts() for t in (old, new[old.columns]))
        assert (r.rows_loaded, r.rows_now) == (a.sum(), b.sum())
        assert r.rows_removed == a.sub(b, fill_value=0).clip(lower=0).sum()
        assert r.rows_added == b.sub(a, fill_value=0).clip(lower=0).sum()
        assert r.changed == bool(r.rows_removed + r.rows_added)


def test_customer_summary_equals_plain_python(spark, folder):
    wh = warehouse(spark, folder)
    got = {r.customer_src_id: r for r in analytics.customer_360(spark, folder).collect()}
    fact = wh.table("one", analytics.FACT).toPandas()
    nf = {str(r.customer_id): r.customer_src_id for r in wh.table("one", "nf_customers").collect()}
    category = {r.product_surr_id: r.product_category for r in wh.table("one", "dim_products").collect()}
    calls = {r.engagement_surr_id: r.customer_support_calls for r in wh.table("one", "dim_engagements").collect()}
    customers = [r for r in wh.table("one", "dim_customers").collect() if r.customer_surr_id != -1]
    assert len(got) == len(customers)
    for c in customers:
        r, own = got[nf[str(c.customer_src_id)]], fact[fact.customer_surr_id == c.customer_surr_id]
        assert r.lines == len(own) and r.return_lines == (own.quantity < 0).sum()
        assert r.transactions == len(own[["source_system", "transaction_src_id"]].drop_duplicates())
        assert r.offline_sales + r.online_sales == own.total_sales.sum()
        assert r.support_calls == sum(calls[e] for e in set(own.engagement_surr_id) - {-1})
        by_category = own.total_sales.groupby(own.product_surr_id.map(category)).sum()
        assert r.top_category == (min(by_category.index, key=lambda k: (-by_category[k], k)) if len(own) else None)


def test_old_months_move_to_the_archive_once(spark, folder):
    fact = warehouse(spark, folder).table("one", analytics.FACT).groupBy("txn_month").count().collect()
    want = {(r.txn_month, "archive" if r.txn_month < "2022-08" else "fact"): r["count"] for r in fact}
    for _ in range(2):
        rows = analytics.fact_rolling_window(spark, folder).collect()
        assert {(r.txn_month, r.location): r.rows for r in rows} == want and len(rows) == len(want)


def test_new_months_leave_late_sales_out(spark, folder):
    rows = analytics.fact_new_months_load(spark, folder).collect()
    late = warehouse(spark, folder).new_months("b2").collect()
    loaded = {r.txn_month for r in rows if r.loaded}
    assert loaded and all(r.missing_rows == 0 and r.missing_sales == 0 for r in rows if r.loaded)
    assert {r.txn_month: r.missing_rows for r in rows if r.missing_rows} == {
        r.txn_month: r.new_rows for r in late if r.txn_month not in loaded}


def test_unresolved_keys_are_known_and_unmatched(spark, folder):
    rows = analytics.unresolved_keys(spark, folder).collect()
    wh = warehouse(spark, folder)
    keys = {r.row_sig: r for r in wh.table("b2", "mapping_transactions").collect()}
    want = {}
    for line in wh.table("b2", "nf_transactions").collect():
        for entity, (key, _, _, key_id) in analytics.KEYS.items():
            value = keys[line.row_sig][key]
            if line[key_id] == -1 and value.replace("n.a.", "").strip("-"):
                want[entity, value] = want.get((entity, value), 0) + 1
    assert {(r.entity, r.src_id): r.lines for r in rows} == want


def test_corrected_lines_differ_in_an_amount(spark, folder):
    rows = analytics.corrected_sale_lines(spark, folder).collect()
    assert rows and len({r.row_sig for r in rows}) == len(rows)
    for r in rows:
        assert any(r[f"old_{c}"] != r[f"new_{c}"]
                   for c in ("quantity", "unit_price", "discount_applied", "total_sales"))
