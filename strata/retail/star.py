"""Star schema: entity dimensions, the calendar and the month-partitioned sales fact."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.calendar import calendar_days, unknown_day
from strata.operators.joins import spread_sentinels
from strata.operators.merge import ACTION, absent, few_members, id_in_ranges, id_ranges, insert_new, lookup, scd1, seed_unknown
from strata.retail import spec

NA = spec.NA

COLUMNS = {
    "dim_customers": ["customer_surr_id", "customer_src_id", "source_system", "source_table",
                      "gender", "marital_status", "birth_of_dt", "membership_dt",
                      "last_purchase_dt", "customer_zip_code", "customer_city",
                      "customer_state", "insert_dt", "update_dt"],
    "dim_stores": ["store_surr_id", "store_src_id", "source_system", "source_table",
                   "store_name", "store_zip_code", "store_city", "store_state",
                   "store_location", "insert_dt", "update_dt"],
    "dim_products": ["product_surr_id", "product_src_id", "source_system", "source_table",
                     "product_category", "product_name", "product_brand", "product_stock",
                     "product_material", "product_manufacture_dt", "product_expiry_dt",
                     "insert_dt", "update_dt"],
    "dim_promotions": ["promotion_surr_id", "promotion_src_id", "source_system",
                       "source_table", "promotion_channel", "promotion_type",
                       "promotion_start_dt", "promotion_end_dt", "insert_dt", "update_dt"],
    "dim_deliveries": ["delivery_surr_id", "delivery_src_id", "source_system", "source_table",
                       "delivery_type", "delivery_status", "shipping_partner", "insert_dt",
                       "update_dt"],
    "dim_engagements": ["engagement_surr_id", "engagement_src_id", "source_system",
                        "source_table", "customer_support_calls", "website_address",
                        "order_channel", "customer_support_method", "issue_status",
                        "app_usage", "website_visits", "social_media_engagement", "insert_dt",
                        "update_dt"],
    "dim_employees_scd": ["employee_surr_id", "employee_src_id", "employee_name",
                          "employee_position", "employee_salary", "employee_hire_date",
                          "start_dt", "end_dt", "is_active", "source_system", "source_table",
                          "insert_dt", "update_dt"],
    "dim_dates": ["date_surr_id", "full_date", "day_of_month", "month_of_year", "year_of_date",
                  "quarter_of_year", "week_of_year", "day_name", "month_name", "is_weekend",
                  "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end",
                  "is_year_start", "is_year_end", "insert_dt"],
}

FACT_COLUMNS = ["transaction_src_id", "total_sales", "quantity", "unit_price",
                "discount_applied", "payment_method", "product_surr_id", "promotion_surr_id",
                "delivery_surr_id", "engagement_surr_id", "store_surr_id", "customer_surr_id",
                "employee_surr_id", "transaction_date_sk", "transaction_date", "source_system",
                "source_table", "insert_dt", "update_dt", "row_sig", "txn_month"]

# The seven entity surrogates of a fact line.
FACT_SURROGATES = ["product_surr_id", "promotion_surr_id", "delivery_surr_id",
                   "engagement_surr_id", "store_surr_id", "customer_surr_id", "employee_surr_id"]


def unknown_member(table: str, run_ts: dt.datetime) -> dict:
    """The -1 member of a dimension: 'n.a.' text and source, 1900-01-01 dates, -1 counts."""
    row = {}
    for c in COLUMNS[table]:
        if c in ("insert_dt", "update_dt"):
            row[c] = run_ts
        elif c.endswith("_surr_id") or c.endswith("_src_id"):
            row[c] = -1
        elif c in ("birth_of_dt", "membership_dt", "employee_hire_date"):
            row[c] = spec.LOW_DATE
        elif c.endswith("_dt"):
            row[c] = spec.LOW_TS
        elif c in ("product_stock", "customer_support_calls", "website_visits"):
            row[c] = -1
        else:
            row[c] = NA
    if table == "dim_promotions":
        row["promotion_end_dt"] = spec.OPEN_END
    if table == "dim_employees_scd":
        row.update(employee_src_id=NA, employee_salary=decimal.Decimal("-1.00"),
                   start_dt=spec.LOW_TS, end_dt=spec.OPEN_END, is_active=False)
    return row


def _seed(table, out, run_ts):
    row = unknown_member(table, run_ts)
    row[ACTION] = "insert"
    return seed_unknown(out, row, COLUMNS[table][0])


def _members(df, id_col=None):
    return df.filter(F.col(id_col or df.columns[0]) != -1)


def _nf_tags(table):
    return {"source_system": F.lit("nf"), "source_table": F.lit(table)}


def _type1(table, src, prev, key, tracked, run_ts):
    cols = COLUMNS[table]
    out = scd1(src, _members(prev) if prev is not None else None, key, tracked, cols[0],
               run_ts, cols)
    if prev is not None:
        out = out.unionByName(prev.filter(F.col(cols[0]) == -1).select(*cols)
                              .withColumn(ACTION, F.lit("keep")))
    return _seed(table, out, run_ts)


def _type0(table, src, prev, key, run_ts):
    ts = F.lit(run_ts).cast("timestamp_ntz")
    out = insert_new(src, prev, [key], COLUMNS[table][0], COLUMNS[table],
                     {"insert_dt": ts, "update_dt": ts})
    return _seed(table, out, run_ts)


def flat_addresses(nf: dict[str, DataFrame]) -> DataFrame:
    """address_id with its zip, city name and state name ('n.a.' where a link is -1)."""
    a = nf["nf_addresses"].select("address_id", "zip_code", "city_id")
    c = nf["nf_cities"].select("city_id", "city_name", "state_id")
    s = nf["nf_states"].select("state_id", "state_name")
    flat = a.join(c, "city_id", "left").join(s, "state_id", "left")
    return flat.select("address_id",
                       F.coalesce("zip_code", F.lit(NA)).alias("zip_code"),
                       F.coalesce("city_name", F.lit(NA)).alias("city_name"),
                       F.coalesce("state_name", F.lit(NA)).alias("state_name"))


def _with_address(df, nf, prefix):
    flat = flat_addresses(nf)
    j = df.join(flat, "address_id", "left")
    return j.withColumns({
        f"{prefix}_zip_code": F.coalesce("zip_code", F.lit(NA)),
        f"{prefix}_city": F.coalesce("city_name", F.lit(NA)),
        f"{prefix}_state": F.coalesce("state_name", F.lit(NA)),
    }).drop("zip_code", "city_name", "state_name")


def load_dim_customers(nf, prev, run_ts):
    c = _members(nf["nf_customers"])
    c = _with_address(c, nf, "customer")
    src = c.select(F.col("customer_id").alias("customer_src_id"), "gender", "marital_status",
                   "birth_of_dt", "membership_dt", "last_purchase_dt", "customer_zip_code",
                   "customer_city", "customer_state").withColumns(_nf_tags("nf_customers"))
    tracked = ["gender", "marital_status", "birth_of_dt", "membership_dt", "last_purchase_dt",
               "customer_zip_code", "customer_city", "customer_state"]
    return _type1("dim_customers", src, prev, ["customer_src_id"], tracked, run_ts)


def load_dim_stores(nf, prev, run_ts):
    s = _with_address(_members(nf["nf_stores"]), nf, "store")
    src = s.select(F.col("store_id").alias("store_src_id"), "store_name", "store_zip_code",
                   "store_city", "store_state",
                   F.col("store_location_nk").alias("store_location")) \
           .withColumns(_nf_tags("nf_stores"))
    return _type0("dim_stores", src, prev, "store_src_id", run_ts)


def load_dim_products(nf, prev, run_ts):
    p = _members(nf["nf_products"])
    cat = nf["nf_product_categories"].select("product_category_id",
                                             F.col("product_category_name").alias("_cat"))
    p = p.join(cat, "product_category_id", "left")
    src = p.select(F.col("product_id").alias("product_src_id"),
                   F.coalesce("_cat", F.lit(NA)).alias("product_category"), "product_name",
                   "product_brand", "product_stock", "product_material",
                   "product_manufacture_dt", "product_expiry_dt") \
           .withColumns(_nf_tags("nf_products"))
    tracked = ["product_category", "product_name", "product_brand", "product_stock",
               "product_material", "product_manufacture_dt", "product_expiry_dt"]
    return _type1("dim_products", src, prev, ["product_src_id"], tracked, run_ts)


def load_dim_promotions(nf, prev, run_ts):
    p = _members(nf["nf_promotions"])
    t = nf["nf_promotion_types"].select("promotion_type_id",
                                        F.col("promotion_type_name").alias("_t"))
    p = p.join(t, "promotion_type_id", "left")
    src = p.select(F.col("promotion_id").alias("promotion_src_id"), "promotion_channel",
                   F.coalesce("_t", F.lit(NA)).alias("promotion_type"), "promotion_start_dt",
                   "promotion_end_dt").withColumns(_nf_tags("nf_promotions"))
    return _type0("dim_promotions", src, prev, "promotion_src_id", run_ts)


def load_dim_deliveries(nf, prev, run_ts):
    d = _members(nf["nf_deliveries"])
    p = nf["nf_shipping_partners"].select("shipping_partner_id",
                                          F.col("shipping_partner_name").alias("_p"))
    d = d.join(p, "shipping_partner_id", "left")
    src = d.select(F.col("delivery_id").alias("delivery_src_id"), "delivery_type",
                   "delivery_status", F.coalesce("_p", F.lit(NA)).alias("shipping_partner")) \
           .withColumns(_nf_tags("nf_deliveries"))
    return _type0("dim_deliveries", src, prev, "delivery_src_id", run_ts)


def load_dim_engagements(nf, prev, run_ts):
    e = _members(nf["nf_engagements"])
    src = e.select(F.col("engagement_id").alias("engagement_src_id"),
                   F.coalesce("customer_support_calls", F.lit(0)).alias("customer_support_calls"),
                   "website_address", "order_channel", "customer_support_method",
                   "issue_status", "app_usage",
                   F.coalesce("website_visits", F.lit(0)).alias("website_visits"),
                   "social_media_engagement").withColumns(_nf_tags("nf_engagements"))
    return _type0("dim_engagements", src, prev, "engagement_src_id", run_ts)


def load_dim_employees(nf, prev, run_ts):
    e = nf["nf_employees_scd"].filter(F.col("employee_id") != -1)
    src = e.select("employee_src_id", F.col("employee_name_nk").alias("employee_name"),
                   "employee_position", "employee_salary", "employee_hire_date", "start_dt",
                   "end_dt", "is_active").withColumns(_nf_tags("nf_employees_scd"))
    tracked = ["employee_name", "employee_position", "employee_salary", "employee_hire_date",
               "end_dt", "is_active"]
    return _type1("dim_employees_scd", src, prev, ["employee_src_id", "start_dt"], tracked,
                  run_ts)


def load_dim_dates(transactions: DataFrame, prev, run_ts) -> DataFrame:
    """Every day from the first to the last sale date, plus the unknown day; add missing days."""
    bounds = transactions.agg(F.min(F.to_date("transaction_dt")).alias("lo"),
                              F.max(F.to_date("transaction_dt")).alias("hi"))
    days = calendar_days(bounds, "lo", "hi")
    ts = F.lit(run_ts).cast("timestamp_ntz")
    new = days if prev is None else absent(days, prev, ["date_surr_id"])
    out = new.withColumns({"insert_dt": ts, ACTION: F.lit("insert")}) \
             .select(*COLUMNS["dim_dates"], ACTION)
    if prev is not None:
        out = prev.select(*COLUMNS["dim_dates"]).withColumn(ACTION, F.lit("keep")) \
                  .unionByName(out)
    row = unknown_day(run_ts)
    row[ACTION] = "insert"
    return seed_unknown(out, row, "date_surr_id")


def fact_rows(nf: dict[str, DataFrame], dims: dict[str, DataFrame], run_ts,
              months: list[str] | None = None) -> DataFrame:
    """Fact lines of nf_transactions (optionally only some months), with dimension surrogates.

    Of the stored sale lines, only the files of these months are read. A line whose date has no calendar row is left out. The employee id is turned into its
    text key, then into the active version of the employee dimension. Surrogates that follow from
    3NF ids by ranges are worked out where the lines are, however large the dimension.
    """
    t = nf["nf_transactions"].withColumn("transaction_date", F.to_date("transaction_dt"))
    if months is not None:
        t = t.filter(F.col("txn_month").isin(months))
    cal = dims["dim_dates"].select(F.col("full_date").alias("transaction_date"),
                                   F.col("date_surr_id").alias("transaction_date_sk"))
    t = t.join(F.broadcast(cal), "transaction_date", "inner")
    pairs = [("product_id", "dim_products", "product_src_id", "product_surr_id"),
             ("promotion_id", "dim_promotions", "promotion_src_id", "promotion_surr_id"),
             ("delivery_id", "dim_deliveries", "delivery_src_id", "delivery_surr_id"),
             ("engagement_id", "dim_engagements", "engagement_src_id", "engagement_surr_id"),
             ("store_id", "dim_stores", "store_src_id", "store_surr_id"),
             ("customer_id", "dim_customers", "customer_src_id", "customer_surr_id")]
    members = {dim: _members(dims[dim], surr) for _, dim, _, surr in pairs}
    ranges = id_ranges({dim: (members[dim], key, surr) for _, dim, key, surr in pairs})
    t = t.withColumns({surr: id_in_ranges(F.col(nf_col), ranges[dim]) for nf_col, dim, _, surr in pairs if dim in ranges})
    pairs = [pair for pair in pairs if pair[1] not in ranges]
    members = {dim: members[dim] for _, dim, *_ in pairs}
    members["nf_employees_scd"] = nf["nf_employees_scd"].filter(F.col("employee_id") != -1) \
        .select("employee_id", "employee_src_id").distinct()
    members["dim_employees_scd"] = dims["dim_employees_scd"].filter(F.col("is_active") & (F.col("employee_surr_id") != -1))
    few = few_members(members)
    t = _employee_key(t, members["nf_employees_scd"], "nf_employees_scd" in few)
    pairs.append(("_emp_key", "dim_employees_scd", "employee_src_id", "employee_surr_id"))
    # small dimensions first, where the lines are
    for nf_col, dim, key, surr in sorted(pairs, key=lambda at: at[1] not in few):
        t = lookup(t, members[dim], nf_col, key, surr, surr, sentinels=[NA if nf_col == "_emp_key" else -1],
                   salt="row_sig", few=dim in few)
    ts = F.lit(run_ts).cast("timestamp_ntz")
    rows = t.select(F.col("transaction_id").alias("transaction_src_id"), "total_sales",
                    "quantity", "unit_price", "discount_applied", "payment_method",
                    *FACT_SURROGATES[:-1], "employee_surr_id", "transaction_date_sk",
                    "transaction_date", "source_system", "source_table",
                    ts.alias("insert_dt"), ts.alias("update_dt"), "row_sig", "txn_month")
    # lines that stayed in place still lie by month; others are gathered, a large month in several tasks
    return rows if few == set(members) else rows.hint("rebalance", "txn_month")


def _employee_key(t: DataFrame, emp_keys: DataFrame, few: bool) -> DataFrame:
    """The text key of each line's 3NF employee id ('n.a.' for -1); ``few`` is as in ``lookup``."""
    k = emp_keys.select(F.col("employee_id").alias("_lk"),
                        F.col("employee_src_id").alias("_emp_key"))
    key = F.col("employee_id") if few else spread_sentinels(F.col("employee_id"), [-1], F.col("row_sig"), numeric=True)
    j = t.withColumn("_lk", key).join(F.broadcast(k) if few else k, "_lk", "left")
    return j.drop("_lk").withColumn("_emp_key", F.coalesce("_emp_key", F.lit(NA)))
