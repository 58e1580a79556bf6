"""3NF layer: lookups, entities, employee history and transactions.

Each loader takes the current mapping tables, the previous 3NF tables (``None`` for an
empty warehouse) and the run time, and returns the new table with an ``_action`` column.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import composite_key
from strata.operators.merge import (ACTION, few_members, insert_new, lookup, scd1, scd2,
                                    seed_unknown, survive)
from strata.retail import spec

NA = spec.NA
PAIR = "mapping_customers+mapping_stores"

COLUMNS = {
    "nf_states": ["state_id", "state_src_id", "state_name", "source_system", "source_table",
                  "insert_dt"],
    "nf_cities": ["city_id", "city_src_id", "city_name", "state_id", "source_system",
                  "source_table", "insert_dt"],
    "nf_addresses": ["address_id", "address_src_id", "zip_code", "city_id", "source_system",
                     "source_table", "insert_dt"],
    "nf_product_categories": ["product_category_id", "product_category_src_id",
                              "product_category_name", "source_system", "source_table",
                              "insert_dt"],
    "nf_promotion_types": ["promotion_type_id", "promotion_type_src_id", "promotion_type_name",
                           "source_system", "source_table", "insert_dt"],
    "nf_shipping_partners": ["shipping_partner_id", "shipping_partner_src_id",
                             "shipping_partner_name", "source_system", "source_table",
                             "insert_dt"],
    "nf_customers": ["customer_id", "customer_src_id", "customer_id_nk", "gender",
                     "marital_status", "birth_of_dt", "membership_dt", "last_purchase_dt",
                     "address_id", "source_system", "source_table", "insert_dt", "update_dt"],
    "nf_stores": ["store_id", "store_src_id", "store_name", "store_location_nk", "address_id",
                  "source_system", "source_table", "insert_dt", "update_dt"],
    "nf_products": ["product_id", "product_src_id", "product_id_nk", "product_category_id",
                    "product_name", "product_brand", "product_stock", "product_material",
                    "product_manufacture_dt", "product_expiry_dt", "source_system",
                    "source_table", "insert_dt", "update_dt"],
    "nf_promotions": ["promotion_id", "promotion_src_id", "promotion_id_nk", "promotion_type_id",
                      "promotion_channel", "promotion_start_dt", "promotion_end_dt",
                      "source_system", "source_table", "insert_dt"],
    "nf_deliveries": ["delivery_id", "delivery_src_id", "delivery_id_nk", "shipping_partner_id",
                      "delivery_type", "delivery_status", "source_system", "source_table",
                      "insert_dt"],
    "nf_engagements": ["engagement_id", "engagement_src_id", "engagement_id_nk",
                       "customer_support_calls", "website_address", "order_channel",
                       "customer_support_method", "issue_status", "app_usage", "website_visits",
                       "social_media_engagement", "source_system", "source_table", "insert_dt"],
    "nf_employees_scd": ["employee_id", "employee_src_id", "employee_name_nk",
                         "employee_position", "employee_salary", "employee_hire_date",
                         "start_dt", "end_dt", "is_active", "source_system", "source_table",
                         "insert_dt", "update_dt"],
    "nf_transactions": ["transaction_id", "transaction_dt", "total_sales", "payment_method",
                        "quantity", "unit_price", "discount_applied", "day_of_week",
                        "week_of_year", "month_of_year", "store_id", "customer_id",
                        "promotion_id", "delivery_id", "product_id", "engagement_id", "city_id",
                        "employee_id", "row_sig", "source_system", "source_table", "insert_dt"],
}

ID_COLUMN = {name: cols[0] for name, cols in COLUMNS.items()}
ID_COLUMN["nf_transactions"] = None


def unknown_member(table: str, run_ts: dt.datetime) -> dict:
    """The -1 row of a 3NF table: 'n.a.' text, 1900-01-01 dates, source 'MANUAL'."""
    low_d, low_t = spec.LOW_DATE, spec.LOW_TS
    row = {}
    for c in COLUMNS[table]:
        if c in ("source_system", "source_table"):
            row[c] = "MANUAL"
        elif c in ("insert_dt", "update_dt"):
            row[c] = run_ts
        elif c.endswith("_id") and not c.endswith("src_id") and not c.endswith("_nk"):
            row[c] = -1
        elif c.endswith("_dt") and c not in ("birth_of_dt", "membership_dt"):
            row[c] = low_t
        elif c in ("birth_of_dt", "membership_dt", "employee_hire_date"):
            row[c] = low_d
        elif c in ("product_stock", "customer_support_calls", "website_visits"):
            row[c] = 0
        else:
            row[c] = NA
    if table == "nf_employees_scd":
        row.update(employee_salary=decimal.Decimal("-1.00"), start_dt=low_t,
                   end_dt=spec.OPEN_END, is_active=False)
    return row


def _stamps(run_ts, source_table, with_update=False):
    ts = F.lit(run_ts).cast("timestamp_ntz")
    s = {"source_system": F.lit("stg"), "source_table": F.lit(source_table), "insert_dt": ts}
    if with_update:
        s["update_dt"] = ts
    return s


def _type0(table, cand, prev, key, run_ts, source_table, with_update=False):
    out = insert_new(cand, prev, [key], ID_COLUMN[table], COLUMNS[table],
                     _stamps(run_ts, source_table, with_update))
    return _seed(table, out, run_ts)


def _seed(table, out, run_ts):
    row = unknown_member(table, run_ts)
    row[ACTION] = "insert"
    return seed_unknown(out, row, ID_COLUMN[table])


def _members(df):
    return df.filter(F.col(df.columns[0]) != -1)


def load_states(m, prev, run_ts):
    c = m["mapping_customers"].select(F.col("customer_state").alias("v"))
    s = m["mapping_stores"].select(F.col("store_state").alias("v"))
    cand = c.unionByName(s).filter(F.col("v") != NA).distinct() \
            .select(F.col("v").alias("state_src_id"), F.col("v").alias("state_name"))
    return _type0("nf_states", cand, prev, "state_src_id", run_ts, PAIR)


def _city_state_pairs(m):
    c = m["mapping_customers"].select(F.col("customer_city").alias("city"),
                                      F.col("customer_state").alias("state"),
                                      F.col("customer_zip_code").alias("zip"))
    s = m["mapping_stores"].select(F.col("store_city").alias("city"),
                                   F.col("store_state").alias("state"),
                                   F.col("store_zip_code").alias("zip"))
    return c.unionByName(s).filter((F.col("city") != NA) & (F.col("state") != NA))


def load_cities(m, states, prev, run_ts):
    cand = _city_state_pairs(m).select("city", "state").distinct() \
        .select(composite_key("city", "state").alias("city_src_id"),
                F.col("city").alias("city_name"), "state")
    cand = lookup(cand, _members(states), "state", "state_src_id", "state_id", "state_id") \
        .drop("state")
    return _type0("nf_cities", cand, prev, "city_src_id", run_ts, PAIR)


def load_addresses(m, cities, prev, run_ts):
    cand = _city_state_pairs(m).distinct().select(
        composite_key("city", "state", "zip").alias("address_src_id"),
        F.col("zip").alias("zip_code"), composite_key("city", "state").alias("_city_key"))
    cand = lookup(cand, _members(cities), "_city_key", "city_src_id", "city_id", "city_id") \
        .drop("_city_key")
    return _type0("nf_addresses", cand, prev, "address_src_id", run_ts, PAIR)


def _lookup_values(mapping, col, table, prev, run_ts, source_table):
    cols = COLUMNS[table]
    cand = mapping.select(F.col(col).alias("v")).filter(F.col("v") != NA).distinct() \
                  .select(F.col("v").alias(cols[1]), F.col("v").alias(cols[2]))
    return _type0(table, cand, prev, cols[1], run_ts, source_table)


def load_product_categories(m, prev, run_ts):
    return _lookup_values(m["mapping_products"], "product_category", "nf_product_categories",
                          prev, run_ts, "mapping_products")


def load_promotion_types(m, prev, run_ts):
    return _lookup_values(m["mapping_promotions"], "promotion_type", "nf_promotion_types",
                          prev, run_ts, "mapping_promotions")


def load_shipping_partners(m, prev, run_ts):
    return _lookup_values(m["mapping_deliveries"], "shipping_partner", "nf_shipping_partners",
                          prev, run_ts, "mapping_deliveries")


def _desc(c):
    return F.col(c).desc_nulls_last()


def _asc(c):
    return F.col(c).asc_nulls_last()


def load_customers(m, addresses, prev, run_ts):
    mc = m["mapping_customers"].withColumn(
        "_addr_key", composite_key("customer_city", "customer_state", "customer_zip_code"))
    win = survive(mc, ["customer_src_id"], [_desc("membership_dt"), _desc("last_purchase_dt"),
                                            _desc("customer_id_nk"), _desc("_addr_key")],
                  order_names=["membership_dt", "last_purchase_dt", "customer_id_nk"])
    win = lookup(win, _members(addresses), "_addr_key", "address_src_id", "address_id",
                 "address_id")
    src = win.select("customer_src_id", "customer_id_nk", "gender", "marital_status",
                     "birth_of_dt", "membership_dt", "last_purchase_dt", "address_id") \
             .withColumns({"source_system": F.lit("stg"),
                           "source_table": F.lit("mapping_customers")})
    tracked = ["customer_id_nk", "gender", "marital_status", "birth_of_dt", "membership_dt",
               "last_purchase_dt", "address_id"]
    out = scd1(src, _members(prev) if prev is not None else None, ["customer_src_id"], tracked,
               "customer_id", run_ts, COLUMNS["nf_customers"])
    if prev is not None:
        out = out.unionByName(prev.filter(F.col("customer_id") == -1)
                              .select(*COLUMNS["nf_customers"]).withColumn(ACTION, F.lit("keep")))
    return _seed("nf_customers", out, run_ts)


def load_stores(m, addresses, prev, run_ts):
    ms = m["mapping_stores"].withColumn(
        "_addr_key", composite_key("store_city", "store_state", "store_zip_code"))
    ms = lookup(ms, _members(addresses), "_addr_key", "address_src_id", "address_id",
                "address_id").drop("_addr_key")
    win = survive(ms, ["store_src_id"], [_desc("address_id"), _asc("store_name")],
                  order_names=["address_id", "store_name"])
    cand = win.select("store_src_id", "store_name", "store_location_nk", "address_id")
    return _type0("nf_stores", cand, prev, "store_src_id", run_ts, "mapping_stores",
                  with_update=True)


def load_products(m, categories, prev, run_ts):
    mp = m["mapping_products"].filter(F.col("product_src_id") != "n.a.-n.a.-n.a.-n.a.")
    mp = lookup(mp, _members(categories), "product_category", "product_category_src_id",
                "product_category_id", "product_category_id")
    order = ["product_manufacture_dt", "product_expiry_dt", "product_stock",
             "product_category_id", "product_name", "product_brand", "product_material"]
    win = survive(mp, ["product_src_id"], [_desc(c) for c in order], order_names=order)
    src = win.select("product_src_id", "product_id_nk", "product_category_id", "product_name",
                     "product_brand", "product_stock", "product_material",
                     "product_manufacture_dt", "product_expiry_dt") \
             .withColumns({"source_system": F.lit("stg"),
                           "source_table": F.lit("mapping_products")})
    tracked = ["product_id_nk", "product_category_id", "product_name", "product_brand",
               "product_stock", "product_material", "product_manufacture_dt",
               "product_expiry_dt"]
    out = scd1(src, _members(prev) if prev is not None else None, ["product_src_id"], tracked,
               "product_id", run_ts, COLUMNS["nf_products"])
    if prev is not None:
        out = out.unionByName(prev.filter(F.col("product_id") == -1)
                              .select(*COLUMNS["nf_products"]).withColumn(ACTION, F.lit("keep")))
    return _seed("nf_products", out, run_ts)


def load_promotions(m, types, prev, run_ts):
    order = ["promotion_start_dt", "promotion_end_dt", "promotion_type", "promotion_channel"]
    win = survive(m["mapping_promotions"], ["promotion_src_id"], [_desc(c) for c in order],
                  order_names=order)
    win = lookup(win, _members(types), "promotion_type", "promotion_type_src_id",
                 "promotion_type_id", "promotion_type_id")
    cand = win.select("promotion_src_id", "promotion_id_nk", "promotion_type_id",
                      "promotion_channel", "promotion_start_dt", "promotion_end_dt")
    return _type0("nf_promotions", cand, prev, "promotion_src_id", run_ts, "mapping_promotions")


def load_deliveries(m, partners, prev, run_ts):
    md = m["mapping_deliveries"].filter(F.col("delivery_src_id") != "n.a.-n.a.")
    order = ["delivery_status", "delivery_type", "shipping_partner"]
    win = survive(md, ["delivery_src_id"], [_asc(c) for c in order], order_names=order)
    win = lookup(win, _members(partners), "shipping_partner", "shipping_partner_src_id",
                 "shipping_partner_id", "shipping_partner_id")
    cand = win.select("delivery_src_id", "delivery_id_nk", "shipping_partner_id",
                      "delivery_type", "delivery_status")
    return _type0("nf_deliveries", cand, prev, "delivery_src_id", run_ts, "mapping_deliveries")


def load_engagements(m, prev, run_ts):
    win = survive(m["mapping_engagements"], ["engagement_id_nk"], [_desc("website_visits")],
                  order_names=["website_visits"])
    cand = win.select(F.col("engagement_id_nk").alias("engagement_src_id"), "engagement_id_nk",
                      "customer_support_calls", "website_address", "order_channel",
                      "customer_support_method", "issue_status", "app_usage", "website_visits",
                      "social_media_engagement")
    return _type0("nf_engagements", cand, prev, "engagement_src_id", run_ts,
                  "mapping_engagements")


def newest_observations(obs: DataFrame) -> DataFrame:
    """Per employee key, the newest observation of one load (the unknown key excluded)."""
    obs = obs.filter(F.col("employee_src_id") != "n.a.-1900-01-01")
    order = ["observed_ts", "employee_salary", "source_table"]
    return survive(obs, ["employee_src_id"], [_desc(c) for c in order], order_names=order)


def load_employees(obs: DataFrame, prev, run_ts):
    """Apply one load of employee observations as Type 2 history on position and salary."""
    src = newest_observations(obs)
    cols = COLUMNS["nf_employees_scd"]
    members = prev.filter(F.col("employee_id") != -1) if prev is not None else None
    out = scd2(src, members, "employee_src_id", ["employee_position", "employee_salary"],
               "observed_ts", "employee_id", run_ts, cols, spec.LOW_TS, spec.OPEN_END)
    if prev is not None:
        out = out.unionByName(prev.filter(F.col("employee_id") == -1).select(*cols)
                              .withColumn(ACTION, F.lit("keep")))
    return _seed("nf_employees_scd", out, run_ts)


LOOKUPS = [
    # (mapping key, 3NF table, 3NF key, 3NF id, output id, never-matching sentinels)
    ("store_src_id", "nf_stores", "store_src_id", "store_id", "store_id", [NA]),
    ("customer_src_id", "nf_customers", "customer_src_id", "customer_id", "customer_id", []),
    ("promotion_src_id", "nf_promotions", "promotion_src_id", "promotion_id", "promotion_id",
     ["n.a.-n.a."]),
    ("delivery_src_id", "nf_deliveries", "delivery_src_id", "delivery_id", "delivery_id",
     ["n.a.-n.a."]),
    ("product_src_id", "nf_products", "product_src_id", "product_id", "product_id", []),
    ("engagement_id_nk", "nf_engagements", "engagement_src_id", "engagement_id",
     "engagement_id", [NA]),
    ("city_src_id", "nf_cities", "city_src_id", "city_id", "city_id", []),
    ("employee_src_id", "nf_employees_scd", "employee_src_id", "employee_id", "employee_id", [NA]),
]


# How sale lines are stored: by month, so that recent sales and month rebuilds read few files.
TRANSACTION_SCHEMA = """
    transaction_id string, transaction_dt timestamp_ntz, total_sales decimal(10,2), payment_method string,
    quantity int, unit_price decimal(10,2), discount_applied decimal(10,2), day_of_week string,
    week_of_year int, month_of_year int, store_id bigint, customer_id bigint, promotion_id bigint,
    delivery_id bigint, product_id bigint, engagement_id bigint, city_id bigint, employee_id bigint,
    row_sig string, source_system string, source_table string, insert_dt timestamp_ntz"""


def load_transactions(added: DataFrame, nf: dict[str, DataFrame], run_ts) -> DataFrame:
    """Sale lines that a load added, with eight entity ids resolved (or -1); NULL measures become 0.

    ``added`` holds the load's own rows of the mapping table, whose signatures no earlier load had.
    ``txn_month`` is the month (yyyy-MM) of the sale. Small tables are looked up first, where the
    lines are; their keys then need not move with the lines to the large ones. Signatures move as
    bytes, and lines without an engagement do not move to look one up.
    """
    df = added.withColumn("row_sig", F.unhex("row_sig"))
    dims = {table: _members(nf[table]) for _, table, *_ in LOOKUPS}
    dims["nf_employees_scd"] = dims["nf_employees_scd"].filter("is_active")
    few = few_members(dims)
    # engagements come last, as the lines are read twice for them: without the text keys of the others
    for lk, table, key, idc, out, sentinels in sorted(LOOKUPS, key=lambda at: (at[1] not in few, at[1] == "nf_engagements")):
        df = lookup(df, dims[table], lk, key, idc, out, sentinels=sentinels, salt="row_sig", few=table in few,
                    apart=table == "nf_engagements")
    zero_money = F.lit(0).cast("decimal(10,2)")
    df = df.withColumns({
        "row_sig": F.lower(F.hex("row_sig")),
        "total_sales": F.coalesce("total_sales", zero_money),
        "quantity": F.coalesce("quantity", F.lit(0)),
        "unit_price": F.coalesce("unit_price", zero_money),
        "discount_applied": F.coalesce("discount_applied", zero_money),
    })
    return df.select(*COLUMNS["nf_transactions"], F.lit("insert").alias(ACTION),
                     F.date_format(F.to_date("transaction_dt"), "yyyy-MM").alias("txn_month"))
