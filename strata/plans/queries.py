"""Named jobs and reports over a folder of retail source tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. The warehouse it reads
is built once per input folder (under the shared checkpoint location) and reused by all
reports, so asking for a dimension after the fact costs a read, not a rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import NA
from strata.operators import profile as pf
from strata.operators import quality as dq
from strata.operators import scope as sc
from strata.plans.warehouse import (ALL_TABLES, DIM_TABLES, FACT, MAPPING_TABLES, NF_TABLES,
                                    Warehouse, replace_months)
from strata.retail import clean as clean_mod
from strata.retail import history, spec, star
from strata.retail.normalized import COLUMNS

AS_OF = dt.datetime(2024, 7, 1)
REBUILD_MONTH = "2024-05"

_CACHE: dict[tuple, Warehouse] = {}


def warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse of one input folder, shared by every report in this session."""
    key = (id(spark), tables_dir.rstrip("/"))
    if key not in _CACHE:
        _CACHE[key] = Warehouse(spark, tables_dir)
    return _CACHE[key]


def _table(spark, d, state, table):
    wh = warehouse(spark, d)
    wh.ensure(state, table)
    return wh.table(state, table)


def _one(spark, d, table):
    return _table(spark, d, "one", table)


def _union(parts):
    return dq.union_all(parts)


def _system_of_table():
    """'offline' or 'online' from a mapped row's source table."""
    return F.when(F.col("source_table") == spec.SOURCE_TABLE["offline"], "offline") \
        .when(F.col("source_table") == spec.SOURCE_TABLE["online"], "online")


# ---------------------------------------------------------------- landing

def new_file_intake(spark, d):
    """Delivered files with row counts; a file may load unless registered DONE."""
    return warehouse(spark, d).intake()


def raw_load_offline(spark, d):
    """Admitted offline files copied as text with batch, load type, file, time and row number."""
    return warehouse(spark, d).raw("offline")


def raw_load_online(spark, d):
    """Admitted online files copied as text with lineage."""
    return warehouse(spark, d).raw("online")


def clean_offline(spark, d):
    """Typed and standardised offline rows; no row is dropped."""
    return warehouse(spark, d).clean("offline")


def clean_online(spark, d):
    """Typed and standardised online rows; no row is dropped."""
    return warehouse(spark, d).clean("online")


def parse_reject_report(spark, d):
    """Per feed and parsed column: values present in the raw text, and those turned to NULL."""
    wh = warehouse(spark, d)
    return _union([clean_mod.parse_rejects(wh.feed(ch), ch, ch) for ch in ("offline", "online")])


def rejected_transaction_rows(spark, d):
    """Clean rows that cannot become sales: missing transaction id or unparsed time."""
    wh = warehouse(spark, d)

    def build():
        parts = []
        for ch in ("offline", "online"):
            c = wh.clean(ch)
            bad = (F.col("transaction_id") == NA) | F.col("transaction_dt").isNull()
            parts.append(c.filter(bad).select(
                F.lit(ch).alias("source_system"), "source_file_name", "source_row_num",
                F.when(F.col("transaction_id") == NA, "missing_id").otherwise("bad_time")
                .alias("reason")))
        return _union(parts)
    return wh.store.materialize("ingest/quarantine_transactions", build)


def ingest_feeds(spark, d):
    """Land both feeds: admit, load raw, clean, and register each file's outcome."""
    return warehouse(spark, d).ingest()


def raw_truncate_reload(spark, d):
    """Raw after the bulk load and then the incremental load with truncation."""
    wh = warehouse(spark, d)
    parts = [wh.raw_truncated(ch).groupBy("source_file_name")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(ch).alias("source_system"), "source_file_name", "rows")
             for ch in ("offline", "online")]
    return _union(parts)


def stream_ingest_feeds(spark, d):
    """Feed files ingested as a stream into the clean tables; replayed batches add nothing."""
    from strata.streaming.ingest import stream_ingest
    return stream_ingest(warehouse(spark, d))


def stream_transaction_dedup(spark, d):
    """Sale lines deduplicated by signature in a stream whose signature state never expires."""
    from strata.streaming.ingest import stream_dedup
    return stream_dedup(warehouse(spark, d))


def resume_after_stop(spark, d):
    """A run stopped after a few steps and restarted completes with each file loaded once."""
    from strata.plans.recovery import interrupted_run
    return interrupted_run(spark, d)


# ---------------------------------------------------------------- mapping

def map_customers(spark, d):
    """Distinct customer observations of both channels with the derived customer key."""
    return _one(spark, d, "mapping_customers")


def map_stores(spark, d):
    """Distinct offline store observations keyed by location, city and state."""
    return _one(spark, d, "mapping_stores")


def map_products(spark, d):
    """Distinct product observations with the derived product key."""
    return _one(spark, d, "mapping_products")


def map_promotions(spark, d):
    """Distinct promotion observations with the derived promotion key."""
    return _one(spark, d, "mapping_promotions")


def map_deliveries(spark, d):
    """Distinct delivery observations with the derived delivery key."""
    return _one(spark, d, "mapping_deliveries")


def map_engagements(spark, d):
    """Distinct online engagement observations."""
    return _one(spark, d, "mapping_engagements")


def map_employees(spark, d):
    """Employee observations of offline sales plus the employee change feed."""
    return _one(spark, d, "mapping_employees")


def map_transactions(spark, d):
    """Signed, deduplicated sale lines with every derived business key."""
    return _one(spark, d, "mapping_transactions")


def mapping_increment_counts(spark, d):
    """Rows each mapping table holds after the bulk load and gains with the increment."""
    wh = warehouse(spark, d)
    parts = []
    for t in MAPPING_TABLES:
        wh.ensure("b2", t)
        df = spark.read.parquet(wh.store.path(t)).filter(F.col("load").isin("b1", "b2"))
        parts.append(df.agg(F.count_if(F.col("load") == "b1").alias("rows_after_bulk"),
                            F.count_if(F.col("load") == "b2").alias("rows_added"))
                     .select(F.lit(t).alias("table_name"), "rows_after_bulk", "rows_added"))
    return _union(parts)


# ---------------------------------------------------------------- 3NF

def _nf(name):
    def q(spark, d):
        return _one(spark, d, name)
    q.__name__ = name
    q.__doc__ = f"The {name} table of the single-load warehouse."
    return q


nf_states = _nf("nf_states")
nf_cities = _nf("nf_cities")
nf_addresses = _nf("nf_addresses")
nf_product_categories = _nf("nf_product_categories")
nf_promotion_types = _nf("nf_promotion_types")
nf_shipping_partners = _nf("nf_shipping_partners")
nf_customers = _nf("nf_customers")
nf_stores = _nf("nf_stores")
nf_products = _nf("nf_products")
nf_promotions = _nf("nf_promotions")
nf_deliveries = _nf("nf_deliveries")
nf_engagements = _nf("nf_engagements")


def nf_transactions(spark, d):
    """Sale lines of the single-load warehouse with the ids of their entities."""
    return _one(spark, d, "nf_transactions").select(*COLUMNS["nf_transactions"])


def nf_employees_history(spark, d):
    """Employee versions after the bulk load and then the incremental load."""
    return _one(spark, d, "nf_employees_scd")


def employee_history_replay(spark, d):
    """Employee history rebuilt by applying each observation time as its own load."""
    wh = warehouse(spark, d)

    def build():
        obs = _union([wh.employee_increment("b1"), wh.employee_increment("b2")])
        return history.replay_history(obs, wh.run_ts)
    return wh.store.materialize("one/nf_employees_replay", build)


def sales_employee_as_of(spark, d):
    """Each offline sale line resolved to the employee version valid at the sale time."""
    lines = map_transactions(spark, d).filter(
        F.col("source_system") == spec.SOURCE_SYSTEM["offline"]) \
        .select("row_sig", "employee_src_id", "transaction_dt")
    versions = employee_history_replay(spark, d)
    j = history.as_of_versions(lines, versions, "employee_src_id", "transaction_dt")
    return j.select("row_sig", "employee_src_id", F.col("_v_start").isNotNull().alias("matched"),
                    F.col("_v_position").alias("employee_position"),
                    F.col("_v_salary").alias("employee_salary"))


# ---------------------------------------------------------------- star

dim_customers = _nf("dim_customers")
dim_stores = _nf("dim_stores")
dim_products = _nf("dim_products")
dim_promotions = _nf("dim_promotions")
dim_deliveries = _nf("dim_deliveries")
dim_engagements = _nf("dim_engagements")
dim_dates = _nf("dim_dates")


def dim_employees_history(spark, d):
    """The employee dimension: one surrogate per 3NF version."""
    return _one(spark, d, "dim_employees_scd")


def fact_transactions(spark, d):
    """Line-grain sales fact with dimension surrogates and the calendar key, by month."""
    return _one(spark, d, FACT)


def fact_month_rebuild(spark, d, month: str = REBUILD_MONTH):
    """Replace one month of the fact from 3NF and return that month's rows."""
    wh = warehouse(spark, d)
    wh.load("one")
    nf = {t: wh.table("one", t) for t in NF_TABLES}
    dims = {t: wh.table("one", t) for t in DIM_TABLES}
    rows = star.fact_rows(nf, dims, wh.run_ts, [month])
    replace_months(rows, wh.store.path(f"{FACT}/load=one"), [month])
    return wh.table("one", FACT).filter(F.col("txn_month") == month)


def warehouse_full_load(spark, d):
    """Row count of every table after loading all admitted files in one run."""
    wh = warehouse(spark, d)
    wh.ingest()
    return wh.table_rows("one")


def warehouse_incremental_load(spark, d):
    """Rows inserted, updated and closed per table by the incremental load."""
    wh = warehouse(spark, d)
    c = wh.change_counts("b2")
    names = spark.createDataFrame([(t,) for t in ALL_TABLES], "table_name string")
    return names.join(c, "table_name", "left").select(
        "table_name", F.coalesce("inserted_rows", F.lit(0)).alias("rows_inserted"),
        F.coalesce("updated_rows", F.lit(0)).alias("rows_updated"),
        F.coalesce("closed_rows", F.lit(0)).alias("rows_closed"))


def batch_replay_noop(spark, d):
    """Rows per table after the incremental files load a second time, and what that changed."""
    wh = warehouse(spark, d)
    return wh.table_rows("replay").join(wh.change_counts("replay"), "table_name").select(
        "table_name", "rows", F.col("inserted_rows").alias("rows_inserted"),
        F.col("updated_rows").alias("rows_updated"), F.col("closed_rows").alias("rows_closed"))


def fact_incremental_months(spark, d):
    """Months the increment touched (late sales included), rebuilt, with their row counts."""
    wh = warehouse(spark, d)
    wh.load("b2")
    months = wh.new_months("b2")
    fact = wh.table("b2", FACT).groupBy("txn_month").agg(F.count(F.lit(1)).alias("fact_rows"))
    return months.join(fact, "txn_month", "left").select(
        "txn_month", F.col("new_rows").cast("long"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))


def load_audit_log(spark, d):
    """Inserted, updated and closed rows per batch and table, newest batch first."""
    wh = warehouse(spark, d)
    parts = [wh.change_counts(s) for s in ("b1", "b2")]
    names = spark.createDataFrame([(b, t) for b in (1, 2) for t in ALL_TABLES],
                                  "batch_id bigint, table_name string")
    j = names.join(_union(parts), ["batch_id", "table_name"], "left")
    ins = F.coalesce("inserted_rows", F.lit(0))
    upd = F.coalesce("updated_rows", F.lit(0))
    cls = F.coalesce("closed_rows", F.lit(0))
    return j.select("batch_id", "table_name", ins.alias("inserted_rows"),
                    upd.alias("updated_rows"), cls.alias("closed_rows"),
                    F.when(ins + upd + cls > 0, "SUCCESS").otherwise("NO_CHANGE").alias("status")) \
            .orderBy(F.col("batch_id").desc(), "table_name")


def dim_unknown_members(spark, d):
    """Unknown (-1) members per dimension: exactly one after seeding."""
    parts = [_one(spark, d, t).agg(F.count_if(F.col(star.COLUMNS[t][0]) == -1)
                                    .alias("unknown_rows"))
             .select(F.lit(t).alias("dimension"), "unknown_rows") for t in DIM_TABLES]
    return _union(parts)


# ---------------------------------------------------------------- quality

REQUIRED = ["customer_id", "transaction_id", "transaction_dt", "product_id", "quantity",
            "unit_price", "total_sales"]


def _clean_tables(spark, d):
    wh = warehouse(spark, d)
    return {"clean_offline": wh.clean("offline"), "clean_online": wh.clean("online")}


def dq_completeness(spark, d):
    """Missing required values (NULL, blank or 'n.a.') per clean table and column."""
    return _union([dq.required(df, REQUIRED, sentinels=[NA])
                   .select(F.lit(t).alias("table_name"), "column_name", "rows", "failures")
                   for t, df in _clean_tables(spark, d).items()])


def dq_uniqueness(spark, d):
    """Key values occurring more than once in warehouse tables."""
    checks = [("nf_transactions", "row_sig"), ("nf_transactions", "transaction_id"),
              ("nf_customers", "customer_src_id"), ("nf_stores", "store_src_id"),
              ("nf_products", "product_src_id"), ("nf_promotions", "promotion_src_id"),
              ("nf_deliveries", "delivery_src_id"), ("nf_engagements", "engagement_src_id")]
    parts = []
    for t, k in checks:
        parts.append(dq.duplicates(_one(spark, d, t), [k]).select(
            F.lit(t).alias("table_name"), F.lit(k).alias("key_column"),
            F.col(k).cast("string").alias("key_value"), "rows"))
    return _union(parts)


def dq_single_active(spark, d):
    """Employees with more than one active version in 3NF or the dimension."""
    parts = [dq.multi_active(_table(spark, d, "b2", t), "employee_src_id").select(
        F.lit(t).alias("table_name"), "employee_src_id",
        F.col("rows").alias("active_versions")) for t in ("nf_employees_scd", "dim_employees_scd")]
    return _union(parts)


def dq_range(spark, d):
    """Values outside their allowed range in the clean tables."""
    base = {"quantity": (0, None), "unit_price": (0, None), "discount_applied": (0, None),
            "total_sales": (0, None), "product_stock": (0, None), "week_of_year": (1, 53)}
    extra = {"clean_offline": {"employee_salary": (0, None)},
             "clean_online": {"customer_support_calls": (0, None), "website_visits": (0, None)}}
    return _union([dq.in_range(df, {**base, **extra[t]})
                   .select(F.lit(t).alias("table_name"), "column_name", "violations")
                   for t, df in _clean_tables(spark, d).items()])


def dq_future_dates(spark, d, as_of: dt.datetime = AS_OF):
    """Sales dated more than a day after the as-of time, and births after it."""
    parts = []
    for t, df in _clean_tables(spark, d).items():
        parts.append(df.agg(
            F.count_if(F.col("transaction_dt") > F.lit(as_of + dt.timedelta(days=1))
                       .cast("timestamp_ntz")).alias("future_sales"),
            F.count_if(F.col("birth_of_dt") > F.lit(as_of.date())).alias("future_births"))
            .select(F.lit(t).alias("table_name"), "future_sales", "future_births"))
    return _union(parts)


def dq_interval_order(spark, d):
    """Promotions and employee versions that end before they start."""
    p = _one(spark, d, "nf_promotions").agg(
        dq.ordered(None, "promotion_start_dt", "promotion_end_dt").alias("bad_intervals"))
    e = _one(spark, d, "nf_employees_scd").agg(
        dq.ordered(None, "start_dt", "end_dt").alias("bad_intervals"))
    return p.select(F.lit("nf_promotions").alias("table_name"), "bad_intervals").unionByName(
        e.select(F.lit("nf_employees_scd").alias("table_name"), "bad_intervals"))


def dq_sales_formula(spark, d):
    """Lines whose total differs from quantity * price - discount by more than a cent."""
    parts = []
    for t, df in _clean_tables(spark, d).items():
        all_set = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() \
            & F.col("discount_applied").isNotNull() & F.col("total_sales").isNotNull()
        expr = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") \
            - F.col("discount_applied")
        bad = dq.formula_mismatch(F.col("total_sales"), expr, "0.01")
        parts.append(df.agg(F.count_if(all_set).alias("checked"),
                            F.count_if(all_set & bad).alias("failures"))
                     .select(F.lit(t).alias("table_name"), "checked", "failures"))
    return _union(parts)


def dq_length(spark, d, limit: int = 100):
    """Text values longer than the target columns' 100-character limit."""
    parts = []
    for t, df in _clean_tables(spark, d).items():
        text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        parts.append(dq.max_length(df, text, limit).select(
            F.lit(t).alias("table_name"), "column_name", F.col("too_long").cast("long"),
            F.col("max_length").cast("int")))
    return _union(parts)


NF_RELATIONS = [
    ("nf_cities", "state_id", "nf_states", "state_id"),
    ("nf_addresses", "city_id", "nf_cities", "city_id"),
    ("nf_customers", "address_id", "nf_addresses", "address_id"),
    ("nf_stores", "address_id", "nf_addresses", "address_id"),
    ("nf_products", "product_category_id", "nf_product_categories", "product_category_id"),
    ("nf_promotions", "promotion_type_id", "nf_promotion_types", "promotion_type_id"),
    ("nf_deliveries", "shipping_partner_id", "nf_shipping_partners", "shipping_partner_id"),
    ("nf_transactions", "store_id", "nf_stores", "store_id"),
    ("nf_transactions", "customer_id", "nf_customers", "customer_id"),
    ("nf_transactions", "promotion_id", "nf_promotions", "promotion_id"),
    ("nf_transactions", "delivery_id", "nf_deliveries", "delivery_id"),
    ("nf_transactions", "product_id", "nf_products", "product_id"),
    ("nf_transactions", "engagement_id", "nf_engagements", "engagement_id"),
    ("nf_transactions", "city_id", "nf_cities", "city_id"),
    ("nf_transactions", "employee_id", "nf_employees_scd", "employee_id"),
]


def dq_orphans(spark, d):
    """Child rows of the 3NF model whose foreign key has no parent."""
    parts = []
    for child, fk, parent, pk in NF_RELATIONS:
        n = dq.orphans(_one(spark, d, child), fk, _one(spark, d, parent), pk)
        parts.append(n.select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"), "orphans"))
    return _union(parts)


FACT_DIMS = {"product_surr_id": "dim_products", "promotion_surr_id": "dim_promotions",
             "delivery_surr_id": "dim_deliveries", "engagement_surr_id": "dim_engagements",
             "store_surr_id": "dim_stores", "customer_surr_id": "dim_customers",
             "employee_surr_id": "dim_employees_scd"}


def dq_orphan_matrix(spark, d):
    """Fact rows whose surrogate has no dimension row, for all seven keys in one row."""
    fact = _one(spark, d, FACT)
    parents = {c: (_one(spark, d, t), c) for c, t in FACT_DIMS.items()}
    out = dq.orphan_counts(fact, parents)
    return out.select(*[F.col(c).alias(c.replace("_surr_id", "_orphans")) for c in FACT_DIMS])


def dq_pass_through(spark, d):
    """Clean sale lines whose transaction id never reached 3NF (same channel)."""
    nf = _one(spark, d, "nf_transactions").select("transaction_id", "source_table")
    parts = []
    for t, df in _clean_tables(spark, d).items():
        ch = t.split("_")[1]
        up = df.filter(F.col("transaction_id") != NA).select("transaction_id") \
            .withColumn("source_table", F.lit(spec.SOURCE_TABLE[ch]))
        parts.append(dq.missing(up, nf, ["transaction_id", "source_table"])
                     .agg(F.count(F.lit(1)).alias("missing_rows"))
                     .select(F.lit(t).alias("table_name"), "missing_rows"))
    return _union(parts)


def recon_row_counts(spark, d):
    """Row counts per layer and channel, from delivered rows to the fact, with deltas."""
    wh = warehouse(spark, d)
    wh.load("one")
    admitted = wh.intake().filter("admitted").groupBy("source_system") \
        .agg(F.sum("rows").alias("rows"))
    layers = [("feed", admitted)]
    for layer, name in (("raw", "raw"), ("clean", "clean")):
        parts = [getattr(wh, name)(ch).select(F.lit(ch).alias("source_system"))
                 for ch in ("offline", "online")]
        layers.append((layer, _union(parts).groupBy("source_system")
                       .agg(F.count(F.lit(1)).alias("rows"))))
    for layer, t in (("mapping", "mapping_transactions"), ("nf", "nf_transactions"),
                     ("fact", FACT)):
        layers.append((layer, wh.table("one", t).select(_system_of_table().alias("source_system"))
                       .groupBy("source_system").agg(F.count(F.lit(1)).alias("rows"))))
    order = {name: i for i, (name, _df) in enumerate(layers)}
    chans = spark.createDataFrame([("offline",), ("online",)], "source_system string")
    parts = []
    for name, df in layers:
        parts.append(chans.join(df, "source_system", "left").select(
            F.lit(name).alias("layer"), F.lit(order[name]).alias("_i"), "source_system",
            F.coalesce(F.col("rows").cast("long"), F.lit(0)).alias("rows")))
    allrows = _union(parts)
    # Six layers per channel: the window holds six rows.
    w = Window.partitionBy("source_system").orderBy("_i")
    return allrows.withColumn("delta", F.col("rows") - F.lag("rows").over(w)).drop("_i")


ENTITY_PAIRS = [("customers", "nf_customers", "dim_customers"),
                ("stores", "nf_stores", "dim_stores"),
                ("products", "nf_products", "dim_products"),
                ("promotions", "nf_promotions", "dim_promotions"),
                ("deliveries", "nf_deliveries", "dim_deliveries"),
                ("engagements", "nf_engagements", "dim_engagements"),
                ("employees", "nf_employees_scd", "dim_employees_scd")]


def recon_entities(spark, d):
    """3NF against dimension member counts after the incremental load (-1 excluded)."""
    parts = []
    for entity, nf_t, dim_t in ENTITY_PAIRS:
        n = _table(spark, d, "b2", nf_t)
        m = _table(spark, d, "b2", dim_t)
        n = n.filter(F.col(n.columns[0]) != -1)
        m = m.filter(F.col(m.columns[0]) != -1)
        if entity == "employees":
            n, m = n.filter("is_active"), m.filter("is_active")
        parts.append(n.agg(F.count(F.lit(1)).alias("nf_members"))
                     .crossJoin(m.agg(F.count(F.lit(1)).alias("dim_members")))
                     .select(F.lit(entity).alias("entity"), "nf_members", "dim_members",
                             (F.col("dim_members") - F.col("nf_members")).alias("difference")))
    return _union(parts)


def recon_measures(spark, d):
    """Total sales and quantity of 3NF against the fact."""
    nf = _one(spark, d, "nf_transactions").agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(38,2)").alias("nf_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("nf_quantity"))
    fa = _one(spark, d, FACT).agg(
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(38,2)").alias("fact_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("fact_quantity"))
    j = nf.crossJoin(fa)
    return j.select("nf_sales", "fact_sales",
                    (F.col("fact_sales") - F.col("nf_sales")).cast("decimal(38,2)")
                    .alias("sales_delta"), "nf_quantity", "fact_quantity",
                    (F.col("fact_quantity") - F.col("nf_quantity")).alias("quantity_delta"))


def dq_freshness(spark, d, as_of: dt.date = AS_OF.date()):
    """Latest sale date per layer and its lag behind the as-of date."""
    ct = _clean_tables(spark, d)
    clean = _union([df.select("transaction_dt") for df in ct.values()])
    layers = [("clean", clean.select(F.to_date("transaction_dt").alias("d"))),
              ("mapping", _one(spark, d, "mapping_transactions")
               .select(F.to_date("transaction_dt").alias("d"))),
              ("nf", _one(spark, d, "nf_transactions")
               .select(F.to_date("transaction_dt").alias("d"))),
              ("fact", _one(spark, d, FACT).select(F.col("transaction_date").alias("d")))]
    parts = [df.agg(F.max("d").alias("latest_date")).select(
        F.lit(n).alias("layer"), "latest_date",
        F.datediff(F.lit(as_of), F.col("latest_date")).alias("lag_days")) for n, df in layers]
    return _union(parts)


def dq_unknown_usage(spark, d):
    """Fact rows pointing at the unknown member of each dimension."""
    fact = _one(spark, d, FACT)
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(c) == -1).alias(f"unknown_rows__{c}") for c in FACT_DIMS]
    out = dq.long_form(fact.agg(*aggs), list(FACT_DIMS), "column_name", ["unknown_rows"],
                       keep=["total_rows"])
    return out.select("column_name", "unknown_rows", "total_rows")


def dq_source_balance(spark, d):
    """Rows and files per source system in the clean layer."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("source_file_name").alias("files"))
             .select(F.lit(t.split("_")[1]).alias("source_system"), "rows", "files")
             for t, df in _clean_tables(spark, d).items()]
    return _union(parts)


def fact_key_collisions(spark, d):
    """Fact lines sharing the nine-column business key: lines and distinct signatures."""
    key = ["transaction_src_id", "transaction_date_sk", *star.FACT_SURROGATES]
    g = _one(spark, d, FACT).groupBy(*key).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("row_sig").alias("signatures"))
    return g.filter("lines > 1").select("transaction_src_id", "transaction_date_sk",
                                        "lines", "signatures")


def dq_report(spark, d):
    """The declared rule set over all layers, with severity, failures and PASS/WARN/FAIL."""
    from strata.plans.checks import rule_report
    return rule_report(spark, d)


def dq_constraints(spark, d):
    """Primary, unique, not-null, length and foreign-key checks of every warehouse table."""
    from strata.plans.checks import constraint_report
    return constraint_report(spark, d)


def quality_gated_publish(spark, d):
    """Ingest, load and check; publish the warehouse only when no blocking rule fails."""
    from strata.plans.checks import gated_publish
    return gated_publish(spark, d)


# ---------------------------------------------------------------- profiling

def _profile_input(spark, d):
    ct = _clean_tables(spark, d)
    return ct["clean_offline"].withColumn("source_system", F.lit("offline")), \
        ct["clean_online"].withColumn("source_system", F.lit("online"))


def _by_channel(spark, d, fn):
    off, on = _profile_input(spark, d)
    return fn(off, "offline").unionByName(fn(on, "online"))


def _cardinality(spark, d, exact):
    def fn(df, ch):
        cols = {f"distinct_{c}": F.col(c) for c in
                ["transaction_id", "transaction_dt", "customer_id", "product_id",
                 "promotion_id", "delivery_id"]}
        cols["distinct_store_location"] = F.col("store_location") if ch == "offline" else None
        cols["distinct_employee_name"] = F.col("employee_name") if ch == "offline" else None
        cols["distinct_engagement_id"] = F.col("engagement_id") if ch == "online" else None
        return pf.cardinality(df, "source_system", cols, exact=exact)
    return _by_channel(spark, d, fn)


def profile_cardinality(spark, d):
    """Rows and exact distinct counts of identifying columns per channel."""
    return _cardinality(spark, d, True)


def profile_cardinality_approx(spark, d):
    """HyperLogLog++ estimates of the same distinct counts (about 1% standard error)."""
    return _cardinality(spark, d, False)


def profile_grain(spark, d):
    """Surplus lines and transactions spanning several products, deliveries and so on."""
    def fn(df, ch):
        off = ch == "offline"
        attrs = {"multi_product": "product_id", "multi_delivery": "delivery_id",
                 "multi_promotion": "promotion_id",
                 "multi_store": "store_location" if off else None,
                 "multi_employee": "employee_name" if off else None}
        return pf.grain_signals(df, "source_system", "transaction_id", attrs)
    return _by_channel(spark, d, fn)


def profile_multi_valued(spark, d):
    """Online transactions carrying more than one engagement id."""
    return pf.multi_valued(warehouse(spark, d).clean("online"), "transaction_id",
                           "engagement_id")


def profile_candidate_keys(spark, d):
    """Rows against distinct key tuples for candidate keys of the sale lines."""
    cands = [["transaction_id"], ["transaction_id", "product_id"],
             ["transaction_id", "product_id", "delivery_id"],
             ["transaction_id", "transaction_dt", "customer_id", "product_id"]]
    return _by_channel(spark, d, lambda df, ch: pf.key_strength(df, "source_system", cands)
                       .select("source_system", "candidate", "rows", "distinct_keys", "is_key"))


def profile_duplicate_groups(spark, d):
    """Groups of lines equal on the business columns, per channel."""
    base = ["transaction_id", "transaction_dt", "customer_id", "product_id", "quantity",
            "unit_price", "discount_applied", "total_sales", "payment_method", "promotion_id",
            "delivery_id"]
    return _by_channel(spark, d, lambda df, ch: pf.duplicate_groups(
        df, "source_system", base + ["store_location" if ch == "offline" else "engagement_id"]))


def profile_top_repeated(spark, d, k: int = 20):
    """The twenty most repeated transaction ids per channel."""
    attrs = {"products": "product_id", "deliveries": "delivery_id", "promotions": "promotion_id"}
    return _by_channel(spark, d, lambda df, ch: pf.top_repeated(
        df.filter(F.col("transaction_id") != NA), "source_system", "transaction_id", attrs, k)).select("source_system", "rank", "transaction_id", "lines",
                                            "products", "deliveries", "promotions")


def profile_key_collisions(spark, d, k: int = 20):
    """Derived entity keys gathering the most distinct raw ids, per entity."""
    specs = [("customer", "mapping_customers", "customer_src_id", "customer_id_nk"),
             ("product", "mapping_products", "product_src_id", "product_id_nk"),
             ("promotion", "mapping_promotions", "promotion_src_id", "promotion_id_nk"),
             ("delivery", "mapping_deliveries", "delivery_src_id", "delivery_id_nk"),
             ("store", "mapping_stores", "store_src_id", "store_location_nk")]
    parts = []
    for entity, t, key, raw in specs:
        g = _one(spark, d, t).groupBy(key).agg(F.count_distinct(raw).alias("raw_ids"),
                                               F.count(F.lit(1)).alias("rows")) \
            .filter("raw_ids > 1").select(F.lit(entity).alias("entity"),
                                          F.col(key).alias("src_id"), "raw_ids", "rows")
        parts.append(g)
    out = pf.top_k(_union(parts), ["entity"], [F.col("raw_ids").desc(), F.col("src_id")], k)
    return out.select("entity", "rank", "src_id", "raw_ids", "rows")


def profile_employee_load(spark, d):
    """Spread of sale lines over employees: count, min, max, mean and deviation."""
    df = warehouse(spark, d).clean("offline").filter(F.col("employee_name") != NA)
    return pf.group_sizes(df, ["employee_name", "employee_hire_date"])


def profile_dependency(spark, d, k: int = 100):
    """Raw ids mapping to several attribute profiles (deliveries, store locations)."""
    ct = _clean_tables(spark, d)
    dl = _union([df.select("delivery_id", "delivery_type", "delivery_status", "shipping_partner")
                 for df in ct.values()]).filter(F.col("delivery_id") != NA)
    a = pf.fd_violations(dl, "delivery_id", [F.col("delivery_type"), F.col("delivery_status"),
                                             F.col("shipping_partner")]) \
        .withColumn("check_name", F.lit("delivery"))
    st = ct["clean_offline"].filter(F.col("store_location") != NA)
    b = pf.fd_violations(st, "store_location",
                         [F.concat_ws("-", "store_location", "store_city", "store_state")]) \
        .withColumn("check_name", F.lit("store"))
    out = pf.top_k(a.unionByName(b), ["check_name"],
                   [F.col("profiles").desc(), F.col("lhs_value")], k)
    return out.select("check_name", "rank", "lhs_value", "profiles")


def profile_key_health(spark, d):
    """Twelve health metrics of the raw delivery id, derived key and signature."""
    mt = _one(spark, d, "mapping_transactions")
    cols = {"nk": "delivery_id_nk", "src": "delivery_src_id", "sig": "row_sig"}
    rows = mt.agg(F.count(F.lit(1)).alias("rows"))
    parts = [rows.select(F.lit("rows").alias("metric"), F.col("rows").alias("value"))]
    for p, c in cols.items():
        g = mt.groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        m = mt.agg(F.count(c).alias("non_null")).crossJoin(
            g.agg(F.count(F.col(c)).alias("distinct"),
                  F.count_if(F.col("_n") > 1).alias("dup_groups")))
        for name in ("non_null", "distinct", "dup_groups"):
            parts.append(m.select(F.lit(f"{p}_{name}").alias("metric"),
                                  F.col(name).cast("long").alias("value")))
    pairs = mt.select("delivery_id_nk", "delivery_src_id").distinct()
    a = pairs.groupBy("delivery_id_nk").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.count_if(F.col("_n") > 1).alias("value"))
    b = pairs.groupBy("delivery_src_id").agg(F.count(F.lit(1)).alias("_n")) \
        .agg(F.count_if(F.col("_n") > 1).alias("value"))
    parts.append(a.select(F.lit("nk_to_many_src").alias("metric"), "value"))
    parts.append(b.select(F.lit("src_to_many_nk").alias("metric"), "value"))
    return _union(parts).select("metric", F.col("value").cast("long"))


def _store_join_sides(spark, d):
    left = _one(spark, d, "mapping_transactions").filter(
        F.col("source_system") == spec.SOURCE_SYSTEM["offline"]).select("store_location_nk")
    right = _one(spark, d, "mapping_stores").select("store_location_nk", "store_src_id")
    return left, right


def join_fanout_summary(spark, d):
    """How offline sale lines fan out when joined to stores on the location alone."""
    left, right = _store_join_sides(spark, d)
    return pf.fanout(left, right, "store_location_nk")


def join_fanout_top(spark, d, k: int = 100):
    """The location keys producing the most joined rows, with their distinct stores."""
    left, right = _store_join_sides(spark, d)
    m = pf.key_matches(left, right, "store_location_nk").filter("matches > 0")
    stores = right.groupBy("store_location_nk").agg(F.count_distinct("store_src_id")
                                                     .alias("stores"))
    m = m.join(stores, "store_location_nk").withColumn(
        "joined_rows", (F.col("left_rows") * F.col("matches")).cast("long"))
    out = pf.top_k(m, [], [F.col("joined_rows").desc(), F.col("store_location_nk")], k)
    return out.select("rank", "store_location_nk", F.col("left_rows").cast("long"),
                      "joined_rows", "stores")


def join_inflation(spark, d):
    """Rows before the store join, after it, and after a join to one row per key."""
    left, right = _store_join_sides(spark, d)
    return pf.inflation(left, right, "store_location_nk")


# ---------------------------------------------------------------- scoping

def _sessions(spark, d, role):
    return warehouse(spark, d).source("access_scopes").filter(F.col("role_name") == role)


def scope_employees(spark, d):
    """Employee versions each employee-app session may see."""
    versions = _one(spark, d, "nf_employees_scd")
    s = _sessions(spark, d, "role_employee_app")
    v = sc.employee_scope(versions, s, "current_employee_src_id", "allowed_employee_positions")
    return v.select("scope_id", "employee_src_id", "start_dt")


def _visible_customers(spark, d):
    s = _sessions(spark, d, "role_customer_app")
    return sc.customer_scope(_one(spark, d, "nf_customers"), s, "current_customer_id_nk")


def scope_customer(spark, d):
    """Customer rows carrying each customer-app session's raw id."""
    return _visible_customers(spark, d).select("scope_id", "customer_src_id")


def scope_transactions(spark, d):
    """Transactions of the customers each customer-app session may see."""
    t = sc.transaction_scope(_one(spark, d, "nf_transactions"), _visible_customers(spark, d))
    return t.select("scope_id", "row_sig")


def scope_geography(spark, d):
    """Addresses, cities and states of each session's visible customers."""
    return sc.geography_scope(_visible_customers(spark, d), _one(spark, d, "nf_addresses"),
                              _one(spark, d, "nf_cities"), _one(spark, d, "nf_states"))


def scoped_latest(spark, d, k: int = 20):
    """Per session: first twenty visible employees and customers, and latest twenty sales."""
    e = scope_employees(spark, d).select("scope_id", F.lit("employee").alias("kind"),
                                         F.col("employee_src_id").alias("item"),
                                         F.col("employee_src_id").alias("_o1"),
                                         F.col("start_dt").alias("_o2"))
    e = pf.top_k(e, ["scope_id"], [F.col("_o1"), F.col("_o2")], k)
    c = pf.top_k(scope_customer(spark, d).select("scope_id", F.lit("customer").alias("kind"),
                                                 F.col("customer_src_id").alias("item")),
                 ["scope_id"], [F.col("item")], k)
    t = sc.transaction_scope(_one(spark, d, "nf_transactions"), _visible_customers(spark, d))
    t = pf.top_k(t.select("scope_id", F.lit("sale").alias("kind"), F.col("row_sig").alias("item"),
                          "transaction_dt"),
                 ["scope_id"], [F.col("transaction_dt").desc(), F.col("item")], k)
    cols = ["scope_id", "kind", F.col("rank").cast("int").alias("rank"), "item"]
    return e.select(*cols).unionByName(c.select(*cols)).unionByName(t.select(*cols))


# ---------------------------------------------------------------- analytics

def daily_sales_latest(spark, d, n: int = 31):
    """Total sales per day for the latest 31 sale dates of the fact.

    Months are read from the newest back until they hold enough dates; older ones are not.
    """
    fact = _one(spark, d, FACT)
    months = sorted((r[0] for r in fact.select("txn_month").distinct().collect()), reverse=True)
    take = 2
    while take < len(months) and fact.filter(F.col("txn_month") >= months[take - 1]) \
            .select("transaction_date").distinct().count() < n:
        take *= 2
    if months:
        fact = fact.filter(F.col("txn_month") >= months[min(take, len(months)) - 1])
    g = fact.groupBy("transaction_date").agg(F.sum("total_sales").cast("decimal(38,2)")
                                             .alias("sales"))
    return g.orderBy(F.col("transaction_date").desc()).limit(n)


def recent_transactions(spark, d, as_of: dt.datetime = AS_OF, days: int = 30):
    """Sales since as-of minus 30 days with their customer, product and store keys.

    Only the months since then are read.
    """
    since = as_of - dt.timedelta(days=days)
    t = _one(spark, d, "nf_transactions").filter(
        (F.col("txn_month") >= f"{since:%Y-%m}") & (F.col("transaction_dt") >= F.lit(since).cast("timestamp_ntz")))
    c = _one(spark, d, "nf_customers").select("customer_id", "customer_src_id")
    p = _one(spark, d, "nf_products").select("product_id", "product_src_id")
    s = _one(spark, d, "nf_stores").select("store_id", "store_src_id")
    j = t.join(c, "customer_id").join(p, "product_id").join(s, "store_id")
    return j.select("row_sig", "transaction_id", "transaction_dt", "total_sales",
                    "customer_src_id", "product_src_id", "store_src_id")

