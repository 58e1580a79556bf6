"""Business reports over the finished warehouse and over files that were sent again."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import NA
from strata.plans.queries import AS_OF, warehouse
from strata.plans.warehouse import CHANNELS, DIM_TABLES, FACT, NF_TABLES, clear_months, month_names, write_months
from strata.retail import clean, mapping, spec, star
from strata.sources import feeds

MONTH = "2024-05"
_MONEY = "decimal(38,2)"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    wh = warehouse(spark, tables)
    wh.ensure("one", name)
    return wh.table("one", name)


def product_affinity(spark: SparkSession, tables: str) -> DataFrame:
    """Products bought in the same sale, with how much more often than chance (lift)."""
    names = (_table(spark, tables, "nf_products").filter("product_id <> -1")
             .select("product_id", F.col("product_src_id").alias("product")))
    lines = (_table(spark, tables, "nf_transactions").filter("product_id <> -1")
             .select("source_system", "transaction_id", "product_id").distinct())
    baskets = lines.join(names, "product_id").groupBy("source_system", "transaction_id").agg(
        F.sort_array(F.collect_set("product")).alias("products"))
    # a basket is one sale, so its pairs are few however often a product sells
    pairs = baskets.select(F.explode(F.flatten(F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")),
        lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))))
        .alias("pair")).select("pair.*").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count("*").alias("total"))
    return (pairs.join(sold.toDF("product_a", "baskets_a"), "product_a")
            .join(sold.toDF("product_b", "baskets_b"), "product_b").crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * F.col("total")
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def _categories(spark: SparkSession, tables: str) -> DataFrame:
    return _table(spark, tables, "dim_products").select("product_surr_id", "product_category")


def monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sales per month, channel and category, beside the same month of the year before."""
    group = ["txn_month", "source_system", "product_category"]
    sales = (_table(spark, tables, FACT).join(_categories(spark, tables), "product_surr_id", "left")
             .withColumn("product_category", F.coalesce("product_category", F.lit(NA)))
             .groupBy(*group).agg(
                 F.count("*").alias("lines"), F.countDistinct("transaction_src_id").alias("transactions"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("discount_applied").cast(_MONEY).alias("discount"),
                 F.sum("total_sales").cast(_MONEY).alias("sales")))
    later = F.date_format(F.add_months(F.to_date(F.concat("txn_month", F.lit("-01"))), 12), "yyyy-MM")
    before = sales.select(later.alias("txn_month"), "source_system", "product_category",
                          F.col("sales").alias("sales_year_ago"))
    return sales.join(before, group, "left")


def sales_of_month(spark: SparkSession, tables: str, month: str = MONTH) -> DataFrame:
    """One month's sales per day; only that month's partition of the fact is read."""
    return (_table(spark, tables, FACT).filter(F.col("txn_month") == month).groupBy("transaction_date")
            .agg(F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("total_sales").cast(_MONEY).alias("sales")))


def redelivered_file_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Files sent again under a loaded name, with the rows removed and added since.

    A content hash per file and delivery tells which files changed. Only their rows are compared.
    """
    store, parts = warehouse(spark, tables).store, []
    for channel in CHANNELS:
        columns = ["file_name", *spec.FEED_COLUMNS[channel]]
        old, new = (spark.read.parquet(f"{tables}/{channel}_{kind}.parquet").select(*columns) for kind in ("loaded", "feed"))

        def hashes(rows: DataFrame, kind: str, channel: str = channel) -> DataFrame:
            return store.materialize(f"file_hashes/{channel}_{kind}", lambda: rows.groupBy("file_name").agg(
                F.count("*").alias(f"rows_{kind}"), feeds.content_hash(spec.FEED_COLUMNS[channel]).alias(f"hash_{kind}")))

        files = hashes(old, "loaded").join(hashes(new, "now"), "file_name")
        differs = F.col("hash_loaded") != F.col("hash_now")
        rows = (old.withColumns({"was": F.lit(1), "now": F.lit(0)})
                .union(new.withColumns({"was": F.lit(0), "now": F.lit(1)}))
                .join(files.filter(differs), "file_name", "left_semi").groupBy(*columns)
                .agg(F.sum("was").alias("was"), F.sum("now").alias("now")))
        changes = rows.groupBy("file_name").agg(
            F.sum(F.greatest(F.col("was") - F.col("now"), F.lit(0))).alias("rows_removed"),
            F.sum(F.greatest(F.col("now") - F.col("was"), F.lit(0))).alias("rows_added"))
        parts.append(files.join(changes, "file_name", "left").fillna(0, ["rows_removed", "rows_added"]).select(
            F.lit(channel).alias("source_system"), "file_name", "rows_loaded", "rows_now", "rows_removed", "rows_added",
            differs.alias("changed")))
    return reduce(DataFrame.unionByName, parts)


def corrected_sale_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Sale lines whose amounts differ between a file's first delivery and its present one.

    Both have the same signature, so a load would drop the corrected line as a duplicate.
    """
    amounts = ["quantity", "unit_price", "discount_applied", "total_sales"]
    sides = {"loaded": {}, "feed": {}}
    for channel in CHANNELS:
        read = {kind: spark.read.parquet(f"{tables}/{channel}_{kind}.parquet") for kind in sides}
        for kind, other in (("loaded", "feed"), ("feed", "loaded")):
            rows = read[kind].join(read[other].select("file_name").distinct(), "file_name", "left_semi")
            rows = rows.select(*[F.col(c).cast("string") for c in spec.FEED_COLUMNS[channel]],
                               *[F.lit(None).alias(c) for c in spec.LINEAGE_COLUMNS])
            sides[kind][channel] = clean.clean_rows(rows, channel)
    old, new = (mapping.map_transactions(side, spec.DEFAULT_RUN_TS) for side in sides.values())
    old = old.select("row_sig", *[F.col(c).alias(f"old_{c}") for c in amounts])
    new = new.select("row_sig", "source_system", "transaction_id", *[F.col(c).alias(f"new_{c}") for c in amounts])
    differs = reduce(lambda a, b: a | b, [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in amounts])
    return new.join(old, "row_sig").filter(differs).select(
        "row_sig", "source_system", "transaction_id", *[f"{side}_{c}" for c in amounts for side in ("old", "new")])


def customer_360(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer: purchases, returns, recency, favourite category and support calls."""
    customers = (_table(spark, tables, "dim_customers").filter("customer_surr_id <> -1")
                 .select("customer_surr_id", F.col("customer_src_id").cast("string").alias("id")))
    names = _table(spark, tables, "nf_customers").select(F.col("customer_id").cast("string").alias("id"),
                                                         "customer_src_id")
    # lines without a known customer are many and belong to no row of the result
    fact = _table(spark, tables, FACT).filter("customer_surr_id <> -1")
    by = "customer_surr_id"

    def sales(channel: str):
        own = F.when(F.col("source_system") == spec.SOURCE_SYSTEM[channel], F.col("total_sales"))
        return F.sum(own).cast(_MONEY).alias(f"{channel}_sales")

    totals = fact.groupBy(by).agg(
        F.count("*").alias("lines"),
        F.countDistinct(F.struct("source_system", "transaction_src_id")).alias("transactions"),
        sales("offline"), sales("online"), F.count_if(F.col("quantity") < 0).alias("return_lines"),
        F.min("transaction_date").alias("first_sale_date"), F.max("transaction_date").alias("last_sale_date"))
    favourite = (fact.join(_categories(spark, tables), "product_surr_id", "left")
                 .groupBy(by, F.coalesce("product_category", F.lit(NA)).alias("category"))
                 .agg(F.sum("total_sales").alias("sales"))
                 .groupBy(by).agg(F.min_by("category", F.struct(-F.col("sales"), "category")).alias("top_category")))
    calls = (fact.filter("engagement_surr_id <> -1").select(by, "engagement_surr_id").distinct()
             .join(_table(spark, tables, "dim_engagements"), "engagement_surr_id")
             .groupBy(by).agg(F.sum("customer_support_calls").cast("long").alias("support_calls")))
    zero = [F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in (
        ("lines", "long"), ("transactions", "long"), ("offline_sales", _MONEY), ("online_sales", _MONEY),
        ("return_lines", "long"), ("support_calls", "long"))]
    return (customers.join(names, "id").join(totals, by, "left").join(favourite, by, "left").join(calls, by, "left")
            .select("customer_src_id", *zero[:5], "first_sale_date", "last_sale_date", "top_category", zero[5]))


# Per entity: key of a sale line, 3NF table, its key and its id.
KEYS = {
    "store": ("store_src_id", "nf_stores", "store_src_id", "store_id"),
    "customer": ("customer_src_id", "nf_customers", "customer_src_id", "customer_id"),
    "promotion": ("promotion_src_id", "nf_promotions", "promotion_src_id", "promotion_id"),
    "delivery": ("delivery_src_id", "nf_deliveries", "delivery_src_id", "delivery_id"),
    "product": ("product_src_id", "nf_products", "product_src_id", "product_id"),
    "engagement": ("engagement_id_nk", "nf_engagements", "engagement_src_id", "engagement_id"),
    "city": ("city_src_id", "nf_cities", "city_src_id", "city_id"),
    "employee": ("employee_src_id", "nf_employees_scd", "employee_src_id", "employee_id"),
}


def unresolved_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Known business keys that stored sale lines could not resolve, with the sales affected."""
    wh = warehouse(spark, tables)
    wh.load("b2")
    lines = wh.table("b2", "nf_transactions").select("row_sig", "total_sales", *[k[3] for k in KEYS.values()])
    keys = wh.table("b2", "mapping_transactions").select("row_sig", *[k[0] for k in KEYS.values()])
    missed = F.array(*[F.when((F.col(key_id) == -1) & ~F.col(key).rlike(r"^n\.a\.(-n\.a\.)*$"),
                              F.struct(F.lit(entity).alias("entity"), F.col(key).alias("src_id")))
                       for entity, (key, _, _, key_id) in KEYS.items()])
    found = (lines.join(keys, "row_sig").select("total_sales", F.explode(F.array_compact(missed)).alias("key"))
             .groupBy("key.entity", "key.src_id")
             .agg(F.count("*").alias("lines"), F.sum("total_sales").cast(_MONEY).alias("sales")))
    members = reduce(DataFrame.unionByName, [
        wh.table("b2", table).filter("is_active" if entity == "employee" else "true")
        .select(F.lit(entity).alias("entity"), F.col(key).alias("src_id"), F.lit(True).alias("in_table")).distinct()
        for entity, (_, table, key, _) in KEYS.items()])
    return found.join(members, ["entity", "src_id"], "left").select(
        "entity", "src_id", "lines", "sales", F.coalesce("in_table", F.lit(False)).alias("in_table"))


def fact_new_months_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load only the months after the fact's last one, and show the late sales this leaves out."""
    wh = warehouse(spark, tables)
    wh.load("b2")
    old = wh.table("b1", FACT)
    last = old.agg(F.date_format(F.max("transaction_date"), "yyyy-MM").alias("last"))
    months = (wh.table("b2", "nf_transactions")
              .groupBy("txn_month").agg(F.count("*").alias("nf_rows"), F.sum("total_sales").alias("nf_sales"))
              .crossJoin(F.broadcast(last))
              .withColumn("loaded", F.coalesce(F.col("txn_month") > F.col("last"), F.lit(True))))
    new = star.fact_rows({t: wh.table("b2", t) for t in NF_TABLES}, {t: wh.table("b2", t) for t in DIM_TABLES},
                         wh.run_ts, month_names(months.filter("loaded")))
    path = wh.store.path("fact_new_months")
    write_months(new, path)
    fact = old.unionByName(spark.read.schema(new.schema).parquet(path)).groupBy("txn_month").agg(
        F.count("*").alias("fact_rows"), F.sum("total_sales").alias("fact_sales"))
    rows, sales = F.coalesce("fact_rows", F.lit(0)), F.coalesce("fact_sales", F.lit(0))
    return months.join(fact, "txn_month", "left").select(
        "txn_month", "loaded", "nf_rows", rows.alias("fact_rows"), (F.col("nf_rows") - rows).alias("missing_rows"),
        (F.col("nf_sales") - sales).cast(_MONEY).alias("missing_sales"))


def fact_rolling_window(spark: SparkSession, tables: str, as_of: dt.date = AS_OF, months: int = 24) -> DataFrame:
    """Keep a reporting copy of the fact to its latest months and move older ones to an archive.

    A month is archived before it is cleared, so a stop in between loses nothing; the next run
    archives it again and then clears it.
    """
    at = as_of.year * 12 + as_of.month - months
    first = f"{at // 12:04d}-{at % 12 + 1:02d}"
    wh = warehouse(spark, tables)
    wh.store.materialize("reporting/fact", lambda: _table(spark, tables, FACT), partition_by=["txn_month"])
    paths = {kind: wh.store.path(f"reporting/{kind}") for kind in ("fact", "archive")}
    schema = _table(spark, tables, FACT).schema
    old = spark.read.schema(schema).parquet(paths["fact"]).filter(F.col("txn_month") < first)
    write_months(old, paths["archive"])
    clear_months(spark, schema, paths["fact"], month_names(old))
    return reduce(DataFrame.unionByName, [
        spark.read.schema(schema).parquet(path).groupBy("txn_month", F.lit(kind).alias("location"))
        .agg(F.count("*").alias("rows"), F.sum("total_sales").cast(_MONEY).alias("sales"))
        for kind, path in paths.items()])
