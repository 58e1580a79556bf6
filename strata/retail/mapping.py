"""Mapping layer: distinct source observations of each entity, with derived keys.

Each builder turns the clean rows of one load into that load's candidate rows (a DISTINCT
over all columns, so several variants of one raw id survive). Derived keys, tags and times follow
from the other columns, so they are added after the DISTINCT and never shuffled. ``append_new`` then adds the
candidates whose guard is absent from the table as it stood before the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import composite_key, signature, utc_time_text
from strata.operators.merge import absent, split_repeated, survive
from strata.retail import spec

NA = spec.NA


def _tags(channel: str) -> list[Column]:
    return [F.lit(spec.SOURCE_SYSTEM[channel]).alias("source_system"),
            F.lit(spec.SOURCE_TABLE[channel]).alias("source_table")]


def _ts(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast("timestamp_ntz").alias("insert_dt")


def customer_key() -> Column:
    return composite_key("gender", "marital_status", "birth_of_dt", "membership_dt",
                         "customer_zip_code", "customer_city", "customer_state")


def product_key() -> Column:
    return composite_key("product_name", "product_category", "product_brand", "product_material")


def promotion_key() -> Column:
    return composite_key("promotion_type", "promotion_id")


def delivery_key() -> Column:
    return composite_key("delivery_type", "shipping_partner")


def store_key() -> Column:
    return composite_key("store_location", "store_city", "store_state")


def map_customers(clean: dict[str, DataFrame], run_ts) -> DataFrame:
    parts = []
    for ch, df in clean.items():
        seen = df.filter(F.col("customer_id") != NA).select(
            "customer_id", "gender", "marital_status", "birth_of_dt", "membership_dt", "customer_zip_code",
            "customer_city", "customer_state", "last_purchase_dt").distinct()
        parts.append(seen.select(
            F.col("customer_id").alias("customer_id_nk"), "gender", "marital_status",
            "birth_of_dt", "membership_dt", "customer_zip_code", "customer_city",
            "customer_state", "last_purchase_dt", customer_key().alias("customer_src_id"),
            *_tags(ch), _ts(run_ts)))
    return _union(parts)


def map_stores(clean: dict[str, DataFrame], run_ts) -> DataFrame:
    df = clean["offline"].select("store_location", "store_zip_code", "store_city", "store_state").distinct()
    return df.select(store_key().alias("store_src_id"),
                     F.col("store_location").alias("store_name"), "store_zip_code",
                     "store_city", "store_state", F.col("store_location").alias("store_location_nk"),
                     *_tags("offline"), _ts(run_ts)) \
             .filter(F.col("store_src_id") != "n.a.-n.a.-n.a.")


def map_products(clean: dict[str, DataFrame], run_ts) -> DataFrame:
    parts = []
    for ch, df in clean.items():
        seen = df.filter(F.col("product_id") != NA).select(
            "product_id", "product_category", "product_name", "product_brand", "product_stock",
            "product_material", "product_manufacture_dt", "product_expiry_dt").distinct()
        parts.append(seen.select(
            F.col("product_id").alias("product_id_nk"), product_key().alias("product_src_id"),
            "product_category", "product_name", "product_brand", "product_stock",
            "product_material", "product_manufacture_dt", "product_expiry_dt",
            *_tags(ch), _ts(run_ts)))
    return _union(parts)


def map_promotions(clean: dict[str, DataFrame], run_ts) -> DataFrame:
    parts = []
    for ch, df in clean.items():
        seen = df.filter(F.col("promotion_id") != NA).select(
            "promotion_id", "promotion_type", "promotion_channel", "promotion_start_dt", "promotion_end_dt").distinct()
        parts.append(seen.select(
            F.col("promotion_id").alias("promotion_id_nk"), "promotion_type",
            "promotion_channel", "promotion_start_dt", "promotion_end_dt",
            promotion_key().alias("promotion_src_id"), *_tags(ch), _ts(run_ts)))
    return _union(parts)


def map_deliveries(clean: dict[str, DataFrame], run_ts) -> DataFrame:
    parts = []
    for ch, df in clean.items():
        seen = df.filter(F.col("delivery_id") != NA).select(
            "delivery_id", "delivery_type", "delivery_status", "shipping_partner").distinct()
        parts.append(seen.select(
            F.col("delivery_id").alias("delivery_id_nk"), "delivery_type", "delivery_status",
            "shipping_partner", delivery_key().alias("delivery_src_id"), *_tags(ch),
            _ts(run_ts)))
    return _union(parts)


def map_engagements(clean: dict[str, DataFrame], run_ts) -> DataFrame:
    df = clean["online"]
    seen = df.filter(F.col("engagement_id") != NA).select(
        "engagement_id", "customer_support_calls", "website_address", "order_channel", "customer_support_method",
        "issue_status", "app_usage", "website_visits", "social_media_engagement").distinct()
    return seen.select(
        F.col("engagement_id").alias("engagement_id_nk"), "customer_support_calls",
        "website_address", "order_channel", "customer_support_method", "issue_status",
        "app_usage", "website_visits", "social_media_engagement", *_tags("online"),
        _ts(run_ts))


EMPLOYEE_COLUMNS = ["employee_src_id", "employee_name_nk", "employee_position",
                    "employee_salary", "employee_hire_date", "observed_ts", "source_system",
                    "source_table", "insert_dt"]
EMPLOYEE_GUARD = EMPLOYEE_COLUMNS[:8]


def map_employees(clean: dict[str, DataFrame], updates: DataFrame | None, run_ts) -> DataFrame:
    """Distinct employee observations of offline sales, plus the change feed as delivered."""
    df = clean["offline"]
    part1 = df.filter((F.col("employee_name") != NA) & F.col("employee_hire_date").isNotNull()) \
        .select("employee_name", "employee_position", "employee_salary", "employee_hire_date", F.coalesce(
            "transaction_dt", F.lit(spec.LOW_TS).cast("timestamp_ntz")).alias("observed_ts")).distinct() \
        .select(composite_key("employee_name", "employee_hire_date").alias("employee_src_id"),
                F.col("employee_name").alias("employee_name_nk"), "employee_position",
                "employee_salary", "employee_hire_date", "observed_ts", *_tags("offline"), _ts(run_ts))
    if updates is None:
        return part1
    part2 = updates.filter(F.col("employee_src_id").isNotNull()).select(
        "employee_src_id", F.coalesce("employee_name", F.lit(NA)).alias("employee_name_nk"),
        F.coalesce("employee_position", F.lit(NA)).alias("employee_position"),
        F.col("employee_salary").cast("decimal(10,2)"), "employee_hire_date",
        F.col("transaction_dt").cast("timestamp_ntz").alias("observed_ts"),
        F.lit(spec.SOURCE_SYSTEM["offline"]).alias("source_system"),
        F.lit(spec.EMPLOYEE_FEED_TABLE).alias("source_table"), _ts(run_ts))
    return part1.unionByName(part2)


TRANSACTION_COLUMNS = [
    "transaction_id", "transaction_dt", "total_sales", "payment_method", "quantity",
    "unit_price", "discount_applied", "day_of_week", "week_of_year", "month_of_year",
    "customer_id_nk", "product_id_nk", "promotion_id_nk", "delivery_id_nk", "engagement_id_nk",
    "employee_name_nk", "employee_hire_date", "customer_city", "customer_state",
    "store_zip_code", "store_city", "store_state", "store_location_nk", "product_name",
    "product_category", "product_brand", "product_material", "promotion_type",
    "promotion_channel", "promotion_start_dt", "promotion_end_dt", "delivery_type",
    "shipping_partner", "customer_src_id", "product_src_id", "promotion_src_id",
    "delivery_src_id", "store_src_id", "city_src_id", "employee_src_id", "row_sig",
    "source_system", "source_table", "insert_dt"]


def _delivered_lines(df: DataFrame, channel: str) -> DataFrame:
    """What a channel's rows tell of each sale line, with the signature as 16 bytes in ``_sig``."""
    offline = channel == "offline"
    df = df.filter((F.col("transaction_id") != NA) & F.col("transaction_dt").isNotNull())
    sig = signature(F.lit(spec.SOURCE_SYSTEM[channel]), F.lit(spec.SOURCE_TABLE[channel]), "transaction_id",
                    utc_time_text("transaction_dt"), "customer_id", "product_id",
                    "promotion_id", "delivery_id", "employee_name" if offline else "engagement_id",
                    utc_time_text("promotion_start_dt"), utc_time_text("promotion_end_dt"))
    cols = {f"{c}_id_nk": F.col(f"{c}_id") for c in ("customer", "product", "promotion", "delivery")} | {
        "week_of_year": F.coalesce("week_of_year", F.lit(-1)),
        "month_of_year": F.coalesce("month_of_year", F.lit(-1)), "customer_src_id": customer_key()}
    if offline:
        cols |= {"employee_name_nk": F.col("employee_name"), "store_location_nk": F.col("store_location")}
    else:
        cols |= {"engagement_id_nk": F.col("engagement_id")}
    return df.select(*[cols.get(c, F.col(c)).alias(c) for c in TRANSACTION_COLUMNS if c in cols or c in df.columns
                       and c not in spec.LINEAGE_COLUMNS], F.unhex(sig).alias("_sig"))


def _keyed_lines(lines: DataFrame, channel: str, run_ts) -> DataFrame:
    """Add what follows from the delivered columns: derived keys, tags, and what a channel never has."""
    na = F.lit(NA)
    absent_columns = {"engagement_id_nk": na} if channel == "offline" else {
        "employee_name_nk": na, "employee_hire_date": F.lit(spec.LOW_DATE), "store_zip_code": na, "store_city": na,
        "store_state": na, "store_location_nk": na}
    lines = lines.withColumns(absent_columns)
    store_city_known = (F.col("store_city") != NA) & (F.col("store_state") != NA)
    return lines.withColumns({
        "product_src_id": product_key(), "promotion_src_id": composite_key("promotion_type", "promotion_id_nk"),
        "delivery_src_id": delivery_key(),
        "store_src_id": F.when(F.col("store_location_nk") == NA, na).otherwise(
            composite_key("store_location_nk", "store_city", "store_state")),
        "city_src_id": F.when(store_city_known, composite_key("store_city", "store_state"))
        .otherwise(composite_key("customer_city", "customer_state")),
        "employee_src_id": F.when(F.col("employee_name_nk") == NA, na).otherwise(
            F.concat_ws("-", "employee_name_nk", F.coalesce(F.col("employee_hire_date").cast("string"),
                                                            F.lit("1900-01-01")))),
        "row_sig": F.lower(F.hex("_sig")), "source_system": F.lit(spec.SOURCE_SYSTEM[channel]),
        "source_table": F.lit(spec.SOURCE_TABLE[channel]),
        "insert_dt": F.lit(run_ts).cast("timestamp_ntz")}).select(*TRANSACTION_COLUMNS)


def _transaction_lines(df: DataFrame, channel: str, run_ts) -> DataFrame:
    """Signed sale lines of one channel, before deduplication."""
    return _keyed_lines(_delivered_lines(df, channel), channel, run_ts)


def least_lines(lines: DataFrame) -> DataFrame:
    """Per signature, the least line by the remaining columns (ascending, NULLs last).

    A minimum is combined before the shuffle, so a signature with very many lines is no burden. Lines
    may come with a part of ``TRANSACTION_COLUMNS``, which are then all that is compared and kept.
    """
    columns = [c for c in TRANSACTION_COLUMNS if c in lines.columns]
    rest = [c for c in columns if c != "row_sig"]
    key = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(c) for c in rest])
    least = lines.groupBy("row_sig").agg(F.min(key).alias("_least"))
    return least.select(*["row_sig" if c == "row_sig" else F.col(f"_least.{c}.v").alias(c) for c in columns])


def map_transactions(clean: dict[str, DataFrame], run_ts) -> DataFrame:
    """One line per signature: the least line by the remaining columns, ascending, NULLs last.

    A signature names its channel. So each channel picks its own lines, from the delivered columns
    alone: the others follow from them and come last in the order. Most signatures have one line,
    which stays where it is.
    """
    parts = []
    for ch, df in clean.items():
        single, repeated = split_repeated(_delivered_lines(df, ch), "_sig")
        parts += [_keyed_lines(lines, ch, run_ts) for lines in (single, survive(repeated, ["_sig"], []))]
    return _union(parts)


def append_new(candidates: DataFrame, existing: DataFrame | None, guard: list[str],
               null_safe: bool = False) -> DataFrame:
    """Candidates whose guard is absent from the table before this load."""
    if existing is None:
        return candidates
    return absent(candidates, existing, guard, null_safe=null_safe)


# Guard of each mapping table, tested against the table before a load.
GUARDS = {
    "mapping_customers": (["customer_id_nk", "source_system", "source_table"], False),
    "mapping_stores": (["store_location_nk"], False),
    "mapping_products": (["product_id_nk", "source_system", "source_table"], False),
    "mapping_promotions": (["promotion_id_nk", "source_system", "source_table"], False),
    "mapping_deliveries": (["delivery_id_nk", "source_system", "source_table"], False),
    "mapping_engagements": (["engagement_id_nk", "source_system", "source_table"], False),
    "mapping_employees": (EMPLOYEE_GUARD, True),
    "mapping_transactions": (["row_sig"], False),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

