"""The declared rule set, table constraints and the quality gate before publishing.

All of them check the single-load warehouse, which is the state that is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality as dq
from strata.operators.constraints import Constraints, violations
from strata.plans import queries as q
from strata.plans.warehouse import ALL_TABLES, CHANNELS, FACT, Warehouse
from strata.retail import normalized as nfm
from strata.retail import star
from strata.sources.versions import Versions

BLOCKING, WARNING = "blocking", "warning"
MOST_LAG_DAYS = 31


def _rule(df: DataFrame, check: str, entity, dimension: str, severity: str,
          failures: str) -> DataFrame:
    ent = F.col(entity) if entity in df.columns else F.lit(entity)
    return df.select(F.lit(check).alias("check_name"), ent.cast("string").alias("entity"),
                     F.lit(dimension).alias("dimension"), F.lit(severity).alias("severity"),
                     F.col(failures).cast("long").alias("failures"))


def _count(df: DataFrame, check, entity, dimension, severity) -> DataFrame:
    """A rule whose failures are the rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check).alias("check_name"), F.lit(entity).alias("entity"),
        F.lit(dimension).alias("dimension"), F.lit(severity).alias("severity"),
        F.col("failures").cast("long"))


def _entity_counts(wh: Warehouse) -> DataFrame:
    """Per entity, by how many members the 3NF table and its dimension differ."""
    def members(table: str) -> DataFrame:
        df = wh.table("one", table)
        return df.filter(F.col(df.columns[0]) != -1).agg(F.count("*").alias(table))
    return dq.union_all([members(nf).crossJoin(members(dim)).select(  # one row each
        F.lit(entity).alias("entity"), F.abs(F.col(nf) - F.col(dim)).alias("failures")) for entity, nf, dim in q.ENTITY_PAIRS])


def _long_texts(wh: Warehouse) -> DataFrame:
    """Per clean text column, values longer than the warehouse keeps."""
    parts = []
    for channel in CHANNELS:
        clean = wh.clean(channel)
        limits = _lengths([f.name for f in clean.schema.fields if f.dataType.typeName() == "string"])
        parts.append(violations(clean, Constraints(lengths=limits)).select(
            F.concat_ws(".", F.lit(f"clean_{channel}"), "columns").alias("entity"), "violations"))
    return dq.union_all(parts)


def rule_report(spark: SparkSession, d: str) -> DataFrame:
    """One row per rule and entity: severity, failures, PASS/WARN/FAIL, and the verdict.

    The results are written once; the verdict follows from them.
    """
    wh = q.warehouse(spark, d)
    wh.load("one")
    report = wh.store.materialize("one/_rule_results", lambda: _rule_results(spark, d, wh))
    return report.crossJoin(dq.verdict(report).select("verdict"))  # one row


def _rule_results(spark: SparkSession, d: str, wh: Warehouse) -> DataFrame:
    comp = q.dq_completeness(spark, d).withColumn(
        "entity", F.concat_ws(".", "table_name", "column_name"))
    uniq = q.dq_uniqueness(spark, d)
    rules = [
        _rule(comp, "completeness", "entity", "completeness", WARNING, "failures"),
        _count(uniq.filter(F.col("key_column") == "row_sig"), "unique_signature",
               "nf_transactions", "uniqueness", BLOCKING),
        _count(uniq.filter(F.col("key_column") == "transaction_id"), "repeated_transaction_id",
               "nf_transactions", "uniqueness", WARNING),
        _count(uniq.filter(F.col("key_column").endswith("src_id")), "unique_business_key",
               "nf_entities", "uniqueness", BLOCKING),
        *[_count(dq.multi_active(wh.table("one", t), "employee_src_id"), "single_active_version", t,
                 "validity", BLOCKING) for t in ("nf_employees_scd", "dim_employees_scd")],
        _rule(q.dq_range(spark, d).withColumn(
            "entity", F.concat_ws(".", "table_name", "column_name")),
            "value_range", "entity", "validity", WARNING, "violations"),
        _rule(q.dq_future_dates(spark, d), "future_sales", "table_name", "timeliness", WARNING,
              "future_sales"),
        _rule(q.dq_future_dates(spark, d), "future_births", "table_name", "validity", WARNING,
              "future_births"),
        _rule(q.dq_interval_order(spark, d), "interval_order", "table_name", "consistency",
              WARNING, "bad_intervals"),
        _rule(q.dq_sales_formula(spark, d), "sales_formula", "table_name", "accuracy", WARNING,
              "failures"),
        _rule(_long_texts(wh), "max_length", "entity", "conformity", WARNING, "violations"),
        # raw and clean keep every row, and the fact every 3NF line
        _rule(q.recon_row_counts(spark, d).filter("layer in ('raw', 'clean', 'fact')").withColumn(
            "entity", F.concat_ws(".", "layer", "source_system")).withColumn("f", F.abs("delta")),
            "row_counts", "entity", "completeness", BLOCKING, "f"),
        _rule(_entity_counts(wh), "entity_reconciliation", "entity", "consistency", BLOCKING, "failures"),
        _rule(q.dq_freshness(spark, d).withColumn("f", (F.coalesce("lag_days", F.lit(MOST_LAG_DAYS + 1)) > MOST_LAG_DAYS)
                                                  .cast("long")), "freshness", "layer", "timeliness", WARNING, "f"),
        _rule(spark.createDataFrame([(c,) for c in CHANNELS], "source_system string").join(
            q.dq_source_balance(spark, d), "source_system", "left").withColumn(
            "f", (F.coalesce("rows", F.lit(0)) == 0).cast("long")), "source_present", "source_system",
            "completeness", WARNING, "f"),
        _rule(q.dq_orphans(spark, d).withColumn(
            "entity", F.concat_ws(".", "child_table", "fk_column")),
            "orphans", "entity", "integrity", BLOCKING, "orphans"),
        _rule(q.dq_pass_through(spark, d), "pass_through", "table_name", "completeness",
              WARNING, "missing_rows"),
        _rule(q.recon_measures(spark, d).withColumn(
            "f", (F.col("sales_delta") != 0).cast("long") + (F.col("quantity_delta") != 0)
            .cast("long")), "measure_reconciliation", "fct_transactions", "accuracy",
            BLOCKING, "f"),
        _rule(q.dq_unknown_usage(spark, d).withColumn(
            "entity", F.concat_ws(".", F.lit(FACT), "column_name")),
            "unknown_member_usage", "entity", "integrity", WARNING, "unknown_rows"),
        _count(q.fact_key_collisions(spark, d), "fact_key_collision", FACT, "uniqueness",
               WARNING),
    ]
    orphan_row = q.dq_orphan_matrix(spark, d)
    for c in orphan_row.columns:
        rules.append(_rule(orphan_row, "fact_orphans", c.replace("_orphans", "_surr_id"),
                           "integrity", BLOCKING, c))
    return dq.union_all(rules).withColumn("result", dq.check_result(F.col("failures"), F.col("severity")))


# Columns of 3NF and star tables that may be null; all others must be filled.
OPTIONAL = frozenset("""birth_of_dt membership_dt last_purchase_dt zip_code store_name store_location_nk product_id_nk
    product_stock product_manufacture_dt product_expiry_dt promotion_id_nk promotion_start_dt promotion_end_dt
    delivery_id_nk engagement_id_nk customer_support_calls website_visits employee_name_nk employee_name
    employee_position employee_salary employee_hire_date""".split())
# Longest texts, where it is not MAX_LENGTH.
MAX_LENGTH = 100
LENGTHS = {"gender": 20, "marital_status": 20, "day_of_week": 20, "day_name": 20, "month_name": 20, "zip_code": 30,
           "customer_zip_code": 30, "store_zip_code": 30, "city_src_id": 255, "address_src_id": 255,
           "website_address": 250, "customer_src_id": 255, "store_src_id": 255, "product_src_id": 255,
           "promotion_src_id": 255, "promotion_type_src_id": 255, "delivery_src_id": 255, "employee_src_id": 255}


def _lengths(columns: list[str]) -> dict[str, int]:
    return {c: LENGTHS.get(c, MAX_LENGTH) for c in columns}


def constraints(table: str, columns: list[str], texts: list[str]) -> Constraints:
    """The declared constraints of a warehouse table with these columns, ``texts`` among them."""
    keys = {"mapping_transactions": ((), (("row_sig",),)), "nf_transactions": (("row_sig",), ()), FACT: (("row_sig",), ()),
            "nf_employees_scd": (("employee_id", "start_dt"), (("employee_src_id", "start_dt"),)),
            "dim_employees_scd": (("employee_surr_id",), (("employee_src_id", "start_dt"),))}
    if table.startswith("mapping_"):
        primary, unique = keys.get(table, ((), ()))
        required = [c for c in ("row_sig", "source_system", "source_table") if c in columns]
        required += ["employee_src_id"] if table == "mapping_employees" else []
    else:
        # an id and the business key it stands for
        primary, unique = keys.get(table, ((columns[0],), ((columns[1],),)))
        required = [c for c in columns if c not in OPTIONAL]
    return Constraints(primary, unique, tuple(required), _lengths(texts))


FOREIGN_KEYS = [(c, fk, p, pk) for c, fk, p, pk in q.NF_RELATIONS] + \
    [(FACT, col, dim, col) for col, dim in q.FACT_DIMS.items()] + \
    [(FACT, "transaction_date_sk", "dim_dates", "date_surr_id")]


def constraint_report(spark: SparkSession, d: str) -> DataFrame:
    """Key, not-null, length and foreign-key violations of every warehouse table."""
    wh = q.warehouse(spark, d)
    wh.load("one")
    return wh.store.materialize("one/_constraint_results", lambda: _constraint_results(wh))


def _constraint_results(wh: Warehouse) -> DataFrame:
    parts = []
    for t in ALL_TABLES:
        df = wh.table("one", t)
        texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        parts.append(violations(df, constraints(t, df.columns, texts)).select(F.lit(t).alias("table_name"), "*"))
    for child, fk, parent, pk in FOREIGN_KEYS:
        n = dq.orphans(wh.table("one", child), fk, wh.table("one", parent), pk)
        parts.append(n.select(
            F.lit(child).alias("table_name"), F.lit("foreign_key").alias("constraint_type"),
            F.lit(f"{fk}->{parent}.{pk}").alias("columns"), F.col("orphans").alias("violations")))
    return dq.union_all(parts).withColumn("result", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))


def gated_publish(spark: SparkSession, d: str) -> DataFrame:
    """Ingest, load, check; publish the single-load warehouse only on a GO verdict."""
    wh = q.warehouse(spark, d)
    wh.ingest()
    wh.load("one")
    return publish_if_sound(wh, "one", [rule_report(spark, d), constraint_report(spark, d)])


def publish_if_sound(wh: Warehouse, state: str, reports: list[DataFrame]) -> DataFrame:
    """Make a state the published one if no report has a FAIL; else the last version stays.

    Returns the verdict, the number of failures, whether it published, and the version that readers
    now get. ``Versions.go_back`` returns to the version before.
    """
    versions = Versions(wh.spark, wh.store.path("published"))
    seen = versions.latest()
    failures = sum(r.filter(F.col("result") == "FAIL").count() for r in reports)
    if not failures:
        versions.publish({"state": state, "root": wh.store.root}, seen)
    current = versions.current() or {}
    return wh.spark.createDataFrame(
        [("NO_GO" if failures else "GO", failures, not failures, current.get("state"))],
        "verdict string, blocking_failures bigint, published boolean, published_state string")
