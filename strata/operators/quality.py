"""Data-quality rules and reconciliation.

Each rule is one aggregation (or one anti-join) over a table, so the row rules of a table
share a single scan. Results come back in long form, ready to union into one report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_form(row: DataFrame, names: list[str], label: str, value_cols: list[str],
              keep: list[str] = ()) -> DataFrame:
    """Turn a one-row frame with columns ``<value>__<name>`` into one row per name."""
    parts = ", ".join(
        f"'{n}', " + ", ".join(f"`{v}__{n}`" for v in value_cols) for n in names)
    cols = ", ".join([label] + value_cols)
    return row.selectExpr(*keep, f"stack({len(names)}, {parts}) as ({cols})")


def is_missing(c: Column, sentinels=()) -> Column:
    """NULL, text empty after stripping spaces, or one of the sentinel values."""
    cond = c.isNull()
    cond = cond | (F.trim(c.cast("string")) == F.lit(""))
    for s in sentinels:
        cond = cond | (c.cast("string") == F.lit(s))
    return F.coalesce(cond, F.lit(True))


def required(df: DataFrame, cols: list[str], sentinels=()) -> DataFrame:
    """(column_name, rows, failures) for required columns."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(F.col(c), sentinels)).alias(f"failures__{c}") for c in cols]
    out = long_form(df.agg(*aggs), cols, "column_name", ["failures"], keep=["rows"])
    return out.select("column_name", "rows", "failures")


def duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")


def multi_active(df: DataFrame, key: str, active_col: str = "is_active") -> DataFrame:
    return duplicates(df.filter(F.col(active_col)), [key])


def in_range(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """(column_name, violations): non-NULL values outside [lo, hi] (None = unbounded)."""
    aggs = []
    for c, (lo, hi) in bounds.items():
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(c) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(c) > F.lit(hi))
        aggs.append(F.count_if(F.col(c).isNotNull() & bad).alias(f"violations__{c}"))
    return long_form(df.agg(*aggs), list(bounds), "column_name", ["violations"])


def ordered(df: DataFrame, start: str, end: str) -> Column:
    """Aggregate: rows that end before they start (NULLs pass)."""
    return F.count_if(F.col(end) < F.col(start))


def formula_mismatch(target: Column, expr: Column, tol) -> Column:
    return F.abs(target - expr) > F.lit(tol)


def max_length(df: DataFrame, cols: list[str], n: int) -> DataFrame:
    """(column_name, too_long, max_length) for columns with values longer than ``n``."""
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.length(c) > n).alias(f"too_long__{c}"))
        aggs.append(F.max(F.length(c)).alias(f"max_length__{c}"))
    out = long_form(df.agg(*aggs), cols, "column_name", ["too_long", "max_length"])
    return out.filter("too_long > 0")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row with ``orphans``: child rows whose foreign key has no parent row.

    Rows are counted per key first, so the join sees each key once however common it is.
    """
    keys = child.groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    p = parent.select(F.col(pk).alias("_pk"))
    return keys.join(p, F.col("_fk") == F.col("_pk"), "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans"))


def orphan_counts(child: DataFrame, parents: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row: for each foreign key, child rows without a parent."""
    counts = [orphans(child, fk, parent, pk).withColumnRenamed("orphans", fk)
              for fk, (parent, pk) in parents.items()]
    return reduce(lambda a, b: a.crossJoin(b), counts)  # one row each


def missing(up: DataFrame, down: DataFrame, on: list[str]) -> DataFrame:
    """Upstream rows whose key never reached the downstream table."""
    return up.join(down.select(*on).distinct(), on, "left_anti")


def check_result(failures: Column, severity: Column) -> Column:
    """PASS when nothing fails; otherwise FAIL for blocking rules and WARN for the rest."""
    return F.when(failures == 0, "PASS").when(severity == "blocking", "FAIL").otherwise("WARN")


def verdict(report: DataFrame) -> DataFrame:
    """GO unless a blocking rule failed."""
    return report.agg(F.count_if(F.col("result") == "FAIL").alias("blocking_failures"),
                      F.count_if(F.col("result") == "WARN").alias("warnings"),
                      F.count(F.lit(1)).alias("checks")) \
                 .withColumn("verdict", F.when(F.col("blocking_failures") == 0, "GO")
                             .otherwise("NO_GO"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
