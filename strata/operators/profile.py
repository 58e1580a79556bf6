"""Profiling and join diagnostics.

All profiles are aggregations with map-side partial aggregation; top-k lists rank within a
small per-group window or use ``orderBy().limit()``, so no step collects a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cardinality(df: DataFrame, by: str, cols: dict[str, Column | None], exact: bool = True,
                rsd: float = 0.01) -> DataFrame:
    """Rows and distinct non-NULL counts per group.

    ``cols`` maps output names to the column to count (``None`` gives a NULL output, for a
    column a group lacks). Exact counts project the needed columns first, which keeps the
    rows ``count_distinct`` expands narrow; approximate counts use HyperLogLog++.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name, c in cols.items():
        if c is None:
            aggs.append(F.lit(None).cast("long" if exact else "double").alias(name))
        elif exact:
            aggs.append(F.count_distinct(c).alias(name))
        else:
            aggs.append(F.approx_count_distinct(c, rsd).cast("double").alias(name))
    return df.groupBy(by).agg(*aggs)


def _several(c: str) -> Column:
    """Aggregate: whether rows have more than one non-NULL value, told without collecting the values."""
    return F.coalesce(F.min(c) != F.max(c), F.lit(False))


def grain_signals(df: DataFrame, by: str, key: str, attrs: dict[str, str | None]) -> DataFrame:
    """Groups per key: surplus lines and keys with more than one value of each attribute."""
    present = {n: a for n, a in attrs.items() if a is not None}
    per_key = df.groupBy(by, key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[_several(a).alias(f"_several_{n}") for n, a in present.items()])
    aggs = [F.count(F.lit(1)).alias("transactions"),
            F.sum(F.col("_n") - 1).cast("long").alias("surplus_lines")]
    for n, a in attrs.items():
        if a is None:
            aggs.append(F.lit(None).cast("long").alias(n))
        else:
            aggs.append(F.count_if(F.col(f"_several_{n}")).alias(n))
    return per_key.groupBy(by).agg(*aggs)


def multi_valued(df: DataFrame, key: str, attr: str) -> DataFrame:
    per_key = df.groupBy(key).agg(_several(attr).alias("_several"))
    return per_key.agg(F.count(F.lit(1)).alias("transactions"),
                       F.count_if(F.col("_several")).alias("multi_valued"))


def key_strength(df: DataFrame, by: str, candidates: list[list[str]]) -> DataFrame:
    """Rows against distinct key tuples per group; NULL fields count as values."""
    parts = []
    for cand in candidates:
        name = "+".join(cand)
        per = df.groupBy(by, *cand).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per.groupBy(by).agg(F.sum("_n").cast("long").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_keys"))
                     .withColumn("candidate", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_key", F.col("distinct_keys") == F.col("rows"))


def duplicate_groups(df: DataFrame, by: str, cols: list[str]) -> DataFrame:
    """Groups of rows equal on ``cols`` (NULLs equal): count and surplus rows, per group."""
    per = df.groupBy(by, *cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return per.groupBy(by).agg(F.count(F.lit(1)).alias("duplicate_groups"),
                               F.sum(F.col("_n") - 1).cast("long").alias("surplus_rows"))


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group under an ordering, ranked from 1.

    Each group is an aggregate row, so the per-group window is bounded by the number of
    aggregated keys; Spark pushes the limit into the window (WindowGroupLimit).
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_repeated(df: DataFrame, by: str, key: str, attrs: dict[str, str], k: int) -> DataFrame:
    """The ``k`` keys with most lines per group, ranked, with the distinct values of each attribute.

    Values are only counted for the keys that are listed.
    """
    lines = df.groupBy(by, key).agg(F.count(F.lit(1)).alias("lines"))
    top = top_k(lines, [by], [F.col("lines").desc(), F.col(key)], k)
    values = df.join(F.broadcast(top), [by, key]).groupBy(by, "rank", key, "lines")
    return values.agg(*[F.count_distinct(a).alias(name) for name, a in attrs.items()])


def group_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key, then count, min, max, mean and population deviation of those sizes."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.count(F.lit(1)).alias("employees"), F.min("_n").alias("min_lines"),
                   F.max("_n").alias("max_lines"),
                   F.round(F.avg("_n").cast("decimal(30,10)"), 2).cast("decimal(20,2)")
                   .alias("mean_lines"),
                   F.round(F.stddev_pop("_n").cast("decimal(30,10)"), 2).cast("decimal(20,2)")
                   .alias("stddev_lines"))


def fd_violations(df: DataFrame, lhs: str, rhs: list[Column]) -> DataFrame:
    """Values of ``lhs`` mapping to more than one distinct ``rhs`` profile."""
    prof = df.select(F.col(lhs).alias("lhs_value"), F.struct(*rhs).alias("_rhs")).distinct()
    return prof.groupBy("lhs_value").agg(F.count(F.lit(1)).alias("profiles")) \
               .filter("profiles > 1")


def key_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Per distinct left key: left rows and the number of matching right rows.

    Both sides are reduced to per-key counts before the join, so a hot key costs one row.
    """
    lk = left.groupBy(key).agg(F.count(F.lit(1)).alias("left_rows"))
    rk = right.groupBy(key).agg(F.count(F.lit(1)).alias("matches"))
    return lk.join(rk, key, "left").withColumn("matches", F.coalesce("matches", F.lit(0)))


def fanout(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    m = key_matches(left, right, key)
    return m.agg(F.count_if(F.col("matches") == 0).alias("keys_zero"),
                 F.count_if(F.col("matches") == 1).alias("keys_one"),
                 F.count_if(F.col("matches") > 1).alias("keys_many"),
                 F.max("matches").cast("long").alias("max_matches"),
                 F.avg("matches").cast("double").alias("mean_matches"))


def inflation(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows before a join, after an inner join, and after a left join to distinct keys."""
    m = key_matches(left, right, key)
    return m.agg(F.sum("left_rows").cast("long").alias("rows_before"),
                 F.sum(F.col("left_rows") * F.col("matches")).cast("long").alias("rows_after"),
                 F.sum("left_rows").cast("long").alias("rows_dedup"))
