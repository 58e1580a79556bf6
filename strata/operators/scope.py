"""Row-level scoping: which rows each application session may see.

Session settings arrive as rows (one per session). Visibility is computed with equi-joins
and semi-joins, never by pairing every session with every row. A setting that is NULL or
empty matches nothing; comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.merge import few_members


def _set(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def employee_scope(versions: DataFrame, sessions: DataFrame, own_col: str,
                   positions_col: str, key: str = "employee_src_id",
                   position: str = "employee_position") -> DataFrame:
    """(scope_id, version columns) for versions that are the session's own, or whose
    position is in the session's comma-separated list (split without trimming).

    There are few positions and many rows for each, so sessions are dealt out by their id and the
    versions sent to them, if they are few. Rows are told apart before they multiply.
    """
    versions = versions.distinct()
    own = sessions.filter(_set(own_col)).select("scope_id", F.col(own_col).alias(key)).distinct()
    allowed = sessions.filter(_set(positions_col)).select(
        "scope_id", F.explode(F.split(F.col(positions_col), ",")).alias(position)).distinct()
    listed = allowed.select(F.col("scope_id").alias("_scope"), F.col(position).alias("_position"))
    by_own = own.join(versions, key).join(
        listed, F.col("scope_id").eqNullSafe(F.col("_scope")) & (F.col(position) == F.col("_position")), "left_anti")
    tasks = int(sessions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = few_members({"versions": versions})
    by_pos = allowed.repartition(tasks, "scope_id").join(F.broadcast(versions) if few else versions, position)
    cols = ["scope_id", *versions.columns]
    return by_own.select(*cols).unionByName(by_pos.select(*cols))


def customer_scope(customers: DataFrame, sessions: DataFrame, nk_col: str,
                   nk: str = "customer_id_nk") -> DataFrame:
    """(scope_id, customer columns) for customers whose raw id is the session's."""
    s = sessions.filter(_set(nk_col)).select("scope_id", F.col(nk_col).alias(nk))
    return s.join(customers, nk)


def transaction_scope(transactions: DataFrame, visible_customers: DataFrame,
                      id_col: str = "customer_id") -> DataFrame:
    """(scope_id, transaction columns) for transactions of visible customers."""
    v = visible_customers.select("scope_id", id_col).distinct()
    return v.join(transactions, id_col)


def geography_scope(visible_customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                    states: DataFrame) -> DataFrame:
    """(scope_id, level, src_id) of the addresses, cities and states of visible customers."""
    a = visible_customers.select("scope_id", "address_id").distinct() \
        .join(addresses.select("address_id", "address_src_id", "city_id"), "address_id")
    c = a.select("scope_id", "city_id").distinct() \
        .join(cities.select("city_id", "city_src_id", "state_id"), "city_id")
    s = c.select("scope_id", "state_id").distinct() \
        .join(states.select("state_id", "state_src_id"), "state_id")
    return a.select("scope_id", F.lit("address").alias("level"),
                    F.col("address_src_id").alias("src_id")) \
        .unionByName(c.select("scope_id", F.lit("city").alias("level"),
                              F.col("city_src_id").alias("src_id"))) \
        .unionByName(s.select("scope_id", F.lit("state").alias("level"),
                              F.col("state_src_id").alias("src_id"))).distinct()
