"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["offline_feed", "online_feed", "employee_updates", "file_registry", "access_scopes"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(names, rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, duck_names, duck_rows):
    s_names = spark_df.columns
    assert [n.lower() for n in s_names] == [n.lower() for n in duck_names]
    s_rows = rows_of(s_names, [tuple(r) for r in spark_df.collect()])
    d_rows = rows_of(duck_names, duck_rows)
    assert len(s_rows) == len(d_rows)
    for a, b in zip(s_rows, d_rows):
        assert a == b
