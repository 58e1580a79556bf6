"""Reusable load operators: conform, insert-if-absent, survivorship, surrogate keys,
lookups, Type 1 and Type 2 merges, version lookups and unknown-member seeding.

Merge operators return the new state of a table with an ``_action`` column
('keep', 'insert', 'update', 'close', 'open') so a load can both publish the table and
count what it changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import spread_sentinels
from strata.sources.store import COMPRESSION, checkpoint_folder

ACTION = "_action"


# --------------------------------------------------------------------------- conform (G1)

def conform(sources: dict[str, DataFrame], columns: list[str], defaults: dict | None = None,
            tags: dict[str, dict] | None = None) -> DataFrame:
    """Union feeds with different columns into one layout.

    ``defaults`` fills columns a feed lacks (``{column: Column}``); ``tags`` adds per-feed
    literal lineage (``{feed: {column: value}}``).
    """
    defaults = defaults or {}
    tags = tags or {}
    parts = []
    for name, df in sources.items():
        cols = []
        for c in columns:
            if c in tags.get(name, {}):
                cols.append(F.lit(tags[name][c]).alias(c))
            elif c in df.columns:
                cols.append(F.col(c))
            elif c in defaults:
                cols.append(defaults[c].alias(c))
            else:
                cols.append(F.lit(None).alias(c))
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


# --------------------------------------------------------------------- absent (G2)

def absent(src: DataFrame, tgt: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``src`` whose key is not in ``tgt``."""
    t = tgt.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    if null_safe:
        cond = reduce(lambda a, b: a & b, [src[k].eqNullSafe(t[f"_t_{k}"]) for k in keys])
    else:
        cond = reduce(lambda a, b: a & b, [src[k] == t[f"_t_{k}"] for k in keys])
    return src.join(t, cond, "left_anti")


# --------------------------------------------------------------- survivorship (G3)

def order_spec(df: DataFrame, order: list, keys: list[str]) -> list[Column]:
    """The given ordering, then every other column ascending with NULLs last.

    ``order`` items are Columns with a sort direction, or column names (ascending, NULLs
    last). The trailing columns make the ordering total, so the winner is deterministic.
    """
    named = set(keys)
    spec = []
    for o in order:
        if isinstance(o, str):
            named.add(o)
            spec.append(F.col(o).asc_nulls_last())
        else:
            spec.append(o)
    for c in df.columns:
        if c not in named and not c.startswith("_"):
            spec.append(F.col(c).asc_nulls_last())
    return spec


def survive(df: DataFrame, keys: list[str], order: list, order_names: list[str] = ()) -> DataFrame:
    """Keep one winner per key under an ordering.

    Spark picks winners within each task before the shuffle, as only first rows are asked for. So a
    hot key sends one row per task, and rows are shuffled once.
    """
    spec = order_spec(df, list(order), list(keys) + list(order_names))
    w = Window.partitionBy(*keys).orderBy(*spec)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# Bits of the map that tells keys with several rows: 8 MB, however many rows there are.
KEY_BITS = 1 << 26
PAGE_BITS = 1 << 15  # of one bitmap


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that are alone with their key, and all others.

    Only hashes of the keys are shuffled. Keys whose hash marks the same bit as that of a repeated key
    go with the others, so these may hold a few single rows too.
    """
    def bit(hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(KEY_BITS))

    def page(at: Column) -> Column:
        return F.shiftright(at, PAGE_BITS.bit_length() - 1)

    hashes = df.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    pages = hashes.groupBy(page(bit(F.col("_hash"))).alias("_page")).agg(
        F.bitmap_construct_agg(bit(F.col("_hash")) % PAGE_BITS).alias("_bits"))
    marked = df.withColumn("_bit", bit(F.xxhash64(key))).withColumn("_page", page(F.col("_bit"))) \
               .join(F.broadcast(pages), "_page", "left")
    place = (F.col("_bit") % PAGE_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    repeated = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    return marked.filter(~repeated).select(*df.columns), marked.filter(repeated).select(*df.columns)


# ------------------------------------------------------------ surrogate keys (G4)

def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder, so that a lost executor cannot change what was numbered.

    They are stored as a table by columns, which takes a small part of the space of Spark's own checkpoints.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def assign_ids(df: DataFrame, order_cols: list[str], id_col: str, start_after=0,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start_after + 1, 2, ... in the order of ``order_cols``.

    ``start_after`` may be an int or a one-row DataFrame holding the current maximum id in
    its first column. The order columns should be unique. Instead of one global window the
    rows are range-partitioned and sorted, each partition is counted, and partition offsets
    are added, so the work stays spread over all tasks.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order_cols])
                .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order_cols])
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.col("_pid").cast("long") * F.lit(1 << 33)))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if isinstance(start_after, DataFrame):
        base = start_after.select(F.coalesce(F.col(start_after.columns[0]), F.lit(0))
                                  .cast("long").alias("_base"))
        offsets = offsets.crossJoin(base)
    else:
        offsets = offsets.withColumn("_base", F.lit(int(start_after)).cast("long"))
    # One row per partition: a proven size bound, so the broadcast is safe.
    out = ranged.join(F.broadcast(offsets.select("_pid", "_offset", "_base")), "_pid")
    out = out.withColumn(id_col, (F.greatest(F.col("_base"), F.lit(0)) + F.col("_offset")
                                  + F.col("_local") + F.lit(1)).cast("long"))
    return out.drop("_pid", "_local", "_offset", "_base")


def max_id(df: DataFrame, id_col: str) -> DataFrame:
    """One-row frame with the greatest id (NULL when empty)."""
    return df.agg(F.max(id_col).alias("_max"))


# ------------------------------------------------------------------ lookup (G5)

# Most members that a lookup sends to every task: some ten MB of keys and ids.
FEW_MEMBERS = 100_000


def few_members(tables: dict[str, DataFrame], most: int = FEW_MEMBERS) -> set[str]:
    """The names of those tables that are small enough to send to every task, counted in one job."""
    counts = reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
                                            for name, df in tables.items()])
    return {r.name for r in counts.filter(F.col("n") <= most).collect()}


def lookup(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, dim_id: str, out: str,
           sentinels=(), salt: str | None = None, few: bool = False, apart: bool = False) -> DataFrame:
    """Swap a business key for a surrogate id, or -1 when nothing matches.

    Keys listed in ``sentinels`` are known never to match a real member; they are spread
    with ``salt`` so they do not form one hot shuffle partition. If ``dim`` has ``few`` members,
    they are sent to the rows of ``df``, which then stay where they are. With ``apart``, rows with a
    sentinel stay there too, but ``df`` is read twice: for them and for the others.
    """
    if apart and not few:
        known = F.coalesce(~F.col(left_key).isin(*sentinels), F.lit(False))
        return lookup(df.filter(known), dim, left_key, dim_key, dim_id, out).unionByName(
            df.filter(~known).withColumn(out, F.lit(-1).cast("long")))
    d = dim.select(F.col(dim_key).alias("_lk"), F.col(dim_id).alias(out))
    key = F.col(left_key)
    if few:
        d = F.broadcast(d)
    elif sentinels and salt:
        numeric = not isinstance(df.schema[left_key].dataType, T.StringType)
        key = spread_sentinels(key, sentinels, F.col(salt), numeric=numeric)
    j = df.withColumn("_lk", key).join(d, "_lk", "left")
    return j.drop("_lk").withColumn(out, F.coalesce(F.col(out), F.lit(-1).cast("long")))


# Most ranges that a lookup compares each row with.
MOST_RANGES = 16


def id_ranges(tables: dict[str, tuple[DataFrame, str, str]]) -> dict[str, list[tuple[int, int, int]]]:
    """How ids follow from numeric keys: (first key, last key, id - key) for ranges of keys.

    ``tables`` has the members of each table, their key and their id, which no two share. Each load
    hands out ids in the order of the keys, so long ranges of keys are as far from their ids.
    A table whose members are not a few such ranges without gaps is left out.
    """
    shifts = reduce(DataFrame.unionByName, [
        df.groupBy((F.col(dim_id) - F.col(key)).alias("shift"))
        .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("n"))
        .limit(MOST_RANGES + 1).select(F.lit(name).alias("name"), "first", "last", "shift", "n")
        for name, (df, key, dim_id) in tables.items()])
    found = {name: [] for name in tables}
    for r in shifts.collect():
        found[r.name].append(r)
    return {name: [(r.first, r.last, r.shift) for r in rows] for name, rows in found.items() if _without_gaps(rows)}


def _without_gaps(ranges: list[Row]) -> bool:
    """Whether these are few ranges that hold every key between their ends once."""
    if len(ranges) > MOST_RANGES or any(r.shift is None or r.last - r.first + 1 != r.n for r in ranges):
        return False
    ends = sorted((r.first, r.last) for r in ranges)
    return all(last < first for (_, last), (first, _) in zip(ends, ends[1:]))


def id_in_ranges(key: Column, ranges: list[tuple[int, int, int]]) -> Column:
    """The id of a key by the ranges of ``id_ranges``, or -1 for a key in none."""
    out = F.lit(-1).cast("long")
    for first, last, shift in ranges:
        out = F.when(key.between(first, last), key + F.lit(shift)).otherwise(out)
    return out


# -------------------------------------------------------------- Type 1 merge (G6)

def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def scd1(src: DataFrame, tgt: DataFrame | None, keys: list[str], tracked: list[str],
         id_col: str, run_ts: dt.datetime, columns: list[str],
         insert_col: str = "insert_dt", update_col: str = "update_dt") -> DataFrame:
    """Insert new keys and overwrite changed tracked columns (null-safe comparison).

    Keeps the id and insert time of existing rows; moves the update time only on change;
    never deletes. ``src`` has one row per key and all ``columns`` except the id and times.
    Returns the full new table with ``_action``.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    if tgt is None:
        new = assign_ids(src, keys, id_col, 0)
        return new.withColumns({insert_col: ts, update_col: ts, ACTION: F.lit("insert")}) \
                  .select(*columns, ACTION)
    t = tgt.select(*[F.col(c).alias(f"_t_{c}") for c in columns])
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in src.columns])
    cond = reduce(lambda a, b: a & b, [t[f"_t_{k}"] == s[f"_s_{k}"] for k in keys])
    j = t.join(s, cond, "full_outer")
    in_t = F.col(f"_t_{id_col}").isNotNull()
    in_s = F.col(f"_s_{keys[0]}").isNotNull()
    changed = reduce(lambda a, b: a | b,
                     [_differs(F.col(f"_t_{c}"), F.col(f"_s_{c}")) for c in tracked])
    j = j.withColumn(ACTION, F.when(~in_s, "keep").when(~in_t, "insert")
                     .when(changed, "update").otherwise("keep"))
    existing = j.filter(F.col(ACTION) != "insert")
    upd = F.col(ACTION) == "update"
    kept_cols = []
    for c in columns:
        if c in tracked:
            kept_cols.append(F.when(upd, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c == update_col:
            kept_cols.append(F.when(upd, ts).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            kept_cols.append(F.col(f"_t_{c}").alias(c))
    existing = existing.select(*kept_cols, ACTION)
    inserts = j.filter(F.col(ACTION) == "insert").select(
        *[F.col(f"_s_{c}").alias(c) for c in src.columns])
    inserts = assign_ids(inserts, keys, id_col, max_id(tgt, id_col))
    inserts = inserts.withColumns({insert_col: ts, update_col: ts, ACTION: F.lit("insert")}) \
                     .select(*columns, ACTION)
    return existing.unionByName(inserts)


def insert_new(src: DataFrame, tgt: DataFrame | None, keys: list[str], id_col: str,
               columns: list[str], stamps: dict[str, Column]) -> DataFrame:
    """Type 0: add rows whose key is absent, with ids above the current maximum."""
    if tgt is None:
        new = assign_ids(src, keys, id_col, 0)
        return new.withColumns({**stamps, ACTION: F.lit("insert")}).select(*columns, ACTION)
    new = absent(src, tgt, keys)
    new = assign_ids(new, keys, id_col, max_id(tgt, id_col))
    new = new.withColumns({**stamps, ACTION: F.lit("insert")}).select(*columns, ACTION)
    return tgt.select(*columns).withColumn(ACTION, F.lit("keep")).unionByName(new)


# -------------------------------------------------------------- Type 2 merge (G7)

def scd2(src: DataFrame, tgt: DataFrame | None, key: str, tracked: list[str], ts_col: str,
         id_col: str, run_ts: dt.datetime, columns: list[str], low_ts: dt.datetime,
         open_end: dt.datetime, start_col: str = "start_dt", end_col: str = "end_dt",
         active_col: str = "is_active", insert_col: str = "insert_dt",
         update_col: str = "update_dt") -> DataFrame:
    """Close and open versions for one load of observations (one newest row per key).

    * no active version: open one starting at the observation (the run time when the
      observation is not after ``low_ts``), with a new id;
    * a tracked column differs (null-safe) and the observation is after the active start:
      the active version ends at the observation and a version with the same id opens;
    * otherwise nothing changes.
    The result is the full new table with ``_action`` ('keep', 'close', 'open', 'insert').
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    low = F.lit(low_ts).cast("timestamp_ntz")
    end = F.lit(open_end).cast("timestamp_ntz")
    attr_cols = [c for c in columns if c not in
                 (id_col, start_col, end_col, active_col, insert_col, update_col)]
    s = src.select(*attr_cols, ts_col)
    if tgt is None:
        tgt_cols = None
        active = None
    else:
        tgt_cols = tgt.select(*columns)
        active = tgt_cols.filter(F.col(active_col)).select(
            F.col(key).alias("_a_key"), F.col(id_col).alias("_a_id"),
            F.col(start_col).alias("_a_start"), *[F.col(c).alias(f"_a_{c}") for c in tracked])
    if active is None:
        j = s.withColumns({"_a_id": F.lit(None).cast("long"),
                           "_a_start": F.lit(None).cast("timestamp_ntz")})
        for c in tracked:
            j = j.withColumn(f"_a_{c}", F.lit(None).cast(s.schema[c].dataType))
        has_active = F.lit(False)
        changed = F.lit(False)
    else:
        j = s.join(active, s[key] == active["_a_key"], "left").drop("_a_key")
        has_active = F.col("_a_id").isNotNull()
        changed = reduce(lambda a, b: a | b,
                         [_differs(F.col(f"_a_{c}"), F.col(c)) for c in tracked])
    obs = F.col(ts_col)
    j = j.withColumn("_kind", F.when(~has_active, "new")
                     .when(changed & (obs > F.col("_a_start")), "changed")
                     .otherwise("same"))
    j = j.filter(F.col("_kind") != "same")
    j = cut_lineage(j)

    new_keys = j.filter(F.col("_kind") == "new")
    start_new = F.when(obs > low, obs).otherwise(ts)
    base = max_id(tgt_cols, id_col) if tgt_cols is not None else 0
    new_rows = assign_ids(new_keys.drop("_a_id"), [key], id_col, base).withColumns({
        start_col: start_new, end_col: end, active_col: F.lit(True),
        insert_col: ts, update_col: ts, ACTION: F.lit("insert")}).select(*columns, ACTION)
    opened = j.filter(F.col("_kind") == "changed").withColumns({
        id_col: F.col("_a_id"), start_col: obs, end_col: end, active_col: F.lit(True),
        insert_col: ts, update_col: ts, ACTION: F.lit("open")}).select(*columns, ACTION)
    if tgt_cols is None:
        return new_rows.unionByName(opened)
    closes = j.filter(F.col("_kind") == "changed").select(
        F.col(key).alias("_c_key"), obs.alias("_c_end"))
    t = tgt_cols.join(closes, (tgt_cols[key] == closes["_c_key"]) & F.col(active_col), "left")
    closing = F.col("_c_end").isNotNull()
    t = t.withColumns({
        end_col: F.when(closing, F.col("_c_end")).otherwise(F.col(end_col)),
        active_col: F.when(closing, F.lit(False)).otherwise(F.col(active_col)),
        update_col: F.when(closing, ts).otherwise(F.col(update_col)),
        ACTION: F.when(closing, "close").otherwise("keep"),
    }).select(*columns, ACTION)
    return t.unionByName(new_rows).unionByName(opened)


# ---------------------------------------------------------- version lookup (G8)

def version_lookup(df: DataFrame, versions: DataFrame, key: str, mode: str = "active",
                   ts_col: str | None = None, start_col: str = "start_dt",
                   end_col: str = "end_dt", active_col: str = "is_active",
                   prefix: str = "_v_") -> DataFrame:
    """Left-join each event to one version of its key.

    ``mode='active'`` takes the active version; ``mode='as_of'`` the version with
    start <= event time < end. Version columns come back prefixed with ``prefix``.
    """
    v = versions.select(*[F.col(c).alias(prefix + c) for c in versions.columns])
    cond = df[key] == v[prefix + key]
    if mode == "active":
        cond = cond & v[prefix + active_col]
    elif mode == "as_of":
        cond = cond & (v[prefix + start_col] <= df[ts_col]) & (df[ts_col] < v[prefix + end_col])
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return df.join(v, cond, "left")


# ------------------------------------------------------- unknown members (N15, W9)

def seed_unknown(df: DataFrame, row: dict, id_col: str) -> DataFrame:
    """Add the unknown member ``row`` unless a row with its id already exists."""
    spark = df.sparkSession
    one = spark.createDataFrame([tuple(row.get(c) for c in df.columns)], df.schema)
    missing = one.join(df.filter(F.col(id_col) == F.lit(row[id_col])).select(id_col).limit(1),
                       id_col, "left_anti")
    return df.unionByName(missing)
