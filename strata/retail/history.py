"""Employee history replay and as-of resolution of sales to employee versions.

Replaying every observation as its own load reduces to "a version opens wherever position
or salary differs from the previous observation of the key". The comparison with the
previous observation is done inside (key, day) windows plus one window over per-day
summaries, so even an employee with a third of all sales never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.merge import assign_ids, survive
from strata.retail import spec

KEY = "employee_src_id"
TS = "observed_ts"


def replay_history(obs: DataFrame, run_ts) -> DataFrame:
    """Employee versions from applying each distinct observation time as its own load."""
    obs = obs.filter(F.col(KEY) != "n.a.-1900-01-01")
    order = [F.col("employee_salary").desc_nulls_last(), F.col("source_table").desc_nulls_last()]
    win = survive(obs, [KEY, TS], order, order_names=["employee_salary", "source_table"])
    low = F.lit(spec.LOW_TS).cast("timestamp_ntz")
    run = F.lit(run_ts).cast("timestamp_ntz")
    # A key whose first observation is not after 1900-01-01 opens at the run time; later
    # observations up to the run time are then at or before the active start and ignored.
    first = win.groupBy(KEY).agg(F.min(TS).alias("_first"))
    win = win.join(first, KEY)
    win = win.filter(~(F.col("_first") <= low) | (F.col(TS) == F.col("_first"))
                     | (F.col(TS) > run))
    win = win.withColumn("_day", F.to_date(TS))
    w_day = Window.partitionBy(KEY, "_day").orderBy(TS)
    win = win.withColumns({
        "_prev_pos": F.lag("employee_position").over(w_day),
        "_prev_sal": F.lag("employee_salary").over(w_day),
        "_first_in_day": F.row_number().over(w_day) == 1,
    })
    days = win.groupBy(KEY, "_day").agg(
        F.max_by(F.struct("employee_position", "employee_salary"), TS).alias("_last"))
    days = days.withColumn("_prev_last",
                           F.lag("_last").over(Window.partitionBy(KEY).orderBy("_day")))
    win = win.join(days.select(KEY, "_day", "_prev_last"), [KEY, "_day"])
    fd = F.col("_first_in_day")
    prev_pos = F.when(fd, F.col("_prev_last.employee_position")).otherwise(F.col("_prev_pos"))
    prev_sal = F.when(fd, F.col("_prev_last.employee_salary")).otherwise(F.col("_prev_sal"))
    has_prev = ~(fd & F.col("_prev_last").isNull())
    change = (~has_prev) | (~prev_pos.eqNullSafe(F.col("employee_position"))) \
        | (~prev_sal.eqNullSafe(F.col("employee_salary")))
    cp = win.filter(change).drop("_prev_pos", "_prev_sal", "_first_in_day", "_prev_last")
    # End of each version: the next change point of the key.
    cp = cp.withColumn("_next", F.lead(TS).over(Window.partitionBy(KEY, "_day").orderBy(TS)))
    cp_days = cp.groupBy(KEY, "_day").agg(F.min(TS).alias("_day_first"))
    cp_days = cp_days.withColumn(
        "_next_day_first", F.lead("_day_first").over(Window.partitionBy(KEY).orderBy("_day")))
    cp = cp.join(cp_days.select(KEY, "_day", "_next_day_first"), [KEY, "_day"])
    nxt = F.coalesce("_next", "_next_day_first")
    start = F.when(F.col(TS) > low, F.col(TS)).otherwise(run)
    versions = cp.select(
        KEY, "employee_name_nk", "employee_position", "employee_salary", "employee_hire_date",
        start.alias("start_dt"),
        F.coalesce(nxt, F.lit(spec.OPEN_END).cast("timestamp_ntz")).alias("end_dt"),
        nxt.isNull().alias("is_active"), "source_system", "source_table",
        run.alias("insert_dt"), run.alias("update_dt"))
    ids = assign_ids(versions.select(KEY).distinct(), [KEY], "employee_id", 0)
    out = versions.join(ids, KEY)
    return out.select("employee_id", KEY, "employee_name_nk", "employee_position",
                      "employee_salary", "employee_hire_date", "start_dt", "end_dt",
                      "is_active", "source_system", "source_table", "insert_dt", "update_dt")


def as_of_versions(lines: DataFrame, versions: DataFrame, key: str, ts: str) -> DataFrame:
    """Left-join each line to the version of its key with start <= ts < end.

    Versions of a key do not overlap, so each version is expanded to the days it covers
    (clamped to the days that hold lines) and lines join on (key, day) plus the interval
    test: a line only meets the versions touching its own day.
    """
    bounds = lines.agg(F.min(F.to_date(ts)).alias("_lo"), F.max(F.to_date(ts)).alias("_hi"))
    v = versions.crossJoin(bounds)
    lo = F.greatest(F.to_date("start_dt"), F.col("_lo"))
    hi = F.least(F.to_date("end_dt"), F.col("_hi"))
    v = v.filter(lo <= hi).withColumn("_day", F.explode(F.sequence(lo, hi)))
    v = v.select(F.col(key).alias("_v_key"), F.col("_day").alias("_v_day"),
                 F.col("start_dt").alias("_v_start"), F.col("end_dt").alias("_v_end"),
                 F.col("employee_position").alias("_v_position"),
                 F.col("employee_salary").alias("_v_salary"))
    lk = lines.withColumn("_day", F.to_date(ts))
    cond = (lk[key] == v["_v_key"]) & (lk["_day"] == v["_v_day"]) \
        & (v["_v_start"] <= lk[ts]) & (lk[ts] < v["_v_end"])
    return lk.join(v, cond, "left").drop("_day", "_v_key", "_v_day")
