"""Employee history replay and as-of lookups against brute-force versions."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.retail import normalized as nfm
from strata.retail.history import as_of_versions, replay_history

T = dt.datetime
RUN = T(2024, 7, 1)
SCHEMA = ("employee_src_id string, employee_name_nk string, employee_position string, "
          "employee_salary decimal(10,2), employee_hire_date date, observed_ts timestamp_ntz, "
          "source_system string, source_table string, insert_dt timestamp_ntz")


def _observations():
    # Made-up employees: several changes per day, repeated values, NULL salary, a
    # 1900-01-01 observation, and equal times with different salaries.
    rnd = random.Random(7)
    rows = []
    for e in range(4):
        key = f"emp_{e}-2020-01-0{e + 1}"
        for _ in range(40):
            day = rnd.randrange(0, 6)
            ts = T(2022, 1, 1 + day, rnd.randrange(0, 3), rnd.choice([0, 30]))
            pos = rnd.choice(["cashier", "manager"])
            sal = rnd.choice([Decimal("100.00"), Decimal("110.00"), None])
            rows.append((key, f"emp_{e}", pos, sal, dt.date(2020, 1, e + 1), ts,
                         "sl_offline_retail", rnd.choice(["src_a", "src_b"]), RUN))
    rows.append(("emp_9-2020-01-09", "emp_9", "cashier", Decimal("5.00"), dt.date(2020, 1, 9),
                 T(1900, 1, 1), "sl_offline_retail", "src_a", RUN))
    rows.append(("emp_9-2020-01-09", "emp_9", "manager", Decimal("6.00"), dt.date(2020, 1, 9),
                 T(2022, 3, 1), "sl_offline_retail", "src_a", RUN))
    rows.append(("emp_9-2020-01-09", "emp_9", "manager", Decimal("7.00"), dt.date(2020, 1, 9),
                 T(2025, 3, 1), "sl_offline_retail", "src_a", RUN))
    return rows


def _sequential(spark, obs):
    """Apply one load per distinct observation time, in order, with the Type 2 loader."""
    state = None
    for ts in sorted({r[5] for r in obs}):
        load = spark.createDataFrame([r for r in obs if r[5] == ts], SCHEMA)
        out = nfm.load_employees(load, state, RUN).drop("_action")
        state = spark.createDataFrame(out.collect(), out.schema)
    return state.filter(F.col("employee_id") != -1)


def test_replay_equals_one_load_per_time(spark):
    obs = _observations()
    want = _sequential(spark, obs)
    got = replay_history(spark.createDataFrame(obs, SCHEMA), RUN)
    cols = ["employee_src_id", "employee_position", "employee_salary", "start_dt", "end_dt",
            "is_active", "source_table"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)
    ids = got.groupBy("employee_src_id").agg(F.count_distinct("employee_id").alias("n"))
    assert ids.filter("n != 1").count() == 0


def test_as_of_matches_brute_force(spark):
    versions = spark.createDataFrame([
        ("a", "x", Decimal(1), T(2022, 1, 1), T(2022, 1, 5, 12)),
        ("a", "y", Decimal(2), T(2022, 1, 5, 12), T(9999, 12, 31, 23, 59, 59)),
        ("b", "z", Decimal(3), T(2022, 1, 3), T(2022, 1, 4)),
    ], "employee_src_id string, employee_position string, employee_salary decimal(10,2), "
       "start_dt timestamp_ntz, end_dt timestamp_ntz")
    lines = [(f"r{i}", k, T(2022, 1, 1) + dt.timedelta(hours=7 * i))
             for i in range(30) for k in ("a", "b", "c")]
    ldf = spark.createDataFrame(lines, "row_sig string, employee_src_id string, "
                                       "transaction_dt timestamp_ntz")
    got = {(r.row_sig, r.employee_src_id): r._v_position
           for r in as_of_versions(ldf, versions, "employee_src_id", "transaction_dt").collect()}
    vs = versions.collect()
    for sig, k, t in lines:
        match = [v.employee_position for v in vs
                 if v.employee_src_id == k and v.start_dt <= t < v.end_dt]
        assert got[(sig, k)] == (match[0] if match else None)
    assert len(got) == len(lines)
