"""Operator tests on small rows built here, with expected values stated by hand or by brute force."""

import datetime as dt
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from strata.functions.cleanse import clean_column
from strata.functions.keys import composite_key, utc_time_text
from strata.operators.calendar import calendar_days
from strata.operators import profile
from strata.operators.merge import assign_ids, id_in_ranges, id_ranges, lookup, scd1, scd2, split_repeated, survive
from strata.operators.scope import employee_scope
from strata.sources.feeds import with_row_numbers
from strata.sources.positions import PositionLedger
from strata.sources.store import TableStore, checkpoint_folder

T = dt.datetime


def _one_col(spark, values, mode):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(clean_column("s", mode)).collect()]


def test_text_modes(spark):
    assert _one_col(spark, [" New  York ", "", "  ", None], "token") == \
        ["new__york", "n.a.", "n.a.", "n.a."]
    assert _one_col(spark, [" 00123 "], "trim") == ["00123"]
    assert _one_col(spark, [" CUST-1 "], "lower") == ["cust-1"]
    # Only ASCII spaces are stripped; a tab stays.
    assert _one_col(spark, ["\tA "], "token") == ["\ta"]


def test_dates_and_times(spark):
    assert _one_col(spark, ["05-03-2021", "05/03/2021", " 05-03-2021 "], "date") == \
        [dt.date(2021, 3, 5)] * 3
    assert _one_col(spark, ["2021-03-05", "5-3-2021", "05-03/2021", "31-02-2020"], "date") == \
        [None] * 4
    assert _one_col(spark, ["05/03/2021 14:30"], "timestamp") == [T(2021, 3, 5, 14, 30)]
    assert _one_col(spark, ["05-03-2021", "05-03-2021 14:30:00", "05-03-2021 25:00"],
                    "timestamp") == [None] * 3


def test_numbers(spark):
    assert _one_col(spark, ["-3", "+3", "3.0", "abc"], "signed_int") == [-3, None, None, None]
    assert _one_col(spark, ["-3", "7", "99999999999"], "unsigned_int") == [None, 7, None]
    assert _one_col(spark, ["1.005", "-1.005", ".5", "1e3", "1,000", "123456789.00"], "money") == \
        [Decimal("1.01"), Decimal("-1.01"), None, None, None, None]


def test_keys(spark):
    df = spark.createDataFrame([("a", None, dt.date(2021, 1, 2), T(2021, 1, 2, 3, 4))],
                               "a string, b string, d date, t timestamp_ntz")
    r = df.select(composite_key("a", "b", "d").alias("k"), utc_time_text("t").alias("t"),
                  utc_time_text(F.lit(None).cast("timestamp_ntz")).alias("n")).first()
    assert r.k == "a-n.a.-2021-01-02"
    assert r.t == "2021-01-02 03:04:00+00"
    assert r.n == "1900-01-01 00:00:00"


def test_assign_ids_is_rank_above_base(spark):
    keys = [f"k{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(7)
    out = assign_ids(df, ["k"], "id", 41).orderBy("k").collect()
    assert [r.id for r in out] == list(range(42, 542))
    base = spark.createDataFrame([(10,)], "m long")
    out = assign_ids(df, ["k"], "id", base).agg(F.min("id"), F.max("id")).first()
    assert tuple(out) == (11, 510)


def test_numbered_rows_take_little_space(spark):
    def stored():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    folder = Path(urlparse(checkpoint_folder(spark)).path)
    before = stored()
    df = spark.range(50_000).withColumn("text", F.lit("the same long text " * 10))
    out = assign_ids(df, ["id"], "number")
    assert out.filter("number = id + 1").count() == 50_000
    assert stored() - before < 1_000_000


def test_survive_matches_brute_force_with_hot_key(spark):
    # One key holds most rows; ties on the ordering are broken by the other columns.
    rows = [("hot", i % 13, f"v{i % 7}") for i in range(400)] + [("cold", 1, "z"), ("cold", 1, "a")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    got = {r.k: (r.n, r.v) for r in survive(df, ["k"], [F.col("n").desc_nulls_last()],
                                            order_names=["n"]).collect()}
    want = {}
    for k, n, v in rows:
        cur = want.get(k)
        if cur is None or (-n, v) < (-cur[0], cur[1]):
            want[k] = (n, v)
    assert got == want


def test_survive_shuffles_rows_once(spark):
    df = spark.range(100).selectExpr("id % 7 as k", "id as n")
    plan = survive(df, ["k"], [F.col("n").desc()], order_names=["n"])._jdf.queryExecution().executedPlan().toString()
    # the winner of each task is picked before the only shuffle
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("WindowGroupLimit") == 2


def test_row_numbers_follow_stored_order_per_file(spark, tmp_path):
    # Files interleave in storage; each row's number counts only earlier rows of its file.
    stored = [("f1" if i % 3 else "f2", i) for i in range(100)]
    df = spark.createDataFrame([(f, "p", i // 10, i) for f, i in stored],
                               "file_name string, _path string, _chunk long, _pos long")
    offsets = PositionLedger(TableStore(spark, str(tmp_path)), "positions").offsets(df)
    out = with_row_numbers(df.withColumn("pos", F.col("_pos")), offsets, "n").collect()
    seen = {}
    want = {}
    for f, i in stored:
        seen[f] = seen.get(f, 0) + 1
        want[i] = seen[f]
    assert {r.pos: r.n for r in out} == want


def test_calendar_cases(spark):
    bounds = spark.createDataFrame([(dt.date(2020, 2, 28), dt.date(2021, 1, 3))],
                                   "lo date, hi date")
    days = {r.full_date: r for r in calendar_days(bounds, "lo", "hi").collect()}
    d = days[dt.date(2021, 1, 3)]
    assert (d.date_surr_id, d.day_name, d.week_of_year, d.year_of_date, d.is_weekend) == \
        (20210103, "Sunday", 53, 2021, True)
    leap = days[dt.date(2020, 2, 29)]
    assert leap.is_month_end and not leap.is_quarter_end and leap.month_name == "February"
    assert days[dt.date(2020, 12, 31)].is_year_end and days[dt.date(2020, 10, 1)].is_quarter_start
    assert len(days) == 311


EMP_COLS = ["employee_id", "employee_src_id", "employee_salary", "start_dt", "end_dt",
            "is_active", "insert_dt", "update_dt"]
OPEN = T(9999, 12, 31, 23, 59, 59)
LOW = T(1900, 1, 1)
RUN = T(2024, 7, 1)


def _load(spark, prev, obs):
    src = spark.createDataFrame(obs, "employee_src_id string, employee_salary decimal(10,2), "
                                     "observed_ts timestamp_ntz")
    src = survive(src, ["employee_src_id"], [F.col("observed_ts").desc_nulls_last()],
                  order_names=["observed_ts"])
    out = scd2(src, prev, "employee_src_id", ["employee_salary"], "observed_ts", "employee_id",
               RUN, EMP_COLS, LOW, OPEN)
    return spark.createDataFrame(out.drop("_action").collect(), out.drop("_action").schema)


def test_scd2_successive_loads(spark):
    e = "e-1"
    s1 = _load(spark, None, [(e, Decimal(100), T(2024, 1, 1)), (e, Decimal(110), T(2024, 2, 1))])
    assert [(r.employee_salary, r.start_dt, r.is_active) for r in s1.collect()] == \
        [(Decimal("110.00"), T(2024, 2, 1), True)]
    s2 = _load(spark, s1, [(e, Decimal(100), T(2024, 1, 1)), (e, Decimal(110), T(2024, 2, 1))])
    s3 = _load(spark, s2, [(e, Decimal(110), T(2024, 3, 1))])
    assert s3.count() == 1
    s4 = _load(spark, s3, [(e, Decimal(120), T(2024, 4, 1))])
    v = sorted(s4.collect(), key=lambda r: r.start_dt)
    assert [(r.start_dt, r.end_dt, r.is_active) for r in v] == \
        [(T(2024, 2, 1), T(2024, 4, 1), False), (T(2024, 4, 1), OPEN, True)]
    assert v[0].employee_id == v[1].employee_id
    s5 = _load(spark, s4, [(e, Decimal(999), T(2024, 3, 15))])
    assert s5.count() == 2
    s6 = _load(spark, s5, [(e, None, T(2024, 5, 1))])
    v = sorted(s6.collect(), key=lambda r: r.start_dt)
    assert len(v) == 3 and v[2].employee_salary is None and v[2].is_active
    assert v[1].end_dt == T(2024, 5, 1) and not v[1].is_active


def test_scd2_first_observation_at_low_date_starts_at_run_time(spark):
    s = _load(spark, None, [("e-2", Decimal(1), LOW)])
    assert s.first().start_dt == RUN


def test_scd1_keeps_id_and_moves_update_time_only_on_change(spark):
    cols = ["id", "k", "a", "insert_dt", "update_dt"]
    old = spark.createDataFrame([(1, "x", "p", LOW, LOW), (2, "y", None, LOW, LOW)],
                                "id long, k string, a string, insert_dt timestamp_ntz, "
                                "update_dt timestamp_ntz")
    src = spark.createDataFrame([("x", "p"), ("y", "q"), ("z", "r")], "k string, a string")
    out = {r.k: r for r in scd1(src, old, ["k"], ["a"], "id", RUN, cols).collect()}
    assert (out["x"].id, out["x"].update_dt, out["x"]._action) == (1, LOW, "keep")
    assert (out["y"].id, out["y"].a, out["y"].update_dt, out["y"]._action) == (2, "q", RUN, "update")
    assert (out["z"].id, out["z"]._action) == (3, "insert")


def test_sessions_of_one_position_are_spread_over_tasks(spark):
    versions = spark.createDataFrame([(f"e{i}", "clerk" if i else None) for i in range(3)] * 2,
                                     "employee_src_id string, employee_position string")
    sessions = spark.createDataFrame([(i, "e1", "clerk,clerk") for i in range(40)] + [(40, "e0", ""), (41, "e2", None)],
                                     "scope_id long, own string, positions string")
    seen = employee_scope(versions, sessions, "own", "positions")
    pairs = sorted((r.scope_id, r.employee_src_id) for r in seen.collect())
    assert pairs == [(i, e) for i in range(40) for e in ("e1", "e2")] + [(40, "e0"), (41, "e2")]
    assert seen.filter("scope_id < 40").select(F.spark_partition_id()).distinct().count() > 1


def test_ids_follow_from_keys_by_ranges(spark):
    ids = [(k, k + 5) for k in range(1, 50)] + [(k, k + 9) for k in range(60, 80)]
    members = spark.createDataFrame(ids, "key long, id long")
    gap, none = members.filter("key <> 7"), members.filter("key < 0")
    found = id_ranges({"members": (members, "key", "id"), "gap": (gap, "key", "id"), "none": (none, "key", "id"),
                       "many": (members.selectExpr("key", "2 * key as id"), "key", "id")})
    assert set(found) == {"members", "none"} and found["none"] == []
    keys = spark.createDataFrame([(k,) for k in (None, *range(-1, 90))], "key long")
    rows = keys.select("key", id_in_ranges(F.col("key"), found["members"]).alias("id")).collect()
    assert {r.key: r.id for r in rows} == {k: dict(ids).get(k, -1) for k in (None, *range(-1, 90))}


def test_rows_alone_with_their_key_are_split_off(spark):
    rows = spark.range(3000).selectExpr("cast(if(id < 20, id % 10, id) as string) as key", "id")
    single, repeated = split_repeated(rows, "key")
    assert single.unionByName(repeated).exceptAll(rows).count() == 0 and single.count() + repeated.count() == 3000
    assert repeated.filter("id < 20").count() == 20 and repeated.count() < 100


def test_rows_without_a_key_stay_apart_in_a_lookup(spark):
    rows = spark.createDataFrame([("a", 1), ("n.a.", 2), (None, 3), ("b", 4)], "key string, line int")
    found = lookup(rows, spark.createDataFrame([("a", 7)], "key string, id long"), "key", "key", "id", "found",
                   sentinels=["n.a."], apart=True)
    assert {r.line: r.found for r in found.collect()} == {1: 7, 2: -1, 3: -1, 4: -1}


def test_profiles_expand_no_rows_to_tell_values_apart(spark):
    rows = spark.createDataFrame([("s", "a", "x", None), ("s", "a", "y", None), ("s", "b", "x", "p"), ("s", "b", None, "q"),
                                  ("s", "c", "x", "p")], "channel string, sale string, product string, promotion string")
    grain = profile.grain_signals(rows, "channel", "sale", {"products": "product", "promotions": "promotion", "stores": None})
    assert tuple(grain.first()) == ("s", 3, 2, 1, 1, None)
    assert "Expand" not in grain._jdf.queryExecution().executedPlan().toString()
    assert tuple(profile.multi_valued(rows, "sale", "product").first()) == (3, 1)


def test_top_repeated_counts_values_of_listed_keys_only(spark):
    rows = spark.createDataFrame([("s", "a", "x"), ("s", "a", "y"), ("s", "b", "x"), ("s", "b", None), ("s", "c", "x"),
                                  ("t", "c", None)], "channel string, sale string, product string")
    top = profile.top_repeated(rows, "channel", "sale", {"products": "product"}, 2)
    assert sorted((r.channel, r["rank"], r.sale, r.lines, r.products) for r in top.collect()) == [
        ("s", 1, "a", 2, 2), ("s", 2, "b", 2, 1), ("t", 1, "c", 1, 0)]
