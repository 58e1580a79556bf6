"""End-to-end jobs: ingest the feeds, then load mapping, 3NF, dimensions and the fact.

Storage layout under the warehouse root::

    ingest/raw_<channel>, ingest/clean_<channel>, ingest/file_registry, ingest/batch_run
    <table>/load=<state>/             insert-only tables: each load writes only its new rows
    nf_transactions/load=<state>/txn_month=yyyy-MM/    sale lines, stored by month too
    <state>/<table>/                  tables with updates (Type 1, Type 2): one snapshot per load
    fct_transactions/load=<state>/txn_month=yyyy-MM/   the fact: each load writes the months it built
    etl_log/                          append-only audit of every step

A *state* is the warehouse after one load. ``one`` is a single load of all admitted files;
``b1`` and ``b2`` are the bulk load and the incremental load applied on top of it, and
``replay`` is the incremental load applied once more. Every
step first checks whether its output was already written, so a stopped run resumes where it
stopped and the previous state stays readable until a step succeeds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.merge import ACTION
from strata.retail import clean as clean_mod
from strata.retail import mapping as mp
from strata.retail import normalized as nfm
from strata.retail import spec
from strata.retail import star
from strata.sources import feeds
from strata.sources.positions import PositionLedger
from strata.sources.store import COMPRESSION, TableStore, fingerprint, path_exists, prepare_session, shared_root

CHANNELS = ("offline", "online")
SOURCE_TABLES = ["offline_feed", "online_feed", "employee_updates", "file_registry",
                 "access_scopes"]

MAPPING_TABLES = ["mapping_customers", "mapping_stores", "mapping_products",
                  "mapping_promotions", "mapping_deliveries", "mapping_engagements",
                  "mapping_employees", "mapping_transactions"]
NF_TABLES = ["nf_states", "nf_cities", "nf_addresses", "nf_product_categories",
             "nf_promotion_types", "nf_shipping_partners", "nf_customers", "nf_stores",
             "nf_products", "nf_promotions", "nf_deliveries", "nf_engagements",
             "nf_employees_scd", "nf_transactions"]
DIM_TABLES = ["dim_customers", "dim_stores", "dim_products", "dim_promotions",
              "dim_deliveries", "dim_engagements", "dim_employees_scd", "dim_dates"]
SALES = "nf_transactions"
FACT = "fct_transactions"
ALL_TABLES = MAPPING_TABLES + NF_TABLES + DIM_TABLES + [FACT]

# Tables with updates keep a snapshot per load; all others only ever gain rows.
SNAPSHOT_TABLES = {"nf_customers", "nf_products", "nf_employees_scd", "dim_customers",
                   "dim_products", "dim_employees_scd"}

STATE_CHAIN = {"one": ["one"], "b1": ["b1"], "b2": ["b1", "b2"], "replay": ["b1", "b2", "replay"]}
STATE_BATCH = {"one": None, "b1": 1, "b2": 2, "replay": 2}

# What a later load reads to find rows to add or change. A table is carried over from the load
# before, without reading or writing it, if none of these has anything new.
INPUTS = {
    **dict.fromkeys(MAPPING_TABLES, CHANNELS), "mapping_stores": ["offline"], "mapping_engagements": ["online"],
    "mapping_employees": ["offline", "employee_updates"],
    **dict.fromkeys(["nf_states", "nf_cities", "nf_addresses"], ["mapping_customers", "mapping_stores"]),
    "nf_product_categories": ["mapping_products"], "nf_promotion_types": ["mapping_promotions"],
    "nf_shipping_partners": ["mapping_deliveries"], "nf_customers": ["mapping_customers", "nf_addresses"],
    "nf_stores": ["mapping_stores"], "nf_products": ["mapping_products", "nf_product_categories"],
    "nf_promotions": ["mapping_promotions"], "nf_deliveries": ["mapping_deliveries"],
    "nf_engagements": ["mapping_engagements"], "nf_employees_scd": ["mapping_employees"],
    "nf_transactions": ["mapping_transactions"],
    "dim_customers": ["nf_customers", "nf_addresses", "nf_cities", "nf_states"], "dim_stores": ["nf_stores"],
    "dim_products": ["nf_products", "nf_product_categories"], "dim_promotions": ["nf_promotions"],
    "dim_deliveries": ["nf_deliveries"], "dim_engagements": ["nf_engagements"],
    "dim_employees_scd": ["nf_employees_scd"], "dim_dates": ["nf_transactions"], FACT: ["nf_transactions"]}
# Further tables that a step reads, to look up ids in them.
LOOKED_UP = {"nf_cities": ["nf_states"], "nf_addresses": ["nf_cities"], "nf_stores": ["nf_addresses"],
             "nf_promotions": ["nf_promotion_types"], "nf_deliveries": ["nf_shipping_partners"],
             SALES: [t for t in NF_TABLES if t != SALES], FACT: DIM_TABLES}
ACTIONS = ("insert", "update", "close", "open", "keep")
# Part of the warehouse folder name: a change in table layout or load rules starts afresh.
LAYOUT_VERSION = "w6"


# Steps of a load that run at a time. Most are small, and their jobs fill a cluster only together.
STEPS_AT_A_TIME = 8


def needed(table: str) -> set[str]:
    """A warehouse table and all those that it is built from."""
    upstream = [t for t in [*INPUTS[table], *LOOKED_UP.get(table, [])] if t in INPUTS]
    return {table}.union(*map(needed, upstream))


class Results(dict):
    """Results by name of calls that may still run; reading one waits for it."""

    def __getitem__(self, name: str):
        return super().__getitem__(name).result()


def run_together(calls: dict[str, Callable[[Results], object]]) -> dict:
    """Run calls side by side; each may read the results of those before it."""
    results = Results()
    with ThreadPoolExecutor(STEPS_AT_A_TIME) as pool:
        for name, call in calls.items():
            results[name] = pool.submit(call, results)
    return {name: results[name] for name in calls}


class Warehouse:
    """The retail warehouse built from one folder of source tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None,
                 run_ts: dt.datetime = spec.DEFAULT_RUN_TS):
        prepare_session(spark)
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.run_ts = run_ts
        if root is None:
            key = fingerprint(spark, [self.source_path(t) for t in SOURCE_TABLES])
            root = shared_root(spark, "strata-warehouse", f"{LAYOUT_VERSION}-{key}")
        self.store = TableStore(spark, root)
        self._tables: dict[tuple[str, str], DataFrame] = {}
        self._log_entries: dict[tuple[str, str], int] | None = None

    # ------------------------------------------------------------------ sources

    def source_path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def source(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.source_path(name))

    def feed(self, channel: str) -> DataFrame:
        return feeds.read_feed_table(self.spark, self.source_path(f"{channel}_feed"),
                                     spec.FEED_COLUMNS[channel])

    def positions(self, channel: str) -> PositionLedger:
        """Where the rows of delivered files stand; the batch and stream loads share it."""
        return PositionLedger(self.store, f"positions/{channel}")

    def offsets(self, channel: str) -> DataFrame:
        return self.positions(channel).offsets(self.feed(channel))

    def feed_files(self) -> DataFrame:
        parts = [feeds.feed_files(self.feed(ch), ch) for ch in CHANNELS]
        return parts[0].unionByName(parts[1])

    def intake(self, registry: DataFrame | None = None) -> DataFrame:
        """Delivered files with row counts and whether each may load."""
        reg = registry if registry is not None else self.source("file_registry")
        return feeds.file_intake(self.feed_files(), reg)

    # ------------------------------------------------------------------- ingest

    def intake_table(self) -> DataFrame:
        """The intake decision of this delivery, written once (one row per file)."""
        return self.store.materialize("ingest/intake", self.intake)

    def admitted(self, channel: str, batch: int | None = None) -> DataFrame:
        files = self.intake_table().filter(F.col("admitted") & (F.col("source_system") == channel))
        if batch is not None:
            frag = [f for f, b, _t in spec.BATCH_OF_FILE if b == batch][0]
            files = files.filter(F.col("file_name").contains(frag))
        return files

    def raw_rows(self, channel: str, batch: int | None = None) -> DataFrame:
        return feeds.raw_rows(self.feed(channel), self.admitted(channel, batch),
                              spec.FEED_COLUMNS[channel], self.run_ts, spec.BATCH_OF_FILE, self.offsets(channel))

    def raw(self, channel: str) -> DataFrame:
        return self.store.materialize(f"ingest/raw_{channel}", lambda: self.raw_rows(channel))

    def clean(self, channel: str) -> DataFrame:
        """The clean rows of a channel. Where its raw rows are not stored, they are cleaned as they are read."""
        def build():
            landed = self.store.is_written(f"ingest/raw_{channel}")
            return clean_mod.clean_rows(self.raw(channel) if landed else self.raw_rows(channel), channel)
        return self.store.materialize(f"ingest/clean_{channel}", build)

    def raw_truncated(self, channel: str) -> DataFrame:
        """Raw table after loading batch 1, then batch 2 with truncation.

        Each load has its own snapshot, so a stop between the two cannot pass for the end.
        """
        for batch in (1, 2):
            raw = self.store.materialize(f"ingest_truncate/raw_{channel}/batch={batch}",
                                         lambda batch=batch: self.raw_rows(channel, batch))
        return raw

    def ingest(self) -> DataFrame:
        """Land both feeds, register every admitted file and record the batch run.

        Files are registered as IN_PROGRESS before their rows are read. The outcomes are
        written last: they mark the run as complete, so a stop anywhere before repeats the rest.
        """
        if not self.store.is_written("ingest/file_outcomes"):
            start = dt.datetime.now()
            files = self.admitted(CHANNELS[0]).unionByName(self.admitted(CHANNELS[1]))
            _, lt = feeds.batch_of_file("file_name", spec.BATCH_OF_FILE)
            files = files.select("source_system", "file_name", lt.alias("load_type"),
                                 F.col("rows").alias("rows_read"))
            self._register(files.withColumns({"rows_loaded": F.lit(0).cast("long"), "file_hash": F.lit(None).cast("string"),
                                              "status": F.lit("IN_PROGRESS")}))
            run_together({ch: lambda _, ch=ch: self.raw(ch) for ch in CHANNELS})
            run_together({ch: lambda _, ch=ch: self.clean(ch) for ch in CHANNELS}
                         | {"hashes": lambda _: self.file_hashes()})
            loaded = [self.clean(ch).groupBy(F.col("source_file_name").alias("file_name"))
                      .agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .withColumn("source_system", F.lit(ch)) for ch in CHANNELS]
            outcomes = self.store.materialize("ingest/file_counts", lambda: files.join(
                loaded[0].unionByName(loaded[1]), ["source_system", "file_name"], "left").select(
                    "source_system", "file_name", "load_type", "rows_read",
                    F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
                    F.lit("DONE").alias("status")).join(self.file_hashes(), ["source_system", "file_name"], "left"))
            self._register(outcomes)
            self._record_batch(outcomes, start)
            self.store.write("ingest/file_outcomes", outcomes.drop("file_hash"))
        return self.store.read("ingest/file_outcomes")

    def file_hashes(self) -> DataFrame:
        """The content hash of every file that was loaded."""
        return self.store.materialize("ingest/file_hashes", lambda: reduce(DataFrame.unionByName, [
            self.raw(ch).groupBy(F.lit(ch).alias("source_system"), F.col("source_file_name").alias("file_name"))
            .agg(feeds.content_hash(spec.FEED_COLUMNS[ch]).alias("file_hash")) for ch in CHANNELS]))

    def _register(self, outcomes: DataFrame) -> None:
        """Write the file registry: the delivered one, with these files as they stand now."""
        reg = self.source("file_registry")
        ts = F.lit(self.run_ts).cast("timestamp_ntz")
        base = reg.agg(F.coalesce(F.max("file_id"), F.lit(0)).alias("_base"))
        new = outcomes.crossJoin(base).select(
            # One row per admitted file, so a single ordered window is small.
            (F.col("_base") + F.row_number().over(
                Window.orderBy("source_system", "file_name"))).cast("long").alias("file_id"),
            "source_system", "file_name",
            F.concat(F.lit("/landing/"), F.col("source_system"), F.lit("/"),
                     F.col("file_name")).alias("file_path"),
            F.lit(None).cast("date").alias("file_period"),
            "file_hash", "status", ts.alias("arrival_ts"),
            F.when(F.col("status") == "DONE", ts).alias("processed_ts"),
            F.lit(1).cast("long").alias("batch_id"), "rows_read", "rows_loaded",
            F.lit(None).cast("string").alias("error_message"))
        kept = reg.join(outcomes.select("source_system", "file_name"),
                        ["source_system", "file_name"], "left_anti")
        self.store.write("ingest/file_registry", kept.unionByName(new, allowMissingColumns=True))

    def _record_batch(self, outcomes: DataFrame, start: dt.datetime) -> None:
        row = outcomes.agg(F.count(F.lit(1)).alias("file_count"),
                           F.sum("rows_read").alias("total_rows_read"),
                           F.sum("rows_loaded").alias("total_rows_loaded"))
        self.store.write("ingest/batch_run", row.select(
            F.lit(1).cast("long").alias("batch_id"),
            F.lit("ingest_feeds").alias("pipeline_name"),
            F.lit("MANUAL").alias("trigger_type"), F.lit("SUCCESS").alias("status"),
            F.lit(start).cast("timestamp_ntz").alias("start_ts"),
            F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("end_ts"),
            F.col("file_count").cast("int"), "total_rows_read", "total_rows_loaded"))

    def chain(self, state: str) -> list[str]:
        """The loads that make up a state, first to last."""
        return STATE_CHAIN[state]

    def batch(self, state: str) -> int | None:
        """The number of a load's batch; None if it loads all batches."""
        return STATE_BATCH[state]

    def sources(self, state: str) -> set[str]:
        """The channels and feeds that a load brings rows of."""
        return {*CHANNELS, "employee_updates"}

    def clean_input(self, state: str, channels: Collection[str] = CHANNELS) -> dict[str, DataFrame]:
        """The clean rows of these channels that a state's load reads."""
        batch = self.batch(state)
        out = {}
        for ch in channels:
            df = self.clean(ch)
            out[ch] = df if batch is None else df.filter(F.col("batch_id") == batch)
        return out

    def employee_updates(self, state: str) -> DataFrame | None:
        return None if state == "b1" else self.source("employee_updates")

    # ------------------------------------------------------------- table access

    def _snapshot_name(self, state: str, table: str) -> str:
        return f"{state}/{table}"

    def _increment_name(self, state: str, table: str) -> str:
        return f"{table}/load={state}"

    def is_written(self, state: str, table: str) -> bool:
        if table == FACT:
            return self.store.is_written(self._fact_months_name(state))
        if table in SNAPSHOT_TABLES:
            return self.store.is_written(self._snapshot_name(state, table))
        return self.store.is_written(self._increment_name(state, table))

    def table(self, state: str, table: str) -> DataFrame:
        """A warehouse table as it stands after ``state``."""
        if table == FACT:
            return self._fact_table(state)
        key = (state, table)
        if key not in self._tables:
            if table in SNAPSHOT_TABLES:
                # a load that changed nothing left the snapshot of an earlier one in place
                written = next(s for s in reversed(self.chain(state)) if self.is_written(s, table))
                df = self.store.read(self._snapshot_name(written, table))
            else:
                df = self._increments(table).filter(F.col("load").isin(self.chain(state))).drop("load")
            self._tables[key] = df.drop(ACTION)
        return self._tables[key]

    def _increments(self, table: str) -> DataFrame:
        """What all loads added to an insert-only table; ``load`` names the load."""
        reader = self.spark.read
        if table == SALES:  # a load without sales leaves no file to take the columns from
            reader = reader.schema(f"{nfm.TRANSACTION_SCHEMA}, {ACTION} string, load string, txn_month string")
        return reader.parquet(self.store.path(table))

    def added(self, state: str, table: str) -> DataFrame:
        """The rows that one load added to an insert-only table."""
        return self._increments(table).filter(F.col("load") == state).drop("load", ACTION)

    def _fact_months_name(self, state: str) -> str:
        return f"{FACT}_months/load={state}"

    def _fact_table(self, state: str) -> DataFrame:
        """Each month's lines as the latest load that built the month wrote them."""
        chain = self.chain(state)
        if len(chain) == 1:
            df = self.store.read(self._increment_name(state, FACT))
            return df.select(*star.FACT_COLUMNS)
        current, rebuilt = F.lit(False), []
        for load in reversed([s for s in chain if self.is_written(s, FACT)]):
            current |= (F.col("load") == load) & ~F.col("txn_month").isin(rebuilt)
            # month names only, as many as the calendar has
            rebuilt += [r[0] for r in self.store.read(self._fact_months_name(load))
                        .select("txn_month").collect()]
        return self.store.read(FACT).filter(current).select(*star.FACT_COLUMNS)

    def _write(self, state: str, table: str, df: DataFrame) -> dict:
        """Write one step's result and return its change counts.

        The counts are collected as metrics of the write itself (``observe``), so no
        second pass over the table is needed.
        """
        if table not in SNAPSHOT_TABLES:
            df = df.filter(F.col(ACTION) == "insert")
        obs = Observation(f"{state}_{table}")
        df = df.observe(obs, *[F.count_if(F.col(ACTION) == a).alias(a) for a in ACTIONS])
        if table in SNAPSHOT_TABLES:
            self.store.write(self._snapshot_name(state, table), df)
        elif table == SALES:
            self.store.write(self._increment_name(state, table), df.hint("rebalance", "txn_month"),
                             partition_by=["txn_month"])
        else:
            self.store.write(self._increment_name(state, table), df)
        return {a: n for a, n in obs.get.items() if n}

    def _log(self, state: str, table: str, counts: dict | None, error: str | None = None):
        ins = counts.get("insert", 0) + counts.get("open", 0) if counts else 0
        upd = counts.get("update", 0) if counts else 0
        cls = counts.get("close", 0) if counts else 0
        status = "FAILED" if error else ("SUCCESS" if ins + upd + cls > 0 else "NO_CHANGE")
        row = [(state, self.batch(state), table, ins, upd, cls, status, error,
                dt.datetime.now())]
        schema = ("state string, batch_id bigint, table_name string, inserted_rows bigint, "
                  "updated_rows bigint, closed_rows bigint, status string, error_message string, "
                  "log_ts timestamp_ntz")
        self.store.write(f"etl_log/step={state}-{table}", self.spark.createDataFrame(row, schema).coalesce(1), mode="append")
        if not error:
            self._logged()[state, table] = ins + upd + cls

    def carried(self, state: str, table: str) -> bool:
        """Whether a load leaves a table as the load before did, as nothing that it reads changed."""
        if len(self.chain(state)) == 1:
            return False
        sources = self.sources(state)
        return not any(name in sources if table in MAPPING_TABLES else self._logged().get((state, name), 1)
                       for name in INPUTS[table])

    def step(self, state: str, table: str, build) -> DataFrame:
        """Run one load step unless its output is already written; log its outcome."""
        if (state, table) in self._tables:
            return self._tables[(state, table)]
        logged, written = (state, table) in self._logged(), self.is_written(state, table)
        if not written and not logged:
            try:
                counts = {} if self.carried(state, table) else self._write(state, table, build())
            except Exception as exc:
                self._log(state, table, None, error=str(exc))
                raise
            self._log(state, table, counts)
        elif not logged:
            # the run stopped after the table was written and before its log entry
            self._log(state, table, self._stored_counts(state, table).first().asDict())
        return self.table(state, table)

    def _logged(self) -> dict[tuple[str, str], int]:
        """The steps with a log entry of success, and how many rows each changed."""
        if self._log_entries is None:
            found = path_exists(self.spark, self.store.path("etl_log"))
            self._log_entries = {(r.state, r.table_name): r.inserted_rows + r.updated_rows + r.closed_rows
                                 for r in self.audit_log().filter("status <> 'FAILED'").collect()} if found else {}
        return self._log_entries

    def _stored_counts(self, state: str, table: str) -> DataFrame:
        """One row with the changes of a load to a table, counted from what it wrote."""
        if not self.is_written(state, table):
            return self.spark.range(1).select(*[F.lit(0).cast("long").alias(a) for a in ACTIONS])
        if table == FACT:
            months = self.store.read(self._fact_months_name(state))
            return months.agg(F.coalesce(F.sum(F.greatest(F.col("rows") - F.col("rows_before"), F.lit(0))),
                                         F.lit(0)).alias("insert"),
                              *[F.lit(0).cast("long").alias(a) for a in ACTIONS[1:]])
        changes = self.store.read(self._snapshot_name(state, table)) if table in SNAPSHOT_TABLES \
            else self._increments(table).filter(F.col("load") == state)
        return changes.agg(
            *[F.count_if(F.col(ACTION) == a).alias(a) for a in ACTIONS])

    def audit_log(self) -> DataFrame:
        return self.store.read("etl_log").drop("step")

    # ------------------------------------------------------------------- loads

    def _prev(self, state: str, table: str) -> DataFrame | None:
        """The table as the previous load left it (None before the first load)."""
        chain = self.chain(state)
        if len(chain) == 1:
            return None
        prev_state = chain[-2]
        if (prev_state, table) not in self._tables:
            self.ensure(prev_state, table)
        return self.table(prev_state, table)

    def ensure(self, state: str, table: str) -> None:
        """Make sure one table of a state is written, running only the steps it needs."""
        if table in MAPPING_TABLES:
            self.mapping(state, only={table})
        elif table in NF_TABLES:
            self.normalized(state, only=needed(table))
        elif table in DIM_TABLES:
            self.dimensions(state, only=needed(table))
        else:
            self.fact(state)

    def mapping(self, state: str, only: Collection[str] = MAPPING_TABLES) -> dict[str, DataFrame]:
        # a channel that none of these tables reads need not be landed for them
        clean = self.clean_input(state, [ch for ch in CHANNELS if any(ch in INPUTS[t] for t in MAPPING_TABLES if t in only)])
        builders = {
            "mapping_customers": lambda: mp.map_customers(clean, self.run_ts),
            "mapping_stores": lambda: mp.map_stores(clean, self.run_ts),
            "mapping_products": lambda: mp.map_products(clean, self.run_ts),
            "mapping_promotions": lambda: mp.map_promotions(clean, self.run_ts),
            "mapping_deliveries": lambda: mp.map_deliveries(clean, self.run_ts),
            "mapping_engagements": lambda: mp.map_engagements(clean, self.run_ts),
            "mapping_employees": lambda: mp.map_employees(
                clean, self.employee_updates(state), self.run_ts),
            "mapping_transactions": lambda: mp.map_transactions(clean, self.run_ts),
        }
        def load(name: str, _results: Results) -> DataFrame:
            guard, null_safe = mp.GUARDS[name]

            def build():
                new = mp.append_new(builders[name](), self._prev(state, name), guard, null_safe)
                return new.withColumn(ACTION, F.lit("insert"))
            return self.step(state, name, build)

        self._logged()
        return run_together({name: partial(load, name) for name in MAPPING_TABLES if name in only})

    def employee_increment(self, state: str) -> DataFrame:
        """The employee observations one load added to the mapping table."""
        self.mapping(state, only={"mapping_employees"})
        return self.added(state, "mapping_employees")

    def _finish_before(self, state: str, layer: Callable[..., dict], only: Collection[str]) -> None:
        """Complete these tables of the previous load, which the steps of this one continue."""
        if len(self.chain(state)) > 1:
            layer(self.chain(state)[-2], only)

    def normalized(self, state: str, only: Collection[str] = ALL_TABLES) -> dict[str, DataFrame]:
        self._finish_before(state, self.normalized, only)
        m, ts = self.mapping(state, only), self.run_ts
        loaders = {
            "nf_states": lambda nf, prev: nfm.load_states(m, prev, ts),
            "nf_employees_scd": lambda nf, prev: self._employee_history(state),
            "nf_engagements": lambda nf, prev: nfm.load_engagements(m, prev, ts),
            "nf_product_categories": lambda nf, prev: nfm.load_product_categories(m, prev, ts),
            "nf_promotion_types": lambda nf, prev: nfm.load_promotion_types(m, prev, ts),
            "nf_shipping_partners": lambda nf, prev: nfm.load_shipping_partners(m, prev, ts),
            "nf_cities": lambda nf, prev: nfm.load_cities(m, nf["nf_states"], prev, ts),
            "nf_products": lambda nf, prev: nfm.load_products(m, nf["nf_product_categories"], prev, ts),
            "nf_promotions": lambda nf, prev: nfm.load_promotions(m, nf["nf_promotion_types"], prev, ts),
            "nf_deliveries": lambda nf, prev: nfm.load_deliveries(m, nf["nf_shipping_partners"], prev, ts),
            "nf_addresses": lambda nf, prev: nfm.load_addresses(m, nf["nf_cities"], prev, ts),
            "nf_customers": lambda nf, prev: nfm.load_customers(m, nf["nf_addresses"], prev, ts),
            "nf_stores": lambda nf, prev: nfm.load_stores(m, nf["nf_addresses"], prev, ts),
            SALES: lambda nf, prev: nfm.load_transactions(self.added(state, "mapping_transactions"), nf, ts),
        }
        return self._layer(state, {name: load for name, load in loaders.items() if name in only})

    def _layer(self, state: str, loaders: dict[str, Callable]) -> dict[str, DataFrame]:
        """Run the steps of a layer, each as soon as the tables that it reads are written."""
        def load(name: str, results: Results) -> DataFrame:
            for upstream in INPUTS[name]:
                if upstream in loaders:
                    results[upstream]
            return self.step(state, name, lambda: loaders[name](results, self._prev(state, name)))

        return run_together({name: partial(load, name) for name in loaders})

    def _employee_history(self, state: str) -> DataFrame:
        """Type 2 history. The single load ``one`` applies the bulk observations first and
        then those the increment adds, so it equals the bulk-then-increment history."""
        if state == "one":
            first = nfm.load_employees(self.employee_increment("b1"), None, self.run_ts)
            first = self._cut(first.drop(ACTION), "one/_work_employees_bulk")
            both = nfm.load_employees(self.employee_increment("b2"), first, self.run_ts)
            return both.withColumn(ACTION, F.lit("insert"))
        return nfm.load_employees(self.employee_increment(state),
                                  self._prev(state, "nf_employees_scd"), self.run_ts)

    def _cut(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.materialize(name, lambda: df)

    def dimensions(self, state: str, only: Collection[str] = ALL_TABLES) -> dict[str, DataFrame]:
        self._finish_before(state, self.dimensions, only)
        nf, ts = self.normalized(state, only), self.run_ts
        loaders = {
            "dim_customers": star.load_dim_customers, "dim_stores": star.load_dim_stores,
            "dim_products": star.load_dim_products, "dim_promotions": star.load_dim_promotions,
            "dim_deliveries": star.load_dim_deliveries,
            "dim_engagements": star.load_dim_engagements,
            "dim_employees_scd": star.load_dim_employees,
            "dim_dates": lambda nf, prev, ts: star.load_dim_dates(nf["nf_transactions"], prev, ts),
        }
        return self._layer(state, {name: lambda _, prev, fn=fn: fn(nf, prev, ts)
                                   for name, fn in loaders.items() if name in only})

    def new_months(self, state: str) -> DataFrame:
        """Months holding a 3NF line inserted by this load."""
        return self.added(state, SALES).groupBy("txn_month").agg(F.count(F.lit(1)).alias("new_rows"))

    def fact(self, state: str) -> DataFrame:
        """Build (first load) or rebuild the touched months (later loads) of the fact.

        A load writes its months beside those of earlier loads. They count from the moment
        the list of its months is written, so the previous fact stays readable until then.
        """
        chain = self.chain(state)
        if len(chain) > 1:
            self.fact(chain[-2])
        dims = self.dimensions(state)
        nf = self.normalized(state)
        if (state, FACT) in self._logged():
            return self.table(state, FACT)
        if not self.is_written(state, FACT) and not self.carried(state, FACT):
            path = self.store.path(self._increment_name(state, FACT))
            try:
                chosen = None if len(chain) == 1 else self.new_months(state).select("txn_month")
                rows = star.fact_rows(nf, dims, self.run_ts, None if chosen is None else month_names(chosen))
                write_months(rows, path)
                self.store.write(self._fact_months_name(state), self._month_counts(state, rows, chosen))
            except Exception as exc:
                self._log(state, FACT, None, error=str(exc))
                raise
        self._log(state, FACT, self._stored_counts(state, FACT).first().asDict())
        return self.table(state, FACT)

    def _month_counts(self, state: str, rows: DataFrame, chosen: DataFrame | None) -> DataFrame:
        """Lines of each month that a load built, and before it; a cleared month has none."""
        def count(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("txn_month").agg(F.count(F.lit(1)).alias(name))

        path = self.store.path(self._increment_name(state, FACT))
        written = count(self.spark.read.schema(rows.schema).parquet(path), "rows")
        if chosen is None:
            return written.withColumn("rows_before", F.lit(0).cast("long"))
        before = count(self.table(self.chain(state)[-2], FACT), "rows_before")
        return chosen.distinct().join(written, "txn_month", "left").join(before, "txn_month", "left") \
                     .fillna(0, ["rows", "rows_before"])

    def load(self, state: str) -> None:
        """Run every layer of one load (and the loads before it)."""
        self.fact(state)

    # ------------------------------------------------------------------ reports

    def table_rows(self, state: str) -> DataFrame:
        """Row count of every written table of a state."""
        self.load(state)
        parts = [self.table(state, t).select(F.lit(t).alias("table_name"))
                 .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
                 for t in ALL_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def change_counts(self, state: str) -> DataFrame:
        """Inserted, updated and closed rows of each table in one load.

        They are counted from what the load stored, so they are right after any restart.
        """
        self.load(state)
        parts = [self._stored_counts(state, t).select(
            F.lit(self.batch(state)).cast("long").alias("batch_id"), F.lit(t).alias("table_name"),
            (F.col("insert") + F.col("open")).alias("inserted_rows"),
            F.col("update").alias("updated_rows"), F.col("close").alias("closed_rows"))
            for t in ALL_TABLES]
        return reduce(DataFrame.unionByName, parts)


def write_months(rows: DataFrame, path: str) -> None:
    """Write fact rows by month, replacing only the months that have rows.

    Each task writes a file per month that it has, so rows should lie by month.
    """
    rows.write.partitionBy("txn_month").option("compression", COMPRESSION) \
        .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def month_names(rows: DataFrame) -> list[str]:
    """The months that rows lie in: as many as the calendar has."""
    return sorted(r[0] for r in rows.select("txn_month").distinct().collect() if r[0])


def replace_months(rows: DataFrame, path: str, months: list[str]) -> None:
    """Replace the chosen months of a stored fact; one without rows is cleared."""
    found = Observation()
    write_months(rows.observe(found, *[F.count_if(F.col("txn_month") == m).alias(m) for m in months]), path)
    clear_months(rows.sparkSession, rows.schema, path, [m for m in months if not found.get[m]])


def clear_months(spark: SparkSession, schema: StructType, path: str, months: list[str]) -> None:
    """Leave no rows in these months of a stored fact."""
    empty = spark.createDataFrame([], schema).drop("txn_month")
    for month in months:
        empty.write.mode("overwrite").parquet(f"{path}/txn_month={month}")
