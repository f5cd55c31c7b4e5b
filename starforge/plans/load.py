"""The whole assignments load as one run, published atomically.

One run writes both layers, the integration layer (error tables, staged
feeds, dimensions with unknown members, manager mapping, integration fact)
and the data mart (narrow fact, pruned dimensions, amount reconciliation),
into a folder of its own. Only when every table is written does a single
pointer swap make the run the published one, so readers of either layer see
the previous complete run or this one, never a mix, and a stopped run leaves
nothing visible. A rerun starts again from the landing tables.

Row counts, and the amounts of each source, are gathered while the tables are
written (``DataFrame.observe``), so no table is read again just to count or
reconcile it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators import audit
from starforge.operators.dimensions import NATURAL_KEYS, member_changes, ordered
from starforge.operators.keysets import shared
from starforge.operators.mart import DIMENSION_KEYS, Mart, prune, publish_fact, used_keys
from starforge.operators.repair import repair_from_description, repair_from_length
from starforge.plans.assignments import DWH, INTEGRATION, LANDING, AssignmentsWarehouse, landing_amounts, read_delivery
from starforge.session import apply_job_conf, new_run_dir, work_dir
from starforge.sources.landing import FEED_A, FEED_B, SOURCE_A, SOURCE_B, read_landing, table_path
from starforge.sources.tables import POINTER, delete_folder, folder_exists, publish_pointer, published_run, write_table, write_text_file

# Integration-layer table names of the load steps.
FACT = "fact_assignments"
RECORDS = "load_records"
SOURCES = (SOURCE_A, SOURCE_B)
STEP_TABLES = {"staged": "staged_feeds", "manager_mapping": "manager_mapping", "fact": FACT,
               **{name: name for name in DIMENSION_KEYS}}


class LoadStopped(RuntimeError):
    """Raised to stop a run part-way (used to exercise restarts)."""


class WarehouseRun:
    """Tables written by one run, with their row counts."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, stop_after: int | None = None):
        self.spark = spark
        self.warehouse_dir = warehouse_dir.rstrip("/")
        self.run_name = f"run-{uuid.uuid4().hex}"
        self.counts: list[tuple[str, str, int]] = []
        self.totals: dict[str, list[tuple]] = {}
        self.stop_after = stop_after
        self.record("started")

    def record(self, event: str, **facts) -> None:
        """Note an event of this run in the warehouse's load records, which outlive the run's tables."""
        line = {"run": self.run_name, "event": event, "at": dt.datetime.now(dt.timezone.utc).isoformat(), **facts}
        write_text_file(self.spark, f"{self.warehouse_dir}/{RECORDS}/{self.run_name}-{event}.json", json.dumps(line) + "\n")

    def path(self, layer: str, table: str) -> str:
        return f"{self.warehouse_dir}/{self.run_name}/{layer}/{table}"

    def write(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        if self.stop_after is not None and len(self.counts) >= self.stop_after:
            raise LoadStopped(f"stopped after {len(self.counts)} tables")
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        measures = [F.count(F.lit(1)).alias("rows")]
        if table == FACT:
            for i, source in enumerate(SOURCES):
                own = F.col("source_system") == source
                measures += [F.count_if(own).alias(f"rows_{i}"), F.sum(F.when(own, F.col("amount"))).alias(f"amount_{i}")]
        df.observe(obs, *measures).write.option("compression", "zstd").parquet(self.path(layer, table))
        seen = obs.get
        self.counts.append((layer, table, int(seen["rows"])))
        if table == FACT:
            self.totals[layer] = [(seen[f"amount_{i}"], source, layer) for i, source in enumerate(SOURCES) if seen[f"rows_{i}"]]
        return self.spark.read.parquet(self.path(layer, table))

    def publish(self) -> None:
        """Make this run the one that readers see, and record what its mart holds."""
        totals = self.totals.get(DWH, [])
        amounts = [amount for amount, *_ in totals if amount is not None]
        rows = next((n for layer, table, n in self.counts if (layer, table) == (DWH, FACT)), 0)
        self.record("finished", fact_rows=rows, amount=str(sum(amounts)) if amounts else None)
        publish_pointer(self.spark, self.warehouse_dir, self.run_name)

    def remove(self) -> None:
        """Delete what this run has written, unless it is the published one."""
        if published_run(self.spark, self.warehouse_dir) != self.run_name:
            delete_folder(self.spark, f"{self.warehouse_dir}/{self.run_name}")


def _ordered_calendar(name: str, df: DataFrame) -> DataFrame:
    """Calendars are published in date order; they hold one row per observed date, a bounded set."""
    if name in ("dim_start_date", "dim_end_date"):
        return ordered(df, [DIMENSION_KEYS[name][1]])
    return df


def run_load(spark: SparkSession, root: str, warehouse_dir: str, load_ts: dt.datetime | None = None,
             stop_after: int | None = None, runs: list[WarehouseRun] | None = None) -> DataFrame:
    """Rebuild both layers from the landing tables in ``root`` and publish them together.

    Returns one row per written table: layer, table_name, row_count. The run is
    added to ``runs``, through which the caller can remove it once it is superseded.
    """
    return load_delivery(spark, read_delivery(spark, root), warehouse_dir, load_ts, stop_after, runs)


def load_delivery(spark: SparkSession, delivery: tuple[DataFrame, DataFrame, DataFrame], warehouse_dir: str,
                  load_ts: dt.datetime | None = None, stop_after: int | None = None,
                  runs: list[WarehouseRun] | None = None, earlier: dict[str, DataFrame] | None = None) -> DataFrame:
    """:func:`run_load` for feed A, feed B and the alias list as DataFrames; members of ``earlier`` dimensions keep their keys."""
    run = WarehouseRun(spark, warehouse_dir, stop_after)
    if runs is not None:
        runs.append(run)
    wh = AssignmentsWarehouse(
        spark, *delivery, load_ts=load_ts, stored_steps=tuple(STEP_TABLES), earlier=earlier,
        writer=lambda step, df: run.write(INTEGRATION, STEP_TABLES[step], df))
    run.write(INTEGRATION, "error_rows_collab", wh.errors_a)
    run.write(INTEGRATION, "error_rows_conferred", wh.errors_b)
    dims = {name: wh.dims[name] for name in DIMENSION_KEYS}
    wh.manager_mapping
    fact = wh.fact
    mart_fact = run.write(DWH, FACT, publish_fact(fact))
    used = used_keys(mart_fact)
    kept = shared(used)
    mart_dims = {name: run.write(DWH, name, _ordered_calendar(name, prune(name, dims[name], kept))) for name in DIMENSION_KEYS}
    run.write(DWH, "check_amount", reconciled(run, wh, mart_fact, mart_dims, used))
    run.publish()
    return spark.createDataFrame(run.counts, "layer string, table_name string, row_count bigint")


def reconciled(run: WarehouseRun, wh: AssignmentsWarehouse, mart_fact: DataFrame, mart_dims: dict[str, DataFrame], used: DataFrame) -> DataFrame:
    """Total amount per source at landing, integration and mart, from what was observed while the facts were written.

    Only if a mart dimension lacks or repeats a key is the star join carried out to get the mart's totals.
    """
    sound = audit.keys_resolve(used, mart_dims)
    known = totals_table(wh.spark, run.totals[INTEGRATION] + (run.totals[DWH] if sound else []))
    out = audit.landing_totals(landing_amounts(wh), LANDING).unionByName(known)
    if sound:
        return out
    joined = audit.joined_fact(mart_fact, mart_dims, used)
    return out.unionByName(audit.total(joined, F.col("amount"), {"layer": DWH}, by=["source_system"]))


def totals_table(spark: SparkSession, totals: list[tuple]) -> DataFrame:
    return spark.createDataFrame(totals, "amount decimal(28,2), source_system string, layer string")


def landing_version(spark: SparkSession, root: str) -> str:
    """A name for the landing files as they are now: their paths, sizes and times of change."""
    paths = [table_path(root, table) for table in (FEED_A.table, FEED_B.table, "manager_aliases")]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return "version-{}-{}".format(*files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def loaded(spark: SparkSession, root: str) -> str:
    """The folder of a warehouse that was published from the landing files as they are now.

    The first caller loads it. Reports and checks after that read what is published.
    """
    warehouse_dir = f"{work_dir(spark)}/loaded/{landing_version(spark, root)}"
    if published_run(spark, warehouse_dir) is None:
        run_load(spark, root, warehouse_dir)
    return warehouse_dir


def read_layer_table(spark: SparkSession, warehouse_dir: str, layer: str, table: str) -> DataFrame | None:
    """A table of the published run; None when no run has been published."""
    run = published_run(spark, warehouse_dir)
    if run is None:
        return None
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{run}/{layer}/{table}")


def refresh(spark: SparkSession, delivery: tuple[DataFrame, DataFrame, DataFrame], warehouse_dir: str) -> DataFrame:
    """Replace the published run by a load of a newer delivery, with every surrogate key kept.

    Returns one row per dimension member: table_name, natural_key, status
    ('new', 'changed' or 'kept'), previous_key, surrogate_key. Members that the
    newer delivery lacks are gone. A run must have been published.
    """
    def stored() -> dict[str, DataFrame]:
        return {name: read_layer_table(spark, warehouse_dir, INTEGRATION, name) for name in NATURAL_KEYS}

    before = stored()
    load_delivery(spark, delivery, warehouse_dir, earlier=before)
    after = stored()
    return audit.union_all([
        member_changes(after[name], before[name], natural, DIMENSION_KEYS[name][1]).select(F.lit(name).alias("table_name"), "*")
        for name, natural in NATURAL_KEYS.items()])


def load_history(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per load recorded in a warehouse, first to last: load_number, run, status, fact_rows, amount.

    status is 'current' for the published load, 'superseded' for other complete
    ones, and 'stopped' for those that never finished or are still running. The folders of
    superseded and stopped runs, named by ``run``, hold nothing that readers need.
    """
    records = spark.read.schema("run string, event string, at string, fact_rows long, amount string").json(f"{warehouse_dir}/{RECORDS}")
    finished = F.col("event") == "finished"
    loads = records.groupBy("run").agg(
        F.min("at").alias("at"), F.max(finished).alias("finished"), F.max("fact_rows").alias("fact_rows"),
        F.max(F.col("amount").cast("decimal(28,2)")).alias("amount"))
    current = F.col("run").eqNullSafe(F.lit(published_run(spark, warehouse_dir)))
    return loads.select(
        F.row_number().over(Window.orderBy("at", "run")).alias("load_number"), "run",  # a row per load, not per assignment
        F.when(current, "current").when(F.col("finished"), "superseded").otherwise("stopped").alias("status"), "fact_rows", "amount")


def published_mart(spark: SparkSession, warehouse_dir: str) -> Mart | None:
    """The mart of the published run, for reports; None when no run has been published."""
    run = published_run(spark, warehouse_dir)
    if run is None:
        return None
    read = lambda table: spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{run}/{DWH}/{table}")
    return Mart(read("fact_assignments"), {name: read(name) for name in DIMENSION_KEYS})


def default_warehouse_dir(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/assignments_warehouse"


def assignments_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the whole assignments warehouse; one row per written table."""
    return run_load(spark, root, default_warehouse_dir(spark))


def warehouse_restart(spark: SparkSession, root: str) -> DataFrame:
    """A load stopped part-way, then the rerun that replaces it.

    The stopped run writes part of its integration layer and is abandoned;
    the published run (if any) stays what readers see. The rerun starts again
    from the landing tables and publishes both layers together.
    """
    warehouse_dir = default_warehouse_dir(spark)
    before = published_run(spark, warehouse_dir)
    try:
        run_load(spark, root, warehouse_dir, stop_after=5)
    except LoadStopped:
        pass
    if published_run(spark, warehouse_dir) != before:
        raise RuntimeError("a stopped run became visible")
    return run_load(spark, root, warehouse_dir)


def warehouse_run_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Publish two complete runs, with a stopped one between them, and remove all but the current run.

    Returns one row per stored table: layer, table_name, stored_copies, row_count.
    Readers of the current run notice nothing, and only runs of this call are removed.
    """
    warehouse_dir, runs = new_run_dir(spark, "expiring_warehouse"), []
    run_load(spark, root, warehouse_dir, runs=runs)
    try:
        run_load(spark, root, warehouse_dir, stop_after=3, runs=runs)
    except LoadStopped:
        pass
    run_load(spark, root, warehouse_dir, runs=runs)
    for run in runs:
        run.remove()
    tables = sorted({(layer, table) for run in runs for layer, table, _ in run.counts})
    stored = [(layer, table, sum(folder_exists(spark, run.path(layer, table)) for run in runs),
               read_layer_table(spark, warehouse_dir, layer, table).count()) for layer, table in tables]
    return spark.createDataFrame(stored, "layer string, table_name string, stored_copies bigint, row_count bigint")


__all__ = ["POINTER", "run_load", "load_delivery", "refresh", "warehouse_run_expiry", "read_layer_table", "published_mart", "loaded", "load_history", "assignments_warehouse_load", "warehouse_restart"]


def landing_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write both feeds with missing class codes and dates filled from their other columns; return each repair.

    The written folder has the layout of a landing folder.
    """
    apply_job_conf(spark)
    a, b = read_landing(spark, root, FEED_A), read_landing(spark, root, FEED_B)
    repaired = [(FEED_A, repair_from_description(a, FEED_A.columns["class_code"], FEED_A.columns["class_description"])),
                (FEED_B, repair_from_length(b, FEED_B.start_date, FEED_B.end_date, "durata_incarico"))]
    run = new_run_dir(spark, "landing_repair")
    for feed, rows in repaired:
        write_table(rows.drop("repairs"), table_path(run, feed.table))
    return audit.union_all([rows.select(F.lit(feed.source_system).alias("source_system"), "id", F.inline("repairs")) for feed, rows in repaired])
