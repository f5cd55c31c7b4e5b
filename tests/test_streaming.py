"""Streaming jobs: same result as the batch jobs, across a stop and a restart."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from starforge.operators.dimensions import NATURAL_KEYS
from starforge.operators.mart import DIMENSION_KEYS, Mart
from starforge.plans import assignments, reports, star_schema
from starforge.streaming import facts, landing


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_copy(spark, src_root, dst_root, table, parts, first):
    """Copy a table as ``parts`` part files; only the first ``first`` parts now, the rest later."""
    df = spark.read.parquet(os.path.join(src_root, f"{table}.parquet"))
    staging = os.path.join(dst_root, f"_{table}_parts")
    df.repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(dst_root, f"{table}.parquet")
    os.makedirs(target, exist_ok=True)

    def move(names):
        for name in names:
            os.rename(os.path.join(staging, name), os.path.join(target, name))

    def move_old():
        """The later parts carry an old modification time, as files copied from an archive do."""
        month_ago = time.time() - 30 * 86400
        for name in files[first:]:
            os.utime(os.path.join(staging, name), (month_ago, month_ago))
        move(files[first:])

    move(files[:first])
    return move_old


def test_audit_and_totals_survive_a_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    rest_a = _split_copy(spark, sf001, root, "collab_assignments", 4, 2)
    rest_b = _split_copy(spark, sf001, root, "conferred_assignments", 3, 1)
    run_audit, run_totals = os.path.join(scratch, "audit"), os.path.join(scratch, "totals")
    landing.stream_landing_audit(spark, root, run_audit)
    landing.stream_control_totals(spark, root, run_totals)
    rest_a()
    rest_b()
    audited = landing.stream_landing_audit(spark, root, run_audit)
    totals = landing.stream_control_totals(spark, root, run_totals)
    batch = star_schema.error_rows_collab(spark, sf001).select(
        F.lit("incarichi di collaborazione").alias("source_system"), "id", "error_code").unionByName(
        star_schema.error_rows_conferred(spark, sf001).select(
            F.lit("incarichi conferiti").alias("source_system"), "id", "error_code"))
    _same(audited, batch)
    landing_totals = star_schema.reconcile_layers(spark, sf001).filter("layer = 'openbo_landing'")
    assert {r["source_system"]: r["amount"] for r in totals.collect()} == {
        r["source_system"]: r["amount"] for r in landing_totals.collect()}


def test_fact_append_over_two_batches(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    spark.read.parquet(os.path.join(sf001, "manager_aliases.parquet")).write.parquet(
        os.path.join(root, "manager_aliases.parquet"))
    rest_a = _split_copy(spark, sf001, root, "collab_assignments", 4, 2)
    rest_b = _split_copy(spark, sf001, root, "conferred_assignments", 2, 1)
    run = os.path.join(scratch, "facts")
    facts.stream_fact_append(spark, root, run)
    rest_a()
    rest_b()
    got = facts.stream_fact_append(spark, root, run)
    batch = star_schema.integration_fact_load(spark, sf001)
    cols = ["id", "amount", "source_system", "unit", "manager", "class_code", "date_key", "duration_days"]
    _same(got.select(*cols), batch.select(*cols))
    ids = got.groupBy("source_system").agg(F.min("row_id").alias("lo"), F.max("row_id").alias("hi"),
                                           F.count_distinct("row_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    for r in ids.collect():
        assert r["lo"] == 1 and r["hi"] == r["n"] == r["rows"]
    # A key never names two different members.
    assert got.filter("unit_key > 0").groupBy("unit_key").agg(F.count_distinct("unit").alias("u")).filter(
        "u > 1").count() == 0


def _tagged(spark, root):
    a = spark.read.parquet(os.path.join(root, "collab_assignments.parquet")).withColumn("_feed", F.lit("a"))
    b = spark.read.parquet(os.path.join(root, "conferred_assignments.parquet")).withColumn("_feed", F.lit("b"))
    return a.unionByName(b, allowMissingColumns=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_parts_give_the_batch_warehouse(spark, folder):
    root, run = os.path.join(os.environ["TEST_DATA_DIR"], folder), tempfile.mkdtemp(prefix="parts-")
    rows = _tagged(spark, root)
    appender = facts.FactAppender(run, spark.read.parquet(os.path.join(root, "manager_aliases.parquet")), fan_in=2)
    # Feed B comes first, so its class codes have no members yet.
    batches = [rows.filter("_feed = 'b'"), *[rows.filter(f"_feed = 'a' AND pmod(hash(id), 4) = {i}") for i in range(4)]]
    for batch_id, part in enumerate(batches):
        appender(part, batch_id)
        if batch_id == 0:
            assert facts.read_facts(spark, run).filter("class_key != -1").count() == 0
    assert len(facts.published_parts(spark, run)) == 2
    folders = [name for name in os.listdir(run) if name[0].isdigit()]
    assert len(folders) < 5 + 3  # five batches and three merges, less what merges have replaced

    wh, mart = assignments.warehouse(spark, root), facts.read_mart(spark, run)
    for name, dim in mart.dims.items():
        key = DIMENSION_KEYS[name][1]
        assert dim.columns == wh.dims[name].columns and dim.count() == dim.select(key).distinct().count()
        unnumbered = [c for c in dim.columns if c != key or name not in NATURAL_KEYS]
        _same(dim.select(unnumbered), wh.dims[name].select(unnumbered))
    batch = Mart(wh.mart_fact, wh.dims)
    _same(reports.star_view(mart).drop("row_id"), reports.star_view(batch).drop("row_id"))


def test_replayed_batch_changes_nothing(spark, sf0001):
    aliases = spark.read.parquet(os.path.join(sf0001, "manager_aliases.parquet"))
    rows = _tagged(spark, sf0001)
    once, twice = tempfile.mkdtemp(prefix="once-"), tempfile.mkdtemp(prefix="twice-")
    for run, repeats in ((once, 1), (twice, 2)):
        appender = facts.FactAppender(run, aliases)
        for batch_id, part in enumerate((rows.filter("id % 2 = 0"), rows.filter("id % 2 = 1"))):
            for _ in range(repeats):
                appender(part, batch_id)
    _same(facts.read_facts(spark, once).drop("load_timestamp"), facts.read_facts(spark, twice).drop("load_timestamp"))
    for dimension in DIMENSION_KEYS:
        _same(facts.read_dimension(spark, once, dimension), facts.read_dimension(spark, twice, dimension))
