"""The load on small invented feeds: edge cases, keys, publication and plan shape."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.functions.amounts import is_well_formed
from starforge.operators.conform import stamp
from starforge.plans import checks, load, star_schema
from starforge.operators.dimensions import keep_keys
from starforge.operators.keys import dense_ids, dense_row_ids
from starforge.operators import audit, keysets
from starforge.operators.mart import DIMENSION_KEYS, Mart, prune_all
from starforge.operators.quality import CODE_DATE_ORDER, CODE_MISSING_AMOUNT, CODE_MISSING_MANAGER
from starforge.plans.assignments import AssignmentsWarehouse
from starforge.sources.landing import COLLAB_SCHEMA, CONFERRED_SCHEMA, SOURCE_A, SOURCE_B
from starforge.sources.tables import published_run

D = dt.date


def collab(id_, act=100, year=2019, cls="z2", desc="d", amount="10.00", unit="settore x", manager="eva prova",
           contractor="studio uno", vat="1", tax="T", start=D(2021, 3, 1), end=D(2021, 3, 5), subject="s"):
    return (id_, act, year, subject, cls, desc, "law", amount, unit, None, None, None, manager, contractor, vat, tax,
            start, end, None)


def conferred(id_, act=200, year=2021, cls="z2", amount="5.00", unit="settore x", manager="eva prova",
              start=D(2021, 3, 1), end=D(2021, 3, 2)):
    return (id_, act, year, cls, None, start, end, None, amount, unit, manager)


def build(spark, a_rows, b_rows, aliases=(("prova eva", "eva prova"),)):
    # Invented feeds and aliases for the test.
    a = spark.createDataFrame(a_rows, COLLAB_SCHEMA)
    b = spark.createDataFrame(b_rows, CONFERRED_SCHEMA)
    al = spark.createDataFrame(list(aliases), "alias string, canonical string")
    return AssignmentsWarehouse(spark, a, b, al, load_ts=dt.datetime(2026, 1, 1))


def fact_by_id(wh):
    return {r["id"]: r for r in wh.fact.collect()}


def test_rules_and_fact_rows(spark):
    wh = build(spark, [
        collab(1, manager=None, amount=None, start=D(2021, 3, 10), end=D(2021, 3, 1)),
        collab(2, start=D(2021, 3, 10), end=D(2021, 3, 1)),
        collab(3, start=D(2021, 3, 1), end=D(2021, 3, 1)),
        collab(4, manager="  "),
        collab(5, manager=""),
    ], [conferred(10)])
    errors = sorted((r["id"], r["error_code"]) for r in wh.errors_a.collect())
    assert errors == sorted([(1, CODE_DATE_ORDER), (1, CODE_MISSING_MANAGER), (1, CODE_MISSING_AMOUNT),
                             (2, CODE_DATE_ORDER), (5, CODE_MISSING_MANAGER)])
    fact = fact_by_id(wh)
    assert 1 not in fact
    assert fact[2]["duration_days"] is None and fact[2]["date_key"] == 20210310 and fact[2]["date_key_end"] == 20210301
    assert fact[3]["duration_days"] == 0
    assert fact[4]["manager_key"] == -1 and fact[5]["manager_key"] == -1


def test_names_titles_suffixes_and_aliases(spark):
    wh = build(spark, [
        collab(1, unit="d'amico-neri", manager="Dott.Ssa Eva Prova"),
        collab(2, manager="prova eva a.i."),
        collab(3, manager="prova eva"),
        collab(4, manager="dott."),
    ], [conferred(10, manager="Lia Modello")])
    mapping = {r["manager_original"]: r["manager"] for r in wh.manager_mapping.collect()}
    assert mapping == {"Dott.Ssa Eva Prova": "Eva Prova", "Prova Eva A.I.": "Prova Eva", "Prova Eva": "Eva Prova",
                       "Dott.": "", "Lia Modello": "Lia Modello"}
    units = {r["unit"] for r in wh.dims["dim_unit"].collect()}
    assert "D'Amico-Neri" in units
    members = {r["manager"]: r["source_system"] for r in wh.dims["dim_manager"].collect()}
    assert members["Lia Modello"] == SOURCE_B and members["Eva Prova"] == SOURCE_A and "" in members


def test_recode_survivors_and_precedence(spark):
    wh = build(spark, [
        collab(1, cls="z1", contractor="studio due", vat="2", tax=None),
        collab(2, cls="z2", contractor="studio due", vat="1", tax="X"),
        collab(3, contractor=None, act=300, year=2019),
        collab(4, act=None),
    ], [conferred(10, act=300, year=2021), conferred(11, act=400, year=2022, cls="z9")])
    fact = fact_by_id(wh)
    assert fact[1]["class_key"] == -1 and fact[1]["class_code_original"] == "z1" and fact[1]["class_code"] == "z5"
    contractors = {r["contractor"]: (r["vat_number"], r["tax_code"]) for r in wh.dims["dim_contractor"].collect()}
    assert contractors["Studio Due"] == ("2", "X")
    assert None in contractors and fact[3]["contractor_key"] == -1
    acts = {r["act_number"]: (r["act_year"], r["source_system"], r["act_subject"]) for r in wh.dims["dim_act"].collect()}
    assert acts[300] == (2019, SOURCE_A, "s") and acts[400] == (2022, SOURCE_B, None)
    assert fact[4]["act_key"] == -1 and fact[11]["class_key"] == -1 and fact[10]["contractor_key"] == -1


def test_identical_rows_stay_separate(spark):
    wh = build(spark, [collab(1), collab(1)], [conferred(10)])
    rows = [r for r in wh.fact.collect() if r["id"] == 1]
    assert len(rows) == 2 and rows[0]["row_id"] != rows[1]["row_id"]


def test_amounts_and_calendar(spark):
    wh = build(spark, [collab(1, amount="1234.56"), collab(2, amount="0.005")], [conferred(10)])
    assert {r["id"]: r["amount"] for r in wh.fact.collect()}[1] == decimal.Decimal("1234.56")
    cal = {r["date_key"]: r for r in wh.dims["dim_start_date"].collect()}
    assert (cal[20210301]["month_name"], cal[20210301]["quarter"], cal[20210301]["day_name"]) == (
        "marzo", "q1", "lunedì")
    assert cal[-1]["date"] == D(1900, 1, 1)


def test_malformed_amount_fails_the_load(spark):
    wh = build(spark, [collab(1, amount="1.234,56")], [conferred(10)])
    with pytest.raises(Exception):
        wh.staged.collect()


def test_empty_feed_reconciles(spark):
    from starforge.operators.audit import reconcile
    from starforge.plans.assignments import landing_amounts
    wh = build(spark, [collab(1), collab(2, amount="2.50")], [])
    rows = reconcile(landing_amounts(wh), wh.fact, wh.mart_fact, wh.mart_dims,
                     ("openbo_landing", "openbo_integration", "openbo_dwh")).collect()
    got = {(r["source_system"], r["layer"]): r["amount"] for r in rows}
    assert len(rows) == 4 and got[(SOURCE_B, "openbo_landing")] is None
    assert got[(SOURCE_A, "openbo_dwh")] == decimal.Decimal("12.50")


def test_dense_ids_are_dense_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"k{i % 997}", i) for i in range(3000)], "k string, v long").groupBy("k").agg(
        F.max("v").alias("v"))
    one = {r["k"]: r["id"] for r in dense_ids(df, ["k"], "id").collect()}
    other = {r["k"]: r["id"] for r in dense_ids(df.repartition(7), ["k"], "id", buckets=5).collect()}
    assert sorted(one.values()) == list(range(1, 998))
    again = {r["k"]: r["id"] for r in dense_ids(df.repartition(3), ["k"], "id").collect()}
    assert one == again and sorted(other.values()) == list(range(1, 998))


def test_row_ids_number_every_scanned_row(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "collab_assignments.parquet"))
    ids = [r["row_id"] for r in dense_row_ids(df.filter("importo is not null"), "row_id").collect()]
    assert sorted(ids) == list(range(1, df.filter("importo is not null").count() + 1))


def test_load_publishes_both_layers_together(spark, sf0001):
    target = tempfile.mkdtemp(prefix="warehouse-")
    with pytest.raises(load.LoadStopped):
        load.run_load(spark, sf0001, target, stop_after=3)
    assert published_run(spark, target) is None
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in load.run_load(spark, sf0001, target).collect()}
    first = published_run(spark, target)
    assert len(counts) == 21
    for (layer, table), n in counts.items():
        assert load.read_layer_table(spark, target, layer, table).count() == n
    with pytest.raises(load.LoadStopped):
        load.run_load(spark, sf0001, target, stop_after=15)
    assert published_run(spark, target) == first
    again = {(r["layer"], r["table_name"]): r["row_count"] for r in load.run_load(spark, sf0001, target).collect()}
    assert again == counts and published_run(spark, target) != first


def test_published_mart_holds_every_assignment_and_only_used_members(spark, sf0001):
    published, fact = star_schema.publish_mart(spark, sf0001), star_schema.integration_fact_load(spark, sf0001)
    kept = [c for c in published.fact.columns if c != "load_timestamp"]
    assert sorted(map(str, published.fact.select(kept).collect())) == sorted(map(str, fact.select(kept).collect()))
    for name, (fact_key, key) in DIMENSION_KEYS.items():
        members = [r[0] for r in published.dims[name].select(key).collect()]
        assert sorted(members) == sorted(r[0] for r in fact.select(fact_key).distinct().collect())


def test_planted_faults_are_reported(spark, sf0001):
    mart = load.published_mart(spark, load.loaded(spark, sf0001))
    assert audit.key_violations(mart.dims).collect() == [] and audit.orphans(mart.fact, mart.dims).collect() == []
    dim = mart.dims["dim_unit"]
    one, two = [r["unit_key"] for r in dim.filter("unit_key > 0").limit(2).collect()]
    nothing = dim.filter(F.col("unit_key") == two).withColumn("unit_key", F.lit(None).cast("long"))
    faulty = mart.dims | {"dim_unit": dim.filter(F.col("unit_key") != two).unionByName(dim.filter(F.col("unit_key").isin(one, -1))).unionByName(nothing)}
    assert sorted(map(tuple, audit.key_violations(faulty).collect()), key=str) == sorted(
        [("dim_unit", one, "repeated", 2), ("dim_unit", -1, "repeated", 2), ("dim_unit", None, "null", 1)], key=str)
    unkeyed = mart.fact.limit(3).withColumn("act_key", F.lit(None).cast("long"))
    fact = mart.fact.unionByName(unkeyed)
    lost = {(r["fact_column"], r["key_value"]): r["fact_rows"] for r in audit.orphans(fact, faulty).collect()}
    assert lost == {("unit_key", two): fact.filter(F.col("unit_key") == two).count(), ("act_key", None): 3}
    rows = {(r["check_name"], r["subject"]): r["violations"] for r in checks.check_tables(
        Mart(fact, faulty), mart.fact, load.read_layer_table(spark, load.loaded(spark, sf0001), "openbo_dwh", "check_amount").filter(
            "layer = 'openbo_landing'")).collect()}
    assert len(rows) == 18 and {k for k, n in rows.items() if n} == {
        ("primary_key", "dim_unit"), ("foreign_key", "dim_unit"), ("foreign_key", "dim_act"), ("mart_amount", SOURCE_A), ("mart_amount", SOURCE_B)}


def test_key_sets_equal_sets_of_keys(spark):
    keys = [-1, -1, 0, 1, 63, 64, 65, 127, 128, 20250101, None, None, 2 ** 40]
    frame = spark.createDataFrame([(k, k) for k in keys], "a long, b long").repartition(3)
    words = keysets.key_words(frame, {"a": "a", "b": "b"})
    wide = spark.range(-3, 200).withColumnRenamed("id", "k")
    assert [r.k for r in keysets.in_set(wide, "k", words, "a").orderBy("k").collect()] == [-1, 0, 1, 63, 64, 65, 127, 128]
    counted = keysets.counts_in(keysets.key_pairs(frame, {"a": "a"}), words).collect()
    assert {r["key"]: r["rows"] for r in counted} == {k: keys.count(k) for k in keys}
    assert keysets.missing_words(words, words).select("set_name", "word").distinct().count() == 2  # the NULL keys


def test_checks_read_what_is_published_until_the_landing_files_change(spark, sf0001, tmp_path):
    root = str(tmp_path)
    for name in ("collab_assignments", "conferred_assignments", "manager_aliases"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), f"{root}/{name}.parquet")
    first = load.loaded(spark, root)
    run = published_run(spark, first)
    assert load.loaded(spark, root) == first and published_run(spark, first) == run
    shutil.copyfile(os.path.join(sf0001, "../sf0.01/conferred_assignments.parquet"), f"{root}/conferred_assignments.parquet")
    assert load.loaded(spark, root) != first


def test_load_records_outlive_the_tables(spark, sf0001, tmp_path):
    runs, target = [], str(tmp_path)
    load.run_load(spark, sf0001, target, runs=runs)
    with pytest.raises(load.LoadStopped):
        load.run_load(spark, sf0001, target, stop_after=3, runs=runs)
    load.run_load(spark, sf0001, target, runs=runs)
    for _ in range(2):
        rows = load.load_history(spark, target).orderBy("load_number").collect()
        assert [(r["run"], r["status"]) for r in rows] == list(zip([r.run_name for r in runs], ["superseded", "stopped", "current"]))
        assert rows[0][3:] == rows[2][3:] and rows[0]["fact_rows"] == load.published_mart(spark, target).fact.count() and rows[1]["fact_rows"] is None
        for run in runs:
            run.remove()


def _tree(plan: str) -> list[str]:
    return plan.split("\n\n")[0].splitlines()


def test_plans_stay_in_the_jvm_and_scan_once(spark, sf001):
    wh = AssignmentsWarehouse.from_dir(spark, sf001)
    fact_plan = wh.fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in fact_plan and "ArrowEvalPython" not in fact_plan and "BatchEvalPython" not in fact_plan
    errors_plan = wh.errors_a._jdf.queryExecution().executedPlan().toString()
    assert errors_plan.count("FileScan parquet") == 1


def test_single_partition_windows_only_see_counts(spark, sf001):
    wh = AssignmentsWarehouse.from_dir(spark, sf001)
    plan = wh.fact._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 3])
            assert "HashAggregate" in below and ("_sf_bucket" in below or "_sf_part" in below or
                                                 "_groupingexpression" in below), below


def _shuffles_with(df, column: str) -> int:
    """How many shuffles of the planned query move this column."""
    details = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return sum(") Exchange" in step.splitlines()[0] and f" {column}#" in step.replace("[", " ") for step in details.split("\n\n") if step.strip())


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_dimensions_are_looked_up_with_one_shuffle_of_whole_rows(spark, tmp_path, monkeypatch, no_broadcasts):
    # Invented rows: repeated ids, missing natural keys, and row numbers that both feeds use.
    rows = [collab(1), collab(1, contractor="due", act=None), collab(2, contractor=None, manager="dott. lia modello", unit=None), collab(3, cls="z1", manager=None)]
    wh = build(spark, rows, [conferred(1), conferred(9, act=100, manager="prova eva"), conferred(10, act=None, unit="altro")])
    steps = ("staged", "manager_mapping", *DIMENSION_KEYS)
    stored = lambda name: AssignmentsWarehouse(spark, wh.feed_a, wh.feed_b, wh.aliases, wh.load_ts, store=str(tmp_path / name), stored_steps=steps)
    small = stored("small").fact
    monkeypatch.setattr("starforge.plans.assignments.LARGE_DIMENSION", 0)
    large = stored("large").fact
    assert sorted(map(str, large.drop("row_id").collect())) == sorted(map(str, small.drop("row_id").collect())) and large.count() == 7
    assert _shuffles_with(large, "amount") == 1


def test_pruning_leaves_dimensions_where_they_are(spark, sf0001, no_broadcasts):
    mart = load.published_mart(spark, load.loaded(spark, sf0001))
    pruned = prune_all(mart.dims, mart.fact.filter("act_key % 2 = 0"))["dim_act"]
    assert _shuffles_with(pruned, "act_subject") == 0
    assert {r[0] for r in pruned.select("act_key").collect()} == {r[0] for r in mart.fact.filter("act_key % 2 = 0").select("act_key").distinct().collect()}


def test_keeping_keys_moves_attributes_once(spark, no_broadcasts):
    # Invented members, one without a natural key; two are new.
    dim = spark.createDataFrame([(-1, None, "x"), (1, "a", "s"), (2, "b", "t"), (3, None, "u"), (4, "c", "v")], "k long, name string, subject string")
    earlier = spark.createDataFrame([(-1, None), (7, "b"), (5, None)], "k long, name string")
    kept = keep_keys(dim, earlier, "name", "k")
    assert _shuffles_with(kept, "subject") == 1
    keys = {r["subject"]: r["k"] for r in kept.collect()}
    assert {s: keys.pop(s) for s in "xtu"} == {"x": -1, "t": 7, "u": 5} and sorted(keys.values()) == [8, 9] and set(keys) == {"s", "v"}


def test_stored_tables_are_compressed_well(spark, sf0001):
    mart = load.published_mart(spark, load.loaded(spark, sf0001))
    assert all(name.endswith(".zstd.parquet") for name in mart.fact.inputFiles() + mart.dims["dim_act"].inputFiles())


def test_only_in_keeps_secondary_keys_the_primary_lacks(spark):
    from starforge.operators.dimensions import only_in
    primary = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    secondary = spark.createDataFrame([(1, "a"), (3, "b"), (None, "c"), (3, "d")], "k long, v string")
    got = sorted(((r["k"] is None, r["k"] or 0), r["v"]) for r in only_in(secondary, primary, ["k"]).collect())
    # The NULL-keyed row is kept: NULL never equals a primary key, not even the primary's NULL.
    assert got == [((False, 3), "b"), ((False, 3), "d"), ((True, 0), "c")]


def test_only_the_current_run_stays_in_storage(spark, sf0001):
    loaded = {(r["layer"], r["table_name"]): r["row_count"] for r in load.assignments_warehouse_load(spark, sf0001).collect()}
    rows = load.warehouse_run_expiry(spark, sf0001).collect()
    assert {(r["layer"], r["table_name"]): r["row_count"] for r in rows} == loaded
    assert len(rows) == 21 and all(r["stored_copies"] == 1 for r in rows)


def test_load_time_and_amounts(spark):
    frame = spark.createDataFrame([("12.50\n",), ("12.50",)], "amount string")
    assert [r[0] for r in frame.select(is_well_formed("amount")).collect()] == [False, True]
    moment = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone(dt.timedelta(hours=3)))
    for given in (moment, moment.astimezone(dt.timezone.utc).replace(tzinfo=None)):
        assert stamp(frame, "x", given).selectExpr("CAST(load_timestamp AS string)").first()[0] == "2026-01-01 09:00:00"


def test_calendar_reads_each_feed_once(spark, sf0001):
    plan = star_schema.dim_start_date(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 4  # each feed for the members and for the counts of the numbering


def test_refresh_keeps_keys_and_reports_members(spark, tmp_path):
    def delivery(a, b):
        wh = build(spark, a, b)
        return wh.feed_a, wh.feed_b, wh.aliases

    # Two invented deliveries: the second changes an act, brings one contractor and drops another.
    target = str(tmp_path)
    load.load_delivery(spark, delivery([collab(1), collab(2, contractor="due"), collab(3, contractor=None)], [conferred(9)]), target)
    before = {r["contractor"]: r["contractor_key"] for r in load.read_layer_table(spark, target, "openbo_integration", "dim_contractor").filter(
        "contractor_key > 0").collect()}
    newer = [collab(1, subject="t"), collab(3, contractor=None), collab(4, contractor="tre")], [conferred(9)]
    rows = load.refresh(spark, delivery(*newer), target).collect()
    status = {(r["table_name"], r["natural_key"]): r["status"] for r in rows}
    assert status == {
        ("dim_act", "100"): "changed", ("dim_act", "200"): "kept", ("dim_classification", "z2"): "kept", ("dim_unit", "Settore X"): "kept",
        ("dim_contractor", "Studio Uno"): "kept", ("dim_contractor", None): "kept", ("dim_contractor", "Tre"): "new",
        ("dim_manager", "Eva Prova"): "kept"}
    assert all(r["previous_key"] == (None if r["status"] == "new" else r["surrogate_key"]) for r in rows)
    keys = {r["natural_key"]: r["surrogate_key"] for r in rows if r["table_name"] == "dim_contractor"}
    assert keys == {"Studio Uno": before["Studio Uno"], None: before[None], "Tre": 4}
    dims = {n: load.read_layer_table(spark, target, "openbo_integration", n) for n in ("dim_contractor", "fact_assignments")}
    joined = dims["fact_assignments"].filter("contractor IS NOT NULL").select("id", "contractor_key").join(dims["dim_contractor"], "contractor_key")
    assert {r["id"]: r["contractor"] for r in joined.collect()} == {1: "Studio Uno", 4: "Tre"}
