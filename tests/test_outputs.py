"""Written outputs and checks: schema validation, request payloads, the report file, column profiles."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F
from starforge.plans import profiling
from starforge.sources.landing import COLLAB_SCHEMA, FEED_A, SchemaMismatch, compare_schema, read_landing, schema_of


def test_schema_statuses():
    found = schema_of("id bigint, n_pg_atto string, extra int")
    rows = {r[0]: r[3] for r in compare_schema(schema_of("id bigint, n_pg_atto bigint, anno_pg_atto int"), found)}
    assert rows == {"id": "ok", "n_pg_atto": "type_mismatch", "anno_pg_atto": "missing", "extra": "unexpected"}


def test_landing_feeds_pass_and_a_broken_feed_is_refused(spark, sf001):
    statuses = {r["status"] for r in profiling.landing_schema_check(spark, sf001).collect()}
    assert statuses == {"ok"}
    root = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(os.path.join(sf001, "collab_assignments.parquet")).withColumn(
        "importo", F.col("importo").cast("double")).write.parquet(os.path.join(root, "collab_assignments.parquet"))
    with pytest.raises(SchemaMismatch):
        read_landing(spark, root, FEED_A)
    assert COLLAB_SCHEMA.fieldNames()[0] == "id"


def _report_text(location):
    parts = sorted(glob.glob(os.path.join(location, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_approximate_distinct_counts_stay_within_five_percent(spark, sf001):
    con = duckdb.connect()
    got = {(r["source_system"], r["column_name"]): r for r in profiling.approx_column_profile(spark, sf001).collect()}
    for table, source in (("collab_assignments", "incarichi di collaborazione"),
                          ("conferred_assignments", "incarichi conferiti")):
        path = os.path.join(sf001, f"{table}.parquet")
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        for c in cols:
            rows, nulls, exact = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM \'{path}\'').fetchone()
            r = got[(source, c)]
            assert (r["rows"], r["nulls"]) == (rows, nulls)
            assert abs(r["distinct_approx"] - exact) <= 0.05 * exact and (r["distinct_approx"] == 0) == (exact == 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conflict_variants_state_the_same_conflicts_as_the_pairs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    variants = {}
    for r in profiling.contractor_conflict_variants(spark, root).collect():
        variants.setdefault(r["contractor"], set()).add((r["vat_number"], r["tax_code"]))
        assert r["variants"] >= 2
    pairs = {}
    for r in profiling.contractor_conflict_pairs(spark, root).collect():
        pairs.setdefault(r["contractor"], []).append(((r["vat_number_a"], r["tax_code_a"]),
                                                      (r["vat_number_b"], r["tax_code_b"])))
    assert set(variants) == set(pairs)
    for name, members in variants.items():
        assert sorted(pairs[name]) == sorted((x, y) for x in members for y in members if x != y)
