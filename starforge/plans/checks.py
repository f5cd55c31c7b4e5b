"""Checks of a warehouse as it lies in storage: keys, and amounts against the landing totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.audit import joined_fact, key_violations, orphans, total, union_all
from starforge.operators.mart import DIMENSION_KEYS, Mart
from starforge.plans import load
from starforge.plans.assignments import DWH, INTEGRATION, LANDING
from starforge.sources.landing import SOURCE_A, SOURCE_B


def check_tables(mart: Mart, fact: DataFrame, landing: DataFrame) -> DataFrame:
    """check_name, subject, violations and difference for stored tables; ``landing`` has amount and source_system.

    'primary_key' counts the NULL or repeated keys of a dimension, 'foreign_key'
    the mart fact rows whose key has no member there. 'integration_amount' and
    'mart_amount' say per source how far the total is from the landing total.
    """
    bad_keys = key_violations(mart.dims).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    bad_rows = orphans(mart.fact, mart.dims).groupBy("table_name").agg(F.sum("fact_rows").alias("violations"))
    parts = [_subjects(list(DIMENSION_KEYS), fact).join(found.withColumnRenamed("table_name", "subject"), "subject", "left").select(
        F.lit(name).alias("check_name"), "subject", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
        F.lit(None).cast("decimal(29,2)").alias("difference")) for name, found in (("primary_key", bad_keys), ("foreign_key", bad_rows))]
    expected = landing.select(F.col("source_system").alias("subject"), F.col("amount").alias("expected"))
    for name, rows in (("integration_amount", fact), ("mart_amount", joined_fact(mart.fact, mart.dims))):
        sums = total(rows, F.col("amount"), {}, by=["source_system"]).withColumnRenamed("source_system", "subject")
        difference = (F.coalesce("amount", F.lit(0)) - F.coalesce("expected", F.lit(0))).cast("decimal(29,2)")
        parts.append(_subjects([SOURCE_A, SOURCE_B], fact).join(sums, "subject", "left").join(expected, "subject", "left").select(
            F.lit(name).alias("check_name"), "subject", (difference != 0).cast("long").alias("violations"), difference.alias("difference")))
    return union_all(parts)


def _subjects(names: list[str], beside: DataFrame) -> DataFrame:
    return beside.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("subject"))


def check_published(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """:func:`check_tables` for the published run of a warehouse; the feeds are not loaded again."""
    totals = load.read_layer_table(spark, warehouse_dir, DWH, "check_amount")
    return check_tables(load.published_mart(spark, warehouse_dir), load.read_layer_table(spark, warehouse_dir, INTEGRATION, load.FACT),
                        totals.filter(F.col("layer") == LANDING))
