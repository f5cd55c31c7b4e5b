"""Reviews of contractors: who is probably the same, which tax codes are right, how long they were engaged.

All read the staged rows of the collaboration feed, the only one that names contractors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.tax_codes import has_valid_check
from starforge.functions.text import trim_spaces
from starforge.operators.audit import TOTAL_TYPE
from starforge.operators.components import connected_components
from starforge.operators.dimensions import from_a
from starforge.operators.keys import dense_ids
from starforge.plans.assignments import warehouse
from starforge.session import new_run_dir
from starforge.sources.tables import write_table


def with_contractor(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root, lazy=True).staged_values.filter(from_a() & F.col("contractor").isNotNull())


def contractor_entities(spark: SparkSession, root: str) -> DataFrame:
    """Contractor names linked by a shared VAT number or tax code, with the totals of each linked group.

    The names that hold a code are linked to the smallest of them, so a code
    gives as many links as it has names, and never all pairs.
    """
    staged = with_contractor(spark, root)
    names = staged.groupBy("contractor").agg(F.count(F.lit(1)).alias("assignments"), F.sum("amount").alias("amount"))
    holders = staged.select("contractor", F.explode(F.array("vat_number", "tax_code")).alias("code")).select(
        "contractor", F.upper(trim_spaces("code")).alias("code")).filter("code != ''").distinct()
    first = holders.groupBy("code").agg(F.min("contractor").alias("b"))
    links = holders.join(first, "code").select(F.col("contractor").alias("a"), "b")
    member = connected_components(names.select(F.col("contractor").alias("node")), links).select(
        F.col("node").alias("contractor"), F.col("component").alias("entity"))
    totals = names.join(member, "contractor").groupBy("entity").agg(
        F.count(F.lit(1)).alias("names"), F.sum("assignments").alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    return member.join(totals, "entity").select("contractor", "entity", "names", "assignments", "amount")


def tax_code_check(spark: SparkSession, root: str) -> DataFrame:
    """Every tax code recorded for a contractor: is it valid, does the dimension keep it, and should it?

    The dimension keeps the greatest code. Proposed instead is a valid one, of these the most frequent.
    """
    codes = with_contractor(spark, root).filter("tax_code IS NOT NULL").groupBy("contractor", "tax_code").agg(
        F.count(F.lit(1)).alias("assignments")).withColumn("valid", has_valid_check(F.col("tax_code")))
    best = codes.groupBy("contractor").agg(
        F.max("tax_code").alias("greatest"), F.max(F.struct("valid", "assignments", "tax_code"))["tax_code"].alias("best"))
    return codes.join(best, "contractor").select(
        "contractor", "tax_code", "assignments", "valid", (F.col("tax_code") == F.col("greatest")).alias("kept"),
        (F.col("tax_code") == F.col("best")).alias("proposed"))


def contractor_engagements(spark: SparkSession, root: str) -> DataFrame:
    """Each contractor's assignments joined into unbroken engagements: periods that overlap or follow at once.

    Assignments that start on one day are added up first, so a contractor has no
    more rows in the window than there are days, however many assignments.
    """
    days = with_contractor(spark, root).filter("start_date <= end_date").groupBy("contractor", "start_date").agg(
        F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("assignments"), F.sum("amount").alias("amount"))
    by_start = Window.partitionBy("contractor").orderBy("start_date")
    reached = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.date_diff("start_date", "reached") > 1, F.lit(True))
    numbered = days.withColumn("reached", reached).withColumn("engagement", F.sum(begins.cast("long")).over(by_start))
    return numbered.groupBy("contractor", "engagement").agg(
        F.min("start_date").alias("engagement_start"), F.max("end_date").alias("engagement_end"),
        F.sum("assignments").alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount")).select(
        "contractor", "engagement_start", "engagement_end",
        (F.date_diff("engagement_end", "engagement_start") + 1).alias("days"), "assignments", "amount")


def contractor_versions(rows: DataFrame, delivery: str) -> tuple[DataFrame, DataFrame]:
    """Versions of each contractor's VAT number and tax code, and the key of the version that each delivery's rows get.

    After a delivery a contractor has the greatest values delivered so far; a new
    version begins where that changes one of them. ``rows`` are added up per contractor
    and ``delivery`` (numbered in order) first, so histories are as short as there are deliveries.
    """
    brought = rows.groupBy("contractor", F.col(delivery).alias("delivery")).agg(F.max("vat_number").alias("vat_number"), F.max("tax_code").alias("tax_code"))
    in_order = Window.partitionBy("contractor").orderBy("delivery")
    held = brought.withColumns({c: F.max(c).over(in_order) for c in ("vat_number", "tax_code")})
    values = F.struct("vat_number", "tax_code")
    begins = ~values.eqNullSafe(F.lag(values).over(in_order))
    dated = held.withColumn("begins", begins).withColumn("valid_from", F.max(F.when(F.col("begins"), F.col("delivery"))).over(in_order))
    versions = dated.filter("begins").withColumn("valid_to", F.lead("delivery").over(in_order)).select(
        "contractor", "valid_from", "valid_to", "vat_number", "tax_code")
    keyed = dense_ids(versions, ["contractor", "valid_from"], "version_key")
    valid = dated.select("contractor", "delivery", "valid_from").join(keyed.select("version_key", "contractor", "valid_from"), ["contractor", "valid_from"])
    return keyed, valid.select("contractor", F.col("delivery").alias(delivery), "version_key")


def version_history(rows: DataFrame, delivery: str) -> DataFrame:
    """Write the contractor dimension by version and the assignments keyed to it; return each version with its totals."""
    run = new_run_dir(rows.sparkSession, "contractor_history")
    versions, valid = contractor_versions(rows, delivery)
    dim = write_table(versions, f"{run}/dim_contractor_version")
    fact = write_table(rows.select("id", "contractor", delivery, "start_date", "end_date", "amount").join(valid, ["contractor", delivery]).select(
        "version_key", "id", delivery, "start_date", "end_date", "amount"), f"{run}/fact_assignments")
    totals = fact.groupBy("version_key").agg(F.count(F.lit(1)).alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    return dim.join(totals, "version_key").drop("version_key")
