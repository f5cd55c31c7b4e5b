"""Analyses over the published star schema.

Each report first aggregates the fact by the surrogate key it needs (map-side
partial aggregation, one small row per key) and only then joins the
dimension. Joining the aggregated fact to a dimension keeps exactly the
members the fact uses, which is the pruned mart dimension, so reports read
the same members the data mart publishes without a separate pruning pass.

The management reports also take a published ``mart``; then they read its
tables and leave the landing feeds alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import key_to_date
from starforge.operators.audit import TOTAL_TYPE, joined_fact, union_all
from starforge.operators.dimensions import UNKNOWN_KEY
from starforge.operators.facts import LOOKUPS
from starforge.operators.mart import DIMENSION_KEYS, Mart, star
from starforge.plans import load
from starforge.plans.assignments import DWH, INTEGRATION, landing_amounts, warehouse
from starforge.plans.star_schema import publish_mart
from starforge.session import new_run_dir
from starforge.sources.landing import SOURCE_A, SOURCE_B
from starforge.sources.tables import write_table


def _count():
    return F.count(F.lit(1))


def _amount():
    return F.sum("amount").cast(TOTAL_TYPE)


def amount_by_unit_source(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Assignments and total amount per unit member and source feed."""
    wh = mart or warehouse(spark, root, lazy=True)
    per_key = wh.fact_with("unit_key").groupBy("unit_key", "source_system").agg(
        _count().alias("assignments"), F.sum("amount").alias("amount"))
    joined = per_key.join(wh.dims["dim_unit"].select("unit_key", "unit"), "unit_key")
    return joined.groupBy("unit", "source_system").agg(
        F.sum("assignments").alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))


def amount_by_start_quarter(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Assignments and amount per start year, quarter label and source, through the star schema."""
    wh = mart or warehouse(spark, root, lazy=True)
    per_key = wh.fact_with().groupBy("date_key", "source_system").agg(
        _count().alias("assignments"), F.sum("amount").alias("amount"))
    joined = per_key.join(wh.dims["dim_start_date"].select("date_key", "year", "quarter"), "date_key")
    return joined.groupBy("year", "quarter", "source_system").agg(
        F.sum("assignments").alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))


def amount_by_start_month(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Assignments, amount and average amount per start month with its Italian name."""
    wh = mart or warehouse(spark, root, lazy=True)
    per_key = wh.fact_with().groupBy("date_key").agg(_count().alias("assignments"), F.sum("amount").alias("amount"))
    joined = per_key.join(wh.dims["dim_start_date"].select("date_key", "year", "month", "month_name"), "date_key")
    out = joined.groupBy("year", "month", "month_name").agg(
        F.sum("assignments").alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"))
    return out.withColumn("average_amount", F.col("amount").cast("double") / F.col("assignments"))


def manager_workload(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Per cleaned manager: assignments, total amount and mean duration in days."""
    wh = mart or warehouse(spark, root, lazy=True)
    per_key = wh.fact_with("manager_key").groupBy("manager_key").agg(
        _count().alias("assignments"), F.sum("amount").alias("amount"),
        F.sum("duration_days").alias("_dsum"), F.count("duration_days").alias("_dn"))
    joined = per_key.join(wh.dims["dim_manager"].select("manager_key", "manager", "source_system"), "manager_key")
    return joined.groupBy("manager", "source_system").agg(
        F.sum("assignments").alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        (F.sum("_dsum") / F.sum("_dn")).cast("double").alias("average_duration"))


def contractor_totals(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Per contractor member: assignments, amount, first start and last end date."""
    wh = mart or warehouse(spark, root, lazy=True)
    per_key = wh.fact_with("contractor_key").groupBy("contractor_key").agg(
        _count().alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        F.min(F.when(F.col("date_key") != UNKNOWN_KEY, F.col("date_key"))).alias("_first"),
        F.max(F.when(F.col("date_key_end") != UNKNOWN_KEY, F.col("date_key_end"))).alias("_last"))
    members = wh.dims["dim_contractor"].select("contractor_key", "contractor", "vat_number", "tax_code")
    joined = per_key.join(members, "contractor_key")
    # Date keys encode yyyymmdd, so the earliest key is the earliest date.
    return joined.select("contractor", "vat_number", "tax_code", "assignments", "amount",
                         key_to_date("_first").alias("first_start"), key_to_date("_last").alias("last_end"))


def duration_by_class(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Duration statistics per recoded class member."""
    wh = mart or warehouse(spark, root, lazy=True)
    per_key = wh.fact_with("class_key").groupBy("class_key").agg(
        _count().alias("assignments"), F.count("duration_days").alias("with_duration"),
        F.min("duration_days").alias("min_days"), F.max("duration_days").alias("max_days"),
        F.avg("duration_days").cast("double").alias("average_days"))
    members = wh.dims["dim_classification"].select("class_key", "class_code", "class_description")
    return per_key.join(members, "class_key").select(
        "class_code", "class_description", "assignments", "with_duration", "min_days", "max_days", "average_days")


def act_totals(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Per act member: assignments, amount and number of distinct contractor keys."""
    wh = mart or warehouse(spark, root, lazy=True)
    per_key = wh.fact_with("act_key", "contractor_key").groupBy("act_key").agg(
        _count().alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        F.count_distinct("contractor_key").alias("contractors"))
    members = wh.dims["dim_act"].select("act_key", "act_number", "act_year", "act_subject", "source_system")
    return per_key.join(members, "act_key").select(
        "act_number", "act_year", "act_subject", "source_system", "assignments", "amount", "contractors")


MANAGEMENT_REPORTS = (amount_by_unit_source, amount_by_start_quarter, amount_by_start_month, manager_workload,
                      contractor_totals, duration_by_class, act_totals)


def mart_report_book(spark: SparkSession, root: str) -> DataFrame:
    """Publish the data mart, write every management report from it, and return each one's totals."""
    mart, run = publish_mart(spark, root), new_run_dir(spark, "report_book")
    totals = []
    for report in MANAGEMENT_REPORTS:
        written = write_table(report(spark, root, mart), f"{run}/{report.__name__}")
        amount = F.sum("amount") if "amount" in written.columns else F.lit(None)
        totals.append(written.agg(_count().alias("row_count"), F.coalesce(F.sum("assignments"), F.lit(0)).alias("assignments"),
                                  amount.cast(TOTAL_TYPE).alias("amount")).select(F.lit(report.__name__).alias("report"), "*"))
    return union_all(totals)


def star_view(mart: Mart) -> DataFrame:
    """Every mart fact row with the attributes of its seven dimensions."""
    start = {"date": "start_date", "month_name": "start_month_name", "quarter": "start_quarter", "day_name": "start_day_name"}
    dims = mart.dims | {"dim_start_date": mart.dims["dim_start_date"].withColumnsRenamed(start),
                        "dim_end_date": mart.dims["dim_end_date"].withColumnRenamed("date_end", "end_date")}
    columns = {"dim_unit": ["unit"], "dim_classification": ["class_code", "class_description"], "dim_contractor": ["contractor"],
               "dim_manager": ["manager"], "dim_act": ["act_number", "act_year"], "dim_start_date": list(start.values()), "dim_end_date": ["end_date"]}
    return star(mart.fact, dims, columns).select("row_id", "source_system", "amount", "duration_days", *[c for names in columns.values() for c in names])


def mart_star_view(spark: SparkSession, root: str) -> DataFrame:
    """The published mart as one wide table."""
    return star_view(load.published_mart(spark, load.loaded(spark, root)))


def class_recode_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amount per source, original and recoded class code, with recoding and member flags."""
    wh = warehouse(spark, root, lazy=True)
    return wh.fact_with("class_key").groupBy("source_system", "class_code_original", "class_code").agg(
        F.max(F.col("class_key") != UNKNOWN_KEY).alias("has_member"),
        _count().alias("rows"), _amount().alias("amount"),
    ).select("source_system", "class_code_original", "class_code",
             F.coalesce(~F.col("class_code").eqNullSafe(F.col("class_code_original")), F.lit(False)).alias("recoded"),
             "has_member", "rows", "amount")


UNKNOWN_DIMENSIONS = [("act", "act_key"), ("classification", "class_key"), ("unit", "unit_key"),
                      ("contractor", "contractor_key"), ("manager", "manager_key"),
                      ("start_date", "date_key"), ("end_date", "date_key_end")]


def unknown_member_usage(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and amount under the unknown member, per dimension and source (14 rows)."""
    fact = warehouse(spark, root, lazy=True).fact_with(*LOOKUPS)
    aggs = []
    entries = []
    for i, (dim, key) in enumerate(UNKNOWN_DIMENSIONS):
        for j, src in enumerate((SOURCE_A, SOURCE_B)):
            hit = (F.col(key) == UNKNOWN_KEY) & (F.col("source_system") == src)
            aggs += [F.count_if(hit).alias(f"r{i}_{j}"), F.sum(F.when(hit, F.col("amount"))).alias(f"a{i}_{j}")]
            entries.append(F.struct(F.lit(dim).alias("dimension"), F.lit(src).alias("source_system"),
                                    F.col(f"r{i}_{j}").alias("rows"),
                                    F.coalesce(F.col(f"a{i}_{j}"), F.lit(0)).cast(TOTAL_TYPE).alias("amount")))
    return fact.agg(*aggs).select(F.inline(F.array(*entries)))


def unmatched_lookup_values(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank natural values that found no dimension member, with their row counts."""
    fact = warehouse(spark, root, lazy=True).fact_with(*LOOKUPS)
    lookups = [("unit", F.col("unit"), "unit_key"), ("classification", F.col("class_code"), "class_key"),
               ("contractor", F.col("contractor"), "contractor_key"),
               ("act", F.col("act_number").cast("string"), "act_key"), ("manager", F.col("manager"), "manager_key")]
    misses = F.array(*[F.when(F.col(key) == UNKNOWN_KEY, F.struct(F.lit(name).alias("lookup"), value.alias("value")))
                       for name, value, key in lookups])
    exploded = fact.select("source_system", F.explode(F.filter(misses, lambda m: m.isNotNull())).alias("m"))
    kept = exploded.filter(F.col("m.value").isNotNull() & (F.btrim(F.col("m.value"), F.lit(" ")) != ""))
    return kept.groupBy(F.col("m.lookup").alias("lookup"), F.col("m.value").alias("value"), "source_system").agg(
        _count().alias("rows"))


def mart_pruning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Integration members against published mart members per dimension."""
    warehouse_dir = load.loaded(spark, root)
    members = union_all([
        load.read_layer_table(spark, warehouse_dir, layer, name).select(
            F.lit(name).alias("table_name"), F.lit(layer == DWH).alias("in_mart"), F.col(dk).alias("key"))
        for name, (_, dk) in DIMENSION_KEYS.items() for layer in (INTEGRATION, DWH)])
    return members.groupBy("table_name").agg(
        F.count_if(~F.col("in_mart")).alias("integration_members"), F.count_if("in_mart").alias("mart_members"),
        F.max(F.col("in_mart") & (F.col("key") == UNKNOWN_KEY)).alias("unknown_kept"),
    ).select("table_name", "integration_members", "mart_members",
             (F.col("integration_members") - F.col("mart_members")).alias("pruned"), "unknown_kept")


def load_row_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows at landing, with an amount, staged, in the fact and in the star join."""
    warehouse_dir = load.loaded(spark, root)
    landing = union_all([df.select(F.lit(src).alias("source_system"), "amount_text")
                         for df, src in landing_amounts(warehouse(spark, root, lazy=True))])
    mart = load.published_mart(spark, warehouse_dir)
    stages = union_all([
        landing.select("source_system", F.lit("landing_rows").alias("stage")),
        landing.filter(F.col("amount_text").isNotNull()).select("source_system", F.lit("amount_rows").alias("stage")),
        load.read_layer_table(spark, warehouse_dir, INTEGRATION, "staged_feeds").select("source_system", F.lit("staged_rows").alias("stage")),
        load.read_layer_table(spark, warehouse_dir, INTEGRATION, "fact_assignments").select("source_system", F.lit("fact_rows").alias("stage")),
        joined_fact(mart.fact, mart.dims).select("source_system", F.lit("mart_rows").alias("stage")),
    ])
    names = ["landing_rows", "amount_rows", "staged_rows", "fact_rows", "mart_rows"]
    sources = (SOURCE_A, SOURCE_B)
    wide = stages.agg(*[F.count_if((F.col("stage") == n) & (F.col("source_system") == src)).alias(f"{n}{j}")
                        for n in names for j, src in enumerate(sources)])
    entries = []
    for j, src in enumerate(sources):
        c = {n: F.col(f"{n}{j}") for n in names}
        holds = ((c["amount_rows"] == c["staged_rows"]) & (c["staged_rows"] == c["fact_rows"])
                 & (c["fact_rows"] == c["mart_rows"]))
        entries.append(F.struct(F.lit(src).alias("source_system"), *[c[n].alias(n) for n in names],
                                holds.alias("holds")))
    return wide.select(F.inline(F.array(*entries)))
