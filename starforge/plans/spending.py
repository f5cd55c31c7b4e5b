"""Amounts by year of competence, with subtotals, within a year, and far out of line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.audit import TOTAL_TYPE
from starforge.operators.dimensions import UNKNOWN_KEY, UNKNOWN_UNIT
from starforge.operators.facts import CLASS_RECODES
from starforge.operators.mart import Mart
from starforge.plans.assignments import warehouse
from starforge.sources.landing import SOURCE_A

#: Steps of the logarithm in which distinct amounts are numbered; one step holds amounts within 0.1 %.
STEPS = 1000
#: Limits are results of floating-point arithmetic; amounts this close to one lie on it.
TOLERANCE = 1e-9


def amount_by_accrual_year(spark: SparkSession, root: str) -> DataFrame:
    """Amounts spread evenly over the days of each assignment, per calendar year and unit.

    Assignments without two dates in order count whole, under no year. Those of
    one unit and period are added up before they are spread.
    """
    staged = warehouse(spark, root, lazy=True).staged_values
    periods = staged.select(F.coalesce("unit", F.lit(UNKNOWN_UNIT)).alias("unit"), "amount", F.when(
        F.col("start_date") <= F.col("end_date"), F.struct("start_date", "end_date")).alias("period")).groupBy("unit", "period").agg(
        F.count(F.lit(1)).alias("assignments"), F.sum("amount").cast("double").alias("amount"))
    start, end = F.col("period.start_date"), F.col("period.end_date")
    years = periods.withColumn("year", F.explode_outer(F.sequence(F.year(start), F.year(end))))
    first, last = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    days = F.date_diff(F.least(end, last), F.greatest(start, first)) + 1
    share = F.when(F.col("year").isNull(), 1.0).otherwise(days / (F.date_diff(end, start) + 1))
    return years.withColumn("part", F.col("amount") * share).groupBy("year", "unit").agg(
        F.sum("assignments").alias("assignments"), F.sum("part").alias("amount"))


def _quartiles(amounts: DataFrame) -> DataFrame:
    """class_code, q1 and q3 of the logarithms in ``amounts`` (class_code, log), interpolated between ranks.

    Distinct values are numbered within narrow steps of the logarithm, and the
    rows in the steps before are added, so no class is sorted in one task.
    """
    counts = amounts.groupBy("class_code", "log").agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.col("log") * STEPS))
    of_class = Window.partitionBy("class_code")
    before = lambda window, order: F.coalesce(F.sum("n").over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = counts.groupBy("class_code", "step").agg(F.sum("n").alias("n")).select(
        F.col("class_code").alias("c"), F.col("step").alias("s"), before(of_class, "step").alias("ahead"),
        F.sum("n").over(of_class).alias("total"))
    ranked = counts.withColumn("first", before(Window.partitionBy("class_code", "step"), "log")).join(
        steps, F.col("class_code").eqNullSafe(F.col("c")) & (F.col("step") == F.col("s"))).withColumn(
        "first", F.col("first") + F.col("ahead"))

    def at(rank: Column) -> Column:
        return F.max(F.when(F.col("first") <= rank, F.col("log")))

    found = {}
    for name, share in (("q1", 0.25), ("q3", 0.75)):
        place = (F.col("total") - 1) * share
        found |= {f"{name}_low": at(F.floor(place)), f"{name}_high": at(F.ceil(place)), f"{name}_part": F.max(place - F.floor(place))}
    between = lambda q: (F.col(f"{q}_low") + F.col(f"{q}_part") * (F.col(f"{q}_high") - F.col(f"{q}_low"))).alias(q)
    return ranked.groupBy("class_code").agg(*[c.alias(name) for name, c in found.items()]).select(
        "class_code", between("q1"), between("q3"))


def amount_outliers(spark: SparkSession, root: str, spread: float = 3.0) -> DataFrame:
    """Assignments whose amount is far below or above what their class usually costs, with the limits.

    The limits lie ``spread`` interquartile ranges outside the quartiles of the logarithms.
    """
    staged = warehouse(spark, root, lazy=True).staged_values.filter("amount > 0")
    rows = staged.select("source_system", "id", "class_code", "amount").replace(CLASS_RECODES, subset="class_code")
    range_ = F.col("q3") - F.col("q1")
    limits = _quartiles(rows.select("class_code", F.log(F.col("amount").cast("double")).alias("log"))).select(
        F.col("class_code").alias("c"), F.exp(F.col("q1") - spread * range_).alias("lower"), F.exp(F.col("q3") + spread * range_).alias("upper"))
    outside = (F.col("amount") < F.col("lower") * (1 - TOLERANCE)) | (F.col("amount") > F.col("upper") * (1 + TOLERANCE))
    return rows.join(limits, F.col("class_code").eqNullSafe(F.col("c"))).filter(outside).select(*rows.columns, "lower", "upper")


def management_cube(spark: SparkSession, root: str, mart: Mart | None = None) -> DataFrame:
    """Assignments, amount and contractors by start year, unit and class, with every subtotal.

    ``level`` names the columns that a row is grouped by; the others are null. The
    fact is first added up per member and contractor, so only those sums are
    multiplied for the eight levels.
    """
    wh = mart or warehouse(spark, root, lazy=True)
    sums = [F.sum("assignments").alias("assignments"), F.sum("amount").cast(TOTAL_TYPE).alias("amount")]
    per_key = wh.fact_with("unit_key", "class_key", "contractor_key").withColumn("assignments", F.lit(1)).groupBy(
        "date_key", "unit_key", "class_key", "contractor_key").agg(*sums)
    members = per_key.join(wh.dims["dim_start_date"].select("date_key", "year"), "date_key").join(
        wh.dims["dim_unit"].select("unit_key", "unit"), "unit_key").join(
        wh.dims["dim_classification"].select("class_key", "class_code"), "class_key")
    grouped = ["year", "unit", "class_code"]
    named = F.when(F.col("contractor_key") != UNKNOWN_KEY, F.col("contractor_key"))
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in grouped])
    return members.cube(*grouped).agg(level.alias("level"), *sums, F.count_distinct(named).alias("contractors")).select(
        "level", *grouped, "assignments", "amount", "contractors")


def contractor_peak_year(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """The ``days`` in a row in which each contractor was awarded most by one unit; the earliest of equal periods.

    An award that was delivered repeatedly counts once. Awards are added up per
    day before periods are compared, so a group holds one row a day at most.
    """
    staged = warehouse(spark, root, lazy=True).staged_values.filter(
        (F.col("source_system") == SOURCE_A) & F.col("contractor").isNotNull() & F.col("start_date").isNotNull())
    texts = {c: F.sha2(F.col(c).cast("binary"), 256) for c in ("act_subject", "legal_basis", "class_description")}
    awards = staged.withColumns(texts).distinct().withColumn("unit", F.coalesce("unit", F.lit(UNKNOWN_UNIT)))
    daily = awards.groupBy("contractor", "unit", F.unix_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("awards"), F.sum("amount").alias("amount"), F.max("amount").alias("largest_amount"))
    period = Window.partitionBy("contractor", "unit").orderBy("day").rangeBetween(0, days - 1)
    periods = daily.select("contractor", "unit", F.struct(
        F.sum("amount").over(period).cast(TOTAL_TYPE).alias("amount"), (-F.col("day")).alias("before"),
        F.sum("awards").over(period).alias("awards"), F.max("largest_amount").over(period).alias("largest_amount")).alias("period"))
    return periods.groupBy("contractor", "unit").agg(F.max("period").alias("peak")).select(
        "contractor", "unit", F.date_from_unix_date(-F.col("peak.before")).alias("period_start"), "peak.awards", "peak.amount", "peak.largest_amount")
