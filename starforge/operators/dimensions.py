"""Dimension builders: survivorship, source precedence, unknown members, calendars.

Each dimension is built with a single aggregation over the staged rows of both
feeds. Source precedence (feed A's attributes first, feed B only for members A
lacks) is decided inside that aggregation from per-feed conditional maxima, so
no anti-join against the other feed and no second shuffle is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_key, day_name, month_name, quarter_label
from starforge.operators.keys import dense_ids
from starforge.sources.landing import SOURCE_A, SOURCE_B, SOURCE_ETL

# Placeholder values of the unknown members (key -1).
UNKNOWN_ACT = "*** atto fittizio"
UNKNOWN_CLASS = "*** classificazione fittizia"
UNKNOWN_UNIT = "*** struttura fittizia"
UNKNOWN_CONTRACTOR = "*** soggetto fittizio"
UNKNOWN_MANAGER = "*** responsabile fittizio"
UNKNOWN_MONTH = "*** mese fittizio"
UNKNOWN_QUARTER = "*** trimestre fittizio"
UNKNOWN_DAY = "*** giorno fittizio"
UNKNOWN_DATE = dt.date(1900, 1, 1)

UNKNOWN_KEY = -1


def from_a() -> Column:
    return F.col("source_system") == SOURCE_A


def with_unknown(dim: DataFrame, values: dict) -> DataFrame:
    """Append the unknown member: the given values, NULL in every other column."""
    types = {f.name: f.dataType for f in dim.schema.fields}
    row = dim.sparkSession.range(1).select(
        *[F.lit(values.get(name)).cast(types[name]).alias(name) for name in dim.columns])
    return dim.unionByName(row)


def survive(df: DataFrame, key: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """One row per key; each attribute takes its own non-NULL maximum."""
    return df.groupBy(*key).agg(*[F.max(a).alias(a) for a in attrs])


def only_in(secondary: DataFrame, primary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``secondary`` whose key the primary lacks (a left anti-join; NULL keys never match).

    The dimension builders decide feed precedence inside one aggregation
    instead; this operator serves callers that keep the feeds apart.
    """
    return secondary.join(primary.select(*key).distinct(), list(key), "left_anti")


def ordered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows sorted ascending by ``cols``, NULLs last (for written output)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def preferred_source(in_a: Column) -> Column:
    return F.when(in_a, F.lit(SOURCE_A)).otherwise(F.lit(SOURCE_B))


#: Natural key of each dimension whose surrogate keys are numbered.
NATURAL_KEYS = {"dim_act": "act_number", "dim_classification": "class_code", "dim_unit": "unit",
                "dim_contractor": "contractor", "dim_manager": "manager"}


def keep_keys(dim: DataFrame, earlier: DataFrame, natural: str, key: str) -> DataFrame:
    """``dim`` with the keys that its members have in ``earlier``; new members are numbered after the greatest of those."""
    # Keys are settled on narrow rows, so that the attributes are built and moved once.
    members = dim.filter(F.col(key) != UNKNOWN_KEY).select(F.col(natural).alias("_natural"), F.col(key).alias("_number"))
    known = earlier.filter(F.col(key) != UNKNOWN_KEY).select(F.col(natural).alias("_known"), F.col(key).alias("_key"))
    last = known.agg(F.max("_key")).first()[0] or 0
    matched = members.join(known, F.col("_natural").eqNullSafe(F.col("_known")), "left")
    new = dense_ids(matched.filter("_key IS NULL").select("_natural", "_number"), ["_natural"], "_key")
    keys = matched.filter("_key IS NOT NULL").select("_number", "_key").unionByName(new.select("_number", (F.col("_key") + last).alias("_key")))
    return dim.join(keys, F.col(key) == F.col("_number"), "left").withColumn(key, F.coalesce("_key", key)).select(dim.columns)


def member_changes(dim: DataFrame, earlier: DataFrame, natural: str, key: str) -> DataFrame:
    """natural_key, status ('new', 'changed' or 'kept'), previous_key and surrogate_key of each member of ``dim``."""
    attributes = F.struct(*[c for c in dim.columns if c != key])
    now = dim.filter(F.col(key) != UNKNOWN_KEY).select(F.col(natural).alias("natural"), F.col(key).alias("surrogate_key"), attributes.alias("now"))
    then = earlier.filter(F.col(key) != UNKNOWN_KEY).select(F.col(natural).alias("_natural"), F.col(key).alias("previous_key"), attributes.alias("then"))
    status = F.when(F.col("previous_key").isNull(), "new").when(F.col("now").eqNullSafe(F.col("then")), "kept").otherwise("changed")
    return now.join(then, F.col("natural").eqNullSafe(F.col("_natural")), "left").select(
        F.col("natural").cast("string").alias("natural_key"), status.alias("status"), "previous_key", "surrogate_key")


def dim_act(staged: DataFrame) -> DataFrame:
    """One member per act number: feed A's maxima, or feed B's year for B-only acts."""
    a = from_a()
    acts = (
        staged.filter(F.col("act_number").isNotNull())
        .groupBy("act_number")
        .agg(
            F.max(a).alias("_in_a"),
            F.max(F.when(a, F.col("act_year"))).alias("_year_a"),
            F.max(F.when(~a, F.col("act_year"))).alias("_year_b"),
            F.max(F.when(a, F.col("act_subject"))).alias("act_subject"),
            F.max(F.when(a, F.col("legal_basis"))).alias("legal_basis"),
        )
        .select(
            "act_number",
            F.when(F.col("_in_a"), F.col("_year_a")).otherwise(F.col("_year_b")).alias("act_year"),
            "act_subject", "legal_basis", preferred_source(F.col("_in_a")).alias("source_system"),
        )
    )
    keyed = dense_ids(acts, ["act_number"], "act_key")
    return with_unknown(keyed, {"act_key": UNKNOWN_KEY, "act_subject": UNKNOWN_ACT, "source_system": SOURCE_ETL})


def dim_classification(staged: DataFrame) -> DataFrame:
    """One member per feed A class code (NULL included) with its greatest description."""
    classes = survive(staged.filter(from_a()), ["class_code"], ["class_description"]).withColumn(
        "source_system", F.lit(SOURCE_A))
    keyed = dense_ids(classes, ["class_code"], "class_key")
    return with_unknown(keyed, {"class_key": UNKNOWN_KEY, "class_description": UNKNOWN_CLASS,
                                "source_system": SOURCE_ETL})


def dim_unit(staged: DataFrame) -> DataFrame:
    """Non-NULL unit names of feed A, plus those only feed B has."""
    units = (
        staged.filter(F.col("unit").isNotNull())
        .groupBy("unit")
        .agg(preferred_source(F.max(from_a())).alias("source_system"))
    )
    keyed = dense_ids(units, ["unit"], "unit_key")
    return with_unknown(keyed, {"unit_key": UNKNOWN_KEY, "unit": UNKNOWN_UNIT, "source_system": SOURCE_ETL})


def dim_contractor(staged: DataFrame) -> DataFrame:
    """One member per feed A contractor name (NULL included) with surviving VAT and tax code."""
    contractors = survive(staged.filter(from_a()), ["contractor"], ["vat_number", "tax_code"]).withColumn(
        "source_system", F.lit(SOURCE_A))
    keyed = dense_ids(contractors, ["contractor"], "contractor_key")
    return with_unknown(keyed, {"contractor_key": UNKNOWN_KEY, "contractor": UNKNOWN_CONTRACTOR,
                                "source_system": SOURCE_ETL})


def dim_manager(mapping_with_source: DataFrame) -> DataFrame:
    """One member per cleaned manager name, credited to feed A when any original comes from A.

    ``mapping_with_source`` has ``manager`` (cleaned), ``manager_original`` and
    ``in_a`` (the original occurs in a feed A row).
    """
    managers = mapping_with_source.groupBy("manager").agg(
        preferred_source(F.max("in_a")).alias("source_system"))
    keyed = dense_ids(managers, ["manager"], "manager_key")
    return with_unknown(keyed, {"manager_key": UNKNOWN_KEY, "manager": UNKNOWN_MANAGER,
                                "source_system": SOURCE_ETL})


CALENDAR_COLUMNS = ["date_key", "date", "month", "year", "month_name", "quarter", "day_name"]


def calendar(staged: DataFrame, date_col: str, suffix: str = "", locale: str = "it") -> DataFrame:
    """One member per observed non-NULL date, keyed ``yyyymmdd``; gaps are not filled."""
    names = {c: (c + suffix) for c in CALENDAR_COLUMNS}
    dates = staged.select(F.col(date_col).alias("_d")).filter(F.col("_d").isNotNull()).distinct()
    d = F.col("_d")
    members = dates.select(
        date_key(d).alias(names["date_key"]),
        d.alias(names["date"]),
        F.month(d).alias(names["month"]),
        F.year(d).alias(names["year"]),
        month_name(d, locale).alias(names["month_name"]),
        quarter_label(d).alias(names["quarter"]),
        day_name(d, locale).alias(names["day_name"]),
        F.lit(SOURCE_ETL).alias("source_system"),
    )
    return with_unknown(members, {
        names["date_key"]: UNKNOWN_KEY, names["date"]: UNKNOWN_DATE, names["month"]: 1,
        names["year"]: 1900, names["month_name"]: UNKNOWN_MONTH, names["quarter"]: UNKNOWN_QUARTER,
        names["day_name"]: UNKNOWN_DAY, "source_system": SOURCE_ETL,
    })


def dim_start_date(staged: DataFrame, locale: str = "it") -> DataFrame:
    return calendar(staged, "start_date", "", locale)


def dim_end_date(staged: DataFrame, locale: str = "it") -> DataFrame:
    return calendar(staged, "end_date", "_end", locale)
