"""Fact loading: dimension lookups, date keys, duration, recoding.

Lookups are left equi-joins from a natural key to a surrogate key; a missing
or NULL natural key gets the unknown key -1. The join is declared plainly so
that adaptive execution measures the dimension at run time: a small one is
broadcast, a large one (acts and contractors grow with the fact) is joined by
shuffle, and skewed keys (a dominant contractor, or the NULL contractor of
every feed B row) are split across tasks.

Each join by shuffle moves whole rows. Where several dimensions are large, only
row numbers and natural keys go to them, and whole rows move once, to meet the
keys that were found.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_key, duration_days
from starforge.operators.dimensions import UNKNOWN_KEY, from_a

FACT_COLUMNS = [
    "row_id", "id", "unit_key", "class_key", "date_key", "date_key_end", "contractor_key", "manager_key",
    "act_key", "amount", "duration_days", "act_number", "act_year", "class_code_original", "class_code",
    "unit", "start_date", "end_date", "manager", "contractor", "source_system", "load_timestamp",
]

FACT_SCHEMA = (
    "row_id bigint, id bigint, unit_key bigint, class_key bigint, date_key int, date_key_end int, "
    "contractor_key bigint, manager_key bigint, act_key bigint, amount decimal(18,2), duration_days int, "
    "act_number bigint, act_year int, class_code_original string, class_code string, unit string, "
    "start_date date, end_date date, manager string, contractor string, source_system string, "
    "load_timestamp timestamp"
)

# Class code rewrites applied to the fact (original code kept beside it).
CLASS_RECODES = {"z1": "z5"}


def lookup_key(fact: DataFrame, dim: DataFrame, on: str, dim_on: str, key: str, default: int = UNKNOWN_KEY,
               spread: str | None = None) -> DataFrame:
    """Add ``key`` from ``dim`` where ``fact[on] == dim[dim_on]``; else ``default``.

    The dimension must be unique on ``dim_on``; its unknown member is never a
    join target. Equality is plain ``=``, so a NULL never matches.

    With ``spread`` (a column that varies across rows, such as a record id), rows
    whose natural key is NULL join on (true, that column) instead of NULL, so
    they hash across all shuffle partitions instead of landing in one task; the
    dimension side joins on (false, key), so they still never match.
    """
    right = dim.filter(F.col(dim_on).isNotNull() & (F.col(key) != default)).select(
        F.col(dim_on).alias("_lk_on"), F.col(key).alias("_lk_key"))
    if spread is None:
        joined = fact.join(right, F.col(on) == F.col("_lk_on"), "left")
    else:
        probe_type = dim.schema[dim_on].dataType
        left = fact.withColumns({
            "_lk_null": F.col(on).isNull(),
            "_lk_probe": F.coalesce(F.col(on), F.col(spread).cast(probe_type)),
        })
        right = right.withColumn("_lk_null_r", F.lit(False))
        joined = left.join(right, (F.col("_lk_null") == F.col("_lk_null_r"))
                           & (F.col("_lk_probe") == F.col("_lk_on")), "left").drop(
            "_lk_null", "_lk_probe", "_lk_null_r")
    return joined.withColumn(key, F.coalesce(F.col("_lk_key"), F.lit(default)).cast("long")).drop(
        "_lk_on", "_lk_key")


def lookup_keys_by_row(fact: DataFrame, lookups: dict[str, tuple[DataFrame, str, str]], default: int = UNKNOWN_KEY) -> DataFrame:
    """:func:`lookup_key` for several large dimensions, with one shuffle of whole rows.

    ``lookups`` maps each key to (dimension, natural key of the fact, natural key
    of the dimension). Rows are told apart by ``row_id`` within their feed, so
    both must be stored: a recomputed row could get another number.
    """
    number = F.when(from_a(), F.col("row_id")).otherwise(-F.col("row_id"))
    out = fact.withColumn("_lk_row", number)
    for key, (dim, on, dim_on) in lookups.items():
        right = dim.filter(F.col(dim_on).isNotNull() & (F.col(key) != default)).select(
            F.col(dim_on).alias("_lk_on"), F.col(key).alias("_lk_key"))
        found = fact.select(number.alias("_lk_found"), F.col(on).alias("_lk_probe")).join(
            right, F.col("_lk_probe") == F.col("_lk_on")).select("_lk_found", "_lk_key")
        out = out.join(found, F.col("_lk_row") == F.col("_lk_found"), "left").withColumn(
            key, F.coalesce(F.col("_lk_key"), F.lit(default)).cast("long")).drop("_lk_found", "_lk_key")
    return out.drop("_lk_row")


def recode(col: str, mapping: dict) -> "F.Column":
    expr = None
    for old, new in mapping.items():
        test = F.col(col) == old
        expr = F.when(test, F.lit(new)) if expr is None else expr.when(test, F.lit(new))
    return F.col(col) if expr is None else expr.otherwise(F.col(col))


def manager_keys(mapping: DataFrame, dim_manager: DataFrame) -> DataFrame:
    """Original manager name -> manager key (both sides are small, distinct-name tables)."""
    members = dim_manager.filter(F.col("manager_key") != UNKNOWN_KEY).select("manager", "manager_key")
    return mapping.join(members, "manager").select("manager_original", "manager_key")


#: Key of each lookup -> (dimension, natural key of the fact, natural key of the dimension).
LOOKUPS = {
    "unit_key": ("dim_unit", "unit", "unit"),
    "class_key": ("dim_classification", "class_code", "class_code"),
    "contractor_key": ("dim_contractor", "contractor", "contractor"),
    "act_key": ("dim_act", "act_number", "act_number"),
    "manager_key": ("dim_manager", "manager", "manager_original"),
}


def integration_fact(staged: DataFrame, dims: dict, mapping: Callable[[], DataFrame], recodes: dict = CLASS_RECODES,
                     lookups: Sequence[str] = tuple(LOOKUPS), large: Sequence[str] | None = None) -> DataFrame:
    """One row per staged row with its date keys and the keys named in ``lookups``, by default all.

    ``large`` names those whose dimensions are too large to send to every task, if
    that is known. It may only be given with stored row ids.
    """
    f = staged.select(
        "row_id", "id", "amount", "act_number", "act_year",
        F.col("class_code").alias("class_code_original"),
        recode("class_code", recodes).alias("class_code"),
        "unit", "start_date", "end_date", "manager", "contractor", "source_system", "load_timestamp",
    )

    def dimension(key: str) -> DataFrame:
        name = LOOKUPS[key][0]
        if key != "manager_key":
            return dims[name]
        keys = manager_keys(mapping(), dims[name])
        return keys if large is None or key in large else F.broadcast(keys)  # the size of a join can't be foreseen

    by_row = [key for key in lookups if key in large] if large and len(large) > 1 else []
    if by_row:
        f = lookup_keys_by_row(f, {key: (dimension(key), *LOOKUPS[key][1:]) for key in by_row})
    for key in lookups:
        if key not in by_row:
            _, natural, dim_natural = LOOKUPS[key]
            f = lookup_key(f, dimension(key), natural, dim_natural, key, spread="id")
    f = f.withColumns({
        "date_key": date_key("start_date", UNKNOWN_KEY),
        "date_key_end": date_key("end_date", UNKNOWN_KEY),
        "duration_days": duration_days("start_date", "end_date"),
    })
    return f.select(*[c for c in FACT_COLUMNS if c not in LOOKUPS or c in lookups])
