"""Reconciliation, key checks and landing profiles.

Everything here is an aggregation that the engine partially aggregates on the
map side; no step collects a group or a table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starforge.functions.amounts import to_amount
from starforge.operators.keysets import counts_in, key_pairs, key_words, missing_words, repeated_words, stored
from starforge.operators.mart import DIMENSION_KEYS, star, used_keys

TOTAL_TYPE = DecimalType(28, 2)
TOTAL_COLUMNS = ("amount", "source_system", "layer")


def total(df: DataFrame, amount: Column, labels: dict, by: Sequence[str] = ()) -> DataFrame:
    """Decimal sum of ``amount`` (grouped by ``by``) with constant label columns.

    Ungrouped, an empty input still gives one row, with a NULL amount.
    """
    agg = F.sum(amount).cast(TOTAL_TYPE).alias("amount")
    out = df.groupBy(*by).agg(agg) if by else df.agg(agg)
    return out.select("amount", *by, *[F.lit(v).alias(k) for k, v in labels.items()])


def reconcile(landing: list[tuple[DataFrame, str]], fact: DataFrame, mart_fact: DataFrame, mart_dims: dict,
              layers: tuple[str, str, str]) -> DataFrame:
    """Total amount per source at landing, integration and mart (through the star join).

    ``landing`` holds (feed with ``amount_text``, source label) pairs.
    """
    landing_layer, integration_layer, mart_layer = layers
    return union_all([
        landing_totals(landing, landing_layer),
        total(fact, F.col("amount"), {"layer": integration_layer}, by=["source_system"]).select(*TOTAL_COLUMNS),
        total(joined_fact(mart_fact, mart_dims), F.col("amount"), {"layer": mart_layer}, by=["source_system"]).select(*TOTAL_COLUMNS)])


def landing_totals(landing: list[tuple[DataFrame, str]], layer: str) -> DataFrame:
    return union_all([total(df, to_amount("amount_text"), {"source_system": src, "layer": layer}).select(*TOTAL_COLUMNS) for df, src in landing])


def keys_resolve(used: DataFrame, dims: dict) -> bool:
    """Whether every used key stands exactly once in its dimension, so that the star join neither loses nor multiplies a row."""
    held = stored(dimension_words(dims))
    return missing_words(used, held).isEmpty() and repeated_words(held).isEmpty()


def joined_fact(fact: DataFrame, dims: dict, used: DataFrame | None = None) -> DataFrame:
    """amount and source_system of the fact rows as they come out of the join with every dimension.

    The join is carried out only where it can change anything. ``used`` are the fact's key sets, if known.
    """
    if not keys_resolve(used_keys(fact) if used is None else used, dims):
        fact = star(fact.select("amount", "source_system", *[k for k, _ in DIMENSION_KEYS.values()]), dims)
    return fact.select("amount", "source_system")


def reconcile_differences(reconciled: DataFrame, layers: tuple[str, str, str]) -> DataFrame:
    """One row per landing source with the three totals, their differences and a balance flag."""
    landing_layer, integration_layer, mart_layer = layers

    def pick(layer: str) -> Column:
        return F.max(F.when(F.col("layer") == layer, F.col("amount")))

    def seen(layer: str) -> Column:
        return F.max(F.col("layer") == layer)

    wide = reconciled.groupBy("source_system").agg(
        pick(landing_layer).alias("landing_amount"), pick(integration_layer).alias("integration_amount"),
        pick(mart_layer).alias("mart_amount"), seen(landing_layer).alias("_has_landing"))
    la, ia, ma = F.col("landing_amount"), F.col("integration_amount"), F.col("mart_amount")
    return wide.filter("_has_landing").select(
        "source_system", la.cast(TOTAL_TYPE).alias("landing_amount"),
        ia.cast(TOTAL_TYPE).alias("integration_amount"), ma.cast(TOTAL_TYPE).alias("mart_amount"),
        (ia - la).cast(DecimalType(29, 2)).alias("integration_minus_landing"),
        (ma - ia).cast(DecimalType(29, 2)).alias("mart_minus_integration"),
        (la.eqNullSafe(ia) & ia.eqNullSafe(ma)).alias("balanced"),
    )


def dimension_words(dims: dict) -> DataFrame:
    """The key sets of all dimensions."""
    return union_all([key_words(dims[name], {name: key}) for name, (_, key) in DIMENSION_KEYS.items()])


def key_violations(dims: dict) -> DataFrame:
    """NULL or repeated key values of the dimensions. No dimension is grouped by key but where its key set gives cause to."""
    wrong = stored(repeated_words(dimension_words(dims)))
    pairs = union_all([key_pairs(dims[name], {name: key}) for name, (_, key) in DIMENSION_KEYS.items()])
    counts = counts_in(pairs if not wrong.isEmpty() else pairs.limit(0), wrong)
    return counts.filter("key IS NULL OR rows > 1").select(
        F.col("set_name").alias("table_name"), F.col("key").alias("key_value"),
        F.when(F.col("key").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("problem"), F.col("rows").alias("occurrences"))


def orphans(fact: DataFrame, dims: dict) -> DataFrame:
    """Fact key values (NULL included) with no member in their dimension, and their row counts: table_name, fact_column, key_value, fact_rows.

    Key sets from one pass over the fact say whether there are any; only then are rows counted.
    """
    lost = stored(missing_words(used_keys(fact), dimension_words(dims)))
    pairs = key_pairs(fact, {name: key for name, (key, _) in DIMENSION_KEYS.items()})
    columns = F.create_map(*[F.lit(x) for name, (key, _) in DIMENSION_KEYS.items() for x in (name, key)])
    return counts_in(pairs if not lost.isEmpty() else pairs.limit(0), lost).select(
        F.col("set_name").alias("table_name"), columns[F.col("set_name")].alias("fact_column"), F.col("key").alias("key_value"), F.col("rows").alias("fact_rows"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(df: DataFrame, labels: dict, rsd: float = 0.01) -> DataFrame:
    """Rows, exact NULL count and approximate distinct count of every column, in one scan.

    Rows are unpivoted into (column, value) pairs and aggregated per column,
    so each group carries one HyperLogLog sketch; the partial aggregation
    leaves one small buffer per column and task before the shuffle. Values of
    one column share a type, so comparing their text forms is exact.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_v"))
                      for c in df.columns])
    pairs = df.select(F.inline(cells))
    out = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_v").isNull()).alias("nulls"),
        F.approx_count_distinct("_v", rsd).alias("distinct_approx"))
    return out.select(*[F.lit(v).alias(k) for k, v in labels.items()], "column_name", "rows", "nulls",
                      "distinct_approx")
