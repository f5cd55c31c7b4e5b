"""Data mart: narrow fact, pruned dimensions and the star join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keysets import in_set, key_words, shared, stored

MART_FACT_COLUMNS = [
    "row_id", "id", "unit_key", "class_key", "date_key", "date_key_end", "contractor_key", "manager_key",
    "act_key", "amount", "duration_days", "source_system", "load_timestamp",
]

# Dimension table -> (fact key column, dimension key column).
DIMENSION_KEYS = {
    "dim_act": ("act_key", "act_key"),
    "dim_classification": ("class_key", "class_key"),
    "dim_unit": ("unit_key", "unit_key"),
    "dim_contractor": ("contractor_key", "contractor_key"),
    "dim_manager": ("manager_key", "manager_key"),
    "dim_start_date": ("date_key", "date_key"),
    "dim_end_date": ("date_key_end", "date_key_end"),
}


@dataclass(frozen=True)
class Mart:
    """A written data mart: its fact, and its dimensions by table name. Reports read it like a load in progress."""

    fact: DataFrame
    dims: dict[str, DataFrame]

    def fact_with(self, *keys: str) -> DataFrame:
        """The fact; it has every dimension key already."""
        return self.fact


def publish_fact(fact: DataFrame, cols=MART_FACT_COLUMNS) -> DataFrame:
    return fact.select(*cols)


def used_keys(fact: DataFrame) -> DataFrame:
    """The keys that the fact uses of every dimension, as bitmaps, from one pass over its key columns."""
    return stored(key_words(fact, {name: key for name, (key, _) in DIMENSION_KEYS.items()}))


def prune(name: str, dim: DataFrame, used: DataFrame) -> DataFrame:
    """Members of a dimension whose key is used; columns unchanged."""
    return in_set(dim, DIMENSION_KEYS[name][1], used, name)


def prune_all(dims: dict, fact: DataFrame) -> dict:
    used = shared(used_keys(fact))
    return {name: prune(name, dims[name], used) for name in DIMENSION_KEYS}


def star(fact: DataFrame, dims: dict, columns: dict | None = None) -> DataFrame:
    """Inner-join the fact to every dimension on its key.

    ``columns`` optionally names, per dimension, the attributes to bring in;
    by default only the join happens (useful to test that every key resolves).
    """
    out = fact
    for name, (fk, dk) in DIMENSION_KEYS.items():
        wanted = (columns or {}).get(name, [])
        right = dims[name].select(F.col(dk).alias(f"_star_{dk}"), *wanted)
        out = out.join(right, F.col(fk) == F.col(f"_star_{dk}"), "inner").drop(f"_star_{dk}")
    return out
