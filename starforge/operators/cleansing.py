"""Manager-name cleansing: titles, interim suffixes and known misspellings.

Cleaning runs on the distinct original names only (after title-casing), never
per fact row, and yields a mapping original -> cleaned name that is unique on
the original, so joining facts through it cannot multiply rows.

Steps, for a non-blank original:

1. delete every occurrence of a title, in any case and anywhere, the longest
   title first at each position, then trim spaces;
2. if the result ends with an interim suffix (``a.i``, then ``a.i.``), drop
   it; otherwise, if it equals an alias of the correction list (ignoring
   case), replace it with the title-cased canonical name; then trim again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import (
    drop_last_chars,
    ends_with_any,
    is_blank,
    strip_prefix,
    strip_tokens,
    title_case,
    trim_spaces,
)
from starforge.operators.dimensions import from_a

# Titles removed from manager names, as listed in the cleansing rules.
TITLES = ("il direttore del settore dott.", "direttore settore entrate dott.", "avvocato", "dott.ssa",
          "dr.ssa", "arch.", "dott.", "ing.", "avv.", "avv,", "dr.")

# Leading titles of the older prefix variant, in the order they are tried.
PREFIX_ORDER = ("ing.", "arch.", "avv.", "avv,", "avvocato", "il direttore del settore dott.",
                "direttore settore entrate dott.", "dott.ssa", "dott.", "dr.ssa", "dr.")

# Interim ("ad interim") suffixes, in the order they are tested.
INTERIM_SUFFIXES = ("a.i", "a.i.")


@dataclass(frozen=True)
class CleansingConfig:
    titles: Sequence[str] = TITLES
    suffixes: Sequence[str] = INTERIM_SUFFIXES
    ignore_case: bool = True
    extra: dict = field(default_factory=dict)


def alias_table(aliases: DataFrame) -> DataFrame:
    """Aliases keyed by their lower-case form, one row per key, canonical title-cased."""
    return (
        aliases.select(F.lower("alias").alias("_alias_key"), F.col("alias").alias("_alias"),
                       title_case("canonical").alias("_canonical"))
        .groupBy("_alias_key")
        .agg(F.min("_alias").alias("alias_used"), F.min("_canonical").alias("_canonical"))
    )


def clean_names(names: DataFrame, col: str, aliases: DataFrame, config: CleansingConfig = CleansingConfig()) -> DataFrame:
    """Add ``stripped``, ``via`` ('suffix', 'alias' or 'none'), ``alias_used`` and ``cleaned``.

    ``names`` should be distinct on ``col``; blank values are expected to be
    filtered out beforehand.
    """
    stripped = strip_tokens(F.col(col), config.titles, config.ignore_case)
    with_stripped = names.withColumn("stripped", stripped)
    joined = with_stripped.join(alias_table(aliases), F.lower(F.col("stripped")) == F.col("_alias_key"), "left")
    s = F.col("stripped")
    tests = [(ends_with_any(s, suf, config.ignore_case), len(suf)) for suf in config.suffixes]
    cleaned = None
    via = None
    for test, n in tests:
        cleaned = F.when(test, drop_last_chars(s, n)) if cleaned is None else cleaned.when(test, drop_last_chars(s, n))
        via = F.when(test, F.lit("suffix")) if via is None else via.when(test, F.lit("suffix"))
    matched = F.col("_alias_key").isNotNull()
    cleaned = cleaned.when(matched, F.col("_canonical")).otherwise(s)
    via = via.when(matched, F.lit("alias")).otherwise(F.lit("none"))
    any_suffix = None
    for test, _ in tests:
        any_suffix = test if any_suffix is None else any_suffix | test
    return joined.select(
        *[F.col(c) for c in names.columns],
        F.col("stripped"),
        via.alias("via"),
        F.when(~any_suffix & matched, F.col("alias_used")).alias("alias_used"),
        trim_spaces(cleaned).alias("cleaned"),
    )


def manager_originals(staged: DataFrame) -> DataFrame:
    """Distinct non-blank staged manager names with ``in_a`` (seen in a feed A row)."""
    return (
        staged.filter(~is_blank(F.col("manager")))
        .groupBy("manager")
        .agg(F.max(from_a()).alias("in_a"))
    )


def manager_cleansing(staged: DataFrame, aliases: DataFrame, config: CleansingConfig = CleansingConfig()) -> DataFrame:
    """Per original: ``manager_original``, ``in_a``, ``stripped``, ``via``, ``alias_used``, ``manager``."""
    cleaned = clean_names(manager_originals(staged), "manager", aliases, config)
    return cleaned.select(
        F.col("manager").alias("manager_original"), "in_a", "stripped", "via", "alias_used",
        F.col("cleaned").alias("manager"),
    )


def manager_mapping(cleansing: DataFrame) -> DataFrame:
    """The mapping table: (manager, manager_original), unique on the original."""
    return cleansing.select("manager", "manager_original")


def prefix_strip(df: DataFrame, col: str, prefixes: Sequence[str] = PREFIX_ORDER, ignore_case: bool = True) -> DataFrame:
    """Older variant: remove at most one leading title, trying titles in order."""
    return df.withColumn("stripped", strip_prefix(F.col(col), prefixes, ignore_case))
