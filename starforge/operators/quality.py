"""Data-quality rules and error tables.

A rule is a code and a predicate that is true when a row breaks it. The error
table of a feed holds every landing column plus ``error_code``, once per
broken rule, and is built in one scan: each row carries the array of codes it
breaks and is exploded over it. Rules only report; no landing row is changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.landing import FeedSpec

# Error codes of the three landing rules.
CODE_DATE_ORDER = "warning: data fine minore di data inizio"
CODE_MISSING_MANAGER = "warning: responsabile mancante"
CODE_MISSING_AMOUNT = "error: importo mancante"


@dataclass(frozen=True)
class Rule:
    code: str
    broken: Column  # true when the row breaks the rule; NULL counts as not broken


def date_order(start: str, end: str) -> Column:
    """Broken when the start is after the end; a missing date breaks nothing."""
    return F.col(start) > F.col(end)


def missing_text(col: str, blank_is_missing: bool = False) -> Column:
    """Broken when the value is NULL or exactly ''; optionally also when only spaces."""
    c = F.col(col)
    test = c.isNull() | (c == "")
    if blank_is_missing:
        test = test | (F.btrim(c, F.lit(" ")) == "")
    return test


def missing_value(col: str) -> Column:
    return F.col(col).isNull()


def feed_rules(feed: FeedSpec) -> list[Rule]:
    return [
        Rule(CODE_DATE_ORDER, date_order(feed.start_date, feed.end_date)),
        Rule(CODE_MISSING_MANAGER, missing_text(feed.manager)),
        Rule(CODE_MISSING_AMOUNT, missing_value(feed.amount)),
    ]


def broken_codes(rules: Sequence[Rule]) -> Column:
    """Array of the codes of the rules a row breaks (possibly empty)."""
    return F.filter(F.array(*[F.when(r.broken, F.lit(r.code)) for r in rules]), lambda x: x.isNotNull())


def violations(df: DataFrame, rules: Sequence[Rule], code_col: str = "error_code") -> DataFrame:
    """Every input column plus ``code_col``, one row per broken rule."""
    return df.select(*[F.col(c) for c in df.columns], F.explode(broken_codes(rules)).alias(code_col))


def error_table(landing: DataFrame, feed: FeedSpec) -> DataFrame:
    return violations(landing.select(*feed.schema.fieldNames()), feed_rules(feed))
