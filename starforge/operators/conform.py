"""Staging: conform landing feeds to one typed schema.

Each feed keeps only rows with an amount, renames its columns to the shared
staging names, casts the amount to an exact decimal (malformed text fails the
job), title-cases unit, manager and contractor names, numbers its rows 1..N
and is stamped with its source and the run's load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.amounts import to_amount
from starforge.functions.text import title_case
from starforge.operators.keys import dense_row_ids
from starforge.sources.landing import FeedSpec

STAGED_SCHEMA = [
    ("row_id", "bigint"), ("id", "bigint"), ("act_number", "bigint"), ("act_year", "int"),
    ("act_subject", "string"), ("class_code", "string"), ("class_description", "string"),
    ("legal_basis", "string"), ("amount", "decimal(18,2)"), ("unit", "string"), ("manager", "string"),
    ("contractor", "string"), ("vat_number", "string"), ("tax_code", "string"), ("start_date", "date"),
    ("end_date", "date"), ("source_system", "string"), ("load_timestamp", "timestamp"),
]

TITLE_CASED = ("unit", "manager", "contractor")


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every listed column is non-NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def stamp(df: DataFrame, source_system: str, load_ts: dt.datetime) -> DataFrame:
    """Add the constant lineage columns ``source_system`` and ``load_timestamp``; a time without a zone is UTC."""
    load_ts = load_ts if load_ts.tzinfo else load_ts.replace(tzinfo=dt.timezone.utc)
    return df.withColumns({
        "source_system": F.lit(source_system),
        "load_timestamp": F.lit(load_ts).cast("timestamp"),
    })


def _staged_expr(feed: FeedSpec, name: str, dtype: str) -> Column:
    src = feed.columns.get(name)
    if src is None:
        return F.lit(None).cast(dtype).alias(name)
    c = F.col(src)
    if name == "amount":
        c = to_amount(c)
    elif name in TITLE_CASED:
        c = title_case(c)
    return c.cast(dtype).alias(name)


def stage_feed(landing: DataFrame, feed: FeedSpec, load_ts: dt.datetime, row_ids: bool = True) -> DataFrame:
    """Staged rows of one feed, in the shared staging schema; NULL row ids without ``row_ids``.

    Numbering reads the feed once more to count its rows, so only what puts row ids out should ask for it.
    """
    kept = require(landing, feed.amount)
    numbered = dense_row_ids(kept, "row_id") if row_ids else kept.withColumn("row_id", F.lit(None).cast("long"))
    body = [_staged_expr(feed, n, t) for n, t in STAGED_SCHEMA if n not in ("row_id", "source_system", "load_timestamp")]
    staged = numbered.select(F.col("row_id"), *body)
    return stamp(staged, feed.source_system, load_ts)


def stage_feeds(feeds: list[tuple[DataFrame, FeedSpec]], load_ts: dt.datetime, row_ids: bool = True) -> DataFrame:
    """Both feeds stacked; repeats stay, row ids restart per feed."""
    out = None
    for landing, feed in feeds:
        staged = stage_feed(landing, feed, load_ts, row_ids)
        out = staged if out is None else out.unionByName(staged)
    return out
