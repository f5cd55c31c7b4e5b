"""Small steps that several document operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir

BROADCAST_ROWS = 200_000


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps read the written rows, so several of them can share one
    computation and a lost executor costs no more than a reread.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a checkpointed table of narrow rows when it has at most ``rows`` of them.

    A larger table is returned as it is; its join then shuffles, with the same result.
    """
    return F.broadcast(narrow) if narrow.limit(rows + 1).count() <= rows else narrow


def text_or_empty(name: str) -> Column:
    """The text column with null counting as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))
