"""The bounded sample of labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import cut, text_or_empty

FOLDS = 5


def held_out(id_col: Column) -> Column:
    """Whether a document is kept from training: one in ``FOLDS``, decided by its id alone."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """text and label (0 or 1) of at most ``rows`` labelled documents that are not held out, taken by the hash of their id."""
    known = labels.filter(~held_out(F.col(id_col)) & F.col(label).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return cut(texts.join(F.broadcast(chosen), "id").select("text", "label"))
