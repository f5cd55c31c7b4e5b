"""Exact duplicates of whole texts, with frequent texts taken out before the shuffle.

Texts are compared by the SHA-256 digest of their text after every run of
ASCII white space has become one space. A Misra-Gries style summary (Spark's
``approx_top_k``, merged from all partitions) names the digests that may be
frequent. Their true counts and smallest ids are then computed, with a partial
sum in each partition, and broadcast: at most ``hot`` rows. Rows with such a
digest are settled where they are read. All others are grouped by an ordinary
shuffle, in which no group can hold more than about 1/``hot`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import cut, text_or_empty


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hot: int = 1000, tracked: int = 16_000) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, digest.

    The row with the smallest id of each group stays. Null text counts as
    empty, so null, empty and blank-free texts of no characters form one
    group. Rows that repeat the smallest id are one document and all stay. A
    row without an id stays only if no row of its group has one. Other columns
    are not looked at. An empty table gives an empty result.
    """
    normal = F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]+", " ")
    digests = cut(docs.select(F.col(id_col).alias("id"), F.sha2(normal.cast("binary"), 256).alias("digest")))
    summary = digests.agg(F.expr(f"approx_top_k(digest, {hot}, {tracked})").alias("top"))
    suspects = summary.select(F.explode("top.item").alias("digest"))
    frequent = F.broadcast(cut(
        digests.join(F.broadcast(suspects), "digest").groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") > 1)))
    columns = ["id", "keep_id", "group_size", "digest"]
    group = Window.partitionBy("digest")
    rest = digests.join(frequent, "digest", "left_anti").select(
        "id", F.min("id").over(group).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size"), "digest")
    return digests.join(frequent, "digest").select(*columns).unionByName(rest).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
