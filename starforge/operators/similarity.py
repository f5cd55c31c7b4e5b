"""Near-duplicate names without comparing all pairs.

Candidate pairs within edit distance ``k`` are found exactly by the deletion
neighbourhood: if two strings are within ``k`` edits, deleting at most ``k``
characters from each yields a common string. Every name emits its deletion
variants, names meet through an equi-join on a shared variant, and only those
candidates are scored with ``levenshtein``. Word reorderings meet through an
equi-join on the sorted word list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletion_variants(s: Column, max_deletions: int = 2) -> Column:
    """All strings obtained from ``s`` by deleting at most ``max_deletions`` characters (1 or 2)."""
    n = F.char_length(s)
    one = F.when(n >= 1, F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30)))))
    parts = [F.array(s), F.coalesce(one, F.array().cast("array<string>"))]
    if max_deletions >= 2:
        two = F.when(n >= 2, F.flatten(F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.sequence(i + 1, n),
                lambda j: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, j - i - 1),
                                   F.substring(s, j + 1, F.lit(1 << 30)))))))
        parts.append(F.coalesce(two, F.array().cast("array<string>")))
    return F.array_distinct(F.concat(*parts))


def sorted_words(s: Column) -> Column:
    return F.array_sort(F.split(s, " "))


def near_duplicates(names: DataFrame, col: str, max_distance: int = 2) -> DataFrame:
    """Unordered pairs (name_a < name_b) within ``max_distance`` edits or reordering the same words.

    Names are compared lower-cased; pairs equal after lower-casing are left out.
    Columns: name_a, name_b, distance, reordered.
    """
    base = names.select(F.col(col).alias("_name")).distinct().withColumn("_low", F.lower("_name"))
    variants = base.select("_name", F.explode(deletion_variants(F.col("_low"), max_distance)).alias("_block"))
    words = base.select("_name", F.concat_ws("\u0000", sorted_words(F.col("_low"))).alias("_block"))

    def pairs(blocks: DataFrame) -> DataFrame:
        left = blocks.select(F.col("_name").alias("name_a"), "_block")
        right = blocks.select(F.col("_name").alias("name_b"), F.col("_block").alias("_block_b"))
        return left.join(right, (F.col("_block") == F.col("_block_b")) & (F.col("name_a") < F.col("name_b"))).select(
            "name_a", "name_b")

    candidates = pairs(variants).unionByName(pairs(words)).distinct()
    la, lb = F.lower("name_a"), F.lower("name_b")
    scored = candidates.select(
        "name_a", "name_b", F.levenshtein(la, lb).alias("distance"),
        (sorted_words(la) == sorted_words(lb)).alias("reordered"))
    return scored.filter((la != lb) & (F.col("distance").between(1, max_distance) | F.col("reordered")))
