"""Removal of runs of lines that stood in an earlier document already.

A document is a sequence of line ids, hashes of its lines without outer white
space; blank lines are passed over. Prefix doubling names the runs of lines that
start at each line: the name of 2n lines is made from the names of the two runs
of n lines in it, for the whole corpus at once. Any run of m lines then has a key
made of two names, of its first and of its last 2**k <= m lines. Equal keys put
the suffixes that share these m lines side by side, as an interval of equal
prefixes in a suffix array does. The order of the suffixes has no use here, so
names stand in for ranks and no global sort is needed.

Which m matter? A repeated run counts when it has at least ``min_words`` words.
Every maximal repeated run of that size is covered by the shortest runs of at
least ``min_words`` words that begin, or end, at each of its lines. So these are
the runs that are compared. The first copy of each stays, and the lines of all
later copies go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import cut, text_or_empty

MIN_WORDS = 50
BLANKS = " \t\r\x0b\x0c"


def name(*parts: Column) -> Column:
    """A 128-bit name, as two independent hashes."""
    return F.struct(F.xxhash64(*parts).alias("x"), F.xxhash64(F.lit("second"), *parts).alias("y"))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """doc, version, line, words, run0: every line with words, once per text of a document."""
    lines = docs.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("line", "body")).select(
        "doc", "version", "line", F.btrim("body", F.lit(BLANKS)).alias("body")).filter("body != ''")
    first = Window.partitionBy("doc", "version").orderBy("line")
    return lines.select("doc", "version", "line", F.regexp_count("body", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"), name(F.col("body")).alias("run0")).withColumn(
        "above", F.lag("line").over(first)).filter("above IS NULL OR above < line").drop("above")


def compared_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """doc, version, first, last, key: the shortest runs of ``min_words`` words from each line on, and up to each line."""
    text = Window.partitionBy("doc", "version")
    order = text.orderBy("line")
    levels = min_words.bit_length()  # a run has a word in each line, so no more lines than words
    lines = lines.withColumns({"nth": F.row_number().over(order), "upto": F.sum("words").over(order)})
    for k in range(levels - 1):
        following = F.lead(f"run{k}", 1 << k).over(order)
        lines = lines.withColumn("next", following).withColumn(
            f"run{k + 1}", F.when(F.col("next").isNotNull(), name(f"run{k}", "next")))
    back = F.array(*[F.lag(f"run{k}", (1 << k) - 1).over(order) for k in range(levels)])
    here = lines.select("doc", "version", (F.col("upto") - F.col("words")).alias("before"), "upto", F.struct(
        "nth", "line", F.array(*[f"run{k}" for k in range(levels)]).alias("starting")).alias("first"), F.struct(
        "nth", "line", back.alias("ending")).alias("last"))

    ahead = text.orderBy("before").rangeBetween(0, min_words - 1)
    behind = text.orderBy("upto").rangeBetween(1 - min_words, 0)
    onward = here.select("doc", "version", "first", F.last("last").over(ahead).alias("last"),
                         (F.max("upto").over(ahead) - F.col("before")).alias("size"))
    upward = here.select("doc", "version", F.first("first").over(behind).alias("first"), "last",
                         (F.col("upto") - F.min("before").over(behind)).alias("size"))
    length = F.col("last.nth") - F.col("first.nth") + 1
    power = reduce(lambda found, k: F.when(length >= 1 << k, k).otherwise(found), range(1, levels), F.lit(0))
    return onward.unionByName(upward).filter(F.col("size") >= min_words).select(
        "doc", "version", F.col("first.line").alias("first"), F.col("last.line").alias("last"),
        name(length, F.get("first.starting", power), F.get("last.ending", power)).alias("key"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                           removed_col: str = "lines_removed") -> DataFrame:
    """``docs`` with repeated runs of lines taken out of the text, and the number of lines removed.

    The earliest copy is the one in the row of the smallest id, and in it the
    topmost; rows without an id come first. A run that repeats within one
    document is reduced too, and each line of a repeated run stays at least
    once in the corpus. Texts without repeated runs stay as they are, null ones
    included, and blank lines are never removed. Rows that repeat both id and text
    are one document and are edited alike. ``docs`` must not have a column named like ``removed_col``.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_or_empty(text_col)).alias("version"), text_or_empty(text_col).alias("text"))
    runs = cut(compared_runs(numbered_lines(texts), min_words))
    place = F.struct("doc", "version", "first")
    copied = runs.groupBy("key").agg(F.min(place).alias("original"), F.max(place).alias("copy")).filter("original != copy").select("key", "original")
    later = runs.join(copied, "key").filter(place != F.col("original"))
    gone = later.select("doc", "version", F.explode(F.sequence("first", "last")).alias("line")).groupBy("doc", "version").agg(
        F.collect_set("line").alias("gone")).select(F.col("doc").alias("gone_doc"), F.col("version").alias("gone_version"), "gone")

    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_or_empty(text_col)).alias("version"))
    joined = row.join(gone, F.col("doc").eqNullSafe(F.col("gone_doc")) & (F.col("version") == F.col("gone_version")), "left")
    lines = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(F.col("row")[text_col], "\n")))
    lines = lines.withColumn("gone", F.filter("gone", lambda at: F.btrim(F.get("lines", at), F.lit(BLANKS)) != ""))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n"))
    return lines.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns],
                        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias(removed_col))
