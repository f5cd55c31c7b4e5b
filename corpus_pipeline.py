"""Documents to training sequences: a pipeline of five stages over one table.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns a DataFrame. Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import decontaminate, line_dedup, packing, quality, simhash
from starforge.llm.common import cut, text_or_empty
from starforge.llm.queries import GOOD, table
from starforge.session import new_run_dir
from starforge.sources.tables import write_table


def unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` doesn't have."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on this corpus, scores 0.3 or more."""
    return quality.at_least(docs, quality.train(docs, table(spark, folder, "labels")), GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one has. Those left without any line go."""
    edited = line_dedup.without_repeated_lines(docs, removed_col=unused(docs, "removed")).filter(
        (F.col(unused(docs, "removed")) == 0) | F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))
    return edited.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id from each group of near-duplicates; where none has an id, one of the group.

    A document without an id goes by a digest of its text, after all that have one.
    """
    digest = F.sha2(text_or_empty("text").cast("binary"), 256)
    key = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                   F.when(F.isnull("doc_id"), digest).otherwise("").alias("digest"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), "key")
    stay = cut(groups.filter("key = component_id").select("key.*").distinct())
    named = docs.join(stay.filter("not unnamed").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    mark = unused(docs, "digest")
    unnamed = docs.filter("doc_id is null").withColumn(mark, digest).join(stay.filter("unnamed").select(F.col("digest").alias(mark)), mark, "left_semi")
    return named.unionByName(unnamed.dropDuplicates([mark]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_items(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to what the one before it has written."""
    docs, out = table(spark, folder, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{out}/{number}")
    return docs
