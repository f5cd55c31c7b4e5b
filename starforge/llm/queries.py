"""Document jobs over a folder of tables: each applies one operator to a whole table.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id,
text), each as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    collocations, decontaminate, exact_dedup, html_text, language, line_dedup, packing, quality, ranked_search, secret_scan, sharding, simhash, toxicity)
from starforge.llm.common import text_or_empty
from starforge.llm.labelled import held_out

SHARDS = 24
GOOD = 0.3
TOXIC = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    return packing.pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the three basic kinds, a digest of their spans, and all spans as text."""
    base = [rule.kind for rule in secret_scan.RULES[:3]]
    found = secret_scan.find_secrets(table(spark, folder, "documents"))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, base), F.sha2(
        text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of its shingles found there."""
    return decontaminate.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the document that stays of those with an equal text."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, with every shard holding the same mixture of sources."""
    text = text_or_empty("text")
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.interleave(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from ``labels.quality``."""
    docs = table(spark, folder, "documents")
    return judged(quality.score(docs, quality.train(docs, table(spark, folder, "labels"))), GOOD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from ``labels.toxic``."""
    docs = table(spark, folder, "documents")
    return judged(toxicity.score(docs, toxicity.train(docs, table(spark, folder, "labels"))), TOXIC)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in characters."""
    return html_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the runs of lines that stood in an earlier one, and how many lines went."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.collocations(table(spark, folder, "documents"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, as its bytes tell it."""
    docs = table(spark, folder, "documents")
    return language.predict(docs, language.train(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
