"""Continuous landing audit, running control totals and incremental requests.

Each job is a Structured Streaming query over file streams with a checkpoint
in the shared work folder. Sinks are exactly-once: the file sink commits each
micro-batch through its own log, and snapshot tables are published by a
pointer swap per batch, so a stop and a restart neither lose nor repeat rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions.amounts import to_amount
from starforge.operators import corpus
from starforge.operators.audit import TOTAL_TYPE
from starforge.operators.quality import broken_codes, feed_rules
from starforge.session import new_run_dir
from starforge.sources.landing import FEED_A, FEED_B, SOURCE_A, SOURCE_B
from starforge.sources.tables import publish_pointer, published_run
from starforge.streaming.sources import read_table_stream

SOURCE_FILES_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "file_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "path", "type": "string", "nullable": True, "metadata": {}},
    {"name": "name", "type": "string", "nullable": True, "metadata": {}},
    {"name": "modified_at", "type": "timestamp", "nullable": True, "metadata": {}},
    {"name": "size", "type": "long", "nullable": True, "metadata": {}},
    {"name": "content", "type": "binary", "nullable": True, "metadata": {}},
]})


def run_to_files(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process everything available into a Parquet file sink, then stop."""
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(out_dir))
    query.awaitTermination()


def audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of both feeds as a stream: source_system, id, error_code."""
    parts = []
    for feed in (FEED_A, FEED_B):
        rows = read_table_stream(spark, root, feed.table, feed.schema)
        parts.append(rows.select(F.lit(feed.source_system).alias("source_system"), "id",
                                 F.explode(broken_codes(feed_rules(feed))).alias("error_code")))
    return parts[0].unionByName(parts[1])


def stream_landing_audit(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Audit both feeds as rows arrive; every violation is emitted once."""
    run = run_dir or new_run_dir(spark, "stream_landing_audit")
    run_to_files(audit_stream(spark, root), f"{run}/violations", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/violations")


def totals_stream(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for feed in (FEED_A, FEED_B):
        rows = read_table_stream(spark, root, feed.table, feed.schema)
        parts.append(rows.select(F.lit(feed.source_system).alias("source_system"),
                                 F.col(feed.amount).alias("amount_text")))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("landing_rows"), F.count("amount_text").alias("amount_rows"),
        F.sum(to_amount("amount_text")).cast(TOTAL_TYPE).alias("amount"))


def publish_snapshots(out_dir: str):
    """foreachBatch function writing each batch's full result and publishing it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:012d}-{uuid.uuid4().hex}"  # a replay must not touch what readers read
        batch.write.parquet(f"{out_dir}/{name}")
        publish_pointer(batch.sparkSession, out_dir, name)
    return write


def read_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    name = published_run(spark, out_dir)
    if name is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out_dir}/{name}")


def stream_control_totals(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Running landing totals per feed; the final snapshot after all rows are read."""
    run = run_dir or new_run_dir(spark, "stream_control_totals")
    query = (totals_stream(spark, root).writeStream.outputMode("complete")
             .option("checkpointLocation", f"{run}/checkpoint")
             .foreachBatch(publish_snapshots(f"{run}/totals")).trigger(availableNow=True).start())
    query.awaitTermination()
    totals = read_snapshot(spark, f"{run}/totals",
                           "source_system string, landing_rows bigint, amount_rows bigint, amount decimal(28,2)")
    labels = spark.createDataFrame([(SOURCE_A,), (SOURCE_B,)], "source_system string")
    return labels.join(totals, "source_system", "left").select(
        "source_system", F.coalesce("landing_rows", F.lit(0)).cast("long").alias("landing_rows"),
        F.coalesce("amount_rows", F.lit(0)).cast("long").alias("amount_rows"), "amount")


def stream_request_build(spark: SparkSession, root: str, run_dir: str | None = None,
                         template: corpus.RequestTemplate = corpus.RequestTemplate()) -> DataFrame:
    """Build one request per selected source file as files arrive."""
    run = run_dir or new_run_dir(spark, "stream_request_build")
    files = read_table_stream(spark, root, "source_files", SOURCE_FILES_SCHEMA)
    requests = corpus.build_requests(corpus.scan_corpus(corpus.select_files(files)), template)
    run_to_files(requests, f"{run}/requests", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/requests")
