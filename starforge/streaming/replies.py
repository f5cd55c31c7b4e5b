"""Ingesting stored model replies as a stream.

Replies arrive in any order; a late reply with an older ``received_at`` still
counts. The stream keeps, per file, the greatest (received_at, response_id)
reply in a streaming aggregation whose state is one row per file. A repeated
delivery is an identical row, so it cannot change that maximum: repeats are
absorbed without keeping every response id in state. Each micro-batch
publishes which reply is the latest of each file. State and snapshots hold ids
and times only; bodies are fetched at the end, for the replies that count, and
interpreted exactly as the batch jobs interpret stored replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.operators import corpus, replies
from starforge.session import new_run_dir
from starforge.sources.landing import read_table
from starforge.streaming.landing import publish_snapshots, read_snapshot
from starforge.streaming.sources import read_table_stream

RESPONSES_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "response_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "file_id", "type": "long", "nullable": True, "metadata": {}},
    {"name": "received_at", "type": "timestamp", "nullable": True, "metadata": {}},
    {"name": "http_status", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "error", "type": "string", "nullable": True, "metadata": {}},
    {"name": "body", "type": "string", "nullable": True, "metadata": {}},
]})

LATEST_SCHEMA = "file_id bigint, received_at timestamp, response_id bigint"


def latest_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    rows = read_table_stream(spark, root, "model_responses", RESPONSES_SCHEMA, max_files_per_trigger)
    return replies.latest_keys(rows)


def stream_response_ingest(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Latest reply per selected file from a reply stream, with its resolution tier."""
    run = run_dir or new_run_dir(spark, "stream_response_ingest")
    query = (latest_stream(spark, root).writeStream.outputMode("complete")
             .option("checkpointLocation", f"{run}/checkpoint")
             .foreachBatch(publish_snapshots(f"{run}/latest")).trigger(availableNow=True).start())
    query.awaitTermination()
    latest = read_snapshot(spark, f"{run}/latest", LATEST_SCHEMA)
    selected = corpus.select_files(read_table(spark, root, "source_files").select("file_id", "path", "name"))
    interpreted = replies.interpret(replies.attach(selected, read_table(spark, root, "model_responses"), latest))
    resolved = replies.resolve(interpreted)
    return resolved.join(interpreted.select("file_id", "response_id", "received_at"), "file_id").select(
        "file_id", "response_id", "received_at", "tier")
