"""Incremental load of the assignments warehouse from landing streams.

Each micro-batch of landing rows (both feeds) is staged and becomes a part: a
folder with the batch's fact rows, the surrogate keys of natural values that no
earlier part has, and partial dimensions, the greatest value of each attribute
for each source and natural key. Partial maxima merge, so the dimensions read
from all parts are those that the batch load builds from all rows, calendars
included, and a star join over them gives the same rows. Keys never change.

Parts are merged as they grow in number: ``fan_in`` neighbours of one level make
one part of the next. A batch therefore reads a number of parts that grows with
the logarithm of the batches before it, and each row is rewritten that often.

A small pointer file lists the parts that count and is replaced last. Every
attempt at a batch writes a folder of its own and reads only what earlier
batches have published. So a batch that is replayed after a failure, even after
its publication, gives the same rows and keys and takes the place of the first try.

A class code gets its key with the first row that has it, but becomes a member
only once a row of the collaboration feed brings it, as in the batch load. Until
then readers see the unknown key -1 in its fact rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import dimensions
from starforge.operators.cleansing import CleansingConfig, manager_cleansing, manager_mapping
from starforge.operators.conform import stage_feed
from starforge.operators.dimensions import NATURAL_KEYS, UNKNOWN_KEY, from_a
from starforge.operators.facts import CLASS_RECODES, FACT_SCHEMA, integration_fact, recode
from starforge.operators.keys import dense_ids
from starforge.operators.mart import DIMENSION_KEYS, Mart, publish_fact
from starforge.session import new_run_dir
from starforge.sources.landing import FEED_A, FEED_B, read_table
from starforge.sources.tables import delete_folder, publish_pointer, published_run
from starforge.streaming.sources import read_table_stream

#: Partial table -> (columns that name its rows, columns of which the greatest value counts).
PARTIAL = {
    "dim_act": (["source_system", "act_number"], ["act_year", "act_subject", "legal_basis"]),
    "dim_classification": (["source_system", "class_code"], ["class_description"]),
    "dim_unit": (["source_system", "unit"], []),
    "dim_contractor": (["source_system", "contractor"], ["vat_number", "tax_code"]),
    "dim_manager": (["manager", "manager_original"], ["in_a"]),
    "dim_start_date": (["start_date"], []),
    "dim_end_date": (["end_date"], []),
    "last_rows": (["source_system"], ["row_id"]),
}
TYPES = {"act_number": "bigint", "act_year": "int", "in_a": "boolean", "start_date": "date", "end_date": "date", "row_id": "bigint"}
SCHEMAS = {name: ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in [*keys, *attributes]) for name, (keys, attributes) in PARTIAL.items()}
SCHEMAS |= {"keys": "natural string, key bigint, dimension string", "fact": FACT_SCHEMA}

FAN_IN = 8


def merged(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a partial table with one row per name; facts and keys stay as they are."""
    if table not in PARTIAL:
        return rows
    keys, attributes = PARTIAL[table]
    return dimensions.survive(rows, keys, attributes) if attributes else rows.select(*keys).distinct()


def published_parts(spark: SparkSession, run_dir: str) -> list[str]:
    """Folders of the parts that count, in the order of their batches. A name holds level, last batch and attempt."""
    return (published_run(spark, run_dir) or "").split()


def level(part: str) -> int:
    return int(part.split("-")[0])


def last_batch(part: str) -> int:
    return int(part.split("-")[1])


def read_parts(spark: SparkSession, run_dir: str, parts: list[str], table: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*[f"{run_dir}/{part}/{table}" for part in parts])


def write_part(run_dir: str, part: str, table: str, rows: DataFrame) -> DataFrame:
    # Sorted keys let a lookup skip the row groups of other dimensions.
    rows = rows.sortWithinPartitions("dimension") if table == "keys" else rows
    rows.write.parquet(f"{run_dir}/{part}/{table}")
    return read_parts(rows.sparkSession, run_dir, [part], table)


def key_map(keys: DataFrame, dimension: str) -> DataFrame:
    """Natural value and surrogate key of a dimension, under the column names that the dimension has."""
    natural = NATURAL_KEYS[dimension]
    return keys.filter(F.col("dimension") == dimension).select(
        F.col("natural").cast(TYPES.get(natural, "string")).alias(natural), F.col("key").alias(DIMENSION_KEYS[dimension][1]))


class FactAppender:
    """foreachBatch function appending one micro-batch of landing rows."""

    def __init__(self, run_dir: str, aliases: DataFrame, config: CleansingConfig = CleansingConfig(), fan_in: int = FAN_IN):
        self.run_dir = run_dir
        self.aliases = aliases
        self.config = config
        self.fan_in = fan_in
        self.written: set[str] = set()
        self.replaced: list[str] = []

    def name_part(self, height: int, batch_id: int) -> str:
        part = f"{height}-{batch_id:012d}-{uuid.uuid4().hex}"
        self.written.add(part)
        return part

    def compact(self, spark: SparkSession, parts: list[str]) -> list[str]:
        """Merge the last ``fan_in`` parts as long as they have one level.

        Parts that this object wrote are removed one merge after the one that
        replaced them, so readers have the time in between to finish.
        """
        published, replaced = set(parts), []
        while len(parts) >= self.fan_in and len({level(part) for part in parts[-self.fan_in:]}) == 1:
            kept, full = parts[:-self.fan_in], parts[-self.fan_in:]
            whole = self.name_part(level(full[0]) + 1, last_batch(full[-1]))
            for table in SCHEMAS:
                write_part(self.run_dir, whole, table, merged(table, read_parts(spark, self.run_dir, full, table)))
            parts, replaced = [*kept, whole], replaced + [part for part in full if part in self.written]
        if replaced:
            for part in set(self.replaced) - published:
                delete_folder(spark, f"{self.run_dir}/{part}")
                self.written.discard(part)
            self.replaced = [part for part in self.replaced if part in published] + replaced
        return parts

    def stage(self, batch: DataFrame, last_rows: DataFrame) -> DataFrame:
        """Staged rows of both feeds, numbered after those of earlier batches."""
        load_ts = dt.datetime.now(dt.timezone.utc)
        a = batch.filter(F.col("_feed") == "a").select(*FEED_A.schema.fieldNames())
        b = batch.filter(F.col("_feed") == "b").select(*FEED_B.schema.fieldNames())
        last = last_rows.select("source_system", F.col("row_id").alias("_last"))
        staged = stage_feed(a, FEED_A, load_ts).unionByName(stage_feed(b, FEED_B, load_ts)).join(F.broadcast(last), "source_system", "left")
        # A reliable checkpoint pins the batch's staged rows and row ids for every use.
        return staged.withColumn("row_id", F.col("row_id") + F.coalesce("_last", F.lit(0))).drop("_last").checkpoint()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = self.compact(spark, [part for part in published_parts(spark, self.run_dir) if last_batch(part) < batch_id])
        part = self.name_part(0, batch_id)
        staged = self.stage(batch, merged("last_rows", read_parts(spark, self.run_dir, parts, "last_rows")))
        managers = manager_cleansing(staged, self.aliases, self.config)
        partial = {table: write_part(self.run_dir, part, table, merged(table, managers if table == "dim_manager" else staged)) for table in PARTIAL}

        known = read_parts(spark, self.run_dir, parts, "keys")
        codes = partial["dim_classification"]
        partial["dim_classification"] = codes.unionByName(codes.withColumn("class_code", recode("class_code", CLASS_RECODES)))
        found = None
        for dimension, natural in NATURAL_KEYS.items():
            values = partial[dimension].select(F.col(natural).cast("string").alias("natural"), F.lit(dimension).alias("dimension"))
            found = values if found is None else found.unionByName(values)
        new = found.distinct().alias("new").join(known.alias("known"), F.expr(
            "new.dimension = known.dimension AND new.natural <=> known.natural"), "left_anti")
        last = known.agg(F.max("key")).first()[0] or 0
        keys = known.unionByName(write_part(self.run_dir, part, "keys", dense_ids(new, ["dimension", "natural"], "key").withColumn(
            "key", F.col("key") + last)))

        lookups = {dimension: key_map(keys, dimension) for dimension in NATURAL_KEYS}
        write_part(self.run_dir, part, "fact", integration_fact(staged, lookups, lambda: manager_mapping(partial["dim_manager"])))
        publish_pointer(spark, self.run_dir, "\n".join([*parts, part]))


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream of tagged rows (feed A columns first, feed B columns after)."""
    a = read_table_stream(spark, root, FEED_A.table, FEED_A.schema, max_files_per_trigger)
    b = read_table_stream(spark, root, FEED_B.table, FEED_B.schema, max_files_per_trigger)
    return a.withColumn("_feed", F.lit("a")).unionByName(b.withColumn("_feed", F.lit("b")),
                                                         allowMissingColumns=True)


def stream_fact_append(spark: SparkSession, root: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append fact rows as landing rows arrive; returns every fact row appended so far."""
    run = run_dir or new_run_dir(spark, "stream_fact_append")
    appender = FactAppender(run, read_table(spark, root, "manager_aliases"))
    query = (landing_stream(spark, root, max_files_per_trigger).writeStream.option("checkpointLocation", f"{run}/checkpoint")
             .foreachBatch(appender).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_facts(spark, run)


def read_dimension(spark: SparkSession, run_dir: str, dimension: str) -> DataFrame:
    """A dimension over all rows loaded so far, as the batch load builds it, with the keys that the facts carry."""
    parts = published_parts(spark, run_dir)
    dim = getattr(dimensions, dimension)(merged(dimension, read_parts(spark, run_dir, parts, dimension)))
    if dimension not in NATURAL_KEYS:
        return dim
    keys = key_map(read_parts(spark, run_dir, parts, "keys"), dimension)
    return dimensions.keep_keys(dim, keys, NATURAL_KEYS[dimension], DIMENSION_KEYS[dimension][1])


def read_facts(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every fact row appended so far."""
    parts = published_parts(spark, run_dir)
    codes = read_parts(spark, run_dir, parts, "dim_classification").filter(from_a()).select("class_code").distinct()
    classes = key_map(read_parts(spark, run_dir, parts, "keys"), "dim_classification").join(codes, "class_code").select("class_key", F.lit(True).alias("_member"))
    fact = read_parts(spark, run_dir, parts, "fact")
    return fact.join(classes, "class_key", "left").withColumn(
        "class_key", F.when(F.col("_member"), F.col("class_key")).otherwise(F.lit(UNKNOWN_KEY).cast("long"))).select(fact.columns)


def read_mart(spark: SparkSession, run_dir: str) -> Mart:
    """All that was loaded so far as a data mart, which the management reports can read."""
    return Mart(publish_fact(read_facts(spark, run_dir)), {name: read_dimension(spark, run_dir, name) for name in DIMENSION_KEYS})
