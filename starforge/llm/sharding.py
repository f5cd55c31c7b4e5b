"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's
fractional rank, (rank - offset) / (rows of the source), spreads every source
evenly over the range from 0 to 1. The offset is a random number between 0 and 1 for
each source, so that sources of a single row spread as well. Sorting all rows by it therefore interleaves
the sources in proportion, and any run of neighbours has the mixture of the
whole. The sorted rows are cut into runs whose lengths differ by one at most.

No rank is counted in one task: rows are numbered within hash or range buckets
of bounded size, and the numbers of rows in the buckets before are added.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import cut


def interleave(rows: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """``rows`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Give it narrow rows: keys and what the shard writer needs, not texts. Rows
    without a source form a source of their own. Rows that repeat a key are
    rows like any other; ties are settled by their remaining columns, which
    must be of types that can be ordered. Columns named shard or slot are replaced. With fewer rows than shards some shards stay empty.
    """
    rows = rows.drop("shard", "slot")
    tagged = cut(rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("row"), F.col(source).alias("source"),
                             F.xxhash64(F.lit(seed), F.col(key)).alias("mix")))
    total = tagged.count()
    buckets = isqrt(total) + 1  # neither the buckets nor the rows of one are many
    tagged = tagged.withColumn("bucket", F.pmod("mix", F.lit(buckets)))

    of_source = Window.partitionBy("source")
    before = of_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"),
        F.sum("n").over(of_source).alias("of_source"))
    in_bucket = Window.partitionBy("source", "bucket").orderBy("mix", "row")
    ranked = tagged.withColumn("rank", F.row_number().over(in_bucket)).join(
        counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    offset = (F.pmod(F.xxhash64(F.lit(seed + 1), "source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    fraction = (F.col("ahead") + F.col("rank") - offset) / F.col("of_source")
    placed = cut(ranked.select("row", "source", "mix", fraction.alias("fraction"),
                               F.floor(fraction * buckets).alias("stretch")))

    ahead = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # a row for each bucket
    offsets = placed.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    in_stretch = Window.partitionBy("stretch").orderBy("fraction", "source", "mix", "row")
    position = F.col("ahead") + F.row_number().over(in_stretch) - 1
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.join(F.broadcast(offsets), "stretch").select("row", position.alias("position")).withColumn(
        "shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id", rows_per_file: int = 100_000) -> None:
    """Write ``docs`` as Parquet under ``path``, a folder per shard, each file a run of slots in order.

    ``assigned`` comes from :func:`interleave` over rows with unique keys.
    """
    places = assigned.select(F.col(key), "shard", "slot", F.floor(F.col("slot") / rows_per_file).alias("file"))
    docs.join(places, key).repartition("shard", "file").sortWithinPartitions("shard", "slot").drop("file").write.partitionBy(
        "shard").parquet(path)
