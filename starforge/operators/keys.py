"""Dense surrogate keys (1..N) without a single-partition window.

Both numberings are pure functions of their input, so a recomputed partition
(after a lost executor, or because a plan reads a dimension twice) gets the
same numbers again and fact keys always agree with dimension keys.

* :func:`dense_ids` numbers rows that are unique on the order columns (a
  dimension after its grouping). Rows are hashed into buckets; each bucket is
  numbered by a window partitioned by bucket, and the bucket's offset is the
  number of rows in the buckets before it. Only the per-bucket counts (one row
  per bucket) pass through a single partition.
* :func:`dense_row_ids` numbers rows of a narrow scan (filters and
  projections over a file source, no shuffle) by their position: partition
  index and position within the partition, plus the row counts of the
  preceding partitions. Copies of a row keep distinct numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _num_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _offsets(counts: DataFrame, part: str, n: str, off: str) -> DataFrame:
    # One row per bucket or input partition: a bounded, small table.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part, F.coalesce(F.sum(n).over(before), F.lit(0)).alias(off))


def dense_ids(df: DataFrame, order_cols: Sequence[str], name: str, buckets: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N to rows that are unique on ``order_cols``."""
    nb = buckets or _num_buckets(df)
    cols = list(order_cols)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(nb))
    within = Window.partitionBy("_sf_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    ranked = df.withColumn("_sf_bucket", bucket).withColumn("_sf_rank", F.row_number().over(within))
    counts = ranked.groupBy("_sf_bucket").agg(F.max("_sf_rank").alias("_sf_n"))
    offsets = _offsets(counts, "_sf_bucket", "_sf_n", "_sf_offset")
    numbered = ranked.join(F.broadcast(offsets), "_sf_bucket")
    key = (F.col("_sf_offset") + F.col("_sf_rank")).cast("long")
    return numbered.select(key.alias(name), *[F.col(c) for c in df.columns])


def dense_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = 1..N by scan position; ``df`` must be a narrow scan."""
    tagged = df.withColumn("_sf_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_sf_mid"), _POS_BITS)
    pos = F.col("_sf_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = tagged.groupBy(part.alias("_sf_part")).agg(F.count(F.lit(1)).alias("_sf_n"))
    offsets = _offsets(counts, "_sf_part", "_sf_n", "_sf_offset")
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_sf_part"))
    key = (F.col("_sf_offset") + pos + 1).cast("long")
    return numbered.select(key.alias(name), *[F.col(c) for c in df.columns])
