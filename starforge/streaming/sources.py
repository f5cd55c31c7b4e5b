"""Streaming reads of landing tables and stored replies.

A table arrives as Parquet files: either a folder ``<root>/<name>.parquet/``
of part files, or a single file ``<root>/<name>.parquet``. A folder is read as
a file stream directly; a single file is read by streaming its parent folder
with a file-name filter, since a stream source must watch a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge.sources.landing import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table with a declared schema."""
    path = table_path(root, name)
    # A file counts however old it is when it arrives; by default a week's age would make it vanish.
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
