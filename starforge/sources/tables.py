"""Writing tables and publishing runs.

A set of tables that readers must see together (the layers of a warehouse
load, the state of an incremental job) is written by each run into a folder
of its own; only when every table is written does the run become the
published one, by replacing a small pointer file. Readers resolve tables
through that pointer, so they see either the previous complete run or the new
one, never a half-written mix, and nothing from a stopped run.

The library deletes only what it wrote itself in the same session: a superseded
run can be removed through the object that wrote it. Runs of earlier sessions
stay until an operator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_PUBLISHED"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later steps scan the written files instead
    of recomputing the plan that produced them.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this session."""
    _, fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """A small UTF-8 text file read through the cluster file system; None when absent."""
    jvm, fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """A small UTF-8 text file, written through the cluster file system; the path must be new."""
    _, fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_pointer(spark: SparkSession, layer_dir: str, run_name: str) -> None:
    """Make ``run_name`` the published run of a layer.

    The pointer is written under a fresh name and then renamed over the old
    one, which is a single metadata operation on HDFS-like file systems.
    """
    jvm, fs, final = _fs(spark, f"{layer_dir}/{POINTER}")
    name = f"{layer_dir}/.{POINTER}.{uuid.uuid4().hex}"
    write_text_file(spark, name, run_name)
    staged = jvm.org.apache.hadoop.fs.Path(name)
    if fs.exists(final):
        # Hadoop's rename does not overwrite; FileContext.rename with OVERWRITE does.
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        opts = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        arr[0] = opts
        fc.rename(staged, final, arr)
    else:
        fs.rename(staged, final)


def published_run(spark: SparkSession, layer_dir: str) -> str | None:
    """Name of the published run under ``layer_dir``; None when nothing is published."""
    name = read_text_file(spark, f"{layer_dir}/{POINTER}")
    return name.strip() if name else None
