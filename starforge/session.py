"""Session settings and the shared work folder.

The engine relies on a few session settings: ANSI mode (malformed amounts
must fail a load instead of turning into NULL), a UTC session time zone, and
adaptive query execution so that joins against small dimensions become
broadcast joins after their size is measured at run time and skewed join
partitions are split.

Tables that a job writes (error tables, layers, request tables, streaming
sinks and checkpoints) go under one shared folder. On a cluster that folder is
the one the cluster names in ``spark.checkpoint.dir``; it is read from the
session and never replaced. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starforge",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the engine expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session settings the jobs depend on for correctness."""
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value
    is used as it is. A local session without the setting (tests, a laptop)
    gets a fresh folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables written by the jobs (beside the checkpoints)."""
    configured = spark.conf.get("starforge.work.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/starforge"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job; runs never share a folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
