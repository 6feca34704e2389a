"""Spark session settings and the shared working folder used by jobs.

Jobs that write intermediate tables, checkpoints or models put them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared storage
every executor can reach.  The folder is read from the running session; only a
local session without it (a laptop, a test) gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folder for tables, models and stream checkpoints that later runs go on from.
TABLES_CONF = "spark.churnlab.tables.dir"

# Settings every job relies on: UTC instants, adaptive execution with skew
# handling, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "churnlab", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every timestamp in the tables is a UTC instant."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (session conf or SparkContext).  When it
    is unset on a local session a private folder is created and registered; on
    a cluster an unset value is an error, because a machine-local folder would
    not be visible to other executors.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for checkpoints and tables")
    value = tempfile.mkdtemp(prefix="churnlab-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, and return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of one job under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/churnlab/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file://", "").replace("file:", ""), exist_ok=True)
    return path


def kept_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Where a job keeps what its next run over the same input folder goes on from.

    With ``spark.churnlab.tables.dir`` set, that is one fixed place per job and
    input folder.  Without it every run gets a fresh folder, so a single call
    returns the full result.
    """
    root = spark.conf.get(TABLES_CONF, None)
    if not root:
        return new_job_dir(spark, job)
    return f"{root.rstrip('/')}/{job}/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"
