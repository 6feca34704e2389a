"""Streaming jobs over the landed tables: each drains its input with an
``availableNow`` trigger and returns the table the stream maintains.

In production the same functions run against a landing folder with a
processing-time trigger; the checkpoint makes every restart resume where the
last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.session import kept_dir
from churnlab.sources.landing import as_landing_glob
from churnlab.sources.tables import table_path
from churnlab.streaming import metric_rollup, run_status, snapshot_ingest

CURRENT_KEY_COLUMNS = ["customerID", "snapshot_id", "line_no", "extracted_at", "landed_at"]


def streaming_metric_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-minute rollup maintained by a stream over the metric-point files."""
    job = kept_dir(spark, "streaming_metric_rollup", base_dir)
    landing = as_landing_glob(table_path(base_dir, "metric_points"))
    metric_rollup.run_rollup(spark, landing, f"{job}/rollup", f"{job}/checkpoint")
    return metric_rollup.read_rollup(spark, f"{job}/rollup")


def streaming_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-host run status maintained by a stream over the shipped log files."""
    job = kept_dir(spark, "streaming_run_status", base_dir)
    landing = as_landing_glob(table_path(base_dir, "run_log"))
    run_status.run_status(spark, landing, f"{job}/status", f"{job}/checkpoint")
    return run_status.read_status(spark, f"{job}/status")


def snapshot_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current customer table maintained by merging each landed file once."""
    job = kept_dir(spark, "snapshot_stream_ingest", base_dir)
    landing = as_landing_glob(table_path(base_dir, "account_snapshots"))
    snapshot_ingest.ingest(spark, landing, f"{job}/current", f"{job}/checkpoint")
    return snapshot_ingest.read_current(spark, f"{job}/current").select(*CURRENT_KEY_COLUMNS)
