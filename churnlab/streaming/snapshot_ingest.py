"""Merge newly landed extract files into the current customer table, exactly once.

The file stream's checkpoint records which files were merged.  Each
micro-batch merges its lines into the parts of the current table that hold their
customers and leaves the other parts as they are; a replayed batch rebuilds the
same parts from the same earlier ones.  Merging is a max over a
total order, so a late record never replaces a newer version and a file that
lands twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.functions.text import customer_key
from churnlab.operators.accounts import current_accounts, merge_current
from churnlab.schemas import ACCOUNT_SNAPSHOTS_SCHEMA
from churnlab.streaming.batches import latest_version, merge_batch, merge_landed


def _merge(previous: DataFrame | None, lines: DataFrame) -> DataFrame:
    return current_accounts(lines) if previous is None else merge_current(previous, lines)


def merge_lines(spark: SparkSession, table: str, lines: DataFrame, batch_id: int) -> None:
    """Merge one batch of landed lines into the current table."""
    merge_batch(spark, table, lines, batch_id, _merge, customer_key("customerID"))


def ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
           max_files_per_trigger: int | None = None, fmt: str = "parquet") -> None:
    """Merge every file under ``landing`` not yet merged, then stop."""
    merge_landed(spark, landing, ACCOUNT_SNAPSHOTS_SCHEMA, _merge, customer_key("customerID"), table,
                 checkpoint, max_files_per_trigger, fmt)


def read_current(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame:
    """The current table after the latest merge, or after that of ``batch_id`` (empty before the first)."""
    return latest_version(spark, table, ACCOUNT_SNAPSHOTS_SCHEMA, batch_id)
