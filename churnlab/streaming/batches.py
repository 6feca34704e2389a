"""Batch-keyed outputs: each micro-batch writes its own folder, replay overwrites it.

A merged table is split into parts by a hash of its key.  A batch rewrites only
the parts that its new lines touch, and then writes a list of where each part now is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlab.operators.accounts import latest_by_key
from churnlab.sources.tables import path_exists

BATCH, PART = "_batch", "_part"
# A merged table gets a part for each PART_ROWS lines of its first batch, and PARTS at least.
PART_ROWS, PARTS = 500_000, 16


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/_batch=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All committed batch folders of ``table`` with the batch id as a column, or None."""
    ids = batch_ids(spark, table) if path_exists(spark, table) else []
    if not ids:
        return None
    return (spark.read.option("basePath", table)
            .parquet(*[f"{table}/{BATCH}={i}" for i in ids]))


def latest_rows(spark: SparkSession, table: str, key: list[str], columns: list[str],
                schema: str) -> DataFrame:
    """The row of the latest batch for every key: an upsert log read as a table."""
    df = read_batches(spark, table)
    if df is None:
        return spark.createDataFrame([], schema)
    others = [c for c in columns if c not in key]
    latest = latest_by_key(df, key, [BATCH], others)
    return latest.select(*[F.col(c) for c in columns])


def _numbered(spark: SparkSession, folder: str, name: str, complete: bool) -> list[int]:
    """Numbers of the folders ``name=<number>`` in ``folder``, listed, not scanned."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root)
             if status.isDirectory() and status.getPath().getName().startswith(f"{name}=")]
    return sorted(int(path.getName().split("=", 1)[1]) for path in found
                  if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the committed batch folders of ``table``."""
    return _numbered(spark, table, BATCH, complete=True)


def merged_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches that were merged into a merged table."""
    return batch_ids(spark, f"{table}/places")


def _places(spark: SparkSession, table: str, before: int | None = None) -> tuple[dict[int, int], int | None]:
    """The batch that last wrote each part of a merged table, and its number of parts (None before the first batch)."""
    ids = [b for b in merged_batches(spark, table) if before is None or b < before]
    if not ids:
        return {}, None
    rows = spark.read.parquet(f"{table}/places/{BATCH}={ids[-1]}").collect()  # one row per part
    return {r["part"]: r["batch"] for r in rows}, rows[0]["parts"] if rows else None


def _read_parts(spark: SparkSession, table: str, places: dict[int, int]) -> DataFrame | None:
    paths = [f"{table}/{BATCH}={batch}/{PART}={part}" for part, batch in sorted(places.items())]
    return spark.read.parquet(*paths) if paths else None


def merge_batch(spark: SparkSession, table: str, lines: DataFrame, batch_id: int,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame], key: Column) -> None:
    """Merge new lines into ``table``, rewriting only the parts that hold one of their keys.

    ``merge`` takes the stored rows of those parts (None if there are none) and
    the new lines, and returns the parts' next rows.  ``key`` must have the same
    value in stored rows and new lines; lines where it is null are left out.  A
    batch that runs again starts from the same earlier parts and writes the same ones.
    """
    places, parts = _places(spark, table, before=batch_id)
    if parts is None:
        parts = max(PARTS, -(-lines.count() // PART_ROWS))
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    lines = lines.where(key.isNotNull())
    touched = {r[0] for r in lines.select(part).distinct().collect()} if places else set()
    previous = _read_parts(spark, table, {p: b for p, b in places.items() if p in touched})
    merged = merge(previous, lines).withColumn(PART, part)
    # Rows of a part meet in few files; a part swollen by one key is cut among tasks.
    merged.hint("rebalance", F.col(PART)).write.mode("overwrite").partitionBy(PART).parquet(f"{table}/{BATCH}={batch_id}")
    places |= {p: batch_id for p in _numbered(spark, f"{table}/{BATCH}={batch_id}", PART, complete=False)}
    write_batch(spark.createDataFrame([(p, b, parts) for p, b in places.items()], "part int, batch bigint, parts int")
                .coalesce(1), f"{table}/places", batch_id)


def merge_landed(spark: SparkSession, landing: str, schema: StructType,
                 merge: Callable[[DataFrame | None, DataFrame], DataFrame], key: Column, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> None:
    """Merge every file under ``landing`` not merged yet into ``table`` (see :func:`merge_batch`), then stop."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.load(landing).writeStream
             .foreachBatch(lambda lines, batch_id: merge_batch(spark, table, lines, batch_id, merge, key))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_version(spark: SparkSession, table: str, schema: StructType | str, batch_id: int | None = None) -> DataFrame:
    """A merged table as of the latest batch, or as of ``batch_id``; empty before the first."""
    rows = _read_parts(spark, table, _places(spark, table, None if batch_id is None else batch_id + 1)[0])
    return spark.createDataFrame([], schema) if rows is None else rows
