"""Follow text log files that grow, and keep one structured table of their lines.

The table itself says how far each file was read: every line carries the byte at
which it ends.  A call reads only files that have grown since, and appends their
new lines as one batch, which counts once it is complete.  So a stop at any
moment loses and repeats nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.logs import structure
from churnlab.operators.sequence import Running, ordered_scan
from churnlab.streaming.batches import batch_ids, read_batches, write_batch

COLUMNS = ["source", "line_no", "ts", "level", "message"]
SCHEMA = "source string, line_no bigint, ts timestamp, level string, message string"


def _source(root: str) -> Column:
    """The path of a file below ``root``."""
    return F.substring_index(F.col("_metadata.file_path"), re.sub(r"^\w+:(//)?", "", root.rstrip("/")) + "/", -1)


def whole_lines(spark: SparkSession, files: list[str], root: str) -> DataFrame:
    """``source``, ``line_no`` (from 1), ``line`` and ``ends_at`` (bytes up to and with its line feed) of text files.

    Only a line feed ends a line; text after the last one is not a line yet.
    """
    rows = spark.read.option("lineSep", "\n").text(files).select(
        _source(root).alias("source"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_size").alias("size"),
        F.col("value").alias("line"), (F.octet_length("value") + 1).cast("bigint").alias("bytes"))
    placed = ordered_scan(rows, ["source"], ["block", "place"], row_number="line_no",
                          running=[Running("ends_at", "sum", "bytes")])
    return placed.where(F.col("ends_at") <= F.col("size")).select(
        "source", F.col("line_no").cast("bigint").alias("line_no"), "line", "ends_at")


def ingest_logs(spark: SparkSession, root: str, table: str) -> None:
    """Append the lines that the files below ``root`` gained since the last call."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
              .select(_source(root).alias("source"), F.col("_metadata.file_path").alias("file"), "length"))
    known = read_batches(spark, table)
    # One row per file, not per line, comes to the driver.
    done = {} if known is None else {
        r["source"]: r for r in known.groupBy("source").agg(F.max("line_no").alias("lines"), F.max("ends_at").alias("bytes")).collect()}
    grown = [r["file"] for r in listed.collect() if r["source"] not in done or r["length"] > done[r["source"]]["bytes"]]
    if not grown:
        return
    lines = whole_lines(spark, grown, root)
    if done:
        before = spark.createDataFrame([(s, r["lines"]) for s, r in done.items()], "source string, lines bigint")
        lines = lines.join(before, "source", "left").where(F.col("line_no") > F.coalesce("lines", F.lit(0))).drop("lines")
    found = structure(lines).join(lines.select("source", "line_no", "ends_at"), ["source", "line_no"])
    write_batch(found, table, max(batch_ids(spark, table), default=-1) + 1)


def read_logs(spark: SparkSession, table: str) -> DataFrame:
    """All structured lines; empty before the first."""
    known = read_batches(spark, table)
    return spark.createDataFrame([], SCHEMA) if known is None else known.select(*COLUMNS)
