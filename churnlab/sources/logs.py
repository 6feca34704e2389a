"""Read raw text log files as (source, line_no, line) rows.

Each file is split like any text file; a line's number is its rank within the
file by (block start, position in the block), computed with the skew-safe
ordered scan so a very large log file is not numbered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.sequence import ordered_scan


def read_text_log(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Lines of the text files under ``path`` with file name and 1-based line number.

    ``source`` is the file path relative to ``root`` (default: the full path),
    e.g. ``<host>/runs.log``.  Lines keep trailing carriage returns.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    located = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    numbered = ordered_scan(located, ["_file"], ["_block", "_pos"], row_number="_n")
    source = F.col("_file")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        source = F.when(source.startswith(prefix), F.expr(f"substring(_file, {len(prefix) + 1})")) \
            .otherwise(source)
    return numbered.select(source.alias("source"), F.col("_n").cast("bigint").alias("line_no"),
                           "line")
