"""Landing folders: load new extract files exactly once into a raw table.

A file stream with a checkpoint remembers which files it has committed, and the
Parquet file sink's log makes readers see only committed output.  Running the
load again, or after a crash, therefore appends only files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlab.operators.accounts import compact_lines, distinct_lines, restored_lines
from churnlab.sources.csv_files import CSV_OPTIONS, text_schema, typed


def as_landing_glob(path: str) -> str:
    """A glob naming ``path`` itself, so a single landed file or a folder both stream."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def land_files(spark: SparkSession, landing: str, raw: str, checkpoint: str,
               schema: StructType, fmt: str = "parquet", options: dict | None = None,
               max_files_per_trigger: int | None = None) -> None:
    """Append every not-yet-loaded file under ``landing`` to the Parquet table ``raw``.

    ``fmt`` is the landed file format (``parquet`` or ``csv``); files are read
    with ``schema`` and never type-inferred.  A CSV file that does not fit fails
    the load with its name, and nothing of its batch is committed.  Returns when
    all files present at the start have been committed.
    """
    csv = fmt == "csv"
    opts = {**(CSV_OPTIONS if csv else {}), **(options or {})}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    stream = spark.readStream.schema(text_schema(schema) if csv else schema).format(fmt).options(**opts).load(landing)
    if csv:
        stream = typed(stream, schema)
    query = (stream.writeStream.format("parquet")
             .option("path", raw)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_landed(spark: SparkSession, raw: str, schema: StructType) -> DataFrame:
    """The raw table with each landed line once (copies of a line are identical)."""
    return restored_lines(distinct_lines(compact_lines(spark.read.schema(schema).parquet(raw))))
