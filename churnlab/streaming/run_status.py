"""Live per-host run status from shipped log lines.

Lines are parsed as they arrive; finish lines are deduplicated on (source,
line_no) across batches (re-shipped copies carry the same line), and a
per-host aggregate keeps counts and the latest finish.  The per-host table is
small, so each batch writes it whole under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions import logs as L
from churnlab.schemas import RUN_LOG_SCHEMA
from churnlab.streaming.batches import batch_ids

STATUS_SCHEMA = ("source string, finished_runs bigint, successes bigint, "
                 "last_run_ts timestamp, last_status string")


def finish_lines_stream(lines: DataFrame) -> DataFrame:
    body = L.without_trailing_cr(F.col("line"))
    parsed = lines.select("source", "line_no", body.alias("_body"))
    ts = L.stamp_time(F.col("_body"))
    message = F.regexp_extract("_body", L.STAMPED, 3)
    return (parsed.select("source", "line_no", ts.alias("ts"),
                          L.finish_status(message).alias("status"))
            .filter(F.col("ts").isNotNull() & F.col("status").isNotNull()))


def status_stream(lines: DataFrame) -> DataFrame:
    finished = finish_lines_stream(lines).dropDuplicates(["source", "line_no"])
    latest = F.max_by(F.struct("ts", "status"), F.struct("ts", "line_no"))
    return finished.groupBy("source").agg(
        F.count("*").alias("finished_runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        latest.alias("_l")).select("source", "finished_runs", "successes",
                                   F.col("_l.ts").alias("last_run_ts"),
                                   F.col("_l.status").alias("last_status"))


def run_status(spark: SparkSession, landing: str, output: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process all new log files under ``landing``; each batch writes the full status table."""
    reader = spark.readStream.schema(RUN_LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (status_stream(reader.load(landing)).writeStream.outputMode("complete")
             .foreachBatch(lambda df, batch_id: df.write.mode("overwrite")
                           .parquet(f"{output}/_batch={batch_id}"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_status(spark: SparkSession, output: str) -> DataFrame:
    """The status table as of the latest completed batch."""
    ids = batch_ids(spark, output)
    if not ids:
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.parquet(f"{output}/_batch={ids[-1]}")
