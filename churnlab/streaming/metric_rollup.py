"""Continuous two-minute metric rollup over a landing folder of metric-point files.

A point counts if it is received within four days of its own time, however late
it is within them.  The watermark follows the earlier of both times: a host whose
clock runs ahead cannot move it on, so no point that counts is ever dropped.
A group keeps its distinct points, not sums.  So a point that is sent again after
its group has left the state is still known when the table is read.  Update mode
emits every changed group in full, so writing those rows per batch (replacing a
replayed batch) and reading the latest row per group is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.metrics import stat_for
from churnlab.schemas import METRIC_POINTS_SCHEMA
from churnlab.streaming.batches import latest_rows, write_batch

KEY = ["window_start", "window_end", "metric", "model"]
# A window's points are kept per day on which they fall for the watermark: one row,
# unless clocks ran ahead.
GROUP_KEY = [*KEY, "day"]
GROUP_COLUMNS = [*GROUP_KEY, "seen"]
GROUP_SCHEMA = ("window_start timestamp, window_end timestamp, metric string, model string, "
                "day timestamp, seen array<struct<source: string, ts: timestamp, value: double>>")


def rollup_stream(points: DataFrame, seconds: int = 120, late_days: int = 4) -> DataFrame:
    """Streaming sets of the distinct points received in time, per window, metric and model."""
    received = F.coalesce("received_at", "ts")
    step = seconds * 1_000_000
    start = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(step))
    in_time = F.unix_micros(received) - F.unix_micros("ts") <= late_days * 86_400_000_000
    return (points.where(in_time).withColumn("_seen", F.least(received, "ts"))
            .withWatermark("_seen", f"{late_days} days")
            .groupBy(F.timestamp_micros(start).alias("window_start"),
                     F.timestamp_micros(start + step).alias("window_end"),
                     "metric", "model", F.window("_seen", "1 day").alias("_day"))
            .agg(F.collect_set(F.struct("source", "ts", "value")).alias("seen"))
            .withColumn("day", F.col("_day.start")).select(*GROUP_COLUMNS))


def run_rollup(spark: SparkSession, landing: str, output: str, checkpoint: str,
               max_files_per_trigger: int | None = None, fmt: str = "parquet") -> None:
    """Process every file in ``landing`` not yet seen by ``checkpoint``, then stop."""
    reader = spark.readStream.schema(METRIC_POINTS_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = rollup_stream(reader.load(landing))
    query = (stream.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The rollup table: the statistic of every (window, metric, model)."""
    groups = latest_rows(spark, output, GROUP_KEY, GROUP_COLUMNS, GROUP_SCHEMA)
    whole = (groups.select(*KEY, F.explode("seen").alias("point")).distinct().groupBy(*KEY)
             .agg(F.sum("point.value").alias("total"), F.max("point.value").alias("highest"), F.count("*").alias("points")))
    stat = stat_for(F.col("metric"))
    value = (F.when(stat == "max", F.col("highest")).when(stat == "sum", F.col("total"))
             .otherwise(F.col("total") / F.col("points")))
    return whole.select(*KEY, stat.alias("stat"), value.alias("value"), "points")
