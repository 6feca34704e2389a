"""Forest fits that do not depend on the input's partitions, and run-log edge cases (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from churnlab.operators import logs
from churnlab.plans import analysis


def test_schema_report_shows_the_stored_schema(spark, tmp_path):
    spark.range(2).select(F.col("id").alias("tenure")).write.parquet(f"{tmp_path}/account_snapshots.parquet")
    assert [tuple(r) for r in analysis.schema_report(spark, str(tmp_path)).collect()] == [(1, "tenure", "bigint")]


def test_stage_offsets_follow_line_order_when_the_clock_steps_back(spark):
    at = lambda s: dt.datetime(2025, 1, 1, 12, 0, s)
    lines = spark.createDataFrame(
        [("h", 1, at(10), "INFO", "PIPELINE RUN STARTED"), ("h", 2, at(30), "INFO", "EDA: begin"),
         ("h", 3, at(20), "INFO", "EDA: end")], "source string, line_no long, ts timestamp, level string, message string")
    row = logs.stage_timings(lines).first()
    assert (row["first_offset_sec"], row["last_offset_sec"]) == (20.0, 10.0)


def test_finish_lines_are_filtered_before_the_shuffle(spark):
    raw = spark.createDataFrame([("h", 1, "x")], "source string, line_no long, line string")
    plan = logs.finished_lines(logs.structure(logs.may_finish(raw)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.rindex("Contains(line")
