"""Run-log operators: structure lines, find finished runs, rebuild runs per host.

A run is the lines of one host from a 'PIPELINE RUN STARTED' line up to the
next one.  Assigning lines to runs is a running maximum in line order within
the host; it uses the skew-safe ordered scan, because a fleet has only a few
hosts and a window per host would put a whole host's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions import logs as L
from churnlab.operators.sequence import Running, ordered_scan

LINE_KEY = ["source", "line_no"]


def structure(raw: DataFrame) -> DataFrame:
    """source, line_no, ts, level, message: one row per distinct (source, line_no).

    Stamped lines get their time, level and message (one trailing carriage
    return removed); other lines are continuations with null ts and level.
    """
    lines = raw.dropDuplicates(LINE_KEY)
    body = L.without_trailing_cr(F.col("line"))
    parsed = lines.select("source", "line_no", body.alias("_body"))
    ts = L.stamp_time(F.col("_body"))
    stamped = ts.isNotNull()
    return parsed.select(
        "source", "line_no", ts.alias("ts"),
        F.when(stamped, F.regexp_extract("_body", L.STAMPED, 2)).alias("level"),
        F.when(stamped, F.regexp_extract("_body", L.STAMPED, 3)).otherwise(F.col("_body"))
        .alias("message"))


def may_finish(raw: DataFrame) -> DataFrame:
    """Raw lines that can end a run; copies of a line are alike, so this can go before dropping them."""
    return raw.filter(F.col("line").contains(L.RUN_COMPLETED) | F.col("line").contains(L.RUN_FAILED))


def finished_lines(structured: DataFrame, keep_message: bool = False) -> DataFrame:
    """source, line_no, ts, status, duration_sec (and message) of every line that ends a run."""
    status = L.finish_status(F.col("message"))
    extra = ["message"] if keep_message else []
    return (structured.filter(F.col("ts").isNotNull())
            .withColumn("status", status).filter(F.col("status").isNotNull())
            .select("source", "line_no", "ts", "status",
                    F.when(F.col("status") == "success", L.success_duration(F.col("message")))
                    .alias("duration_sec"), *extra))


def assign_runs(structured: DataFrame) -> DataFrame:
    """Structured lines with ``start_line_no`` and ``started_at`` of their run.

    Lines before a host's first start have no run and are dropped.
    """
    is_start = F.col("ts").isNotNull() & (F.col("message") == F.lit(L.RUN_STARTED))
    marked = structured.withColumn(
        "_start", F.when(is_start, F.struct(F.col("line_no").alias("n"), F.col("ts").alias("t"))))
    scanned = ordered_scan(marked, ["source"], ["line_no"],
                           running=[Running("_run", "max", "_start", inclusive=True)])
    return (scanned.filter(F.col("_run").isNotNull())
            .withColumn("start_line_no", F.col("_run.n"))
            .withColumn("started_at", F.col("_run.t"))
            .drop("_start", "_run"))


def run_summaries(structured: DataFrame) -> DataFrame:
    """One row per run: start, first finish line's time/status/duration, rows read."""
    lines = assign_runs(structured)
    stamped = F.col("ts").isNotNull()
    status = L.finish_status(F.col("message"))
    finish = F.when(stamped & status.isNotNull(), F.struct(
        F.col("line_no").alias("n"), F.col("ts").alias("ts"), status.alias("status"),
        F.when(status == "success", L.success_duration(F.col("message"))).alias("duration")))
    ingest = F.when(stamped & F.col("message").startswith(L.INGESTION_OK), F.struct(
        F.col("line_no").alias("n"), L.rows_read(F.col("message")).alias("rows")))
    runs = lines.groupBy("source", "start_line_no").agg(
        F.first("started_at").alias("started_at"),
        F.min(finish).alias("_finish"),
        F.min(ingest).alias("_ingest"))
    return runs.select(
        "source", "start_line_no", "started_at",
        F.col("_finish.ts").alias("finished_at"), F.col("_finish.status").alias("status"),
        F.col("_finish.duration").alias("duration_sec"), F.col("_ingest.rows").alias("rows_read"))


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def run_points(summaries: DataFrame) -> DataFrame:
    """Three run-level metric points per finished run, at its finish time."""
    ok = F.col("status") == "success"
    duration = F.when(ok, F.col("duration_sec")).otherwise(
        _seconds_between(F.col("finished_at"), F.col("started_at")))
    rows = F.when(ok, F.col("rows_read").cast("double")).otherwise(F.lit(0.0))
    success = F.when(ok, F.lit(1.0)).otherwise(F.lit(0.0))
    points = [F.struct(F.lit(name).alias("metric"), value.alias("value"))
              for name, value in (("run_duration_sec", duration), ("rows_processed", rows),
                                  ("run_success", success))]
    return (summaries.filter(F.col("status").isNotNull())
            .select("source", "start_line_no", F.col("finished_at").alias("ts"),
                    F.inline(F.array(*points))))


def stage_timings(structured: DataFrame) -> DataFrame:
    """Per run and stage: stamped lines, and how long after the run's start the first and last came."""
    lines = assign_runs(structured).filter(F.col("ts").isNotNull())
    staged = lines.withColumn("stage", L.stage_name(F.col("message"))).filter(
        F.col("stage").isNotNull())
    offset = _seconds_between(F.col("ts"), F.col("started_at"))
    return staged.groupBy("source", "start_line_no", "stage").agg(
        F.count("*").alias("lines"),
        F.min_by(offset, "line_no").alias("first_offset_sec"),
        F.max_by(offset, "line_no").alias("last_offset_sec"))
