"""Metric-history and metric-point operators for monitoring dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.functions.time import utc_date
from churnlab.operators.accounts import latest_by_key
from churnlab.schemas import METRIC_NAMES, METRIC_POINTS_SCHEMA

# ISO 8601 instant: date 'T' time, optional fraction, and an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)$"

# Dashboard statistic per metric; anything else is averaged.
ROLLUP_STAT = {"rows_processed": "max", "run_success": "sum"}
POINT_KEY = ["source", "metric", "model", "ts", "value"]


def parse_instant(text) -> F.Column:
    """ISO 8601 text with an offset to a UTC timestamp; null when it does not parse."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def clean_history(raw: DataFrame) -> DataFrame:
    """run_id, ts, model and the five metrics; rows appended twice count once."""
    distinct = raw.distinct()
    return distinct.select("run_id", parse_instant(F.col("timestamp")).alias("ts"), "model",
                           *METRIC_NAMES)


def latest_per_model(raw: DataFrame) -> DataFrame:
    """Latest row (greatest ts, then run_id; null ts lowest) per model and the row total."""
    typed = raw.withColumn("ts", parse_instant(F.col("timestamp")))
    keep = ["run_id", "ts", *METRIC_NAMES]
    latest = latest_by_key(typed, ["model"], ["ts", "run_id"], keep)
    counts = raw.groupBy("model").agg(F.count("*").alias("_n"))
    # One row per model name: a small table, so an unpartitioned window is cheap.
    total = counts.select("model", F.sum("_n").over(Window.partitionBy()).alias("total_rows"))
    return latest.join(total, "model").select("model", *keep, "total_rows")


def history_points(history: DataFrame) -> DataFrame:
    """One (ts, run_id, model, metric, value) point per non-null metric value."""
    long = history.unpivot(["ts", "run_id", "model"], METRIC_NAMES, "metric", "value")
    return long.filter(F.col("value").isNotNull())


def dedupe_points(points: DataFrame) -> DataFrame:
    """Drop points sent twice (same source, metric, model, ts, value); keep the first arrival."""
    cols = [f.name for f in METRIC_POINTS_SCHEMA.fields]
    others = [c for c in cols if c not in POINT_KEY]
    first = points.groupBy(*POINT_KEY).agg(
        F.min_by(F.struct(*others), F.struct("received_at", "point_id")).alias("_row"))
    return first.select(*[F.col(c) if c in POINT_KEY else F.col(f"_row.{c}").alias(c)
                          for c in cols])


def stat_for(metric) -> F.Column:
    expr = F.lit("avg")
    for name, stat in ROLLUP_STAT.items():
        expr = F.when(metric == name, F.lit(stat)).otherwise(expr)
    return expr


def rollup(points: DataFrame, seconds: int = 120) -> DataFrame:
    """Per window of ``seconds`` (aligned to the epoch), metric and model: stat and count."""
    win = F.window("ts", f"{seconds} seconds")
    agg = points.groupBy(win.alias("w"), "metric", "model").agg(
        F.avg("value").alias("_avg"), F.max("value").alias("_max"), F.sum("value").alias("_sum"),
        F.count("*").alias("points"))
    stat = stat_for(F.col("metric"))
    value = (F.when(stat == "max", F.col("_max")).when(stat == "sum", F.col("_sum"))
             .otherwise(F.col("_avg")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "metric", "model", stat.alias("stat"), value.alias("value"), "points")


def daily_trend(points: DataFrame) -> DataFrame:
    """Per UTC day, model and metric: avg, min, max and count of model-metric points."""
    return (points.filter(F.col("model").isNotNull())
            .groupBy(utc_date("ts").alias("day"), "model", "metric")
            .agg(F.avg("value").alias("avg"), F.min("value").alias("min"),
                 F.max("value").alias("max"), F.count("*").alias("points")))


def delay_seconds() -> F.Column:
    return (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)


def lateness(points: DataFrame, late_after_sec: float = 600.0) -> DataFrame:
    """Per host: points, points later than ``late_after_sec`` and the largest delay."""
    d = delay_seconds()
    return points.groupBy("source").agg(
        F.count("*").alias("points"), F.count_if(d > late_after_sec).alias("late_points"),
        F.max(d).alias("max_delay_sec"))


def approx_percentiles(points: DataFrame, metric: str, group: str = "source",
                       accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate p50/p90/p99 (rank error about 1/accuracy) per group."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (points.filter(F.col("metric") == metric).groupBy(group)
            .agg(F.count("*").alias("runs"), q.alias("_q"))
            .select(group, "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# Length of the time slots in which instants and runs meet.
SLOT_SEC = 3600


def with_covering_run(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Each history row with the run under way at its ``ts``, the one to finish first if there are several.

    ``runs`` has source, start_line_no, started_at, finished_at, duration_sec and
    rows_read.  Run times are whole milliseconds, so ``ts`` is cut to them.
    Distinct instants meet the runs of their time slot; the rows are joined
    back after, so many rows of one instant cost one comparison.
    """
    def slot(instant: Column) -> Column:
        return F.floor(F.unix_seconds(instant) / SLOT_SEC)

    cut = F.date_trunc("millisecond", "ts")
    instants = history.select(cut.alias("at")).where("at IS NOT NULL").distinct().withColumn("slot", slot(F.col("at")))
    slots = runs.where("started_at <= finished_at").withColumn(
        "slot", F.explode(F.sequence(slot(F.col("started_at")), slot(F.col("finished_at")))))
    first = F.struct("finished_at", "source", "start_line_no", "duration_sec", "rows_read")
    found = (instants.join(slots, "slot").where(F.col("at").between(F.col("started_at"), F.col("finished_at")))
             .groupBy("at").agg(F.min(first).alias("run"), F.count("*").alias("fitting_runs")))
    return history.withColumn("at", cut).join(found, "at", "left").select(
        *history.columns, "run.source", "run.start_line_no", "run.duration_sec", "run.rows_read",
        F.coalesce("fitting_runs", F.lit(0)).cast("bigint").alias("fitting_runs"))
