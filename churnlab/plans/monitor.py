"""Monitoring jobs: the metrics history, pushed metric points and the run logs.

These answer what the status endpoint and the dashboard show (latest run,
latest metrics, two-minute series), as queries over tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.time import utc_date
from pyspark.sql.window import Window

from churnlab.functions import logs as L
from churnlab.operators import logs as ops
from churnlab.operators import metrics as M
from churnlab.operators.sequence import ordered_scan
from churnlab.schemas import METRIC_NAMES
from churnlab.session import new_job_dir
from churnlab.sources.tables import read_table

_METRICS = ", ".join(METRIC_NAMES)


def _history(spark, base_dir):
    return read_table(spark, base_dir, "model_metrics")


def _points(spark, base_dir):
    return read_table(spark, base_dir, "metric_points")


def _log(spark, base_dir):
    return read_table(spark, base_dir, "run_log")


# ---------------------------------------------------------------- metrics history

def clean_metrics_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed metrics history (timestamp parsed, repeats dropped), written as a table."""
    path = f"{new_job_dir(spark, 'clean_metrics_history')}/history"
    M.clean_history(_history(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_TS_SQL = (r"CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
           r"(\.\d{1,9})?([+-]\d{2}:\d{2}|Z)') THEN try_cast(timestamp AS TIMESTAMPTZ) END")

CLEAN_HISTORY_CTE = f"""
clean AS (SELECT run_id, {_TS_SQL} AS ts, model, {_METRICS}
          FROM (SELECT DISTINCT * FROM model_metrics))"""

CLEAN_METRICS_HISTORY_SQL = f"WITH {CLEAN_HISTORY_CTE} SELECT * FROM clean"


def latest_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent metrics of each model and the history's row count."""
    return M.latest_per_model(_history(spark, base_dir))


LATEST_MODEL_METRICS_SQL = f"""
WITH t AS (SELECT *, {_TS_SQL} AS ts FROM model_metrics)
SELECT model, run_id, ts, {_METRICS}, (SELECT count(*) FROM model_metrics) AS total_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY ts DESC NULLS LAST,
                               run_id DESC NULLS LAST) AS rn FROM t) WHERE rn = 1
"""


def metrics_to_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One metric point per non-null metric value of the typed history."""
    return M.history_points(M.clean_history(_history(spark, base_dir)))


METRICS_TO_POINTS_SQL = f"""WITH {CLEAN_HISTORY_CTE}
SELECT ts, run_id, model, metric, value
FROM (UNPIVOT clean ON {_METRICS} INTO NAME metric VALUE value)
"""


def metric_change_vs_previous_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and run: ROC-AUC and F1 and their change from the model's previous run."""
    rows = (M.clean_history(_history(spark, base_dir))
            .filter(F.col("run_id").isNotNull() & F.col("ts").isNotNull()))
    tiebreak = [c for c in METRIC_NAMES]
    scanned = ordered_scan(rows, ["model"], ["ts", "run_id", *tiebreak],
                           lag={"_prev_auc": "roc_auc", "_prev_f1": "f1_score"})
    return scanned.select("model", "run_id", "ts", "roc_auc", "f1_score",
                          (F.col("roc_auc") - F.col("_prev_auc")).alias("delta_roc_auc"),
                          (F.col("f1_score") - F.col("_prev_f1")).alias("delta_f1"))


METRIC_CHANGE_VS_PREVIOUS_RUN_SQL = f"""WITH {CLEAN_HISTORY_CTE},
r AS (SELECT * FROM clean WHERE run_id IS NOT NULL AND ts IS NOT NULL)
SELECT model, run_id, ts, roc_auc, f1_score,
       roc_auc - lag(roc_auc) OVER w AS delta_roc_auc, f1_score - lag(f1_score) OVER w AS delta_f1
FROM r WINDOW w AS (PARTITION BY model ORDER BY ts, run_id, {_METRICS})
"""


# ---------------------------------------------------------------- metric points

def dedupe_metric_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric points with client re-sends dropped, keeping the first arrival."""
    return M.dedupe_points(_points(spark, base_dir))


DEDUPED_CTE = """
deduped AS (SELECT point_id, ts, received_at, source, namespace, metric, model, unit, value FROM (
  SELECT *, row_number() OVER (PARTITION BY source, metric, model, ts, value
                               ORDER BY received_at, point_id) AS rn FROM metric_points)
  WHERE rn = 1)"""

DEDUPE_METRIC_POINTS_SQL = f"WITH {DEDUPED_CTE} SELECT * FROM deduped"


def metric_rollup_120s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-minute series per metric and model: avg, max or sum, and the point count."""
    return M.rollup(M.dedupe_points(_points(spark, base_dir)), 120)


_STAT_SQL = ("CASE metric WHEN 'rows_processed' THEN 'max' WHEN 'run_success' THEN 'sum' "
             "ELSE 'avg' END")

METRIC_ROLLUP_120S_SQL = f"""WITH {DEDUPED_CTE},
b AS (SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 120000000) AS BIGINT) * 120000000)
                AS ws FROM deduped)
SELECT ws::TIMESTAMPTZ AS window_start, (ws + INTERVAL 120 SECOND)::TIMESTAMPTZ AS window_end,
       metric, model, {_STAT_SQL} AS stat,
       CASE {_STAT_SQL} WHEN 'max' THEN max(value) WHEN 'sum' THEN sum(value) ELSE avg(value) END
         AS value,
       count(*) AS points
FROM b GROUP BY ws, metric, model
"""


def metric_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily avg, min, max and count of each model metric."""
    return M.daily_trend(M.dedupe_points(_points(spark, base_dir)))


METRIC_DAILY_TREND_SQL = f"""WITH {DEDUPED_CTE}
SELECT CAST(ts AS DATE) AS day, model, metric, avg(value) AS avg, min(value) AS min,
       max(value) AS max, count(*) AS points
FROM deduped WHERE model IS NOT NULL GROUP BY ALL
"""


def run_duration_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 run duration per host (bounded memory at any size)."""
    return M.approx_percentiles(M.dedupe_points(_points(spark, base_dir)), "run_duration_sec")


def late_points_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: points, points over 10 minutes late, largest delay."""
    return M.lateness(M.dedupe_points(_points(spark, base_dir)), 600.0)


LATE_POINTS_REPORT_SQL = f"""WITH {DEDUPED_CTE}
SELECT source, count(*) AS points,
       count_if((epoch_us(received_at) - epoch_us(ts)) / 1e6 > 600) AS late_points,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_sec
FROM deduped GROUP BY source
"""


# ---------------------------------------------------------------- run logs

def structure_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines as (source, line_no, ts, level, message), written as a table."""
    path = f"{new_job_dir(spark, 'structure_run_log')}/structured"
    ops.structure(_log(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_RE_STAMPED = L.STAMPED.replace("'", "''")
STRUCTURED_CTE = f"""
lines AS (SELECT source, line_no, any_value(line) AS line FROM run_log GROUP BY source, line_no),
b AS (SELECT source, line_no,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
      FROM lines),
p AS (SELECT *, try_strptime(nullif(regexp_extract(body, '{_RE_STAMPED}', 1), ''),
                             '%Y-%m-%d %H:%M:%S,%g') AS t FROM b),
structured AS (
  SELECT source, line_no, timezone('UTC', t) AS ts,
         CASE WHEN t IS NOT NULL THEN regexp_extract(body, '{_RE_STAMPED}', 2) END AS level,
         CASE WHEN t IS NOT NULL THEN regexp_extract(body, '{_RE_STAMPED}', 3) ELSE body END
           AS message
  FROM p)"""

STRUCTURE_RUN_LOG_SQL = f"WITH {STRUCTURED_CTE} SELECT * FROM structured"

FINISHED_CTE = STRUCTURED_CTE + f""",
finished AS (
  SELECT source, line_no, ts, status,
         CASE WHEN status = 'success' THEN
           CAST(nullif(regexp_extract(message, '{L.DURATION}', 1), '') AS DOUBLE) END AS duration_sec,
         message
  FROM (SELECT *, CASE WHEN starts_with(message, '{L.RUN_COMPLETED}') THEN 'success'
                       WHEN starts_with(message, '{L.RUN_FAILED}') THEN 'failed' END AS status
        FROM structured WHERE ts IS NOT NULL) WHERE status IS NOT NULL)"""


def _finished(spark, base_dir):
    return ops.finished_lines(ops.structure(ops.may_finish(_log(spark, base_dir))))


def finished_run_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that end a run, with status and (for successes) duration."""
    return _finished(spark, base_dir)


FINISHED_RUN_LINES_SQL = (f"WITH {FINISHED_CTE} "
                          "SELECT source, line_no, ts, status, duration_sec FROM finished")


def latest_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, time and duration of the latest finished run, and the number of finished runs."""
    fin = _finished(spark, base_dir)
    latest = F.max_by(F.struct("ts", "status", "duration_sec", "source"),
                      F.struct("ts", "source", "line_no"))
    one = fin.agg(latest.alias("_l"), F.count("*").alias("total_runs"))
    return one.filter(F.col("total_runs") > 0).select(
        F.col("_l.ts").alias("last_run_ts"), F.col("_l.status").alias("status"),
        F.col("_l.duration_sec").alias("duration_sec"), F.col("_l.source").alias("source"),
        "total_runs")


LATEST_RUN_STATUS_SQL = f"""WITH {FINISHED_CTE}
SELECT ts AS last_run_ts, status, duration_sec, source,
       (SELECT count(*) FROM finished) AS total_runs
FROM finished ORDER BY ts DESC, source DESC, line_no DESC LIMIT 1
"""


def recent_log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 newest stamped log events across all hosts, newest first."""
    stamped = ops.structure(_log(spark, base_dir)).filter(F.col("ts").isNotNull())
    order = [F.desc("ts"), F.desc("source"), F.desc("line_no")]
    top = stamped.orderBy(*order).limit(50)
    # Fifty rows: numbering them in one task is free.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ts", "source", "line_no", "level", "message")


RECENT_LOG_EVENTS_SQL = f"""WITH {STRUCTURED_CTE}
SELECT CAST(row_number() OVER (ORDER BY ts DESC, source DESC, line_no DESC) AS INTEGER) AS rank,
       ts, source, line_no, level, message
FROM structured WHERE ts IS NOT NULL
ORDER BY ts DESC, source DESC, line_no DESC LIMIT 50
"""


def run_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run: start, finish, status, duration and rows read."""
    return ops.run_summaries(ops.structure(_log(spark, base_dir)))


RUNS_CTE = STRUCTURED_CTE + f""",
runs_lines AS (
  SELECT *, max(CASE WHEN ts IS NOT NULL AND message = '{L.RUN_STARTED}' THEN line_no END)
              OVER (PARTITION BY source ORDER BY line_no) AS start_line_no
  FROM structured),
in_run AS (SELECT r.*, s.ts AS started_at FROM runs_lines r
           JOIN structured s ON s.source = r.source AND s.line_no = r.start_line_no),
marks AS (
  SELECT *, CASE WHEN ts IS NOT NULL THEN
              CASE WHEN starts_with(message, '{L.RUN_COMPLETED}') THEN 'success'
                   WHEN starts_with(message, '{L.RUN_FAILED}') THEN 'failed' END END AS status,
         ts IS NOT NULL AND starts_with(message, '{L.INGESTION_OK}') AS is_ingest
  FROM in_run),
summaries AS (
  SELECT source, start_line_no, any_value(started_at) AS started_at,
         arg_min(ts, line_no) FILTER (WHERE status IS NOT NULL) AS finished_at,
         arg_min(status, line_no) FILTER (WHERE status IS NOT NULL) AS status,
         arg_min(CASE WHEN status = 'success' THEN
                   CAST(nullif(regexp_extract(message, '{L.DURATION}', 1), '') AS DOUBLE) END,
                 line_no) FILTER (WHERE status IS NOT NULL) AS duration_sec,
         arg_min(TRY_CAST(nullif(regexp_extract(message, '{L.ROWS_READ}', 1), '') AS BIGINT),
                 line_no) FILTER (WHERE is_ingest) AS rows_read
  FROM marks GROUP BY source, start_line_no)"""

RUN_SUMMARIES_SQL = f"WITH {RUNS_CTE} SELECT * FROM summaries"


def run_points_from_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration, rows processed and success points for every finished run."""
    return ops.run_points(run_summaries(spark, base_dir))


RUN_POINTS_FROM_LOG_SQL = f"""WITH {RUNS_CTE},
f AS (SELECT * FROM summaries WHERE status IS NOT NULL)
SELECT source, start_line_no, finished_at AS ts, 'run_duration_sec' AS metric,
       CASE WHEN status = 'success' THEN duration_sec
            ELSE (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS value FROM f
UNION ALL
SELECT source, start_line_no, finished_at, 'rows_processed',
       CASE WHEN status = 'success' THEN CAST(rows_read AS DOUBLE) ELSE 0.0 END FROM f
UNION ALL
SELECT source, start_line_no, finished_at, 'run_success',
       CASE WHEN status = 'success' THEN 1.0 ELSE 0.0 END FROM f
"""


def run_stage_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and stage: lines and offsets of its first and last line from the run's start."""
    return ops.stage_timings(ops.structure(_log(spark, base_dir)))


RUN_STAGE_TIMINGS_SQL = f"""WITH {RUNS_CTE},
st AS (SELECT *, nullif(regexp_extract(message, '{L.STAGE_PREFIX}', 1), '') AS stage
       FROM in_run WHERE ts IS NOT NULL)
SELECT source, start_line_no, stage, count(*) AS lines,
       arg_min((epoch_us(ts) - epoch_us(started_at)) / 1e6, line_no) AS first_offset_sec,
       arg_max((epoch_us(ts) - epoch_us(started_at)) / 1e6, line_no) AS last_offset_sec
FROM st WHERE stage IN ({', '.join(f"'{s}'" for s in L.STAGES)})
GROUP BY ALL
"""


def failure_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed runs grouped by error text: count, first and last time."""
    structured = ops.structure(ops.may_finish(_log(spark, base_dir)))
    failed = ops.finished_lines(structured, keep_message=True).filter(F.col("status") == "failed")
    reason = F.trim(F.regexp_replace("message", "^" + L.RUN_FAILED + ":?", ""))
    return failed.groupBy(reason.alias("reason")).agg(
        F.count("*").alias("failures"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


FAILURE_REASONS_SQL = f"""WITH {FINISHED_CTE}
SELECT trim(regexp_replace(message, '^{L.RUN_FAILED}:?', '')) AS reason, count(*) AS failures,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM finished WHERE status = 'failed' GROUP BY 1
"""


def log_level_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamped log lines per UTC day and level."""
    stamped = ops.structure(_log(spark, base_dir)).filter(F.col("ts").isNotNull())
    return stamped.groupBy(utc_date("ts").alias("day"), "level").agg(F.count("*").alias("lines"))


LOG_LEVEL_DAILY_COUNTS_SQL = f"""WITH {STRUCTURED_CTE}
SELECT CAST(ts AS DATE) AS day, level, count(*) AS lines FROM structured
WHERE ts IS NOT NULL GROUP BY ALL
"""


def daily_run_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished runs, successes and success rate per UTC day."""
    fin = _finished(spark, base_dir)
    ok = F.count_if(F.col("status") == "success")
    return fin.groupBy(utc_date("ts").alias("day")).agg(
        F.count("*").alias("runs"), ok.alias("successes"),
        (ok / F.count("*")).alias("success_rate"))


DAILY_RUN_SUCCESS_RATE_SQL = f"""WITH {FINISHED_CTE}
SELECT CAST(ts AS DATE) AS day, count(*) AS runs, count_if(status = 'success') AS successes,
       count_if(status = 'success') / count(*) AS success_rate
FROM finished GROUP BY 1
"""


def trace_metrics_to_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row of the metrics history with the logged run that produced it."""
    runs = run_summaries(spark, base_dir).where("status = 'success'")
    return M.with_covering_run(M.clean_history(_history(spark, base_dir)), runs)


TRACE_METRICS_TO_RUNS_SQL = f"""WITH {RUNS_CTE}, {CLEAN_HISTORY_CTE},
numbered AS (SELECT *, row_number() OVER () AS i FROM clean),
fits AS (SELECT i, s.*, row_number() OVER (PARTITION BY i ORDER BY finished_at, source, start_line_no) AS r, count(*) OVER (PARTITION BY i) AS n
         FROM numbered JOIN summaries s ON status = 'success' AND date_trunc('millisecond', ts) BETWEEN started_at AND finished_at)
SELECT run_id, ts, model, {_METRICS}, source, start_line_no, duration_sec, rows_read, coalesce(n, 0) AS fitting_runs
FROM numbered LEFT JOIN (FROM fits WHERE r = 1) USING (i)"""
