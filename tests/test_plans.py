"""Physical plans keep their scale properties: no pair-producing joins, no row-at-a-time
Python, filters pushed into the scan and only the needed columns read."""

from __future__ import annotations

import re

import pytest

from churnlab.plans import accounts, analysis, backtests, explore, feed, monitor

LAZY_JOBS = [
    (accounts, "current_accounts"), (accounts, "quarantine_summary"),
    (analysis, "numeric_profile"), (analysis, "categorical_profile"),
    (analysis, "parse_total_charges"), (analysis, "missing_value_report"),
    (explore, "churn_rate_by_contract"), (explore, "class_balance"),
    (explore, "tenure_group_counts"), (backtests, "latest_customer_scores"),
    (backtests, "confusion_matrix_backtests"), (monitor, "dedupe_metric_points"),
    (monitor, "metric_rollup_120s"), (monitor, "metric_daily_trend"),
    (monitor, "late_points_report"), (monitor, "finished_run_lines"),
    (monitor, "latest_run_status"), (monitor, "recent_log_events"),
    (monitor, "failure_reasons"), (monitor, "log_level_daily_counts"),
    (monitor, "daily_run_success_rate"), (monitor, "latest_model_metrics"),
    (monitor, "metrics_to_points"), (feed, "snapshot_summary"),
    (feed, "approx_distinct_customers"), (feed, "approx_monthly_charge_quantiles"),
    (feed, "accounts_as_of"),
]


def _plan(df) -> str:
    spark = df.sparkSession
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("module,name", LAZY_JOBS, ids=[n for _, n in LAZY_JOBS])
def test_no_pairs_and_no_row_python(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*)", plan)


def test_as_of_filters_reach_the_scan(spark, data_root):
    plan = _plan(feed.accounts_as_of(spark, f"{data_root}/sf0.001"))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", plan)
    assert any("LessThanOrEqual(landed_at" in p and "LessThanOrEqual(extracted_at" in p
               for p in pushed)


@pytest.mark.parametrize("job,allowed", [
    (feed.snapshot_summary, {"snapshot_id", "line_no", "landed_at", "extracted_at",
                             "customerID", "TotalCharges"}),
    (analysis.parse_total_charges, {"snapshot_id", "line_no", "landed_at", "extracted_at",
                                    "customerID", "TotalCharges"}),
    (monitor.metric_rollup_120s, {"ts", "received_at", "point_id", "source", "metric",
                                  "model", "value", "namespace", "unit"}),
    (backtests.confusion_matrix_backtests, {"backtest_id", "model", "label", "predicted"}),
])
def test_scans_read_only_needed_columns(spark, data_root, job, allowed):
    for schema in _read_schemas(_plan(job(spark, f"{data_root}/sf0.001"))):
        columns = set(re.findall(r"([A-Za-z_]+):", schema))
        assert columns <= allowed, columns - allowed
