"""Whole runs: a recorded success, a recorded failure, exploration, table summary, refresh."""

from __future__ import annotations

import glob
import shutil
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.plans import run
from churnlab.sources.tables import read_table


def test_run_once_records_success_and_points(spark, data_root):
    work = tempfile.mkdtemp(prefix="run-")
    rows = run.run_once(spark, f"{data_root}/sf0.001", work).collect()
    assert {r.model for r in rows} == {"LogisticRegression", "RandomForest"}
    assert all(r.status == "success" and r.error is None for r in rows)
    points = {r.metric: r.value for r in spark.read.parquet(f"{work}/run_points").collect()}
    assert points["run_success"] == 1.0 and points["rows_processed"] == rows[0].rows_processed
    history = spark.read.parquet(f"{work}/metrics_history")
    assert history.count() == 2
    assert glob.glob(f"{work}/models/logistic_regression/state/medians")
    cleaned = spark.read.parquet(f"{work}/exploration/cleaned")
    assert cleaned.count() == spark.read.parquet(f"{work}/validated").where("is_valid = 'true'").count()
    assert spark.read.parquet(f"{work}/exploration/feature_importance_top10").count() == 10


def test_run_once_records_a_failure(spark, data_root):
    # Made-up broken extract: every total is junk, so the completeness gate must fail the run.
    snaps = read_table(spark, f"{data_root}/sf0.001", "account_snapshots").withColumn(
        "TotalCharges", F.lit("#VALUE!"))
    base = tempfile.mkdtemp(prefix="broken-")
    snaps.write.parquet(f"{base}/account_snapshots.parquet")
    work = tempfile.mkdtemp(prefix="run-")
    rows = run.run_once(spark, base, work).collect()
    assert len(rows) == 1 and rows[0].status == "failed" and "TotalCharges" in rows[0].error
    points = {r.metric: r.value for r in spark.read.parquet(f"{work}/run_points").collect()}
    assert points == {"run_duration_sec": rows[0].duration_sec, "rows_processed": 0.0,
                      "run_success": 0.0}


def test_explore_writes_every_output(spark, data_root):
    out = run.explore_accounts(spark, f"{data_root}/sf0.001").collect()
    names = {r.output: r.rows for r in out}
    assert names["monthly_charges_histogram"] == 30 and names["monthly_charges_density"] == 200
    assert names["tenure_group_counts"] == 4 and names["feature_importance_top10"] == 10
    assert names["numeric_correlations"] == 9


def test_table_summary_reports_files(spark, data_root):
    summary = run.dataset_file_summary(spark, f"{data_root}/sf0.001").first()
    assert summary.columns == 21 and summary.rows > 0 and summary.bytes > 0
    assert summary.last_modified is not None


def test_refresh_runs_once_per_landed_batch(spark, data_root):
    snaps = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    ranked = snaps.withColumn("_part", F.ntile(2).over(Window.orderBy("landed_at")))
    staging, landing = tempfile.mkdtemp(prefix="stage-"), tempfile.mkdtemp(prefix="landing-")
    for i in (1, 2):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{staging}/{i}")
        shutil.copy(glob.glob(f"{staging}/{i}/part-*.parquet")[0], f"{landing}/file-{i}.parquet")
    work = tempfile.mkdtemp(prefix="refresh-")
    run.refresh_on_landing(spark, landing, work)
    records = run.read_refresh_runs(spark, work)
    assert records.select("_batch").distinct().count() == 2
    assert {r.status for r in records.collect()} == {"success"}
    # A restart with no new file runs nothing.
    run.refresh_on_landing(spark, landing, work)
    assert run.read_refresh_runs(spark, work).select("_batch").distinct().count() == 2


def test_refresh_runs_overlap_and_see_their_own_batch(spark, data_root, monkeypatch):
    snaps = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="refresh-")
    for month in (1, 2):
        snaps.where(F.col("line_no") % 2 == month - 1).coalesce(1).write.mode("append").parquet(landing)
    together, customers = threading.Barrier(2, timeout=120), {}

    def run_once(spark, landing, run_dir, run_id, history, origin, current):
        together.wait()  # breaks unless both runs are under way at once
        customers[run_id] = current.count()
        if run_id == 1 and broken:
            raise RuntimeError("the process ends here")
        return spark.createDataFrame([(run_id, "success")], "run_id long, status string")

    monkeypatch.setattr(run, "run_once", run_once)
    broken = True
    with pytest.raises(RuntimeError):
        run.refresh_on_landing(spark, landing, work)
    assert customers[0] < customers[1]
    # The run that left no record is done when the refresh starts again, the other one is not.
    broken, together, seen = False, threading.Barrier(1), dict(customers)
    customers.clear()
    run.refresh_on_landing(spark, landing, work)
    assert customers == {1: seen[1]}
    assert {r.run_id for r in run.read_refresh_runs(spark, work).collect()} == {0, 1}
