"""Streams and landing: many small files, several runs, restarts, copies across batches.

Each test cuts a table of the smallest scale into several files (in arrival
order) in a fresh folder, so the stream sees many micro-batches.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.operators import accounts as acc
from churnlab.operators import logs as ops
from churnlab.operators import metrics as M
from churnlab.schemas import ACCOUNT_SNAPSHOTS_SCHEMA, METRIC_POINTS_SCHEMA
from churnlab.sources.csv_files import read_csv, write_csv
from churnlab.sources.landing import land_files, read_landed
from churnlab.sources.tables import read_table
from churnlab.streaming import metric_rollup, run_status, snapshot_ingest
from tests.oracle import spark_rows


def _cut(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` single Parquet files in ``order_col`` order; return their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    staging = tempfile.mkdtemp(prefix="cut-")
    names = []
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{staging}/{i}")
        name = f"{folder}/file-{i:03d}.parquet"
        shutil.copy(glob.glob(f"{staging}/{i}/part-*.parquet")[0], name)
        names.append(name)
    return names


def _land(path, folder, name=None):
    """Copy one prepared file into a landing folder (a new file appearing there)."""
    target = f"{folder}/{name or path.rsplit('/', 1)[1]}"
    shutil.copy(path, target)
    return target


def _same(a, b):
    assert spark_rows(a)[1] == spark_rows(b.select(*a.columns))[1]


def test_metric_rollup_stream_equals_batch_across_restarts(spark, data_root):
    points = read_table(spark, f"{data_root}/sf0.001", "metric_points")
    work = tempfile.mkdtemp(prefix="rollup-")
    staging, landing = tempfile.mkdtemp(prefix="points-"), tempfile.mkdtemp(prefix="landing-")
    files = _cut(points, "received_at", staging, 6)
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    # First run sees three files, two per batch; a restart later sees the rest.
    for f in files[:3]:
        _land(f, landing)
    metric_rollup.run_rollup(spark, landing, out, ckpt, max_files_per_trigger=2)
    for f in files[3:]:
        _land(f, landing)
    metric_rollup.run_rollup(spark, landing, out, ckpt, max_files_per_trigger=2)
    # Running again with nothing new changes nothing.
    metric_rollup.run_rollup(spark, landing, out, ckpt, max_files_per_trigger=2)
    _same(metric_rollup.read_rollup(spark, out), M.rollup(M.dedupe_points(points), 120))


def test_a_point_sent_again_long_after_counts_once(spark):
    # Made-up points: a host's clock runs two months ahead, and its first point is sent again 19 days later.
    day = lambda n: dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    rows = [(1, day(60), day(0)), (2, day(8), day(8)), (3, day(16), day(16)), (4, day(60), day(19))]
    points = spark.createDataFrame([(i, ts, at, "h", "n", "accuracy", "m", None, 0.5) for i, ts, at in rows], METRIC_POINTS_SCHEMA)
    for at_once in (4, 1):
        landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="again-")
        _cut(points, "point_id", landing, 4)
        metric_rollup.run_rollup(spark, landing, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=at_once)
        _same(metric_rollup.read_rollup(spark, f"{work}/out"), M.rollup(M.dedupe_points(points), 120))


def test_run_status_stream_counts_copies_once(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "run_log")
    work = tempfile.mkdtemp(prefix="status-")
    landing = tempfile.mkdtemp(prefix="landing-")
    files = _cut(log, "log_id", landing, 4)
    # A re-shipped copy of every line lands again in a later file.
    again = _cut(log.withColumn("log_id", F.col("log_id") + 10_000_000), "log_id",
                 tempfile.mkdtemp(prefix="again-"), 1)
    _land(again[0], landing, "file-999.parquet")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    run_status.run_status(spark, landing, out, ckpt, max_files_per_trigger=2)
    got = run_status.read_status(spark, out)
    fin = ops.finished_lines(ops.structure(log))
    latest = F.max_by(F.struct("ts", "status"), F.struct("ts", "line_no"))
    want = fin.groupBy("source").agg(
        F.count("*").alias("finished_runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        latest.alias("_l")).select("source", "finished_runs", "successes",
                                   F.col("_l.ts").alias("last_run_ts"),
                                   F.col("_l.status").alias("last_status"))
    assert len(files) == 4
    _same(got, want)


def test_snapshot_ingest_equals_current_table(spark, data_root):
    snaps = read_table(spark, f"{data_root}/odd", "account_snapshots")
    work = tempfile.mkdtemp(prefix="ingest-")
    staging, landing = tempfile.mkdtemp(prefix="snaps-"), tempfile.mkdtemp(prefix="landing-")
    files = _cut(snaps, "landed_at", staging, 5)
    table, ckpt = f"{work}/current", f"{work}/ckpt"
    for i, f in enumerate(files):
        _land(f, landing)
        if i in (1, 4):
            snapshot_ingest.ingest(spark, landing, table, ckpt, max_files_per_trigger=1)
    # One file lands a second time under a new name: nothing changes.
    _land(files[2], landing, "again.parquet")
    snapshot_ingest.ingest(spark, landing, table, ckpt)
    _same(snapshot_ingest.read_current(spark, table), acc.current_accounts(snaps))


def test_a_file_with_one_customer_rewrites_one_part(spark, data_root):
    snaps = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    table = tempfile.mkdtemp(prefix="parts-") + "/current"
    snapshot_ingest.merge_lines(spark, table, snaps, 0)
    one = acc.current_accounts(snaps).orderBy("customerID").limit(1)
    newer = one.withColumn("extracted_at", F.col("extracted_at") + F.expr("interval 400 days")).withColumn("tenure", F.lit(70))
    want = acc.current_accounts(snaps.unionByName(newer))
    for _ in range(2):  # the batch runs again after a crash
        snapshot_ingest.merge_lines(spark, table, newer, 1)
        assert len(glob.glob(f"{table}/_batch=0/_part=*")) == 16 and len(glob.glob(f"{table}/_batch=1/_part=*")) == 1
        _same(snapshot_ingest.read_current(spark, table), want)
    # Lines without a customer change nothing.
    snapshot_ingest.merge_lines(spark, table, newer.withColumn("customerID", F.lit(" ")), 2)
    _same(snapshot_ingest.read_current(spark, table), want)


def test_landing_twice_adds_nothing_and_keeps_text(spark, data_root):
    snaps = read_table(spark, f"{data_root}/odd", "account_snapshots")
    work = tempfile.mkdtemp(prefix="land-")
    landing = tempfile.mkdtemp(prefix="landing-")
    _cut(snaps, "landed_at", landing, 3)
    raw, ckpt = f"{work}/raw", f"{work}/ckpt"
    land_files(spark, landing, raw, ckpt, ACCOUNT_SNAPSHOTS_SCHEMA)
    first = spark.read.parquet(raw).count()
    land_files(spark, landing, raw, ckpt, ACCOUNT_SNAPSHOTS_SCHEMA)
    assert spark.read.parquet(raw).count() == first == snaps.count()
    landed = read_landed(spark, raw, ACCOUNT_SNAPSHOTS_SCHEMA)
    assert landed.count() == snaps.dropDuplicates(["snapshot_id", "line_no"]).count()
    _same(landed, acc.distinct_lines(snaps))


def test_csv_round_trip_keeps_blank_totals(spark):
    # Made-up extract lines: a blank total, a padded one and a quoted comma.
    rows = [("C1", " ", "Two year"), ("C2", " 12.5 ", "One year"), ("C3", "1,234.5", "x, y")]
    df = spark.createDataFrame(rows, "customerID string, TotalCharges string, Contract string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_late_point_updates_its_window(spark):
    import datetime as dt
    from churnlab.schemas import METRIC_POINTS_SCHEMA
    t0 = dt.datetime(2025, 3, 1, 12, 0, 30)

    def point(pid, ts, received, value):
        return (pid, ts, received, "host-a", "RetentionJobs", "accuracy", "RandomForest", None,
                value)

    # Made-up points: the second file brings a newer point and a copy of the first one,
    # the third a point for the first window that arrives a day late.
    files = [
        [point(1, t0, t0 + dt.timedelta(seconds=1), 0.70)],
        [point(2, t0 + dt.timedelta(hours=6), t0 + dt.timedelta(hours=6, seconds=1), 0.80),
         point(3, t0, t0 + dt.timedelta(hours=6, seconds=2), 0.70)],
        [point(4, t0 + dt.timedelta(seconds=20), t0 + dt.timedelta(days=1), 0.90)],
    ]
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="late-")
    for i, rows in enumerate(files):
        staging = tempfile.mkdtemp(prefix="late-file-")
        spark.createDataFrame(rows, METRIC_POINTS_SCHEMA).coalesce(1).write.mode(
            "overwrite").parquet(staging + "/f")
        shutil.copy(glob.glob(staging + "/f/part-*.parquet")[0], f"{landing}/file-{i}.parquet")
        metric_rollup.run_rollup(spark, landing, f"{work}/out", f"{work}/ckpt")
    got = {(r.window_start, r.points): r.value
           for r in metric_rollup.read_rollup(spark, f"{work}/out").collect()}
    assert got == {(dt.datetime(2025, 3, 1, 12, 0), 2): pytest.approx(0.8),
                   (dt.datetime(2025, 3, 1, 18, 0), 1): 0.8}


def test_too_late_points_never_count_in_any_batches(spark, data_root):
    # Made-up delays: some points arrive six days late, and one host's clock runs ten days ahead.
    day = F.expr("interval 1 day")
    points = (read_table(spark, f"{data_root}/sf0.001", "metric_points")
              .withColumn("received_at", F.when(F.col("point_id") % 5 == 0, F.col("ts") + 6 * day)
                          .when(F.col("point_id") % 5 == 1, F.col("ts") - 10 * day).otherwise(F.col("received_at"))))
    in_time = points.where(F.col("received_at") <= F.col("ts") + 4 * day)
    want = M.rollup(M.dedupe_points(in_time), 120)
    for parts in (1, 5):
        landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="rollup-")
        for f in _cut(points, "received_at", tempfile.mkdtemp(prefix="points-"), parts):
            _land(f, landing)
            metric_rollup.run_rollup(spark, landing, f"{work}/out", f"{work}/ckpt")
        _same(metric_rollup.read_rollup(spark, f"{work}/out"), want)


def test_text_logs_keep_file_and_line_position(spark):
    from churnlab.operators import logs as log_ops
    from churnlab.sources.logs import read_text_log
    # Made-up run log of two hosts, with a carriage return and a traceback line.
    root = tempfile.mkdtemp(prefix="logs-")
    os.makedirs(f"{root}/host-a")
    os.makedirs(f"{root}/host-b")
    with open(f"{root}/host-a/runs.log", "w", newline="") as f:
        f.write("2024-01-01 00:00:00,000 | INFO | PIPELINE RUN STARTED\n"
                "2024-01-01 00:00:07,179 | INFO | PIPELINE RUN COMPLETED SUCCESSFULLY in 7.18s\r\n"
                "2024-01-01 00:02:00,000 | INFO | PIPELINE RUN STARTED\n"
                "2024-01-01 00:02:00,250 | ERROR | PIPELINE RUN FAILED: missing input\n"
                "Traceback (most recent call last):\n")
    with open(f"{root}/host-b/runs.log", "w") as f:
        f.write("one\ntwo\n")
    lines = read_text_log(spark, f"{root}/*/runs.log", root=f"file:{root}")
    got = sorted((r.source, r.line_no, r.line) for r in lines.collect())
    assert [g[:2] for g in got] == [("host-a/runs.log", i) for i in range(1, 6)] + [
        ("host-b/runs.log", 1), ("host-b/runs.log", 2)]
    assert got[1][2].endswith("7.18s\r")
    runs = {r.start_line_no: r for r in log_ops.run_summaries(log_ops.structure(lines)).collect()}
    assert runs[1].status == "success" and runs[1].duration_sec == 7.18
    assert runs[3].status == "failed" and runs[3].duration_sec is None
