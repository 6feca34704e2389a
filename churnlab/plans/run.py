"""Whole runs: one scheduled training run, the exploration step, the table summary,
and the refresh that retrains whenever a new extract lands.

A run writes everything under one run folder in the shared storage: the
validated table, both saved models with their state and the run records.  Its
metrics go to a history that several runs can share.
"""

from __future__ import annotations

import threading
import time
import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators import accounts as acc
from churnlab.operators import clean, encode, profile, stats
from churnlab.operators import evaluate as ev
from churnlab.operators import models as mdl
from churnlab.operators.forest import forest_importances
from churnlab.plans import models as M
from churnlab.plans.analysis import NUMERIC, NUMERIC_RAW, TEXT_COLUMNS
from churnlab.plans.backtests import append_metrics_history, metrics_history
from churnlab.schemas import ACCOUNT_SNAPSHOTS_SCHEMA, CUSTOMER_COLUMNS, METRIC_NAMES
from churnlab.session import kept_dir, new_job_dir
from churnlab.sources.landing import as_landing_glob
from churnlab.sources.stage import stage
from churnlab.sources.tables import path_exists, read_table, table_path
from churnlab.streaming import snapshot_ingest
from churnlab.streaming.batches import batch_ids, merged_batches
from churnlab.vocab import CATEGORICAL_COLUMNS, LABEL_ENCODED, ONE_HOT, SCALED, TENURE_BANDS

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("duration_sec", T.DoubleType()),
    T.StructField("rows_processed", T.LongType()), T.StructField("error", T.StringType()),
])

# Runs of a refresh that go on at a time: most steps of one run are too small to keep a cluster busy.
RUNS_AT_A_TIME = 4
# Runs of one process append to a shared history one after the other, since Spark keeps
# one temporary folder per table that is written to.
_HISTORY_LOCK = threading.Lock()


def _validated(spark: SparkSession, current: DataFrame, run_dir: str) -> DataFrame:
    """Validate the current table once; the write is partitioned by ``is_valid``."""
    validated = acc.validated_accounts(current)
    validated.write.mode("overwrite").partitionBy("is_valid").parquet(f"{run_dir}/validated")
    return spark.read.schema(validated.schema).parquet(f"{run_dir}/validated")


def _train_and_evaluate(spark: SparkSession, current: DataFrame, run_dir: str, run_id: int, history: str, origin: str):
    validated = _validated(spark, current, run_dir)
    customers = validated.count()
    analysis_set = acc.analysis_set(validated)
    rows, prep = M.split_features(spark, "", analysis_set)
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    state = prep.state_frames(spark)
    lr = mdl.fit_logistic(train, M.LOGISTIC_C)
    mdl.save_with_state(lr, f"{run_dir}/models/logistic_regression", state)
    rf = mdl.fit_forest(train, M.FOREST["trees"], M.FOREST["depth"],
                        M.FOREST["features_per_split"], M.SEED)
    mdl.save_with_state(rf, f"{run_dir}/models/random_forest", state)
    scored = stage(mdl.score(lr, test).withColumn("model", F.lit("LogisticRegression"))
                   .unionByName(mdl.score(rf, test).withColumn("model", F.lit("RandomForest"))),
                   "test_scores")
    report = stage(ev.classification_report(scored, ["model"], score="probability", digits=4),
                   "model_report")
    explore(spark, analysis_set, f"{run_dir}/exploration", prep, rf)
    with _HISTORY_LOCK:
        append_metrics_history(spark, report.withColumn("backtest_id", F.lit(run_id)), history, origin)
    return report, customers


def run_once(spark: SparkSession, base_dir: str, run_dir: str, run_id: int | None = None,
             history: str | None = None, origin: str = "training", current: DataFrame | None = None) -> DataFrame:
    """One full run over the extracts under ``base_dir``, or over a ``current`` table: never raises.

    It validates, cleans, trains and evaluates both models, and explores the
    data; the cleaned table is among what the exploration leaves in ``run_dir``.

    Returns one row per model (run record plus metrics) on success, or one
    failed row carrying the error.  The run record and its three run-level
    metric points are appended under ``run_dir``, the metrics to ``history`` (by
    default in ``run_dir`` too), once per run id of an ``origin``.  The id is the start time in
    milliseconds if none is given.
    """
    started = time.time()
    run_id = int(started * 1000) if run_id is None else run_id
    try:
        if current is None:
            current = acc.current_accounts(read_table(spark, base_dir, "account_snapshots"))
        report, customers = _train_and_evaluate(spark, current, run_dir, run_id,
                                                history or f"{run_dir}/metrics_history", origin)
        status, error = "success", None
    except Exception as exc:
        report, customers = None, 0
        status, error = "failed", "".join(traceback.format_exception_only(exc)).strip()
    duration = round(time.time() - started, 2)
    record = spark.createDataFrame(
        [(run_id, status, None, duration, customers, error)], RUN_SCHEMA).withColumn(
        "started_at", F.timestamp_millis(F.lit(int(started * 1000))))
    record.write.mode("append").parquet(f"{run_dir}/runs")
    points = record.select(
        "run_id", F.col("started_at").alias("ts"),
        F.inline(F.array(
            F.struct(F.lit("run_duration_sec").alias("metric"),
                     F.col("duration_sec").alias("value")),
            F.struct(F.lit("rows_processed").alias("metric"),
                     F.when(F.col("status") == "success", F.col("rows_processed"))
                     .otherwise(0).cast("double").alias("value")),
            F.struct(F.lit("run_success").alias("metric"),
                     F.when(F.col("status") == "success", 1.0).otherwise(0.0).alias("value")))))
    points.write.mode("append").parquet(f"{run_dir}/run_points")
    runs = spark.read.parquet(f"{run_dir}/runs").filter(F.col("run_id") == run_id)
    if report is None:
        empty = [F.lit(None).cast("string").alias("model"), F.lit(None).cast("bigint").alias("n")]
        return runs.select("*", *empty, *[F.lit(None).cast("double").alias(m)
                                          for m in METRIC_NAMES])
    return runs.join(report.withColumn("run_id", F.lit(run_id).cast("bigint")), "run_id")


def train_and_evaluate_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One scheduled run: ingest, validate, clean, encode, split, train, evaluate, record."""
    return run_once(spark, base_dir, new_job_dir(spark, "train_and_evaluate_run"), history=metrics_history(spark, base_dir))


def explore(spark: SparkSession, analysis_set: DataFrame, out: str, prep: M.Prepared | None = None,
            forest: RandomForestClassificationModel | None = None) -> DataFrame:
    """The exploration step: the cleaned table and every chart's data and test, written under ``out``.

    A run passes its encoded rows and its forest, which then ranks the features;
    otherwise a forest is grown to full depth for that.  Returns (output, rows, path) for the tables written.
    """
    base = stage(analysis_set, "explore_input")
    imputed = clean.impute(acc.with_total_charges(base),
                           clean.fit_medians(acc.with_total_charges(base), NUMERIC))
    ranges = clean.fit_ranges(imputed, SCALED)
    clean.min_max_scale(imputed, ranges).select(*CUSTOMER_COLUMNS).write.mode("overwrite").parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    grid = stats.crosstab(base, "Contract", "Churn")
    long = (base.select("Churn", *[F.col(c).cast("string").alias(c)
                                   for c in CATEGORICAL_COLUMNS + ["SeniorCitizen"]])
            .unpivot(["Churn"], CATEGORICAL_COLUMNS + ["SeniorCitizen"], "column", "value"))
    prep = prep or M.prepare(spark, "", base)
    if forest is None:
        importances = forest_importances(stage(M.features_of(prep.encoded), "features"), M.FEATURES,
                                         **M.IMPORTANCE_FOREST, seed=M.SEED)
    else:
        importances = mdl.importance_table(spark, forest, M.FEATURES)
    outputs = {
        "numeric_profile": profile.numeric_profile(base, NUMERIC_RAW),
        "categorical_profile": profile.categorical_profile(base, TEXT_COLUMNS),
        "numeric_correlations": stats.correlation_matrix(cleaned, SCALED),
        "contract_churn_crosstab": grid,
        "churn_rate_by_contract": stats.shares_within(grid, ["Contract"]),
        "chi_square_contract_churn": stats.chi_square(grid, "Contract", "Churn"),
        "chi_square_all_categoricals": stats.chi_square(
            stats.crosstab(long, "value", "Churn", by=["column"]), "value", "Churn",
            by=["column"]),
        "tenure_group_counts": stats.band_counts(base, "tenure", TENURE_BANDS, "tenure_group"),
        "class_balance": stats.value_counts(base, "Churn"),
        "label_encoding_vocabulary": encode.label_vocabulary(base, LABEL_ENCODED),
        "one_hot_levels": encode.one_hot_levels(base, ONE_HOT),
        "feature_importance_top10": mdl.top_features(importances, 10),
        "monthly_charges_histogram": stats.histogram(cleaned, "MonthlyCharges", 30),
        "monthly_charges_density": stats.kernel_density(cleaned, "MonthlyCharges", 200),
        "monthly_charges_box_by_churn": stats.box_stats(cleaned, "Churn", "MonthlyCharges"),
        "encoded": prep.encoded,
    }
    written = [("cleaned", cleaned.count(), f"{out}/cleaned")]
    for name, frame in outputs.items():
        path = f"{out}/{name}"
        frame.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(written, "output string, rows bigint, path string")


def explore_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration step of a run over the analysis set, in one job."""
    analysis_set = acc.analysis_set_from_snapshots(read_table(spark, base_dir, "account_snapshots"))
    return explore(spark, analysis_set, new_job_dir(spark, "explore_accounts"))


def table_summary(spark: SparkSession, path: str) -> DataFrame:
    """rows, columns, bytes and last-modified time of a written Parquet table.

    Bytes and times come from the scan's file metadata, one row per data file.
    """
    df = spark.read.parquet(path)
    files = df.select(F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_size").alias("size"),
                      F.col("_metadata.file_modification_time").alias("modified"))
    per_file = files.groupBy("file").agg(F.count("*").alias("n"), F.first("size").alias("size"),
                                         F.first("modified").alias("modified"))
    return per_file.agg(
        F.sum("n").cast("bigint").alias("rows"), F.lit(len(df.columns)).alias("columns"),
        F.sum("size").cast("bigint").alias("bytes"), F.max("modified").alias("last_modified"),
        F.lit(path).alias("path"))


def dataset_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned table, then report its rows, columns, bytes and modification time."""
    from churnlab.plans.analysis import preprocess_accounts
    cleaned = preprocess_accounts(spark, base_dir)
    path = cleaned.inputFiles()[0].rsplit("/", 1)[0]
    return table_summary(spark, path)


def refresh_on_landing(spark: SparkSession, landing: str, work: str,
                       max_files_per_trigger: int = 1, processing_time: str | None = None,
                       history: str | None = None):
    """Retrain every time new extract files land (one run per micro-batch).

    New lines are merged into the current table under ``work``, and the run
    trains on that table as of its batch.  All runs share one metrics history, with the
    batch id as run id, so a replayed batch adds nothing to it.  A failed run is
    recorded as failed and the others go on.  With ``processing_time`` the stream keeps running on that
    schedule (the caller stops it); otherwise it merges what is there, does the runs, several at a time, and stops.
    """
    table, records = f"{work}/current", f"{work}/run_records"

    def run_batch(batch_id: int) -> None:
        # A run done again gets a folder of its own: its record replaces the first attempt's below.
        result = run_once(spark, landing, f"{work}/runs/{batch_id}/{uuid.uuid4().hex}", batch_id,
                          history or f"{work}/metrics_history", "refresh", snapshot_ingest.read_current(spark, table, batch_id))
        result.write.mode("overwrite").parquet(f"{records}/_batch={batch_id}")

    def run_merged() -> None:
        """Do the runs of all merged batches that have no record yet, also those of a stream that broke off."""
        waiting = sorted(set(merged_batches(spark, table)) - set(batch_ids(spark, records)))
        with ThreadPoolExecutor(RUNS_AT_A_TIME) as pool:
            list(pool.map(run_batch, waiting))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot_ingest.merge_lines(spark, table, batch, batch_id)
        if processing_time:
            run_merged()

    reader = (spark.readStream.schema(ACCOUNT_SNAPSHOTS_SCHEMA).format("parquet")
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    writer = (reader.load(landing).writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", f"{work}/checkpoint"))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    run_merged()
    return query


def read_refresh_runs(spark: SparkSession, work: str) -> DataFrame:
    """All run records of a refresh stream, with the batch that triggered each."""
    if not path_exists(spark, f"{work}/run_records"):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.parquet(f"{work}/run_records")


def scheduled_snapshot_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the training job once per landed extract batch; return every run's record."""
    work = kept_dir(spark, "scheduled_snapshot_refresh", base_dir)
    refresh_on_landing(spark, as_landing_glob(table_path(base_dir, "account_snapshots")), work,
                       history=metrics_history(spark, base_dir))
    return read_refresh_runs(spark, work)
