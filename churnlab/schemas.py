"""Explicit schemas of the tables the jobs read.  Nothing is type-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 customer columns of one extract line, in file order.
CUSTOMER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]

_CUSTOMER_TYPES = {
    "SeniorCitizen": T.IntegerType(),
    "tenure": T.IntegerType(),
    "MonthlyCharges": T.DoubleType(),
}

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, _CUSTOMER_TYPES.get(c, T.StringType()), True) for c in CUSTOMER_COLUMNS])

# Landing metadata added by the extract feed, then the customer record.
LANDING_COLUMNS = ["snapshot_id", "line_no", "landed_at", "extracted_at"]
ACCOUNT_SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("extracted_at", T.TimestampType(), True),
    *CUSTOMER_SCHEMA.fields,
])
ACCOUNT_COLUMNS = LANDING_COLUMNS + CUSTOMER_COLUMNS

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

METRIC_NAMES = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]

MODEL_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    *[T.StructField(m, T.DoubleType(), True) for m in METRIC_NAMES],
])

METRIC_POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("namespace", T.StringType(), True),
    T.StructField("metric", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("unit", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
])

BACKTEST_SCORES_SCHEMA = T.StructType([
    T.StructField("backtest_id", T.LongType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("customerID", T.StringType(), True),
    T.StructField("label", T.IntegerType(), True),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("predicted", T.IntegerType(), True),
])

TABLE_SCHEMAS = {
    "account_snapshots": ACCOUNT_SNAPSHOTS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "model_metrics": MODEL_METRICS_SCHEMA,
    "metric_points": METRIC_POINTS_SCHEMA,
    "backtest_scores": BACKTEST_SCORES_SCHEMA,
}
