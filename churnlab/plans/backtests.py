"""Jobs over held-out backtest scores: metrics, confusion matrices, comparisons.

Every backtest and model is a group; groups never interact, and all work is
aggregates keyed by group, so a backtest of any size splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.text import customer_key
from churnlab.operators import evaluate as ev
from churnlab.operators.accounts import latest_by_key
from churnlab.operators.metrics import clean_history
from churnlab.plans._sql import ANALYSIS_CTE, key_expr
from churnlab.plans.analysis import analysis, materialize
from churnlab.session import kept_dir
from churnlab.sources.tables import path_exists, read_table
from churnlab.vocab import MODEL_NAMES

GROUP = ["backtest_id", "model"]


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "backtest_scores")


def evaluate_backtests(spark: SparkSession, base_dir: str) -> DataFrame:
    """n and the five class-1 metrics, rounded to 4 places, per backtest and model."""
    return ev.classification_report(scores(spark, base_dir), GROUP, digits=4)


_AUC_CTE = """
by_score AS (
  SELECT {g}, score, count_if(label = 1)::DOUBLE AS pos, count_if(label = 0)::DOUBLE AS neg
  FROM {src} GROUP BY ALL
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {g} ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
  FROM by_score
),
auc AS (
  SELECT {g}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                   THEN sum(pos * (nb + neg / 2)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM below GROUP BY ALL
)"""

_RATES = """
  count(*) AS n,
  count_if(label = 1 AND predicted = 1) AS tp, count_if(label = 0 AND predicted = 1) AS fp,
  count_if(label = 0 AND predicted = 0) AS tn, count_if(label = 1 AND predicted = 0) AS fn"""


def _safe(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN ({num}) / ({den}) ELSE 0.0 END"


EVALUATE_BACKTESTS_SQL = f"""WITH {_AUC_CTE.format(g='backtest_id, model', src='backtest_scores')},
c AS (SELECT backtest_id, model, {_RATES} FROM backtest_scores GROUP BY ALL)
SELECT c.backtest_id, c.model, c.n,
       round({_safe('tp + tn', 'n')}, 4) AS accuracy,
       round({_safe('tp', 'tp + fp')}, 4) AS precision,
       round({_safe('tp', 'tp + fn')}, 4) AS recall,
       round({_safe('2 * tp', '2 * tp + fp + fn')}, 4) AS f1_score,
       round(auc.roc_auc, 4) AS roc_auc
FROM c JOIN auc USING (backtest_id, model)
"""


def confusion_matrix_backtests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual x predicted counts per backtest and model, empty cells as 0."""
    return ev.confusion_matrix(scores(spark, base_dir), GROUP)


CONFUSION_MATRIX_BACKTESTS_SQL = """
WITH g AS (SELECT DISTINCT backtest_id, model FROM backtest_scores),
cells AS (SELECT * FROM g, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT c.backtest_id, c.model, CAST(c.actual AS INTEGER) AS actual,
       CAST(c.predicted AS INTEGER) AS predicted, count(s.label) AS count
FROM cells c LEFT JOIN backtest_scores s
  ON s.backtest_id = c.backtest_id AND s.model = c.model AND s.label = c.actual
 AND s.predicted = c.predicted
GROUP BY ALL
"""


def backtest_model_winner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per backtest, which model has the larger ROC-AUC and the gap (LR minus RF)."""
    auc = ev.roc_auc(scores(spark, base_dir).filter(F.col("model").isin(*MODEL_NAMES)), GROUP)
    wide = auc.groupBy("backtest_id").pivot("model", MODEL_NAMES).agg(F.first("roc_auc"))
    lr, rf = F.col(MODEL_NAMES[0]), F.col(MODEL_NAMES[1])
    winner = (F.when(lr > rf, F.lit(MODEL_NAMES[0])).when(rf > lr, F.lit(MODEL_NAMES[1]))
              .otherwise(F.lit("tie")))
    return (wide.filter(lr.isNotNull() & rf.isNotNull())
            .select("backtest_id", winner.alias("winner"), (lr - rf).alias("auc_gap")))


BACKTEST_MODEL_WINNER_SQL = f"""WITH {_AUC_CTE.format(g='backtest_id, model', src='backtest_scores')},
w AS (SELECT backtest_id,
             max(roc_auc) FILTER (WHERE model = 'LogisticRegression') AS lr,
             max(roc_auc) FILTER (WHERE model = 'RandomForest') AS rf
      FROM auc GROUP BY backtest_id)
SELECT backtest_id, CASE WHEN lr > rf THEN 'LogisticRegression' WHEN rf > lr THEN 'RandomForest'
                         ELSE 'tie' END AS winner, lr - rf AS auc_gap
FROM w WHERE lr IS NOT NULL AND rf IS NOT NULL
"""


def latest_customer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's score from the latest backtest, per model (a max_by aggregate)."""
    keep = ["backtest_id", "score", "predicted", "label"]
    return latest_by_key(scores(spark, base_dir), ["customerID", "model"], ["backtest_id"], keep)


LATEST_CUSTOMER_SCORES_SQL = """
SELECT customerID, model, backtest_id, score, predicted, label FROM (
  SELECT *, row_number() OVER (PARTITION BY customerID, model ORDER BY backtest_id DESC) AS rn
  FROM backtest_scores) WHERE rn = 1
"""


def evaluate_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out quality per model and contract type, pooling all backtests.

    Scores join the analysis set on the normalized customer key; the join is a
    shuffle join that adaptive execution splits if one customer is hot.
    """
    contracts = analysis(spark, base_dir).select(F.col("customerID").alias("_key"), "Contract")
    joined = (scores(spark, base_dir).withColumn("_key", customer_key("customerID"))
              .join(contracts, "_key")
              .select("model", "Contract", "label", "predicted", "score"))
    # Written once: the counts and the AUC scan both read it.
    joined = materialize(joined, "scores_by_contract")
    group = ["model", "Contract"]
    counts = joined.groupBy(*group).agg(
        F.count("*").alias("n"), F.avg("label").alias("churn_rate"),
        *[F.count_if(cond).alias(name) for name, cond in ev.confusion_conditions()])
    rates = ev.rate_metrics(counts)
    auc = ev.roc_auc(joined, group)
    return rates.join(auc, group, "left").select(
        *group, "n", "churn_rate", "accuracy", "recall", "roc_auc")


EVALUATE_BY_CONTRACT_SQL = f"""WITH {ANALYSIS_CTE},
j AS (SELECT s.*, a.Contract FROM backtest_scores s
      JOIN analysis a ON a.customerID = {key_expr('s.customerID')}),
{_AUC_CTE.format(g='model, Contract', src='j').lstrip()},
c AS (SELECT model, Contract, {_RATES}, avg(label) AS churn_rate FROM j GROUP BY ALL)
SELECT c.model, c.Contract, c.n, c.churn_rate, {_safe('tp + tn', 'n')} AS accuracy,
       {_safe('tp', 'tp + fn')} AS recall, auc.roc_auc
FROM c JOIN auc USING (model, Contract)
"""


HISTORY_SCHEMA = "origin string, run_id bigint, timestamp timestamp, model string, " + ", ".join(f"{m} double" for m in ev.METRICS)


def metrics_history(spark: SparkSession, base_dir: str) -> str:
    """Where backtests, training runs and imports all record their metrics."""
    return f"{kept_dir(spark, 'metrics_history', base_dir)}/history"


def read_metrics_history(spark: SparkSession, history: str) -> DataFrame:
    """Every evaluation recorded so far; empty before the first."""
    if not path_exists(spark, history):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history)


def append_metrics_history(spark: SparkSession, evaluated: DataFrame, history: str, origin: str = "backtest") -> DataFrame:
    """Append (run_id, model) rows that ``history`` does not hold from this origin yet; return the appended rows.

    Equal run ids of different origins are different runs.  The new rows are
    staged in the shared folder first, so the returned DataFrame does not change
    once the history holds them.
    """
    rows = evaluated.select(
        F.lit(origin).alias("origin"), F.col("backtest_id").cast("bigint").alias("run_id"),
        F.current_timestamp().alias("timestamp"), "model", *ev.METRICS)
    present = read_metrics_history(spark, history).where(F.col("origin") == origin).select("run_id", "model")
    staged = materialize(rows.join(present, ["run_id", "model"], "left_anti").select(*rows.columns), "metrics_append")
    staged.write.mode("append").parquet(history)
    return staged.drop("origin")


def import_metrics_history(spark: SparkSession, earlier: DataFrame, history: str) -> None:
    """Append rows of a cleaned earlier history (run_id, ts, model, metrics) that are not there in every column."""
    rows = earlier.select(F.lit("import").alias("origin"), "run_id", F.col("ts").alias("timestamp"), "model", *ev.METRICS)
    # A set difference takes nulls as equal.
    new = materialize(rows.distinct().exceptAll(read_metrics_history(spark, history).where("origin = 'import'").distinct()),
                      "metrics_import")
    new.write.mode("append").parquet(history)


def record_metrics_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate every backtest and append what is new to the kept metrics history."""
    return append_metrics_history(spark, evaluate_backtests(spark, base_dir), metrics_history(spark, base_dir))


def consolidate_metrics_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the earlier history and all backtests into the one metrics history, and return it.

    Training runs log to the same table.  Doing it again adds and changes nothing.
    """
    history = metrics_history(spark, base_dir)
    import_metrics_history(spark, clean_history(read_table(spark, base_dir, "model_metrics")), history)
    append_metrics_history(spark, evaluate_backtests(spark, base_dir), history)
    return read_metrics_history(spark, history).withColumnRenamed("timestamp", "ts")


def backtest_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against observed churn rate in ten score bands per backtest and model.

    A score on an inner edge belongs to the band above; scores outside 0 to 1 to none.
    """
    score = F.col("score")
    band = F.when(score.between(0, 1), 1 + sum((score >= k / 10).cast("int") for k in range(1, 10)))
    churned = F.coalesce(F.col("label") == 1, F.lit(False)).cast("double")
    found = scores(spark, base_dir).withColumn("_band", band).withColumn("_churned", churned)
    inside = {k: F.col("_band") == k for k in range(1, 11)}
    one = found.groupBy(*GROUP).agg(*[
        F.struct(F.lit(k).alias("band"), F.count_if(here).alias("n"), F.avg(F.when(here, score)).alias("predicted_rate"),
                 F.avg(F.when(here, F.col("_churned"))).alias("observed_rate")).alias(f"b{k}") for k, here in inside.items()])
    return one.select(*GROUP, F.inline(F.array(*[f"b{k}" for k in inside])))


BACKTEST_CALIBRATION_SQL = """WITH b AS (
  SELECT *, CASE WHEN isnan(score) OR score < 0 OR score > 1 THEN NULL
                 ELSE len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda e: score >= e)) + 1
            END AS band FROM backtest_scores)
SELECT g.backtest_id, g.model, CAST(k.band AS INTEGER) AS band, count(b.band) AS n, avg(b.score) AS predicted_rate,
       avg(CASE WHEN b.band IS NOT NULL THEN (b.label = 1)::INTEGER END) AS observed_rate
FROM (SELECT DISTINCT backtest_id, model FROM backtest_scores) g CROSS JOIN range(1, 11) k(band)
LEFT JOIN b ON b.backtest_id = g.backtest_id AND b.model = g.model AND b.band = k.band
GROUP BY ALL"""
