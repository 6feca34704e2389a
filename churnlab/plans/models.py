"""Model jobs: encode the cleaned table, assemble features, split, train, score, evaluate.

The chain runs once per job: the imputed analysis set is staged, the fitted
state (medians, ranges, vocabularies, levels) is a handful of values, and the
feature table with its split is staged before any model reads it, so MLlib's
iterations read a written table rather than recomputing the extract pipeline.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.operators import accounts as acc
from churnlab.operators import clean, encode
from churnlab.operators import evaluate as ev
from churnlab.operators import models as mdl
from churnlab.operators.forest import forest_importances
from churnlab.operators.split import stratified_split
from churnlab.plans.analysis import CLEANED_CTE, analysis, fitted_analysis
from churnlab.plans.backtests import append_metrics_history, metrics_history
from churnlab.schemas import CUSTOMER_COLUMNS
from churnlab.session import kept_dir
from churnlab.sources.stage import stage
from churnlab.sources.tables import path_exists
from churnlab.vocab import LABEL_ENCODED, ONE_HOT, TENURE_BANDS

# The 14 model inputs, in vector order.
FEATURES = [
    "SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "gender_enc", "Partner_enc",
    "Dependents_enc", "Contract_One year", "Contract_Two year",
    "PaymentMethod_Credit card (automatic)", "PaymentMethod_Electronic check",
    "PaymentMethod_Mailed check", "InternetService_Fiber optic", "InternetService_No",
]
LABEL = "Churn_enc"
SEED = 42
LOGISTIC_C = 1.0
FOREST = {"trees": 300, "depth": 8, "features_per_split": 3}
IMPORTANCE_FOREST = {"trees": 200, "depth": 30, "features_per_split": 3}


@dataclass
class Prepared:
    """Encoded rows, and the fitted state a saved model needs to encode new rows."""

    encoded: DataFrame
    medians: dict
    ranges: dict
    vocab: dict
    levels: dict

    def state_frames(self, spark: SparkSession) -> dict[str, DataFrame]:
        num = T.StructType([T.StructField("column", T.StringType()),
                            T.StructField("median", T.DoubleType())])
        rng = T.StructType([T.StructField("column", T.StringType()),
                            T.StructField("min", T.DoubleType()),
                            T.StructField("max", T.DoubleType())])
        lv = T.StructType([T.StructField("column", T.StringType()),
                           T.StructField("value", T.StringType()),
                           T.StructField("position", T.IntegerType())])
        return {
            "medians": spark.createDataFrame(list(self.medians.items()), num),
            "ranges": spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in self.ranges.items()],
                                            rng),
            "vocabulary": spark.createDataFrame(
                [(c, v, i) for c, vs in self.vocab.items() for i, v in enumerate(vs)], lv),
            "levels": spark.createDataFrame(
                [(c, v, i) for c, vs in self.levels.items() for i, v in enumerate(vs)], lv),
        }


def tenure_band(months) -> F.Column:
    expr = None
    for _, label, lo, hi in TENURE_BANDS:
        cond = months.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def prepare(spark: SparkSession, base_dir: str, analysis_set: DataFrame | None = None) -> Prepared:
    """Fit cleaning and encoding on the analysis set and encode it (30 columns)."""
    imputed, state = fitted_analysis(spark, base_dir, analysis_set, LABEL_ENCODED + ONE_HOT)
    medians, ranges = state["all_medians"], state["ranges"]
    vocab = {c: state["levels"][c] for c in LABEL_ENCODED}
    levels = {c: state["levels"][c] for c in ONE_HOT}
    encoded = encode_rows(imputed, ranges, vocab, levels)
    head = [c for c in CUSTOMER_COLUMNS if c not in ONE_HOT]
    tail = ["tenure_group", *[f"{c}_enc" for c in LABEL_ENCODED],
            *[f"{c}_{v}" for c in ONE_HOT for v in levels[c][1:]]]
    return Prepared(encoded.select(*[F.col(f"`{c}`") for c in head + tail]), medians, ranges,
                    vocab, levels)


def encode_rows(imputed: DataFrame, ranges: dict, vocab: dict, levels: dict) -> DataFrame:
    """Add the tenure band, scale numbers and encode categories with fitted values."""
    banded = imputed.withColumn("tenure_group", tenure_band(F.col("tenure")))
    scaled = clean.min_max_scale(banded, ranges)
    return encode.apply_one_hot(encode.apply_label_codes(scaled, vocab), levels)


def encode_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded table: cleaned columns, tenure band, label codes and indicators."""
    return prepare(spark, base_dir).encoded


_HEAD = [c for c in CUSTOMER_COLUMNS if c not in ONE_HOT]
_BAND_SQL = "CASE " + " ".join(
    f"WHEN i.tenure BETWEEN {lo} AND {hi} THEN '{label}'" for _, label, lo, hi in TENURE_BANDS
) + " END"
# Indicator columns when every level is present (each column's first level dropped).
_DUMMIES = [("Contract", "One year"), ("Contract", "Two year"),
            ("PaymentMethod", "Credit card (automatic)"), ("PaymentMethod", "Electronic check"),
            ("PaymentMethod", "Mailed check"), ("InternetService", "Fiber optic"),
            ("InternetService", "No")]

ENCODED_CTE = CLEANED_CTE + f""",
encoded AS (
  SELECT {', '.join('c.' + h for h in _HEAD)}, {_BAND_SQL} AS tenure_group,
         {', '.join(f'CAST(dense_rank() OVER (ORDER BY c.{x}) - 1 AS INTEGER) AS {x}_enc'
                    for x in LABEL_ENCODED)},
         {', '.join(f"c.{col} = '{lvl}' AS \"{col}_{lvl}\"" for col, lvl in _DUMMIES)}
  FROM cleaned c JOIN imputed i USING (customerID))"""

ENCODE_ACCOUNTS_SQL = f"WITH {ENCODED_CTE} SELECT * FROM encoded"

FEATURES_CTE = ENCODED_CTE + f""",
features AS (
  SELECT customerID, [{', '.join(f'CAST("{f}" AS DOUBLE)' for f in FEATURES)}] AS features,
         CAST(Churn_enc AS DOUBLE) AS label
  FROM encoded)"""


def features_of(encoded: DataFrame, keep: tuple[str, ...] = ("customerID",)) -> DataFrame:
    """The columns to keep, 14-double feature array (absent indicators are 0), label."""
    present = set(encoded.columns)
    parts = [F.col(f"`{c}`").cast("double") if c in present else F.lit(0.0) for c in FEATURES]
    return encoded.select(*keep, F.array(*parts).alias("features"),
                          F.col(LABEL).cast("double").alias("label"))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vector and 0/1 label per customer."""
    return features_of(prepare(spark, base_dir).encoded)


ASSEMBLE_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def split_features(spark: SparkSession, base_dir: str,
                   analysis_set: DataFrame | None = None) -> tuple[DataFrame, Prepared]:
    """Staged feature rows with their split, and the fitted state."""
    prep = prepare(spark, base_dir, analysis_set)
    features = stage(features_of(prep.encoded), "features")
    return stratified_split(features, "customerID", "label", SEED), prep


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """70/30 split stratified by label with exact class sizes."""
    rows, _ = split_features(spark, base_dir)
    return rows.select("customerID", "label", "split")


SPLIT_TRAIN_TEST_SQL = f"""WITH {FEATURES_CTE},
sizes AS (SELECT label, count(*) AS nc FROM features GROUP BY label),
tot AS (SELECT sum(nc) AS n, (3 * sum(nc) + 9) // 10 AS t FROM sizes),
q AS (SELECT label, nc, (nc * t) // n AS fl, (nc * t) % n AS rem FROM sizes, tot),
rq AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS r FROM q),
quota AS (SELECT label, nc, fl + CASE WHEN r <= (SELECT t FROM tot) - (SELECT sum(fl) FROM q)
                                      THEN 1 ELSE 0 END AS test_n FROM rq),
ranked AS (SELECT customerID, label,
                  row_number() OVER (PARTITION BY label ORDER BY md5('{SEED}:split:' || customerID),
                                     customerID) AS rk FROM features)
SELECT customerID, label, CASE WHEN rk <= nc - test_n THEN 'train' ELSE 'test' END AS split
FROM ranked JOIN quota USING (label)
"""


def save_model(spark: SparkSession, base_dir: str, name: str, model, prep: Prepared, as_of: dt.datetime | None = None) -> str:
    """Save a model with its state beside the earlier ones; from then on it is the one that others load.

    Every save has its own folder, so a reader never meets a half-written model.
    ``as_of`` notes the instant whose records the model learned from.
    """
    job = kept_dir(spark, name, base_dir)
    path = f"{job}/models/{uuid.uuid4().hex}"
    mdl.save_with_state(model, path, prep.state_frames(spark))
    (spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"),
                           F.lit(as_of).cast("timestamp").alias("as_of"))
     .write.mode("append").parquet(f"{job}/saved"))
    return path


def saved_model(spark: SparkSession, base_dir: str, name: str) -> str | None:
    """Where the latest saved model of that name is, if there is one."""
    saved = f"{kept_dir(spark, name, base_dir)}/saved"
    if not path_exists(spark, saved):
        return None
    return spark.read.parquet(saved).agg(F.max_by("path", "saved_at")).first()[0]


def _train_logistic(spark, base_dir):
    rows, prep = split_features(spark, base_dir)
    model = mdl.fit_logistic(rows.filter(F.col("split") == "train"), LOGISTIC_C)
    return model, rows, save_model(spark, base_dir, "logistic_regression", model, prep)


def train_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the L2 logistic regression (C = 1), save it with its state, return coefficients."""
    model, _, _ = _train_logistic(spark, base_dir)
    return mdl.coefficient_table(spark, model, FEATURES)


def score_test_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probability and predicted class of every test customer, logistic model."""
    model, rows, _ = _train_logistic(spark, base_dir)
    return mdl.score(model, rows.filter(F.col("split") == "test"))


def score_current_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn probability of every valid current customer by the saved logistic model.

    Features are built with the values saved with the model, so a customer's
    probability does not depend on who else is scored.  Without a saved model
    one is trained and saved first.
    """
    path = saved_model(spark, base_dir, "logistic_regression") or _train_logistic(spark, base_dir)[2]
    return mdl.score(mdl.load_logistic(path), _current_features(spark, base_dir, path), ("customerID", "Churn"))


def _current_features(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Features of every valid current customer, built with the values saved with a model."""
    state = mdl.load_state(spark, path)
    rows = clean.impute(acc.with_total_charges(analysis(spark, base_dir)), state["medians"])
    encoded = encode_rows(rows, state["ranges"], state["vocab"], state["levels"])
    return features_of(encoded, ("customerID", "Churn"))


# The customer attributes behind the features, with the positions of their features.
ATTRIBUTES = {a: [i for i, f in enumerate(FEATURES) if f == a or f.startswith(f"{a}_")]
              for a in ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "gender", "Partner", "Dependents", *ONE_HOT]}


def explain_current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each attribute raises or lowers a current customer's score against the average training customer.

    Contributions add up to the log-odds of the customer's probability minus
    those of the average one.  Each customer's ten attributes are ranked in place.
    """
    path = saved_model(spark, base_dir, "logistic_regression")
    if path is None:
        _, rows, path = _train_logistic(spark, base_dir)
    else:
        rows, _ = split_features(spark, base_dir)
    train = rows.filter(F.col("split") == "train")
    means = train.agg(*[F.avg(F.col("features")[i]) for i in range(len(FEATURES))]).first()
    weights = [float(w) for w in mdl.load_logistic(path).coefficients]

    def contribution(places: list[int]) -> F.Column:
        return sum((F.lit(weights[i]) * (F.col("features")[i] - F.lit(means[i])) for i in places), F.lit(0.0))

    parts = F.array(*[F.struct((-contribution(places)).alias("lowers"), F.lit(a).alias("attribute")) for a, places in ATTRIBUTES.items()])
    return (_current_features(spark, base_dir, path)
            .select("customerID", F.posexplode(F.array_sort(parts)).alias("place", "part"))
            .select("customerID", "part.attribute", (-F.col("part.lowers")).alias("contribution"), (F.col("place") + 1).alias("position")))


STRENGTHS, FOLDS = [0.01, 0.1, 1.0, 10.0, 100.0], 5
TUNING_SCHEMA = "C double, log_loss double, roc_auc double, chosen boolean"


def tune_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choose C of the logistic regression by cross-validation on the training split, and save that model.

    The smallest C whose mean log-loss is within 0.0001 of the lowest is chosen.
    Without both labels in the rows that every fold is predicted from, no row is returned.
    """
    rows, prep = split_features(spark, base_dir)
    digest = F.md5(F.concat(F.lit(f"{SEED}:fold:"), "customerID").cast("binary"))
    fold = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % FOLDS).cast("int")
    train = stage(rows.where("split = 'train'").select("customerID", "features", "label", fold.alias("fold")), "folds")
    counts = {(r["fold"], r["label"]): r["count"] for r in train.groupBy("fold", "label").count().collect()}
    if any(not sum(n for (f, y), n in counts.items() if f != fold and y == label) for fold in range(FOLDS) for label in (0, 1)):
        return spark.createDataFrame([], TUNING_SCHEMA)

    def fitted(c: float, fold: int) -> F.Column:
        model = mdl.fit_logistic(train.where(F.col("fold") != fold), c)
        return F.array(*[F.lit(float(w)) for w in [*model.coefficients, model.intercept]])

    # A few weights per fit; every row is then scored once per C, by the model that did not see it.
    models = F.array(*[F.struct(F.lit(c).alias("C"), F.array(*[fitted(c, f) for f in range(FOLDS)]).alias("weights")) for c in STRENGTHS])
    terms = F.zip_with(F.concat("features", F.array(F.lit(1.0))), F.col("weights")[F.col("fold")], lambda x, w: x * w)
    scored = (train.select("label", "features", "fold", F.inline(models))
              .select("C", "label", F.aggregate(terms, F.lit(0.0), lambda total, x: total + x).alias("odds")))
    wrong = F.when(F.col("label") == 1, -F.col("odds")).otherwise(F.col("odds"))
    losses = scored.groupBy("C").agg(F.avg(F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))).alias("log_loss"))
    report = stage(losses.join(ev.roc_auc(scored, ["C"], score="odds"), "C"), "tuning")
    found = {r["C"]: r["log_loss"] for r in report.collect()}
    chosen = min(c for c, loss in found.items() if loss <= min(found.values()) + 1e-4)
    save_model(spark, base_dir, "tuned_logistic_regression", mdl.fit_logistic(train, chosen), prep)
    return report.select("C", "log_loss", "roc_auc", (F.col("C") == chosen).alias("chosen"))


def _train_forest(spark, base_dir, rows=None, prep=None):
    if rows is None:
        rows, prep = split_features(spark, base_dir)
    model = mdl.fit_forest(rows.filter(F.col("split") == "train"), FOREST["trees"],
                           FOREST["depth"], FOREST["features_per_split"], SEED)
    return model, rows, save_model(spark, base_dir, "random_forest", model, prep)


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the 300-tree, depth-8 forest, save it with its state, score the test split."""
    model, rows, _ = _train_forest(spark, base_dir)
    return mdl.score(model, rows.filter(F.col("split") == "test"))


def trained_test_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split scores of both models, stacked with a ``model`` column."""
    rows, prep = split_features(spark, base_dir)
    test = rows.filter(F.col("split") == "test")
    lr = mdl.fit_logistic(rows.filter(F.col("split") == "train"), LOGISTIC_C)
    rf, _, _ = _train_forest(spark, base_dir, rows, prep)
    return (mdl.score(lr, test).withColumn("model", F.lit("LogisticRegression"))
            .unionByName(mdl.score(rf, test).withColumn("model", F.lit("RandomForest"))))


def evaluate_models(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged test-split scores of both models and their report (n and five metrics)."""
    scored = stage(trained_test_scores(spark, base_dir), "test_scores")
    report = stage(ev.classification_report(scored, ["model"], score="probability", digits=4),
                   "model_report")
    return scored, report


def evaluate_trained_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per model: test rows and five metrics; both rows are appended to the history."""
    _, report = evaluate_models(spark, base_dir)
    run_id = F.unix_millis(F.current_timestamp())
    append_metrics_history(spark, report.withColumn("backtest_id", run_id), metrics_history(spark, base_dir), "training")
    return report


def feature_importance_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most important features of a 200-tree forest grown to full depth on all rows."""
    features = stage(features_of(prepare(spark, base_dir).encoded), "features")
    return mdl.top_features(forest_importances(features, FEATURES, **IMPORTANCE_FOREST, seed=SEED), 10)

