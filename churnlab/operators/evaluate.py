"""Classification metrics for the positive class, per group, from label/prediction/score.

Counts come from one aggregate per group.  ROC-AUC is exact and tie-aware:
rows are reduced to (group, score) with positive and negative counts, the
negatives below each score are a running sum in score order (a skew-safe
ordered scan), and AUC = sum(pos * (neg_below + neg / 2)) / (P * N).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.sequence import Running, ordered_scan

METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]


def confusion_conditions(label: str = "label", predicted: str = "predicted") -> list:
    """(name, condition) of the four confusion cells."""
    y, p = F.col(label).cast("int"), F.col(predicted).cast("int")
    return [("tp", (y == 1) & (p == 1)), ("fp", (y == 0) & (p == 1)),
            ("tn", (y == 0) & (p == 0)), ("fn", (y == 1) & (p == 0))]


def confusion_counts(df: DataFrame, group: list[str], label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """n, tp, fp, tn, fn per group."""
    return df.groupBy(*group).agg(
        F.count("*").alias("n"),
        *[F.count_if(cond).alias(name) for name, cond in confusion_conditions(label, predicted)])


def confusion_matrix(df: DataFrame, group: list[str], label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """Four rows per group, (actual, predicted) in {0,1}^2 with their count, zeros kept."""
    counts = confusion_counts(df, group, label, predicted)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    structs = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                        F.col(c).alias("count")) for a, p, c in cells]
    return counts.select(*group, F.inline(F.array(*structs)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def rate_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1_score from confusion counts (0 when undefined)."""
    tp, fp, tn, fn, n = (F.col(c) for c in ("tp", "fp", "tn", "fn", "n"))
    return (counts
            .withColumn("accuracy", _ratio(tp + tn, n))
            .withColumn("precision", _ratio(tp, tp + fp))
            .withColumn("recall", _ratio(tp, tp + fn))
            .withColumn("f1_score", _ratio(2 * tp, 2 * tp + fp + fn)))


def roc_auc(df: DataFrame, group: list[str], label: str = "label", score: str = "score",
            name: str = "roc_auc") -> DataFrame:
    """Exact ROC-AUC per group, ties counting one half; null when a class is absent."""
    y = F.col(label).cast("int")
    by_score = df.groupBy(*group, F.col(score).alias("_s")).agg(
        F.count_if(y == 1).cast("double").alias("_pos"),
        F.count_if(y == 0).cast("double").alias("_neg"))
    scanned = ordered_scan(by_score, group, ["_s"],
                           running=[Running("_below", "sum", "_neg", inclusive=False)])
    wins = F.col("_pos") * (F.coalesce(F.col("_below"), F.lit(0.0)) + F.col("_neg") / 2.0)
    agg = scanned.groupBy(*group).agg(F.sum(wins).alias("_w"), F.sum("_pos").alias("_p"),
                                      F.sum("_neg").alias("_q"))
    auc = F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_w") / (F.col("_p") * F.col("_q")))
    return agg.select(*group, auc.alias(name))


def classification_report(df: DataFrame, group: list[str], *, label: str = "label",
                          predicted: str = "predicted", score: str = "score",
                          digits: int | None = None) -> DataFrame:
    """n and the five metrics per group, optionally rounded (halves away from zero)."""
    rates = rate_metrics(confusion_counts(df, group, label, predicted))
    auc = roc_auc(df, group, label, score)
    out = rates.join(auc, group, "left")
    metric_cols = [F.col(m) if digits is None else F.round(F.col(m), digits).alias(m)
                   for m in METRICS]
    return out.select(*group, "n", *metric_cols)
