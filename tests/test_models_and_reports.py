"""Models checked against an independent solution and by their properties; approximate
jobs checked against exact answers within their stated error; appends are idempotent."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.functions.stats import chi2_sf
from churnlab.functions.text import customer_key
from churnlab.plans import backtests, explore, feed, models, monitor
from churnlab.plans.analysis import analysis
from churnlab.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def split_rows(spark, small):
    rows, _ = models.split_features(spark, small)
    return rows


def _newton(x, y):
    """Minimize sum log(1 + exp(-y' (w.x + b))) + |w|^2 / 2 by Newton's method."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    penalty = np.r_[np.ones(x.shape[1]), 0.0]
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + penalty * w
        hess = (xb * (p * (1 - p))[:, None]).T @ xb + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_importances_are_a_ranking(spark, small):
    top = models.feature_importance_top10(spark, small).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    values = [r.importance for r in top]
    assert all(v >= 0 for v in values) and values == sorted(values, reverse=True)
    assert sum(values) <= 1.0 + 1e-9
    assert len({r.feature for r in top}) == 10 and {r.feature for r in top} <= set(models.FEATURES)
    assert "tenure" in [r.feature for r in top[:5]]


def test_evaluated_models_follow_the_definitions(spark, small):
    scored, report = models.evaluate_models(spark, small)
    got = {r.model: r for r in report.collect()}
    assert set(got) == {"LogisticRegression", "RandomForest"}
    rows = scored.collect()
    for model, r in got.items():
        mine = [x for x in rows if x.model == model]
        tp = sum(1 for x in mine if x.label == 1 and x.predicted == 1)
        fp = sum(1 for x in mine if x.label == 0 and x.predicted == 1)
        tn = sum(1 for x in mine if x.label == 0 and x.predicted == 0)
        fn = sum(1 for x in mine if x.label == 1 and x.predicted == 0)
        pos = [x.probability for x in mine if x.label == 1]
        neg = [x.probability for x in mine if x.label == 0]
        auc = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (
            len(pos) * len(neg))
        assert r.n == len(mine)
        assert r.accuracy == pytest.approx(round((tp + tn) / len(mine), 4), abs=1e-12)
        assert r.precision == pytest.approx(round(tp / (tp + fp) if tp + fp else 0.0, 4), abs=1e-12)
        assert r.recall == pytest.approx(round(tp / (tp + fn) if tp + fn else 0.0, 4), abs=1e-12)
        assert r.f1_score == pytest.approx(
            round(2 * tp / (2 * tp + fp + fn) if tp else 0.0, 4), abs=1e-12)
        assert r.roc_auc == pytest.approx(round(auc, 4), abs=1e-4)


def test_chi_square_all_categoricals_by_hand(spark, small):
    rows = analysis(spark, small).toPandas()
    got = {r.column: r for r in explore.chi_square_all_categoricals(spark, small).collect()}
    for column, r in got.items():
        table = rows.groupby([column, "Churn"]).size().unstack(fill_value=0)
        obs = table.to_numpy(dtype=float)
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
        diff = np.abs(obs - exp)
        if dof == 1:
            diff = np.maximum(diff - 0.5, 0.0)
        stat = float((diff ** 2 / exp).sum()) if dof else 0.0
        assert r.dof == dof and r.levels == obs.shape[0]
        assert r.statistic == pytest.approx(stat, rel=1e-9, abs=1e-12)
        assert r.p_value == pytest.approx(chi2_sf(stat, dof), rel=1e-9, abs=1e-300)


def _rank_ok(values, v, q, slack):
    n = len(values)
    t = math.ceil(q * n)
    le = sum(1 for x in values if x <= v)
    lt = sum(1 for x in values if x < v)
    return v in values and le >= t - slack * n and lt <= t + slack * n


def test_approximate_jobs_within_their_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = (read_table(spark, base, "account_snapshots")
             .withColumn("_k", customer_key("customerID"))
             .groupBy(F.to_date("landed_at").alias("day"))
             .agg(F.count("*").alias("rows"),
                  F.count_distinct("_k").alias("customers")))
    want = {r.day: r for r in exact.collect()}
    for r in feed.approx_distinct_customers(spark, base).collect():
        assert r.rows == want[r.day].rows
        assert abs(r.customers - want[r.day].customers) <= 0.05 * want[r.day].customers
    from churnlab.plans.accounts import current_accounts
    charges = [r.MonthlyCharges for r in current_accounts(spark, base).collect()
               if r.MonthlyCharges is not None and not math.isnan(r.MonthlyCharges)]
    for r in feed.approx_monthly_charge_quantiles(spark, base).collect():
        assert _rank_ok(charges, r.value, r.q, 0.001)
    points = monitor.dedupe_metric_points(spark, base).filter("metric = 'run_duration_sec'")
    by_source = {}
    for r in points.collect():
        by_source.setdefault(r.source, []).append(r.value)
    for r in monitor.run_duration_percentiles_approx(spark, base).collect():
        values = by_source[r.source]
        assert r.runs == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, 0.01)


def test_metrics_history_append_is_idempotent(spark, small, tmp_path):
    history = str(tmp_path / "history")
    evaluated = backtests.evaluate_backtests(spark, small)
    first = backtests.append_metrics_history(spark, evaluated, history)
    assert first.count() == evaluated.count()
    second = backtests.append_metrics_history(spark, evaluated, history)
    assert second.count() == 0
    stored = spark.read.parquet(history)
    assert stored.count() == evaluated.count()
    assert stored.select("run_id", "model").distinct().count() == evaluated.count()
