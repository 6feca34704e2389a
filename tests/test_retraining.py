"""Models over time, drift between populations and the one metrics history."""

import datetime as dt
import hashlib
import math

import numpy as np
import pytest

from churnlab.operators import drift
from churnlab.plans import backtests, models
from churnlab.session import TABLES_CONF
from tests.oracle import duck, spark_rows


@pytest.fixture
def kept(spark, tmp_path):
    spark.conf.set(TABLES_CONF, str(tmp_path / "kept"))
    yield tmp_path
    spark.conf.unset(TABLES_CONF)


def test_index_by_hand(spark):
    before = spark.createDataFrame([(float(x), 0.0) for x in (1, 1, 1, 2, 3, 4, 5, 6, 7, 8)] + [(None, 0.0)], "x double, flag double")
    now = spark.createDataFrame([(0.5, 0.0), (9.0, 0.0), (9.0, 1.0), (2.0, 1.0)], "x double, flag double")
    edges = drift.quantile_edges(before, ["x"], 5)
    assert edges == {"x": [1.0, 2.0, 4.0, 6.0]}
    got = {r["feature"]: r for r in drift.stability_index(before.dropna(), now, {"x": [1.0, 2.0], "flag": [0.0]}).collect()}
    # Shares of x: 3/10, 1/10, 6/10 before and 1/4, 1/4, 2/4 now; no flag before, half of them now.
    want = sum((q - p) * math.log(q / p) for p, q in ((0.3, 0.25), (0.1, 0.25), (0.6, 0.5)))
    assert (got["x"]["train_rows"], got["x"]["current_rows"]) == (10, 4) and got["x"]["psi"] == pytest.approx(want)
    assert got["flag"]["psi"] == pytest.approx((0.5 - 1) * math.log(0.5) + (0.5 - 1e-4) * math.log(0.5 / 1e-4))
    assert {r["psi"] for r in drift.stability_index(before.limit(0), now, {"x": [1.0]}).collect()} == {None}


def test_edges_of_continuous_values(spark):
    values = np.random.default_rng(1).gamma(2, size=5000)
    edges = drift.quantile_edges(spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7), ["x"])["x"]
    assert edges == np.sort(values)[[500 * k - 1 for k in range(1, 10)]].tolist()


def test_all_evaluations_share_one_history(spark, data_root, kept):
    base = f"{data_root}/odd"
    recorded = backtests.record_metrics_history(spark, base)
    models.evaluate_trained_models(spark, base)
    whole = spark_rows(backtests.consolidate_metrics_history(spark, base))
    count = lambda origin: sum(r[0] == origin for r in whole[1])
    assert count("backtest") == recorded.count() and count("training") == 2
    imported = duck(base).execute("SELECT count(*) FROM (SELECT DISTINCT * FROM model_metrics)").fetchone()[0]
    assert count("import") == imported
    assert spark_rows(backtests.consolidate_metrics_history(spark, base)) == whole
