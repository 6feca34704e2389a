"""Jobs that go on from what their last run kept."""

import shutil

import pytest
from pyspark.sql import functions as F

from churnlab.operators import accounts as acc
from churnlab.plans import accounts, backtests, feed, models, streams
from churnlab.session import TABLES_CONF
from churnlab.sources.tables import read_table
from tests.oracle import spark_rows


@pytest.fixture
def kept(spark, tmp_path):
    spark.conf.set(TABLES_CONF, str(tmp_path / "kept"))
    yield tmp_path
    spark.conf.unset(TABLES_CONF)


@pytest.fixture
def landing(spark, data_root, kept):
    """A folder of tables whose extracts have landed only in part, and the rest."""
    base = kept / "tables"
    whole = read_table(spark, f"{data_root}/sf0.001", "account_snapshots")
    early = F.col("snapshot_id") % 2 == 0
    whole.where(early).coalesce(1).write.parquet(f"{base}/account_snapshots.parquet")
    return str(base), whole, whole.where(~early)


def test_history_records_each_run_once(spark, data_root, kept):
    base = f"{data_root}/sf0.001"
    assert backtests.record_metrics_history(spark, base).count() > 0
    assert backtests.record_metrics_history(spark, base).count() == 0


def test_new_files_are_merged_into_kept_tables(spark, landing):
    base, whole, rest = landing
    jobs = [accounts.current_accounts, accounts.land_account_snapshots, feed.customer_history_intervals,
            streams.snapshot_stream_ingest]
    before = [job(spark, base).count() for job in jobs]
    rest.coalesce(1).write.mode("append").parquet(f"{base}/account_snapshots.parquet")
    after = [job(spark, base) for job in jobs]
    assert all(a.count() > b for a, b in zip(after[1:3], before[1:3]))
    assert spark_rows(after[0])[1] == spark_rows(acc.current_accounts(whole))[1]
    assert after[1].count() == acc.distinct_lines(whole).count()
    # A run without new files changes nothing.
    assert [job(spark, base).count() for job in jobs] == [a.count() for a in after]


def test_current_customers_are_scored_by_the_saved_model(spark, data_root, kept):
    base = str(kept / "small")
    shutil.copytree(f"{data_root}/sf0.001", base)
    tested = {r.customerID: r.probability for r in models.score_test_logistic(spark, base).collect()}
    path = models.saved_model(spark, base, "logistic_regression")
    scored = {r.customerID: r.probability for r in models.score_current_customers(spark, base).collect()}
    assert len(scored) == accounts.analysis_set(spark, base).count()
    assert all(scored[c] == pytest.approx(p, abs=1e-12) for c, p in tested.items())
    assert models.saved_model(spark, base, "logistic_regression") == path
