"""Every job whose result is stated in SQL returns the same rows as DuckDB running that SQL.

Run on the smallest tables and on the copy with nulls, repeated rows and keys.
"""

from __future__ import annotations

import pytest

from churnlab.plans import  models, monitor
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["log_level_daily_counts", "daily_run_success_rate",
                                  "metric_daily_trend", "structure_run_log"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    base = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(getattr(monitor, name)(spark, base), base,
                    getattr(monitor, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
