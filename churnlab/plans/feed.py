"""Jobs that watch the extract feed: per-file summaries, drift, stale records,
version history and point-in-time state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.text import customer_key
from churnlab.operators import history as H
from churnlab.operators.accounts import current_accounts, latest_validity
from churnlab.plans._sql import ANALYSIS_CTE, canonical_expr, key_expr
from churnlab.schemas import ACCOUNT_SNAPSHOTS_SCHEMA
from churnlab.session import kept_dir
from churnlab.sources.landing import as_landing_glob
from churnlab.sources.tables import read_table, table_path
from churnlab.streaming.batches import latest_version, merge_landed
from churnlab.vocab import CATEGORY_VOCAB

# The instant a reproduced training run looks back to.
AS_OF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
AS_OF_COLUMNS = ["customerID", "snapshot_id", "line_no", "extracted_at", "Contract", "tenure",
                 "MonthlyCharges", "TotalCharges", "Churn"]
APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _snapshots(spark, base_dir):
    return read_table(spark, base_dir, "account_snapshots")


_LINES_CTE = f"""
lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, line_no) AS _rn
                         FROM account_snapshots) WHERE _rn = 1),
klines AS (SELECT *, {key_expr()} AS _key FROM lines)"""


def snapshot_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows, distinct lines, customers, blank totals, late lines."""
    return H.snapshot_summary(_snapshots(spark, base_dir))


SNAPSHOT_SUMMARY_SQL = f"""
WITH per_line AS (
  SELECT snapshot_id, line_no, count(*) AS copies, any_value(landed_at) AS landed_at,
         any_value(extracted_at) AS extracted_at, any_value(TotalCharges) AS tc,
         any_value({key_expr()}) AS k
  FROM account_snapshots GROUP BY snapshot_id, line_no)
SELECT snapshot_id, min(landed_at) AS landed_at, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS lines, count(DISTINCT k) AS customers,
       count_if(tc IS NOT NULL AND trim(tc) = '') AS blank_totals,
       count_if(epoch_us(landed_at) - epoch_us(extracted_at) > 86400000000) AS late_lines
FROM per_line GROUP BY snapshot_id
"""


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and approximate distinct customers per landing day."""
    return H.approx_customers_per_day(_snapshots(spark, base_dir))


def approx_monthly_charge_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of current customers' monthly charges (rank error 1e-4)."""
    cur = current_accounts(_snapshots(spark, base_dir), ["MonthlyCharges"])
    x = F.col("MonthlyCharges")
    known = cur.filter(x.isNotNull() & ~F.isnan(x))
    one = known.agg(F.percentile_approx(x, APPROX_QUANTILES, 10000).alias("_q"))
    structs = [F.struct(F.lit(q).alias("q"), F.col("_q")[i].alias("value"))
               for i, q in enumerate(APPROX_QUANTILES)]
    return one.select(F.inline(F.array(*structs)))


def category_drift_between_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract mix of each landed file against the file landed before it."""
    return H.category_drift(_snapshots(spark, base_dir), "Contract", CATEGORY_VOCAB["Contract"])


_CONTRACTS = ", ".join(f"('{v}')" for v in CATEGORY_VOCAB["Contract"])
CATEGORY_DRIFT_BETWEEN_SNAPSHOTS_SQL = f"""WITH {_LINES_CTE},
files AS (SELECT snapshot_id, min(landed_at) AS landed_at,
                 count({canonical_expr('Contract')}) AS matched FROM lines GROUP BY snapshot_id),
vals(Contract) AS (VALUES {_CONTRACTS}),
counts AS (SELECT snapshot_id, {canonical_expr('Contract')} AS c, count(*) AS n FROM lines
           GROUP BY ALL),
grid AS (
  SELECT f.snapshot_id, f.landed_at, v.Contract,
         CASE WHEN f.matched > 0 THEN coalesce(c.n, 0) / f.matched END AS share
  FROM files f CROSS JOIN vals v
  LEFT JOIN counts c ON c.snapshot_id = f.snapshot_id AND c.c = v.Contract)
SELECT snapshot_id, landed_at, Contract, share,
       lag(share) OVER w AS prev_share, share - lag(share) OVER w AS delta
FROM grid WINDOW w AS (PARTITION BY Contract ORDER BY landed_at, snapshot_id)
"""


def late_records_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines extracted before a version of the same customer that had already landed."""
    return H.stale_lines(_snapshots(spark, base_dir))


LATE_RECORDS_REPORT_SQL = f"""WITH {_LINES_CTE},
k AS (SELECT * FROM klines WHERE _key IS NOT NULL),
per_file AS (SELECT _key, landed_at, snapshot_id, max(extracted_at) AS fm FROM k GROUP BY ALL),
earlier AS (SELECT *, max(fm) OVER (PARTITION BY _key ORDER BY landed_at, snapshot_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS em
            FROM per_file)
SELECT k.snapshot_id, k.line_no, k._key AS customerID, k.extracted_at,
       e.em AS newer_extracted_at, (epoch_us(e.em) - epoch_us(k.extracted_at)) / 1e6 AS lag_sec
FROM k JOIN earlier e USING (_key, landed_at, snapshot_id)
WHERE e.em > k.extracted_at
"""


def customer_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each customer with its validity interval, in a kept table.

    Newly landed files only change the intervals of the customers in them.
    """
    def merge(previous: DataFrame | None, lines: DataFrame) -> DataFrame:
        return H.version_intervals(lines) if previous is None else H.update_intervals(previous, lines)

    job = kept_dir(spark, "customer_history_intervals", base_dir)
    merge_landed(spark, as_landing_glob(table_path(base_dir, "account_snapshots")),
                 ACCOUNT_SNAPSHOTS_SCHEMA, merge, customer_key("customerID"), f"{job}/history", f"{job}/checkpoint")
    return latest_version(spark, f"{job}/history", H.INTERVAL_SCHEMA).select(*H.INTERVAL_COLUMNS)


CUSTOMER_HISTORY_INTERVALS_SQL = f"""WITH {_LINES_CTE}
SELECT _key AS customerID, snapshot_id, line_no,
       CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM klines WHERE _key IS NOT NULL
WINDOW w AS (PARTITION BY _key ORDER BY extracted_at, landed_at, snapshot_id, line_no)
"""


def accounts_as_of(spark: SparkSession, base_dir: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """Each customer's state as known at ``instant`` (landed and extracted by then)."""
    return H.state_as_of(_snapshots(spark, base_dir), instant, AS_OF_COLUMNS)


ACCOUNTS_AS_OF_SQL = f"""WITH {_LINES_CTE}
SELECT {', '.join('_key AS customerID' if c == 'customerID' else c for c in AS_OF_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY _key ORDER BY extracted_at DESC, landed_at DESC,
                               snapshot_id DESC, line_no DESC) AS _r
  FROM klines WHERE _key IS NOT NULL AND landed_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    AND extracted_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00') WHERE _r = 1
"""


def monthly_churn_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers at the start of each month, joined, won back, lost and at its end."""
    return H.churn_flow(_snapshots(spark, base_dir))


# Every customer's state at every month's start, from all lines known by then.
MONTHLY_CHURN_FLOW_SQL = f"""WITH k AS (
  SELECT {key_expr()} AS c, landed_at, extracted_at, snapshot_id, line_no, {canonical_expr('Churn')} AS churn
  FROM account_snapshots),
months AS (SELECT unnest(generate_series(date_trunc('month', min(landed_at AT TIME ZONE 'UTC')),
                                         date_trunc('month', max(landed_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH,
                                         INTERVAL 1 MONTH)) AS t FROM account_snapshots),
state AS (SELECT t, c, arg_max(churn, (extracted_at, landed_at, snapshot_id, line_no)) AS s
          FROM k JOIN months ON landed_at AT TIME ZONE 'UTC' <= t AND extracted_at AT TIME ZONE 'UTC' <= t
          WHERE c IS NOT NULL AND churn IS NOT NULL GROUP BY ALL),
change AS (SELECT e.t - INTERVAL 1 MONTH AS t, o.s AS before, e.s AS after
           FROM state e LEFT JOIN state o ON o.c = e.c AND o.t = e.t - INTERVAL 1 MONTH)
SELECT CAST(m.t AS DATE) AS month, count(*) FILTER (WHERE before = 'No') AS opening,
       count(*) FILTER (WHERE before IS NULL AND after = 'No') AS joined, count(*) FILTER (WHERE before = 'Yes' AND after = 'No') AS won_back,
       count(*) FILTER (WHERE before = 'No' AND after = 'Yes') AS lost, count(*) FILTER (WHERE after = 'No') AS closing,
       CASE WHEN count(*) FILTER (WHERE before = 'No') > 0
            THEN count(*) FILTER (WHERE before = 'No' AND after = 'Yes') / count(*) FILTER (WHERE before = 'No') END AS churn_rate
FROM months m LEFT JOIN change USING (t) WHERE m.t < (SELECT max(t) FROM months) GROUP BY ALL"""


def audit_landed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every landed line, counted per extract file."""
    snapshots = _snapshots(spark, base_dir)
    return H.landed_line_audit(snapshots, latest_validity(snapshots))


# Every line is looked up by itself: in the current table, then among earlier lines of its customer.
AUDIT_LANDED_LINES_SQL = f"""WITH {ANALYSIS_CTE},
lines AS (SELECT snapshot_id, line_no, count(*) AS n, any_value(landed_at) AS landed_at, any_value(extracted_at) AS extracted_at,
                 any_value(_key) AS k FROM keyed GROUP BY snapshot_id, line_no),
seen AS (SELECT *, max(extracted_at) OVER (PARTITION BY k ORDER BY landed_at, snapshot_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS newest FROM (
           SELECT k, landed_at, snapshot_id, max(extracted_at) AS extracted_at FROM lines WHERE k IS NOT NULL GROUP BY ALL)),
fate AS (SELECT l.*, CASE WHEN l.k IS NULL THEN 'no_key' WHEN len(v.reasons) = 0 THEN 'in_use' WHEN v.reasons IS NOT NULL THEN 'quarantined'
                     WHEN EXISTS (FROM seen s WHERE s.k = l.k AND s.newest > l.extracted_at AND (s.landed_at < l.landed_at
                                  OR s.landed_at = l.landed_at AND s.snapshot_id < l.snapshot_id)) THEN 'late' ELSE 'replaced' END AS f
         FROM lines l LEFT JOIN validated v ON v.snapshot_id = l.snapshot_id AND v.line_no = l.line_no)
SELECT snapshot_id, min(landed_at) AS landed_at, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS copies,
       {', '.join(f"count(*) FILTER (f = '{f}') AS {f}" for f in ('no_key', 'in_use', 'quarantined', 'late', 'replaced'))}
FROM fate GROUP BY snapshot_id"""
