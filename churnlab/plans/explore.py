"""Exploration jobs: churn by contract and tenure, association tests, distributions.

These are the data behind the exploration charts (correlation heatmap, churn by
contract, tenure bands, class balance, charge histogram with density, box
plot), computed as aggregates rather than drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlab.operators import stats
from churnlab.plans._sql import ANALYSIS_CTE
from churnlab.plans.analysis import CLEANED_CTE, analysis, cleaned_frame
from churnlab.vocab import CATEGORICAL_COLUMNS, SCALED, TENURE_BANDS

ASSOCIATION_COLUMNS = CATEGORICAL_COLUMNS + ["SeniorCitizen"]


def contract_churn_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per (Contract, Churn), empty combinations as 0."""
    return stats.crosstab(analysis(spark, base_dir), "Contract", "Churn")


_GRID_SQL = f"""{ANALYSIS_CTE},
grid AS (
  SELECT r.Contract, c.Churn, count(a.customerID) AS n
  FROM (SELECT DISTINCT Contract FROM analysis) r
  CROSS JOIN (SELECT DISTINCT Churn FROM analysis) c
  LEFT JOIN analysis a ON a.Contract = r.Contract AND a.Churn = c.Churn
  GROUP BY r.Contract, c.Churn
)"""

CONTRACT_CHURN_CROSSTAB_SQL = f"WITH {_GRID_SQL} SELECT Contract, Churn, n FROM grid"


def churn_rate_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of churned and retained customers within each contract type."""
    return stats.shares_within(contract_churn_crosstab(spark, base_dir), ["Contract"])


CHURN_RATE_BY_CONTRACT_SQL = f"""WITH {_GRID_SQL}
SELECT Contract, Churn, n, n / sum(n) OVER (PARTITION BY Contract) AS share FROM grid"""


def chi_square_contract_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of independence of contract type and churn."""
    grid = contract_churn_crosstab(spark, base_dir)
    return stats.chi_square(grid, "Contract", "Churn").select("statistic", "dof", "p_value", "n")


# The contract grid is 3 x 2 here, so the p-value is the two-degree tail exp(-x/2).
CHI_SQUARE_CONTRACT_CHURN_SQL = f"""WITH {_GRID_SQL},
m AS (SELECT *, sum(n) OVER (PARTITION BY Contract) AS rt, sum(n) OVER (PARTITION BY Churn) AS ct,
             sum(n) OVER () AS tot FROM grid),
s AS (SELECT sum((n - rt * ct / tot) ^ 2 / (rt * ct / tot)) AS x,
             CAST(((SELECT count(DISTINCT Contract) FROM grid) - 1) *
                  ((SELECT count(DISTINCT Churn) FROM grid) - 1) AS INTEGER) AS dof,
             CAST(max(tot) AS BIGINT) AS n FROM m)
SELECT CASE WHEN dof = 0 THEN 0.0 ELSE x END AS statistic, dof,
       CASE WHEN dof = 0 THEN 1.0 WHEN dof = 2 THEN exp(-x / 2) END AS p_value, n FROM s
"""


def chi_square_all_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of every categorical attribute against churn, in one job.

    The attributes are unpivoted to (column, value, Churn), so all sixteen
    grids come from a single aggregate.
    """
    data = analysis(spark, base_dir)
    long = (data.select("Churn", *[F.col(c).cast("string").alias(c) for c in ASSOCIATION_COLUMNS])
            .unpivot(["Churn"], ASSOCIATION_COLUMNS, "column", "value"))
    grid = stats.crosstab(long, "value", "Churn", by=["column"])
    return stats.chi_square(grid, "value", "Churn", by=["column"]).select(
        "column", "statistic", "dof", "p_value", "levels")


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned and retained customers and their shares."""
    return stats.value_counts(analysis(spark, base_dir), "Churn")


CLASS_BALANCE_SQL = f"""WITH {ANALYSIS_CTE}
SELECT Churn, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM analysis GROUP BY Churn
"""


def tenure_group_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per tenure band, empty bands kept."""
    counts = stats.band_counts(analysis(spark, base_dir), "tenure", TENURE_BANDS, "tenure_group")
    return counts.select("ordinal", "tenure_group", "n", (F.col("n") / F.col("rows")).alias("share"))


_BANDS_VALUES = ", ".join(f"({o}, '{label}', {lo}, {hi})" for o, label, lo, hi in TENURE_BANDS)
_BANDS_SQL = f"""{ANALYSIS_CTE},
bands(ordinal, tenure_group, lo, hi) AS (VALUES {_BANDS_VALUES}),
banded AS (
  SELECT CAST(b.ordinal AS INTEGER) AS ordinal, b.tenure_group, count(a.customerID) AS n,
         count_if(a.Churn = 'Yes') AS churned
  FROM bands b LEFT JOIN analysis a ON a.tenure BETWEEN b.lo AND b.hi
  GROUP BY ALL
)"""

TENURE_GROUP_COUNTS_SQL = f"""WITH {_BANDS_SQL}
SELECT ordinal, tenure_group, n, n / (SELECT count(*) FROM analysis) AS share FROM banded"""


def churn_rate_by_tenure_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate of each tenure band (null for an empty band)."""
    counts = stats.band_counts(analysis(spark, base_dir), "tenure", TENURE_BANDS, "tenure_group",
                               flag=F.col("Churn") == F.lit("Yes"))
    return counts.select("ordinal", "tenure_group", "n", F.col("flagged").alias("churned"),
                         F.when(F.col("n") > 0, F.col("flagged") / F.col("n")).alias("churn_rate"))


CHURN_RATE_BY_TENURE_GROUP_SQL = f"""WITH {_BANDS_SQL}
SELECT ordinal, tenure_group, n, churned, CASE WHEN n > 0 THEN churned / n END AS churn_rate
FROM banded"""


def numeric_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among tenure and both charges in the cleaned table."""
    cleaned, _, _ = cleaned_frame(spark, base_dir)
    return stats.correlation_matrix(cleaned, SCALED)


NUMERIC_CORRELATIONS_SQL = f"WITH {CLEANED_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN
         {'1.0' if a == b else f'greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))'}
       END AS r FROM cleaned""" for a in SCALED for b in SCALED)


def monthly_charges_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty equal-width bins of scaled MonthlyCharges."""
    cleaned, _, _ = cleaned_frame(spark, base_dir)
    return stats.histogram(cleaned, "MonthlyCharges", 30)


MONTHLY_CHARGES_HISTOGRAM_SQL = f"""WITH {CLEANED_CTE},
r AS (SELECT min(MonthlyCharges) AS lo, max(MonthlyCharges) AS hi FROM cleaned),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)),
binned AS (SELECT least(CAST(floor((MonthlyCharges - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30)
                  AS bin FROM cleaned, r)
SELECT b.bin, lo + (b.bin - 1) * (hi - lo) / 30 AS lower,
       CASE WHEN b.bin = 30 THEN hi ELSE lo + b.bin * (hi - lo) / 30 END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = b.bin) AS n
FROM b, r
"""


def monthly_charges_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of scaled MonthlyCharges at 200 points."""
    cleaned, _, _ = cleaned_frame(spark, base_dir)
    return stats.kernel_density(cleaned, "MonthlyCharges", 200)


MONTHLY_CHARGES_DENSITY_SQL = f"""WITH {CLEANED_CTE},
s AS (SELECT count(*) AS n, stddev_samp(MonthlyCharges) AS sd, min(MonthlyCharges) AS lo,
             max(MonthlyCharges) AS hi FROM cleaned),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT CAST(range AS INTEGER) + 1 AS point,
             CASE WHEN range = 199 THEN hi ELSE lo + range * (hi - lo) / 199 END AS x
      FROM range(0, 200), h)
SELECT g.point, g.x,
       sum(exp(-pow((g.x - c.MonthlyCharges) / h.bw, 2) / 2)) / (h.n * h.bw * sqrt(2 * pi()))
         AS density,
       h.bw AS bandwidth
FROM g, h, cleaned c WHERE h.n >= 2 AND h.bw > 0
GROUP BY g.point, g.x, h.n, h.bw
"""


def monthly_charges_box_by_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of scaled MonthlyCharges for churned and retained customers."""
    cleaned, _, _ = cleaned_frame(spark, base_dir)
    return stats.box_stats(cleaned, "Churn", "MonthlyCharges")


MONTHLY_CHARGES_BOX_BY_CHURN_SQL = f"""WITH {CLEANED_CTE},
q AS (SELECT Churn, count(*) AS n, quantile_cont(MonthlyCharges, 0.25) AS q1,
             quantile_cont(MonthlyCharges, 0.5) AS median,
             quantile_cont(MonthlyCharges, 0.75) AS q3 FROM cleaned GROUP BY Churn),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.Churn, f.n, f.q1, f.median, f.q3,
       min(c.MonthlyCharges) FILTER (WHERE c.MonthlyCharges >= f.lo AND c.MonthlyCharges <= f.hi)
         AS whisker_low,
       max(c.MonthlyCharges) FILTER (WHERE c.MonthlyCharges >= f.lo AND c.MonthlyCharges <= f.hi)
         AS whisker_high,
       count_if(c.MonthlyCharges < f.lo OR c.MonthlyCharges > f.hi) AS outliers
FROM f JOIN cleaned c ON c.Churn = f.Churn
GROUP BY f.Churn, f.n, f.q1, f.median, f.q3
"""


def churn_rate_by_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn share for every pair of payment method and contract type present, empty pairs included."""
    pair = ["PaymentMethod", "Contract"]
    cells = analysis(spark, base_dir).groupBy(*pair).agg(
        F.count("*").alias("n"), F.count_if(F.col("Churn") == "Yes").alias("churned"))
    # At most one cell per pair of vocabulary values, so one row holds the whole grid.
    grid = cells.agg(F.collect_set("PaymentMethod").alias("methods"), F.collect_set("Contract").alias("contracts"),
                     F.map_from_entries(F.collect_list(F.struct(F.struct(*pair), F.struct("n", "churned")))).alias("cells"))
    filled = (grid.withColumn("PaymentMethod", F.explode("methods")).withColumn("Contract", F.explode("contracts"))
              .withColumn("cell", F.try_element_at("cells", F.struct(*pair))))
    counted = filled.select(*pair, *[F.coalesce(f"cell.{c}", F.lit(0)).cast("long").alias(c) for c in ("n", "churned")])
    return counted.withColumn("churn_rate", F.when(F.col("n") > 0, F.col("churned") / F.col("n")))


CHURN_RATE_BY_PAYMENT_METHOD_SQL = f"""WITH {ANALYSIS_CTE}
SELECT p.PaymentMethod, c.Contract, count(a.customerID) AS n, count(*) FILTER (WHERE a.Churn = 'Yes') AS churned,
       CASE WHEN count(a.customerID) > 0 THEN count(*) FILTER (WHERE a.Churn = 'Yes') / count(a.customerID) END AS churn_rate
FROM (SELECT DISTINCT PaymentMethod FROM analysis) p CROSS JOIN (SELECT DISTINCT Contract FROM analysis) c
LEFT JOIN analysis a ON a.PaymentMethod = p.PaymentMethod AND a.Contract = c.Contract
GROUP BY ALL"""


def churn_survival_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of customers expected to stay beyond each month of tenure, per contract type.

    The Kaplan-Meier estimate: customers who have not left yet count as long as they were seen.
    """
    # One row per contract and month of tenure (73 at most): windows over it stay small.
    months = analysis(spark, base_dir).groupBy("Contract", "tenure").agg(
        F.count("*").alias("n"), F.count_if(F.col("Churn") == "Yes").alias("churned"))
    later = Window.partitionBy("Contract").orderBy(F.desc("tenure"))
    until = Window.partitionBy("Contract").orderBy("tenure")
    return (months.withColumn("at_risk", F.sum("n").over(later))
            .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(until))
            .select("Contract", "tenure", "at_risk", "churned", "survival"))


CHURN_SURVIVAL_BY_CONTRACT_SQL = f"""WITH {ANALYSIS_CTE},
m AS (SELECT t.Contract, t.tenure, count(*) AS at_risk, count_if(a.tenure = t.tenure AND a.Churn = 'Yes') AS churned
      FROM (SELECT DISTINCT Contract, tenure FROM analysis) t
      JOIN analysis a ON a.Contract = t.Contract AND a.tenure >= t.tenure GROUP BY ALL)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure) AS survival FROM m"""
