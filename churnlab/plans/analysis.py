"""Jobs over the analysis set: profiles, cleaning and the fitted encodings.

The analysis set is the valid current customers in canonical spelling.  Jobs
that fit state (medians, ranges, vocabularies) reduce it to a few numbers with
one aggregate each; the set itself is checkpointed once when several passes
read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators import accounts as acc
from churnlab.operators import clean, encode, profile
from churnlab.plans._sql import ANALYSIS_CTE, CURRENT_CTE, parse_number_expr
from churnlab.schemas import CUSTOMER_COLUMNS
from churnlab.session import new_job_dir
from churnlab.sources.stage import stage
from churnlab.sources.tables import read_table, table_path
from churnlab.vocab import CATEGORY_VOCAB, LABEL_ENCODED, ONE_HOT, SCALED

NUMERIC_RAW = ["SeniorCitizen", "tenure", "MonthlyCharges"]
NUMERIC = NUMERIC_RAW + ["TotalCharges"]
TEXT_COLUMNS = ["customerID", *[c for c in CATEGORY_VOCAB if c != "Churn"], "Churn",
                "TotalCharges"]


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to the shared folder and read it back (see :func:`stage`)."""
    return stage(df, name)


def analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.analysis_set_from_snapshots(read_table(spark, base_dir, "account_snapshots"))


def current(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return acc.current_accounts(read_table(spark, base_dir, "account_snapshots"), columns)


# ---------------------------------------------------------------- profiles

def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the raw customer table as stored in its files, with position and Spark SQL type."""
    return profile.schema_report(spark, spark.read.parquet(table_path(base_dir, "account_snapshots")))


SCHEMA_REPORT_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name AS "column",
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      ELSE 'timestamp' END AS type
FROM duckdb_columns() WHERE table_name = 'account_snapshots'
"""


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of the analysis set's numeric columns."""
    return profile.numeric_profile(analysis(spark, base_dir), NUMERIC_RAW)


NUMERIC_PROFILE_SQL = f"WITH {ANALYSIS_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM analysis"""
    for c in NUMERIC_RAW)


def categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, distinct, top value and its frequency of each text column."""
    return profile.categorical_profile(analysis(spark, base_dir), TEXT_COLUMNS)


CATEGORICAL_PROFILE_SQL = f"""WITH {ANALYSIS_CTE},
pairs AS (UNPIVOT (SELECT {', '.join(TEXT_COLUMNS)} FROM analysis)
          ON {', '.join(TEXT_COLUMNS)} INTO NAME "column" VALUE value),
counts AS (SELECT "column", value, count(*) AS n FROM pairs GROUP BY ALL)
SELECT "column", CAST(sum(n) AS BIGINT) AS count, count(*) AS unique,
       first(value ORDER BY n DESC, value ASC) AS top, max(n) AS freq
FROM counts GROUP BY "column"
"""


# ---------------------------------------------------------------- cleaning

def parse_total_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """TotalCharges text of each current customer and its parsed value."""
    cur = current(spark, base_dir, ["TotalCharges"])
    return acc.with_total_charges(cur.select(
        "customerID", F.col("TotalCharges").alias("total_text"), "TotalCharges"),
        "total_charges").drop("TotalCharges")


PARSE_TOTAL_CHARGES_SQL = f"""WITH {CURRENT_CTE}
SELECT customerID, TotalCharges AS total_text, {parse_number_expr('TotalCharges')} AS total_charges
FROM current
"""


def missing_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per customer column after TotalCharges is parsed."""
    parsed = acc.with_total_charges(current(spark, base_dir))
    return profile.missing_value_report(parsed, CUSTOMER_COLUMNS)


def _missing_sql(c: str) -> str:
    nan = f" OR isnan({c})" if c in ("MonthlyCharges", "TotalCharges") else ""
    return f"""SELECT '{c}' AS "column", count_if({c} IS NULL{nan}) AS missing FROM parsed"""


MISSING_VALUE_REPORT_SQL = f"""WITH {CURRENT_CTE},
parsed AS (SELECT * REPLACE ({parse_number_expr('TotalCharges')} AS TotalCharges) FROM current)
SELECT * FROM (
{chr(10).join(('UNION ALL ' if i else '') + _missing_sql(c) for i, c in enumerate(CUSTOMER_COLUMNS))}
) WHERE missing > 0
"""


def median_imputation_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The median that fills each numeric column with nulls in the analysis set."""
    parsed = acc.with_total_charges(analysis(spark, base_dir))
    return clean.median_report(parsed, NUMERIC)


MEDIAN_IMPUTATION_VALUES_SQL = f"""WITH {ANALYSIS_CTE},
parsed AS (SELECT * REPLACE ({parse_number_expr('TotalCharges')} AS TotalCharges) FROM analysis)
SELECT * FROM (
{chr(10).join(('UNION ALL ' if i else '') + f'''SELECT '{c}' AS "column", count_if({c} IS NULL) AS nulls,
  CAST(median({c}) AS DOUBLE) AS median FROM parsed''' for i, c in enumerate(NUMERIC))}
) WHERE nulls > 0
"""


def completeness_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns still missing values after numeric imputation (any row fails a run).

    Runs over every current customer, valid or not; text is not filled.
    """
    # Of a category only its presence matters here, so the versions to choose from carry no more.
    marked = read_table(spark, base_dir, "account_snapshots").withColumns(
        {c: F.when(F.col(c).isNotNull(), F.lit(True)) for c in CATEGORY_VOCAB})
    parsed = materialize(acc.with_total_charges(acc.current_accounts(marked)))
    medians = clean.fit_medians(parsed, NUMERIC)
    filled = clean.impute(parsed, medians)
    return clean.null_report(filled, CUSTOMER_COLUMNS)


def _gate_sql(c: str) -> str:
    if c in NUMERIC:
        nan = f" OR isnan({c})" if c in ("MonthlyCharges", "TotalCharges") else ""
        miss = f"({c} IS NULL{nan})"
        return (f"""SELECT '{c}' AS "column", CASE WHEN count_if(NOT {miss}) = 0
                    THEN count(*) ELSE 0 END AS nulls FROM parsed""")
    return f"""SELECT '{c}' AS "column", count_if({c} IS NULL) AS nulls FROM parsed"""


COMPLETENESS_GATE_SQL = f"""WITH {CURRENT_CTE},
parsed AS (SELECT * REPLACE ({parse_number_expr('TotalCharges')} AS TotalCharges) FROM current)
SELECT * FROM (
{chr(10).join(('UNION ALL ' if i else '') + _gate_sql(c) for i, c in enumerate(CUSTOMER_COLUMNS))}
) WHERE nulls > 0
"""


def imputed_analysis(spark: SparkSession, base_dir: str,
                     analysis_set: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """Analysis set with TotalCharges parsed and numeric nulls filled, and the medians.

    ``analysis_set`` reuses an already validated set instead of rebuilding it.
    """
    base = analysis_set if analysis_set is not None else analysis(spark, base_dir)
    parsed = materialize(acc.with_total_charges(base))
    medians = clean.fit_medians(parsed, NUMERIC)
    return clean.impute(parsed, medians), medians


def fitted_analysis(spark: SparkSession, base_dir: str, analysis_set: DataFrame | None = None,
                    categorical: list[str] | None = None) -> tuple[DataFrame, dict]:
    """Analysis set with TotalCharges parsed and imputed, and all fitted state (one pass).

    Fails with :class:`~churnlab.operators.clean.IncompleteDataError` when a
    column would still hold a missing value after imputation.
    """
    base = analysis_set if analysis_set is not None else analysis(spark, base_dir)
    parsed = materialize(acc.with_total_charges(base))
    state = clean.fit_cleaning(parsed, CUSTOMER_COLUMNS, NUMERIC, SCALED, categorical or [])
    if state["missing"]:
        raise clean.IncompleteDataError(state["missing"])
    return clean.impute(parsed, state["medians"]), state


def scaling_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """min and max of tenure and both charges over the imputed analysis set."""
    imputed, _ = imputed_analysis(spark, base_dir)
    return clean.ranges_frame(imputed, SCALED)


_IMPUTED_SQL = f"""{ANALYSIS_CTE},
parsed AS (SELECT * REPLACE ({parse_number_expr('TotalCharges')} AS TotalCharges) FROM analysis),
imputed AS (SELECT * REPLACE (coalesce(TotalCharges, (SELECT median(TotalCharges) FROM parsed))
                              AS TotalCharges) FROM parsed)"""

SCALING_RANGES_SQL = f"WITH {_IMPUTED_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
FROM imputed""" for c in SCALED)


def _scaled_sql(c: str) -> str:
    lo, hi = f"(SELECT min({c}) FROM imputed)", f"(SELECT max({c}) FROM imputed)"
    return (f"CASE WHEN {hi} = {lo} THEN 0.0 ELSE ({c} - {lo}) / ({hi} - {lo}) END "
            f"::DOUBLE AS {c}")


# Cleaned table: the analysis set imputed and scaled (21 columns).
CLEANED_CTE = _IMPUTED_SQL + f""",
cleaned AS (SELECT {', '.join(_scaled_sql(c) if c in SCALED else c for c in CUSTOMER_COLUMNS)}
            FROM imputed)"""


def cleaned_frame(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict, dict]:
    """The cleaned table (lazy over a checkpoint), medians and ranges.

    Fails with :class:`~churnlab.operators.clean.IncompleteDataError` when a
    null remains after imputation.
    """
    imputed, state = fitted_analysis(spark, base_dir)
    cleaned = clean.min_max_scale(imputed, state["ranges"]).select(*CUSTOMER_COLUMNS)
    return cleaned, state["medians"], state["ranges"]


def preprocess_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the analysis set and overwrite the cleaned table; reports are kept beside it.

    Writes under a job folder: the numeric and text profiles (before the cast),
    the missing-value report (after it) and the cleaned table.  Nothing is
    written for the cleaned table when a null remains.
    """
    job = new_job_dir(spark, "preprocess_accounts")
    base = materialize(analysis(spark, base_dir))
    profile.numeric_profile(base, NUMERIC_RAW).write.mode("overwrite").parquet(
        f"{job}/numeric_profile")
    profile.categorical_profile(base, TEXT_COLUMNS).write.mode("overwrite").parquet(
        f"{job}/categorical_profile")
    parsed = acc.with_total_charges(base)
    # One pass fits the medians and ranges and counts the gaps after the cast.
    state = clean.fit_cleaning(parsed, CUSTOMER_COLUMNS, NUMERIC, SCALED, [])
    gaps = [(c, n) for c, n in state["gaps"].items() if n > 0]
    spark.createDataFrame(gaps, "column string, missing bigint").write.mode("overwrite").parquet(
        f"{job}/missing_values")
    if state["missing"]:
        raise clean.IncompleteDataError(state["missing"])
    imputed = clean.impute(parsed, state["medians"])
    cleaned = clean.min_max_scale(imputed, state["ranges"]).select(*CUSTOMER_COLUMNS)
    cleaned.write.mode("overwrite").parquet(f"{job}/cleaned")
    return spark.read.parquet(f"{job}/cleaned")


PREPROCESS_ACCOUNTS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"


# ---------------------------------------------------------------- encodings

def label_encoding_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of gender, Partner, Dependents and Churn."""
    return encode.label_vocabulary(analysis(spark, base_dir), LABEL_ENCODED)


LABEL_ENCODING_VOCABULARY_SQL = f"""WITH {ANALYSIS_CTE},
pairs AS (SELECT DISTINCT "column", value FROM (UNPIVOT (SELECT {', '.join(LABEL_ENCODED)}
          FROM analysis) ON {', '.join(LABEL_ENCODED)} INTO NAME "column" VALUE value))
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code
FROM pairs
"""


def one_hot_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator columns of Contract, PaymentMethod and InternetService."""
    return encode.one_hot_levels(analysis(spark, base_dir), ONE_HOT)


ONE_HOT_LEVELS_SQL = f"""WITH {ANALYSIS_CTE},
pairs AS (SELECT DISTINCT "column", value FROM (UNPIVOT (SELECT {', '.join(ONE_HOT)}
          FROM analysis) ON {', '.join(ONE_HOT)} INTO NAME "column" VALUE value)),
ranked AS (SELECT "column", value AS level,
           CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS position
           FROM pairs)
SELECT "column", level, position,
       CASE WHEN position > 0 THEN "column" || '_' || level END AS indicator FROM ranked
"""


def preview_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five smallest customerIDs of the analysis set, first five columns."""
    return (analysis(spark, base_dir).select(*CUSTOMER_COLUMNS[:5])
            .orderBy("customerID").limit(5))


PREVIEW_ACCOUNTS_SQL = f"""WITH {ANALYSIS_CTE}
SELECT {', '.join(CUSTOMER_COLUMNS[:5])} FROM analysis ORDER BY customerID LIMIT 5"""


def charges_profile_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and total charges per contract type, in money (unscaled, not imputed)."""
    parsed = acc.with_total_charges(analysis(spark, base_dir))
    return parsed.groupBy("Contract").agg(
        F.count("*").alias("customers"),
        F.avg("MonthlyCharges").alias("avg_monthly"),
        F.median("MonthlyCharges").alias("median_monthly"),
        F.avg("TotalCharges").alias("avg_total"),
        F.count("TotalCharges").alias("total_known"))


CHARGES_PROFILE_BY_CONTRACT_SQL = f"""WITH {ANALYSIS_CTE},
parsed AS (SELECT * REPLACE ({parse_number_expr('TotalCharges')} AS TotalCharges) FROM analysis)
SELECT Contract, count(*) AS customers, avg(MonthlyCharges) AS avg_monthly,
       CAST(median(MonthlyCharges) AS DOUBLE) AS median_monthly, avg(TotalCharges) AS avg_total,
       count(TotalCharges) AS total_known
FROM parsed GROUP BY Contract
"""
