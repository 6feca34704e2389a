"""Jobs over the landed customer extracts: raw table, current table, validation.

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame; jobs that keep a table write it under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.operators import accounts as acc
from churnlab.plans._sql import ANALYSIS_CTE, CURRENT_CTE
from churnlab.schemas import ACCOUNT_COLUMNS, ACCOUNT_SNAPSHOTS_SCHEMA
from churnlab.session import kept_dir, new_job_dir
from churnlab.sources.landing import as_landing_glob, land_files, read_landed
from churnlab.sources.tables import read_table, table_path
from churnlab.streaming import snapshot_ingest


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "account_snapshots")


def land_account_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the extract files into the raw table, each landed line once.

    Files are read with the explicit schema (TotalCharges stays text) by a file
    stream with a checkpoint, so a re-run or restart appends only files not
    yet loaded; copies of a line are dropped on read.
    """
    job = kept_dir(spark, "land_account_snapshots", base_dir)
    raw = f"{job}/raw"
    landing = as_landing_glob(table_path(base_dir, "account_snapshots"))
    land_files(spark, landing, raw, f"{job}/checkpoint",
               ACCOUNT_SNAPSHOTS_SCHEMA)
    return read_landed(spark, raw, ACCOUNT_SNAPSHOTS_SCHEMA)


LAND_ACCOUNT_SNAPSHOTS_SQL = f"""
SELECT {', '.join(ACCOUNT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, line_no) AS _rn FROM account_snapshots
) WHERE _rn = 1
"""


def land_csv_extracts(spark: SparkSession, landing: str, job: str) -> DataFrame:
    """Load the CSV extracts under ``landing`` into the raw table kept in ``job``, each landed line once.

    Text arrives as exported, with outer blanks, quotes and line breaks; fields
    that mean a missing value are null.  Only extracts that an earlier call did
    not load are read, and one that cannot be read is named by the error.
    """
    land_files(spark, landing, f"{job}/raw", f"{job}/checkpoint", ACCOUNT_SNAPSHOTS_SCHEMA, "csv")
    return read_landed(spark, f"{job}/raw", ACCOUNT_SNAPSHOTS_SCHEMA)


def current_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current table: the latest version of each customer key.

    Files not merged yet are merged into the kept table, which is then returned.
    """
    job = kept_dir(spark, "current_accounts", base_dir)
    landing = as_landing_glob(table_path(base_dir, "account_snapshots"))
    snapshot_ingest.ingest(spark, landing, f"{job}/current", f"{job}/checkpoint")
    return snapshot_ingest.read_current(spark, f"{job}/current")


CURRENT_ACCOUNTS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current"


def validate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate current records; write the analysis set and the quarantine table.

    One write, partitioned by ``is_valid``: ``is_valid=true`` is the analysis
    set (canonical spellings) and ``is_valid=false`` the quarantine with reasons.
    """
    job = new_job_dir(spark, "validate_accounts")
    validated = acc.validated_accounts(acc.current_accounts(snapshots(spark, base_dir)))
    path = f"{job}/validated"
    validated.write.mode("overwrite").partitionBy("is_valid").parquet(path)
    # With the schema given, a table without rows (and so without files) can be read as well.
    return acc.validation_result(spark.read.schema(validated.schema).parquet(path))


VALIDATE_ACCOUNTS_SQL = f"""WITH {ANALYSIS_CTE}
SELECT customerID, len(reasons) = 0 AS is_valid, reasons FROM validated"""


def analysis_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid current customers in canonical spelling (not written)."""
    return acc.analysis_set_from_snapshots(snapshots(spark, base_dir))


def quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers failing each validation check, and their share of all customers.

    Each customer emits its failed checks plus one null entry, so a single
    aggregate counts both every check and all customers (the null group).
    """
    validated = acc.validated_accounts(acc.current_accounts(snapshots(spark, base_dir)))
    entries = F.concat(F.array(F.lit(None).cast("string")), F.col("reasons"))
    counts = (validated.select(F.explode(entries).alias("check"))
              .groupBy("check").agg(F.count("*").alias("failed")))
    # The aggregate has one row per check name plus one: a tiny, bounded table.
    everyone = F.max(F.when(F.col("check").isNull(), F.col("failed"))).over(Window.partitionBy())
    return (counts.withColumn("_all", everyone).filter(F.col("check").isNotNull())
            .select("check", "failed", (F.col("failed") / F.col("_all")).alias("share")))


QUARANTINE_SUMMARY_SQL = f"""WITH {ANALYSIS_CTE},
checks AS (SELECT unnest(reasons) AS "check" FROM validated)
SELECT "check", count(*) AS failed, count(*) / (SELECT count(*) FROM validated) AS share
FROM checks GROUP BY "check"
"""
