"""Stage tables: write an intermediate result to the shared folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlab.session import new_job_dir


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and return the read-back table.

    Every later reader sees exactly the same rows (nothing is recomputed, so no
    nondeterministic step can run twice), lineage is cut (a lost executor
    costs a re-read, not a recompute) and the read-back plan carries none of
    the upstream expressions into later optimizations.
    """
    spark = df.sparkSession
    path = f"{new_job_dir(spark, 'stages')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
