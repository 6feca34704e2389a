"""Cleaning: median imputation, the completeness gate and min-max scaling.

Fitting (medians, ranges) is one aggregate whose small result is kept as
model state; applying it is a projection with literals, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IncompleteDataError(ValueError):
    """Raised when columns still hold missing values where none are allowed."""

    def __init__(self, columns: list[str]):
        super().__init__(f"missing values remain in: {', '.join(columns)}")
        self.columns = columns


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def median_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, nulls, median (of the non-missing values) for columns with gaps.

    The median interpolates: the mean of the two middle values for an even count.
    """
    aggs = []
    for c in columns:
        miss = _missing(df, c)
        aggs += [F.count_if(miss).alias(f"{c}__nulls"),
                 F.median(F.when(~miss, F.col(c).cast("double"))).alias(f"{c}__median")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__median").alias("median")) for c in columns]
    return one.select(F.inline(F.array(*structs))).filter(F.col("nulls") > 0)


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Median fill value of each column that has missing values."""
    return {r["column"]: r["median"] for r in median_report(df, columns).collect()}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace nulls (and NaN) in each fitted column by its median, as double."""
    out = df
    for c, m in medians.items():
        filled = F.when(_missing(df, c), F.lit(m).cast("double")).otherwise(F.col(c).cast("double"))
        out = out.withColumn(c, filled)
    return out


def null_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, nulls: every column that still has a missing value."""
    one = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in columns])
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in columns]
    return one.select(F.inline(F.array(*structs))).filter(F.col("nulls") > 0)


def require_complete(report: DataFrame) -> None:
    """Fail, naming the columns, when a null report has any row."""
    bad = [r["column"] for r in report.select("column").collect()]
    if bad:
        raise IncompleteDataError(sorted(bad))


def fit_ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """(min, max) of each column."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in columns]).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in columns}


def ranges_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, min, max as a DataFrame (one aggregate)."""
    one = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in columns])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max")) for c in columns]
    return one.select(F.inline(F.array(*structs)))


def min_max_scale(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - min) / (max - min), or 0 when the column is constant."""
    out = df
    for c, (lo, hi) in ranges.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = (x - F.lit(lo)) / F.lit(hi - lo)
        out = out.withColumn(c, scaled)
    return out


def fit_cleaning(df: DataFrame, columns: list[str], numeric: list[str], scaled: list[str],
                 categorical: list[str]) -> dict:
    """Every piece of cleaning and encoding state in one aggregate pass.

    Returns ``gaps`` (missing values per column), ``medians`` (numeric columns
    with gaps), ``all_medians`` (all of them, for later rows), ``missing`` (columns still missing a value after numeric
    imputation), ``ranges`` (min, max of the scaled columns after imputation)
    and ``levels`` (sorted distinct values of the categorical columns, whose
    sets are bounded by their vocabularies).
    """
    aggs = []
    for c in columns:
        aggs.append(F.count_if(_missing(df, c)).alias(f"{c}__miss"))
    for c in numeric:
        aggs.append(F.median(F.when(~_missing(df, c), F.col(c).cast("double"))).alias(f"{c}__med"))
    for c in scaled:
        x = F.when(~_missing(df, c), F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    for c in categorical:
        aggs.append(F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(f"{c}__lv"))
    row = df.agg(*aggs).first()
    medians = {c: row[f"{c}__med"] for c in numeric if row[f"{c}__miss"] > 0}
    missing = sorted(c for c in columns if row[f"{c}__miss"] > 0 and
                     (c not in numeric or row[f"{c}__med"] is None))
    ranges = {}
    for c in scaled:
        lo, hi = row[f"{c}__min"], row[f"{c}__max"]
        fill = medians.get(c)
        if fill is not None:
            lo, hi = min(lo, fill), max(hi, fill)
        ranges[c] = (lo, hi)
    levels = {c: list(row[f"{c}__lv"]) for c in categorical}
    gaps = {c: row[f"{c}__miss"] for c in columns}
    return {"medians": medians, "missing": missing, "ranges": ranges, "levels": levels,
            "gaps": gaps, "all_medians": {c: row[f"{c}__med"] for c in numeric}}
