"""Profiles of a table: schema, numeric and text summaries, missing values.

Each summary is one aggregate pass; per-column results are laid out as rows
with ``inline`` over an array of structs, so the output is long-form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """position (from 1), column, Spark SQL type name of every column."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def _long(df_one_row: DataFrame, structs: list) -> DataFrame:
    return df_one_row.select(F.inline(F.array(*structs)))


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    structs = [F.struct(
        F.lit(c).alias("column"),
        F.col(f"{c}__count").alias("count"),
        F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("std"),
        F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__q")[0].alias("p25"),
        F.col(f"{c}__q")[1].alias("p50"),
        F.col(f"{c}__q")[2].alias("p75"),
        F.col(f"{c}__max").alias("max"),
    ) for c in columns]
    return _long(one, structs)


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows for the given columns, values cast to text."""
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot([], columns, "column", "value")


def categorical_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest) and its frequency.

    Counting (column, value) pairs is a hash aggregate with partial aggregation,
    so a very frequent value never concentrates rows in one task.
    """
    pairs = unpivot_text(df, columns).filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    return counts.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count("*").alias("unique"),
        best.alias("_top"),
    ).select("column", "count", "unique", F.col("_top.value").alias("top"),
             (-F.col("_top.neg")).alias("freq"))


def missing_value_report(df: DataFrame, columns: list[str], name: str = "missing") -> DataFrame:
    """Columns with at least one null (or NaN in a double column) and the count."""
    types = dict(df.dtypes)
    aggs = []
    for c in columns:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(c))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).alias(name)) for c in columns]
    return _long(one, structs).filter(F.col(name) > 0)


def select_by_type(df: DataFrame, kinds: tuple[str, ...] = ("numeric", "boolean")) -> DataFrame:
    """Keep the columns whose type is numeric and/or boolean, in table order."""
    def wanted(dtype) -> bool:
        return (("numeric" in kinds and isinstance(dtype, T.NumericType)) or
                ("boolean" in kinds and isinstance(dtype, T.BooleanType)))
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if wanted(f.dataType)])


def keep_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select the listed columns that exist, in the order given."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def drop_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the listed columns; names that do not exist are ignored."""
    return df.drop(*columns)
