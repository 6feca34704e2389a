"""Encoding: integer codes for binary text, indicator columns, feature vectors.

Vocabularies follow code-point order of the values present, so Female=0,
Male=1 and No=0, Yes=1; the first level of a one-hot column gets no indicator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.operators.profile import unpivot_text

def levels_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, value, position: distinct non-null values of each column in code-point order."""
    distinct = (unpivot_text(df, columns).filter(F.col("value").isNotNull())
                .select("column", "value").distinct())
    # One row per (column, level): a bounded table, so a window over it is cheap.
    order = Window.partitionBy("column").orderBy("value")
    return distinct.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def label_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, value, code for label-encoded columns."""
    return levels_frame(df, columns).select("column", "value", F.col("position").alias("code"))


def one_hot_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, level, position, indicator (null for the dropped first level)."""
    lv = levels_frame(df, columns)
    name = F.concat(F.col("column"), F.lit("_"), F.col("value"))
    return lv.select("column", F.col("value").alias("level"), "position",
                     F.when(F.col("position") > 0, name).alias("indicator"))


def apply_label_codes(df: DataFrame, vocab: dict[str, list[str]]) -> DataFrame:
    """Add ``<column>_enc`` integer codes (null for values outside the vocabulary)."""
    out = df
    for c, values in vocab.items():
        code = None
        for i, v in enumerate(values):
            cond = F.col(c) == F.lit(v)
            code = F.when(cond, F.lit(i)) if code is None else code.when(cond, F.lit(i))
        out = out.withColumn(f"{c}_enc", (code if code is not None else F.lit(None)).cast("int"))
    return out


def apply_one_hot(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Replace each column by boolean ``<column>_<level>`` indicators, first level dropped."""
    out = df
    for c, values in levels.items():
        for v in values[1:]:
            out = out.withColumn(f"{c}_{v}", F.col(c).eqNullSafe(F.lit(v)))
        out = out.drop(c)
    return out


def assemble(df: DataFrame, feature_columns: list[str], label: str, id_column: str,
             as_vector: bool = False) -> DataFrame:
    """id, features (array<double> or ML vector in the given order), label as double."""
    parts = [F.col(f"`{c}`").cast("double") for c in feature_columns]
    features = F.array(*parts)
    if as_vector:
        from pyspark.ml.functions import array_to_vector
        features = array_to_vector(features)
    return df.select(F.col(id_column), features.alias("features"),
                     F.col(label).cast("double").alias("label"))
