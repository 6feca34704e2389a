"""CSV files as a source and a sink, with text kept as it was exported.

All fields are read as text.  Then the texts that mean a missing value become
null, and the others get the type of their column; one that does not fit it
ends the read with the name of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields that mean a missing value, in every column, as common exporters write them.
NULL_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
              "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# Quotes are doubled inside quoted fields, which may span lines; outer blanks belong to the text.
# A record of another length, or a header with other names, ends the read.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def text_schema(schema: T.StructType) -> T.StructType:
    """The same columns, all of them text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _parsed(text: Column, kind: T.DataType) -> Column:
    """The value a text states exactly, or null."""
    if isinstance(kind, (T.IntegerType, T.LongType)):
        # Exporters write whole numbers as 1.0 where a column has gaps.
        return F.regexp_replace(text, r"\.0+$", "").try_cast(kind)
    if isinstance(kind, T.TimestampType):
        zoned = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
        return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast(kind)
    return text.try_cast(kind)


def typed(rows: DataFrame, schema: T.StructType, null_texts: tuple[str, ...] = NULL_TEXTS) -> DataFrame:
    """Rows read as text with the types of ``schema``; times without an offset are UTC."""
    def column(field: T.StructField) -> Column:
        text = F.col(f"`{field.name}`")
        known = F.when(~text.isin(*null_texts), text)
        if isinstance(field.dataType, T.StringType):
            return known.alias(field.name)
        value = _parsed(known, field.dataType)
        wrong = F.concat(F.col("_metadata.file_path"), F.lit(f": {field.name} is not {field.dataType.simpleString()}: "), known)
        return (F.when(known.isNotNull() & value.isNull(), F.raise_error(wrong).cast(field.dataType))
                .otherwise(value).alias(field.name))
    return rows.select(*map(column, schema.fields))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_texts: tuple[str, ...] = NULL_TEXTS) -> DataFrame:
    """CSV files with a header as rows of ``schema``; each file is read by one task."""
    return typed(spark.read.schema(text_schema(schema)).options(**CSV_OPTIONS).csv(path), schema, null_texts)


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), compression: str = "none") -> None:
    """Write a table as CSV files with a header that :func:`read_csv` reads back as it was.

    Every field is quoted, and times are written in UTC to the microsecond.
    With a ``compression`` such as gzip the files are packed; readers unpack them by their name.
    """
    def column(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            seconds = (F.unix_micros(value).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
            since = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
            value = F.concat(since.cast("string"), F.lit("Z"))
        return value.cast("string").alias(field.name)
    (df.select(*map(column, df.schema.fields)).write.partitionBy(*partition_by)
     .options(header="true", compression=compression, escape='"', quoteAll="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))
