"""CSV extracts are loaded once, with their text as it was exported.  All extracts here are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from churnlab.plans.accounts import land_csv_extracts
from churnlab.schemas import ACCOUNT_COLUMNS, ACCOUNT_SNAPSHOTS_SCHEMA
from churnlab.sources.csv_files import NULL_TEXTS, read_csv, write_csv
from churnlab.sources.tables import read_table
from tests.oracle import spark_rows

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("at", T.TimestampType()),
                       T.StructField("charges", T.DoubleType()), T.StructField("note", T.StringType())])
UTC = dt.timezone.utc
NOTES = ['two\nlines', 'carriage\r\nreturn', 'lone\rreturn', 'say "hi", then \\go\\', '\\', '"', ' ', ' padded\t', 'naïve …', 'nan?', "NULLS"]


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
        file.write(text)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_written_files_are_read_back_as_they_were(spark, tmp_path, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Instants around a change of clocks, before 1970, and with single microseconds.
        times = [dt.datetime(2025, 3, 9, 7, 30, 0, 1, UTC), dt.datetime(2025, 11, 2, 5, 30, tzinfo=UTC),
                 dt.datetime(2025, 11, 2, 6, 30, tzinfo=UTC), dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)]
        rows = [(i, times[i % 4], (0.1 + 0.2) * i, note) for i, note in enumerate(NOTES)]
        df = spark.createDataFrame(rows, SCHEMA)
        write_csv(df, str(tmp_path / "t"))
        assert rows_of(read_csv(spark, str(tmp_path / "t"), SCHEMA)) == rows_of(df)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_texts_in_every_column(spark, tmp_path):
    lines = "".join(f'{q}{t}{q},{q}{t}{q},{q}{t}{q},{q}{t}{q}\n' for t in NULL_TEXTS for q in ("", '"') if t or q)
    put(tmp_path / "t", "a.csv", "id,at,charges,note\n" + lines + "1.0,2025-01-02 03:04:05,1e3,x\n")
    got = [tuple(r) for r in read_csv(spark, str(tmp_path / "t"), SCHEMA).collect()]
    assert got.count((None,) * 4) == 2 * len(NULL_TEXTS) - 1 and len(got) == 2 * len(NULL_TEXTS)
    assert got[-1][0] == 1 and got[-1][2:] == (1000.0, "x")


def test_files_with_carriage_returns_at_line_ends(spark, tmp_path):
    put(tmp_path / "t", "a.csv", 'id,at,charges,note\r\n1,,,"a\nb"\r\n2,,,c\r\n')
    assert rows_of(read_csv(spark, str(tmp_path / "t"), SCHEMA).select("id", "note")) == [(1, "a\nb"), (2, "c")]


@pytest.mark.parametrize("text", ["id,at,charges,note\n1,,\n", "id,at,note,charges\n1,,,\n", "id,at,charges,note\n1,,12 EUR,x\n",
                                  "id,at,charges,note\n1.5,,,x\n"])
def test_a_file_that_does_not_fit_is_named(spark, tmp_path, text):
    put(tmp_path / "t", "good.csv", "id,at,charges,note\n1,,,x\n")
    put(tmp_path / "t", "broken-7.csv", text)
    with pytest.raises(Exception, match="broken-7.csv"):
        read_csv(spark, str(tmp_path / "t"), SCHEMA).collect()


def test_extracts_are_loaded_once(spark, data_root, tmp_path):
    lines = read_table(spark, f"{data_root}/odd", "account_snapshots").dropDuplicates(["snapshot_id", "line_no"])
    landing, job = str(tmp_path / "landing"), str(tmp_path / "job")
    write_csv(lines.where("snapshot_id % 2 = 0"), f"{landing}/first")
    assert land_csv_extracts(spark, f"{landing}/*", job).count() == lines.where("snapshot_id % 2 = 0").count()
    write_csv(lines.where("snapshot_id % 2 = 1"), f"{landing}/second")
    write_csv(lines.where("snapshot_id % 2 = 0"), f"{landing}/first-again")
    landed = land_csv_extracts(spark, f"{landing}/*", job)
    clean = lines.replace(float("nan"), None).replace(list(NULL_TEXTS), None)
    assert spark_rows(landed.select(*ACCOUNT_COLUMNS)) == spark_rows(clean.select(*ACCOUNT_COLUMNS))
    assert land_csv_extracts(spark, f"{landing}/*", job).count() == landed.count()
    assert landed.schema.simpleString() == ACCOUNT_SNAPSHOTS_SCHEMA.simpleString()
    put(f"{landing}/third", "broken-8.csv", "snapshot_id,line_no\n1,2\n")
    with pytest.raises(Exception, match="broken-8.csv"):
        land_csv_extracts(spark, f"{landing}/*", job)
    assert spark.read.parquet(f"{job}/raw").count() == landed.count() + lines.where("snapshot_id % 2 = 0").count()


def test_compressed_extracts_come_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, ' a "b",\n'), (2, "c")], "n int, text string")
    write_csv(rows.coalesce(1), str(tmp_path / "out"), compression="gzip")
    assert [p.name.endswith(".csv.gz") for p in (tmp_path / "out").glob("part-*")] == [True]
    assert sorted(read_csv(spark, str(tmp_path / "out"), rows.schema).collect()) == sorted(rows.collect())
