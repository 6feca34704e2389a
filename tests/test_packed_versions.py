"""Customer versions in little room (made-up rows)."""

import datetime as dt
import re

from pyspark.sql import functions as F

from churnlab.operators import accounts as acc
from churnlab.plans.feed import audit_landed_lines
from churnlab.schemas import ACCOUNT_SNAPSHOTS_SCHEMA
from churnlab.sources.landing import read_landed
from churnlab.vocab import CATEGORY_VOCAB


def _lines(spark):
    """Two versions each of customers whose categories go through the vocabularies, some unclean or unknown."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(40):
        row = {"snapshot_id": i % 2, "line_no": i, "landed_at": at, "extracted_at": at, "customerID": f" c{i // 2} ", "SeniorCitizen": i % 2,
               "tenure": i, "MonthlyCharges": float("nan") if i == 9 else i + 0.5, "TotalCharges": " " if i % 5 else "10.5"}
        for j, (c, values) in enumerate(CATEGORY_VOCAB.items()):
            value = values[(i + j) % len(values)]
            row[c] = [value, f" {value.upper()}\t", value.lower(), value][i % 4]
        if i % 11 == 3:
            row["Contract"] = [None, "unknown"][i % 2]
        rows.append(tuple(row[f.name] for f in ACCOUNT_SNAPSHOTS_SCHEMA.fields))
    return spark.createDataFrame(rows, ACCOUNT_SNAPSHOTS_SCHEMA)


def test_analysis_set_equals_the_validated_current_table(spark):
    lines = _lines(spark)
    plain = acc.analysis_set(acc.validated_accounts(acc.current_accounts(lines)))
    found = acc.analysis_set_from_snapshots(lines)
    assert found.dtypes == plain.dtypes
    assert 0 < found.count() < 20 and sorted(map(repr, found.collect())) == sorted(map(repr, plain.collect()))


def test_versions_are_shuffled_without_category_texts(spark):
    packed = acc.with_packed_values(_lines(spark)).schema["packed"].dataType
    assert [f.name for f in packed.fields if f.dataType.typeName() == "string"] == ["TotalCharges"]


def test_compact_lines_come_back_as_they_were(spark):
    lines = _lines(spark).withColumn("Partner", F.when(F.col("line_no") % 4 == 0, F.col("Partner")))
    compact = acc.compact_lines(lines)
    back = acc.restored_lines(compact)
    assert back.dtypes == lines.dtypes and sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))
    # Clean lines, and those with a gap alone, carry no category text.
    assert {r[0] % 4 for r in compact.where("_texts is null").select("line_no").collect()} == {0, 3}


def _shuffled(plan: str) -> list[str]:
    """What goes into each exchange of a formatted plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def _plan(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_landed_lines_are_told_apart_without_shuffling_category_texts(spark, tmp_path):
    _lines(spark).union(_lines(spark)).write.parquet(str(tmp_path / "raw"))
    landed = read_landed(spark, str(tmp_path / "raw"), ACCOUNT_SNAPSHOTS_SCHEMA)
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, _lines(spark).collect()))
    exchanges = _shuffled(_plan(landed))
    assert exchanges and not any("Contract" in columns for columns in exchanges)


def test_audit_shuffles_no_customer_values(spark, tmp_path):
    _lines(spark).write.parquet(str(tmp_path / "account_snapshots.parquet"))
    exchanges = _shuffled(_plan(acc.latest_validity(spark.read.parquet(str(tmp_path / "account_snapshots.parquet")))))
    assert exchanges and not any("Charges" in columns or "Contract" in columns for columns in exchanges)
    rows = {r["snapshot_id"]: r for r in audit_landed_lines(spark, str(tmp_path)).collect()}
    plain = acc.validated_accounts(acc.current_accounts(_lines(spark)))
    for file, row in rows.items():
        own = plain.where(F.col("snapshot_id") == file)
        assert (row["in_use"], row["quarantined"]) == (own.where("is_valid").count(), own.where("not is_valid").count())
