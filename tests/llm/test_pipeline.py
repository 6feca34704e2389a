"""All stages of the corpus pipeline on small made-up documents with long white space and clashing columns."""

import os

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import text_of

CLASHING = ["score", "copies", "target", "source_size", "_node", "others"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text_of(i, 60) + (" | | |" * 20 if i % 4 == 0 else " blockhead" if i % 4 == 1 else "")) for i in range(80)]
    rows += [(100, "a" + " " * 1_000_000 + "b"), (101, "a" + "\n" * 1_000_000 + "b"), (102, None), (103, ""), (2, rows[2][1])]
    spark.createDataFrame([(i, t, f"s{i % 2}", *[i] * 6) for i, t in rows], "doc_id long, text string, source string, " + ", ".join(
        f"{c} long" for c in CLASHING)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(80)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert rows and all(r[c] == r["doc_id"] for r in rows for c in CLASHING)
        assert step(spark, docs.limit(0), folder).count() == 0
        docs = spark.createDataFrame(rows, docs.schema)
    whole = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.pack_sequences(spark, whole, folder).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in whole.collect()}
    assert sum(r["length"] for r in pieces if r["doc_id"] == 100) == 1_000_002
    assert "TOKENIZER_DIR" in os.environ
