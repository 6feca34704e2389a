"""Shared lines, term use and spelling variants on small made-up documents, against SQL or a plain version."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlab.llm import line_dedup, spelling_variants, term_divergence

NOTICE = "All rights reserved, see the licence."


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    words = ["Straße", "straße", "ÉTÉ", "won't", "a", "B", "longestwordofall", "longestwordofany", "longestw", "中文", "x1y"]
    out = []
    for i in range(160):
        text = "\n".join(" ".join(rng.choice(words, 9)) for _ in range(3))
        if i % 3:
            text = f"{text}\n \t{NOTICE.upper() if i % 2 else NOTICE}\r\n{text[:5]}"
        out.append((i, text, ("en", "de", None)[i % 3], ("a", "b", None, "")[i % 4], 0))
    return out + [(900, None, "en", "only", 0), (901, "", "fr", "c", 0), (902, " \n\n", "fr", "d", 0), (903, NOTICE, "fr", "d", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term long").repartition(5)


def by_sql(rows, sql):
    documents = pa.Table.from_pylist([dict(zip(("doc_id", "text", "lang", "source"), r)) for r in rows])
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.sql(sql).fetchall(), key=str)


def test_shared_lines_go_from_all_but_the_last_document(docs, rows):
    out = line_dedup.drop_shared_lines(docs)
    got = out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()
    assert sorted(map(tuple, got), key=str) == by_sql(rows, line_dedup.DOCUMENTS_WITHOUT_SHARED_LINES_SQL)
    assert {r["doc_id"]: r["text"] for r in out.collect()}[903] == NOTICE
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_lines_of_repeated_rows_and_long_texts(spark):
    rows = [(None, NOTICE), (1, NOTICE), (1, NOTICE), (2, f"{NOTICE}\n" * 50_000), (2, NOTICE + "\nshort")]
    kept = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["n_dropped"], len(r["text"])) for r in kept.collect()) == [
        (0, 1, 0), (1, 1, 0), (1, 1, 0), (2, 0, len(NOTICE) + 6), (2, 0, 50_000 * (len(NOTICE) + 1))]


def test_sources_differ_as_stated_in_sql(docs, rows):
    got = term_divergence.compare_sources(docs).collect()
    assert sorted(map(tuple, got), key=str) == by_sql(rows, term_divergence.SOURCE_DIVERGENCE_SQL)
    assert {r["value"] for r in got if r["lang"] == "fr"} == {0}  # no term is in enough documents
    assert term_divergence.compare_sources(docs.limit(0)).count() == 0


def test_pointers_to_equal_words_share_a_run():
    texts = ["abcdefgh abcdefghi ABCDEFGH", None, "", "abcdefghi", "x" * 70_000 + " " + "x" * 69_999, "é", "e"]
    data, start, length, owner = term_divergence.word_pointers(pa.array(["skipped", *texts]).slice(1))
    run, one = term_divergence.sort_pointers(data, start, length)
    words = term_divergence.cut_words(data, start[one], length[one]).take(pa.array(run)).to_pylist()
    want = [(i, w.lower()) for i, t in enumerate(texts) for w in (t or "").split()]
    assert list(zip(owner.tolist(), words)) == want and len(one) == len({w for _, w in want})


def test_shares_are_exact():
    for count, total in ((0, 1), (7, 10**14), (10**14, 10**14), (123456789, 987654321)):
        assert term_divergence.shares(np.array([count]), total, 3)[0] == 1 + 10**9 * (count + 5) // (total + 15)


def plain_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [3, 4096])
def test_near_words_equal_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    words = sorted({"".join(rng.choice(list("aaaabé"), rng.integers(7, 11))) for _ in range(400)} | {"a" * 5000, "a" * 5001})
    near = spelling_variants.near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), block=block)
    got = [tuple(sorted(((r["a"], r["n_a"]), (r["b"], r["n_b"])))) for r in near.collect()]
    short = [w for w in words if len(w) < 100]
    want = [((a, len(a)), (b, len(b))) for i, a in enumerate(short) for b in short[i + 1:] if plain_near(a, b)]
    assert sorted(got) == sorted([*want, (("a" * 5000, 5000), ("a" * 5001, 5001))])


def test_variants_lead_to_their_root(spark):
    # Made-up counts: each spelling is ten times as frequent as the one before it.
    counts = {"greetinx": 2, "greeting": 20, "greetings": 200, "tie": 900, "alonely": 5, "stranger": 30, "strangea": 3,
              "strangeb": 3, "once-only": 1}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.group_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "greetinx": ("greeting", "greetings", 2, 1, 20), "greeting": ("greetings", "greetings", 20, 2, 200),
        "greetings": (None, "greetings", 200, 1, None), "alonely": (None, "alonely", 5, 0, None),
        "stranger": (None, "stranger", 30, 2, None), "strangea": ("stranger", "stranger", 3, 2, 30),
        "strangeb": ("stranger", "stranger", 3, 2, 30)}
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs_are_whole(spark):
    docs = spark.createDataFrame([(1, "Überlänge9ABCDEFG short\nabcdefgh中"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r["word"] for r in spelling_variants.letter_runs(docs).collect()) == ["abcdefg", "abcdefgh", "Überlänge"]
