"""Worked cases with known answers, and properties of the building blocks."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlab.functions.numbers import parse_plain_number
from churnlab.functions.stats import chi2_sf
from churnlab.functions.text import canonical, customer_key
from churnlab.operators import clean, evaluate, stats
from churnlab.operators.sequence import Running, ordered_scan
from churnlab.operators.split import stratified_split, split_quotas
from churnlab.vocab import TENURE_BANDS

# Nine customers covering every tenure band edge, one blank total.
NINE = [
    ("A1", 0, 20.0, " ", "Month-to-month", "Yes"),
    ("A2", 1, 30.0, "30", "Month-to-month", "Yes"),
    ("A3", 12, 40.0, "480", "Month-to-month", "No"),
    ("A4", 13, 50.0, "650", "Month-to-month", "Yes"),
    ("A5", 36, 60.0, "2160", "One year", "No"),
    ("A6", 37, 70.0, "2590", "One year", "Yes"),
    ("A7", 60, 80.0, "4800", "Two year", "No"),
    ("A8", 61, 90.0, "5490", "Two year", "No"),
    ("A9", 72, 120.0, "8640", "Two year", "No"),
]
NINE_SCHEMA = ("customerID string, tenure int, MonthlyCharges double, TotalCharges string, "
               "Contract string, Churn string")


@pytest.fixture(scope="module")
def nine(spark):
    return spark.createDataFrame(NINE, NINE_SCHEMA)


def test_parse_plain_number(spark):
    texts = [" ", "", "1,2", "1d", "NaN", "N/A", None, " 12.50 ", "-3", "+4.0", "1.", ".5",
             "12.5 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_plain_number("t")).collect()]
    assert got == [None, None, None, None, None, None, None, 12.5, -3.0, 4.0, None, None, 12.5]


def test_customer_key_and_canonical(spark):
    # Made-up spellings of the kind an export produces.
    rows = [(" c0000000001 ", "one YEAR "), ("C0000000002\r", "\tTwo year"), ("  ", "?"),
            (None, None)]
    df = spark.createDataFrame(rows, "id string, c string")
    got = df.select(customer_key("id"), canonical("c", ["Month-to-month", "One year", "Two year"]))
    assert [tuple(r) for r in got.collect()] == [
        ("C0000000001", "One year"), ("C0000000002", "Two year"), (None, None), (None, None)]


def test_chi2_tail():
    assert chi2_sf(3.9375, 2) == pytest.approx(0.139631, abs=1e-6)
    assert chi2_sf(0.446429, 1) == pytest.approx(0.504036, abs=1e-6)
    assert chi2_sf(0.0, 0) == 1.0
    # A general degree count agrees with the closed form for even degrees.
    x = 7.3
    assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-10)
    odd = math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * (1 + x / 3)
    assert chi2_sf(x, 5) == pytest.approx(odd, rel=1e-10)
    assert chi2_sf(200.0, 7) == pytest.approx(0.0, abs=1e-30)


def test_impute_and_scale(nine):
    from churnlab.operators.accounts import with_total_charges
    parsed = with_total_charges(nine)
    medians = clean.fit_medians(parsed, ["tenure", "MonthlyCharges", "TotalCharges"])
    assert medians == {"TotalCharges": 2375.0}
    imputed = clean.impute(parsed, medians)
    ranges = clean.fit_ranges(imputed, ["tenure", "MonthlyCharges", "TotalCharges"])
    scaled = clean.min_max_scale(imputed, ranges)
    a1 = scaled.filter("customerID = 'A1'").first()
    assert a1["TotalCharges"] == pytest.approx(0.272358, abs=1e-6)
    for r in scaled.collect():
        for c in ("tenure", "MonthlyCharges", "TotalCharges"):
            assert 0.0 <= r[c] <= 1.0


def test_constant_column_scales_to_zero_and_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    scaled = clean.min_max_scale(df, clean.fit_ranges(df, ["b"]))
    assert {r["b"] for r in scaled.collect()} == {0.0}
    corr = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert corr[("a", "a")] == 1.0 and corr[("a", "b")] is None and corr[("b", "b")] is None


def test_require_complete_names_columns(spark):
    df = spark.createDataFrame([(None, 1.0), ("x", None)], "s string, v double")
    with pytest.raises(clean.IncompleteDataError) as err:
        clean.require_complete(clean.null_report(df, ["s", "v"]))
    assert err.value.columns == ["s", "v"]


def test_tenure_bands(nine):
    counts = stats.band_counts(nine, "tenure", TENURE_BANDS, "tenure_group")
    assert [r["n"] for r in counts.orderBy("ordinal").collect()] == [3, 2, 2, 2]


def test_numeric_profile(nine):
    from churnlab.operators.profile import numeric_profile
    row = numeric_profile(nine, ["MonthlyCharges"]).first()
    assert row["mean"] == pytest.approx(62.222222, abs=1e-6)
    assert row["std"] == pytest.approx(31.534813, abs=1e-6)


def test_quartiles_interpolate(spark):
    from churnlab.operators.profile import numeric_profile
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = numeric_profile(df, ["x"]).first()
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 4.75)


def test_crosstab_and_chi_square(nine):
    grid = stats.crosstab(nine, "Contract", "Churn")
    cells = {(r.Contract, r.Churn): r.n for r in grid.collect()}
    assert cells == {("Month-to-month", "No"): 1, ("Month-to-month", "Yes"): 3,
                     ("One year", "No"): 1, ("One year", "Yes"): 1,
                     ("Two year", "No"): 3, ("Two year", "Yes"): 0}
    test = stats.chi_square(grid, "Contract", "Churn").first()
    assert test["statistic"] == pytest.approx(3.9375, abs=1e-9)
    assert test["dof"] == 2
    assert test["p_value"] == pytest.approx(0.139631, abs=1e-6)


def test_chi_square_yates_on_two_by_two(spark):
    rows = [("a", "x", 10), ("a", "y", 20), ("b", "x", 30), ("b", "y", 40)]
    grid = spark.createDataFrame(rows, "r string, c string, n bigint")
    test = stats.chi_square(grid, "r", "c").first()
    assert test["statistic"] == pytest.approx(0.446429, abs=1e-6)
    assert test["p_value"] == pytest.approx(0.504036, abs=1e-6)


def test_correlations_after_imputation(nine):
    from churnlab.operators.accounts import with_total_charges
    parsed = with_total_charges(nine)
    imputed = clean.impute(parsed, clean.fit_medians(parsed, ["TotalCharges"]))
    r = {(x.col_a, x.col_b): x.r for x in
         stats.correlation_matrix(imputed, ["tenure", "MonthlyCharges", "TotalCharges"]).collect()}
    assert r[("tenure", "MonthlyCharges")] == pytest.approx(0.964756, abs=1e-6)
    assert r[("tenure", "TotalCharges")] == pytest.approx(0.892095, abs=1e-6)
    assert r[("MonthlyCharges", "TotalCharges")] == pytest.approx(0.892016, abs=1e-6)
    assert r[("TotalCharges", "tenure")] == r[("tenure", "TotalCharges")]


def test_density_bandwidth_and_box(nine):
    dens = stats.kernel_density(nine, "MonthlyCharges", 200).collect()
    assert len(dens) == 200
    assert dens[0]["bandwidth"] == pytest.approx(20.320845, abs=1e-6)
    assert all(r["density"] > 0 for r in dens)
    box = {r.Churn: r for r in stats.box_stats(nine, "Churn", "MonthlyCharges").collect()}
    yes, no = box["Yes"], box["No"]
    assert (yes.q1, yes.median, yes.q3, yes.whisker_low, yes.whisker_high) == (
        27.5, 40.0, 55.0, 20.0, 70.0)
    assert (no.q1, no.median, no.q3, no.whisker_low, no.whisker_high) == (
        60.0, 80.0, 90.0, 40.0, 120.0)


def test_histogram_counts_sum_and_constant(nine, spark):
    hist = stats.histogram(nine, "MonthlyCharges", 30).collect()
    assert len(hist) == 30 and sum(r.n for r in hist) == 9
    assert hist[-1].n == 1 and hist[-1].upper == 120.0
    const = stats.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 30).collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in const] == [(1, 2.0, 2.0, 2)]


# Label and score pairs with ties, and their known metrics.
TIES = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.5), (0, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


def test_metrics_with_ties(spark):
    df = spark.createDataFrame([(lab, s, 1 if s > 0.5 else 0) for lab, s in TIES],
                               "label int, score double, predicted int")
    df = df.withColumn("g", F.lit(1))
    row = evaluate.classification_report(df, ["g"], digits=4).first()
    assert (row.accuracy, row.precision, row.recall, row.f1_score, row.roc_auc) == (
        0.75, 0.6667, 0.6667, 0.6667, 0.8667)
    cm = {(r.actual, r.predicted): r["count"] for r in evaluate.confusion_matrix(df, ["g"]).collect()}
    assert cm == {(0, 0): 4, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_metric_edge_cases(spark):
    none_predicted = spark.createDataFrame([(1, 0.2, 0), (0, 0.1, 0)],
                                           "label int, score double, predicted int")
    row = evaluate.classification_report(none_predicted.withColumn("g", F.lit(1)), ["g"]).first()
    assert row.precision == 0.0 and row.f1_score == 0.0 and row.roc_auc == 1.0
    one_class = spark.createDataFrame([(1, 0.2, 0), (1, 0.9, 1)],
                                      "label int, score double, predicted int")
    assert evaluate.roc_auc(one_class.withColumn("g", F.lit(1)), ["g"]).first().roc_auc is None


def _brute_auc(pairs):
    pos = [s for lab, s in pairs if lab == 1]
    neg = [s for lab, s in pairs if lab == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_all_pairs_on_skewed_groups(spark):
    rng = random.Random(7)
    rows = []
    for g in range(4):
        size = 3000 if g == 0 else 40
        rows += [(g, rng.randint(0, 1), round(rng.random(), 2)) for _ in range(size)]
    df = spark.createDataFrame(rows, "g int, label int, score double")
    got = {r.g: r.roc_auc for r in evaluate.roc_auc(df, ["g"]).collect()}
    for g in range(4):
        pairs = [(lab, s) for gg, lab, s in rows if gg == g]
        assert got[g] == pytest.approx(_brute_auc(pairs), abs=1e-12)


def test_ordered_scan_equals_windows_on_a_hot_key(spark):
    rng = random.Random(1)
    rows = []
    for i in range(4000):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 200)}"
        rows.append((key, i, rng.randint(0, 50), rng.choice([None, 1.0, 2.5])))
    df = spark.createDataFrame(rows, "k string, t int, v int, x double")
    got = ordered_scan(df, ["k"], ["t"], lag={"pv": "v"}, lead={"nx": "x"},
                       running=[Running("mx", "max", "v", False), Running("sx", "sum", "x"),
                                Running("cx", "count", "x")],
                       row_number="rn", partitions=7)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("*", F.row_number().over(w).alias("rn"), F.lag("v").over(w).alias("pv"),
                     F.lead("x").over(w).alias("nx"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
                     F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sx"),
                     F.count("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cx"))
    want = want.select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_quotas_follow_largest_remainder():
    assert split_quotas({0: 1611, 1: 1389}) == {0: 483, 1: 417}
    q = split_quotas({0: 5174, 1: 1869})
    assert sum(q.values()) == 2113 and q == {0: 1552, 1: 561}
    assert split_quotas({0: 5, 1: 5}) == {0: 2, 1: 1}


def test_split_is_exact_and_independent_of_partitioning(spark):
    rows = [(f"C{i:05d}", float(i % 3 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "customerID string, label double")
    a = stratified_split(df, "customerID", "label")
    b = stratified_split(df.repartition(5, "customerID"), "customerID", "label")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    quotas = split_quotas({0.0: 1333, 1.0: 667})
    assert sizes[(0.0, "test")] == quotas[0.0] and sizes[(1.0, "test")] == quotas[1.0]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                          st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 3))),
                min_size=1, max_size=300),
       st.integers(1, 9))
def test_ordered_scan_property(spark, rows, partitions):
    # Made-up rows: keys with a hot value and nulls, a position made unique by the index.
    data = [(k, t * 1000 + i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, v int")
    got = ordered_scan(df, ["k"], ["t"], lag={"pv": "v"}, lead={"nv": "v"},
                       running=[Running("sv", "sum", "v"), Running("mv", "max", "v", False)],
                       row_number="rn", partitions=partitions)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("*", F.lag("v").over(w).alias("pv"), F.lead("v").over(w).alias("nv"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("sv"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mv"),
                     F.row_number().over(w).alias("rn")).select(*got.columns)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_select_keep_and_drop(spark):
    from churnlab.operators.profile import drop_present, keep_present, select_by_type
    df = spark.createDataFrame([(1, 2.0, True, "x")], "a int, b double, `c d` boolean, e string")
    assert select_by_type(df).columns == ["a", "b", "c d"]
    assert select_by_type(df, ("numeric",)).columns == ["a", "b"]
    assert keep_present(df, ["e", "zz", "a"]).columns == ["e", "a"]
    assert drop_present(df, ["e", "zz"]).columns == ["a", "b", "c d"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-., \t\r\u00a0eNaE", max_size=8), min_size=1,
                max_size=60))
def test_parse_plain_number_property(spark, texts):
    import re as _re
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_plain_number("t")).collect()]
    for text, value in zip(texts, got):
        core = text.strip(" \t\r\u00a0")
        if _re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", core):
            assert value == float(core)
        else:
            assert value is None
