"""Exploration statistics: crosstabs, chi-square tests, correlations, distributions.

Contingency grids are built from the aggregated cells in the same pass (empty
cells exist without joining to a grid), fixed bin sets are counted by one
aggregate with one expression per bin, and anything computed per group runs on
already-aggregated rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.functions.stats import chi2_upper_tail


def _inline(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def crosstab(df: DataFrame, row: str, col: str, *, by: list[str] | None = None,
             count_name: str = "n") -> DataFrame:
    """Long-form contingency counts of ``row`` x ``col``, empty cells as 0.

    The grid is every row value present (per ``by`` group) times every column
    value present.  One pass over the input: counts per cell, then per row a
    map of its cells, and the column values present are gathered over the
    (tiny) table of rows and exploded, each cell looked up or 0.  Nulls are
    left out.
    """
    by = by or []
    data = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = data.groupBy(*by, row, col).agg(F.count("*").alias("_n"))
    per_row = counts.groupBy(*by, row).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(col), F.col("_n")))).alias("_cells"),
        F.collect_set(col).alias("_cols"))
    # One row per row value: the window gathers the column values present.
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    present = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cols").over(group))))
    grid = per_row.withColumn("_all", present).select(
        *by, row, F.explode("_all").alias(col), "_cells")
    cell = F.coalesce(F.try_element_at(F.col("_cells"), F.col(col)), F.lit(0)).cast("bigint")
    return grid.select(*by, row, col, cell.alias(count_name))


def shares_within(df: DataFrame, group: list[str], count: str = "n",
                  name: str = "share") -> DataFrame:
    """Each count divided by its group's total (a window over aggregated rows)."""
    total = F.sum(count).over(Window.partitionBy(*group)) if group else \
        F.sum(count).over(Window.partitionBy())
    return df.withColumn(name, F.col(count) / total)


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Rows per value of ``column`` and their share of all rows."""
    counts = df.groupBy(column).agg(F.count("*").alias(name))
    return shares_within(counts, [], name)


def chi_square(grid: DataFrame, row: str, col: str, *, by: list[str] | None = None,
               count: str = "n") -> DataFrame:
    """Chi-square test of independence over a full long-form grid (see ``crosstab``).

    Expected counts use the grid margins; with one degree of freedom each
    ``|O - E|`` is first reduced by 0.5 (not below 0).  Output per ``by`` group:
    statistic, dof, p_value, n and the number of row levels.
    """
    by = by or []
    part = Window.partitionBy(*by) if by else Window.partitionBy()
    g = (grid
         .withColumn("_rt", F.sum(count).over(Window.partitionBy(*by, row)))
         .withColumn("_ct", F.sum(count).over(Window.partitionBy(*by, col)))
         .withColumn("_n", F.sum(count).over(part))
         .withColumn("_rows", F.size(F.collect_set(row).over(part)))
         .withColumn("_cols", F.size(F.collect_set(col).over(part))))
    g = g.withColumn("_e", F.col("_rt") * F.col("_ct") / F.col("_n"))
    g = g.withColumn("_dof", (F.col("_rows") - 1) * (F.col("_cols") - 1))
    diff = F.abs(F.col(count) - F.col("_e"))
    diff = F.when(F.col("_dof") == 1, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)
    g = g.withColumn("_term", F.when(F.col("_e") > 0, diff * diff / F.col("_e")).otherwise(0.0))
    stats = g.groupBy(*by).agg(
        F.sum("_term").alias("_stat"),
        F.first("_dof").cast("int").alias("dof"),
        F.first("_n").cast("bigint").alias("n"),
        F.first("_rows").cast("int").alias("levels"),
    )
    statistic = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("_stat"))
    return stats.select(*by, statistic.alias("statistic"), "dof",
                        chi2_upper_tail(statistic, F.col("dof")).alias("p_value"), "n", "levels")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, null when a column is constant (one pass).

    Pairs with a null are dropped pair by pair; the diagonal is exactly 1.
    """
    aggs = []
    for a in columns:
        for b in columns:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [F.regr_sxy(y, x).alias(f"{a}|{b}|sxy"),
                     F.regr_sxx(y, x).alias(f"{a}|{b}|sxx"),
                     F.regr_syy(y, x).alias(f"{a}|{b}|syy")]
    one = df.agg(*aggs)
    structs = []
    for a in columns:
        for b in columns:
            sxy, sxx, syy = (F.col(f"`{a}|{b}|{s}`") for s in ("sxy", "sxx", "syy"))
            denom = F.sqrt(sxx * syy)
            r = F.when(denom > 0, F.lit(1.0) if a == b else
                       F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / denom)))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    r.alias("r")))
    return _inline(one, structs)


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max, the last closed; empty bins kept.

    Two passes: the range, then one aggregate with one counter per bin.
    """
    x = F.col(column).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    if lo == hi:
        one = df.agg(F.count(x).alias("n"))
        return one.select(F.lit(1).alias("bin"), F.lit(lo).alias("lower"),
                          F.lit(hi).alias("upper"), "n")
    width = (hi - lo) / bins
    k = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    binned = df.select(k.alias("_bin")).filter(F.col("_bin").isNotNull())
    one = binned.agg(*[F.count_if(F.col("_bin") == i).alias(f"b{i}") for i in range(1, bins + 1)])
    structs = [F.struct(F.lit(i).alias("bin"), F.lit(lo + (i - 1) * width).alias("lower"),
                        F.lit(hi if i == bins else lo + i * width).alias("upper"),
                        F.col(f"b{i}").alias("n")) for i in range(1, bins + 1)]
    return _inline(one, structs)


def kernel_density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on an even grid from min to max.

    Values are first reduced to (value, count).  Each distinct value then
    contributes a vector of its kernel weights at every grid point, and the
    vectors are summed by MLlib's ``Summarizer`` (a partial aggregate), so the
    work is distinct values x grid points with no row explosion and no join.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    x = F.col(column).cast("double")
    n, s, lo, hi = df.agg(F.count(x), F.stddev_samp(x), F.min(x), F.max(x)).first()
    empty = "point int, x double, density double, bandwidth double"
    if n is None or n < 2 or s is None or s == 0:
        return df.sparkSession.createDataFrame([], empty)
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    grid = [lo + j * step for j in range(points)]
    grid[-1] = hi
    weights = df.select(x.alias("v")).filter(F.col("v").isNotNull()).groupBy("v").agg(
        F.count("*").alias("w"))
    kernel = F.transform(F.array(*[F.lit(g) for g in grid]), lambda g: F.col("w") * F.exp(
        -F.pow((g - F.col("v")) / F.lit(h), 2) / 2.0))
    summed = weights.select(array_to_vector(kernel).alias("_k")).agg(
        Summarizer.sum(F.col("_k")).alias("_s"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    xs = F.array(*[F.lit(g) for g in grid])
    return summed.select(F.posexplode(vector_to_array("_s")).alias("_i", "_d")).select(
        (F.col("_i") + 1).cast("int").alias("point"), xs[F.col("_i")].alias("x"),
        (F.col("_d") * F.lit(norm)).alias("density"), F.lit(h).alias("bandwidth"))


def box_stats(df: DataFrame, group: str, column: str) -> DataFrame:
    """Quartiles, whiskers (most extreme values within 1.5 IQR) and outlier count per group.

    Rows are first reduced to (group, value, count); fences per group are joined
    back to that reduced table.
    """
    x = F.col(column).cast("double")
    vals = (df.select(F.col(group), x.alias("_v")).filter(F.col("_v").isNotNull())
            .groupBy(group, "_v").agg(F.count("*").alias("_w")))
    quart = vals.groupBy(group).agg(
        F.sum("_w").cast("bigint").alias("n"),
        F.percentile("_v", [0.25, 0.5, 0.75], F.col("_w")).alias("_q"))
    quart = quart.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fenced = quart.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn(
        "_hi", F.col("q3") + 1.5 * iqr)
    joined = vals.join(fenced.select(group, "_lo", "_hi"), group)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    whiskers = joined.groupBy(group).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("_w")).otherwise(0)).cast("bigint").alias("outliers"))
    return quart.join(whiskers, group).select(group, "n", "q1", "median", "q3", "whisker_low",
                                              "whisker_high", "outliers")


def band_counts(df: DataFrame, column: str, bands: list[tuple[int, str, int, int]],
                label_name: str, flag: Column | None = None) -> DataFrame:
    """Rows per band (ordinal, label, low, high inclusive), empty bands kept.

    One aggregate with one counter per band; with ``flag`` also the flagged rows.
    """
    x = F.col(column)
    aggs = [F.count("*").alias("_rows")]
    for ordinal, _, low, high in bands:
        inside = x.between(low, high)
        aggs.append(F.count_if(inside).alias(f"n{ordinal}"))
        if flag is not None:
            aggs.append(F.count_if(inside & flag).alias(f"f{ordinal}"))
    one = df.agg(*aggs)
    structs = []
    for ordinal, label, _, _ in bands:
        fields = [F.lit(ordinal).alias("ordinal"), F.lit(label).alias(label_name),
                  F.col(f"n{ordinal}").alias("n"), F.col("_rows").alias("rows")]
        if flag is not None:
            fields.append(F.col(f"f{ordinal}").alias("flagged"))
        structs.append(F.struct(*fields))
    return _inline(one, structs)
