"""How far the values of features have moved between two populations.

Bins are fitted on the first population and applied to both.  The population
stability index adds up, over the bins, the change of a bin's share times the
logarithm of its ratio: 0 for equal shares, more the further they are apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.operators.sequence import Running, ordered_scan

# The least share that a bin counts with, so that an empty bin has a finite part in the index.
LEAST_SHARE = 0.0001


def quantile_edges(df: DataFrame, columns: list[str], bins: int = 10) -> dict[str, list[float]]:
    """Per column the distinct values at which at least 1, 2, ... of ``bins`` parts of the rows are reached.

    Nulls are left out.  Values are counted before they are put in order, and the
    ordered scan spreads them over all tasks, so no task holds a whole column.
    """
    if not columns:
        return {}
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns])))
    counts = values.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    upto = ordered_scan(counts, ["column"], ["value"], running=[Running("upto", "sum", "n")])
    upto = upto.join(counts.groupBy("column").agg(F.sum("n").alias("total")), "column")
    part = F.explode(F.sequence(F.lit(1), F.lit(bins - 1)))
    # An edge is the value with which a part is reached, and before which it was not.
    edges = upto.select("column", "value", "n", "upto", "total", part.alias("part")).where(
        (F.col("upto") * bins >= F.col("part") * F.col("total"))
        & ((F.col("upto") - F.col("n")) * bins < F.col("part") * F.col("total")))
    found: dict[str, list[float]] = {c: [] for c in columns}
    for r in edges.select("column", "value").distinct().orderBy("column", "value").collect():
        found[r["column"]].append(r["value"])
    return found


def bin_conditions(value: Column, edges: list[float]) -> list[Column]:
    """One condition per bin: up to and with each edge, and above the last."""
    lower = [F.lit(True), *[value > e for e in edges]]
    upper = [*[value <= e for e in edges], F.lit(True)]
    return [value.isNotNull() & a & b for a, b in zip(lower, upper)]


def stability_index(earlier: DataFrame, current: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """``feature``, the rows on both sides, and ``psi``, null where a side is empty; one row per column of ``edges``.

    Both tables are counted in one pass, one count per bin.
    """
    both = (earlier.select(F.lit(True).alias("_earlier"), *[F.col(f"`{c}`") for c in edges])
            .unionByName(current.select(F.lit(False).alias("_earlier"), *[F.col(f"`{c}`") for c in edges])))
    sides = [F.col("_earlier"), ~F.col("_earlier")]
    counts = [F.struct(*[F.array(*[F.count_if(side & inside) for inside in bin_conditions(F.col(f"`{c}`"), cuts)])
                         for side in sides]).alias(f"f{i}") for i, (c, cuts) in enumerate(edges.items())]
    one = both.agg(*[F.count_if(side).alias(name) for side, name in zip(sides, ("train_rows", "current_rows"))], *counts)

    def share(count: Column, rows: str) -> Column:
        return F.greatest(count / F.col(rows), F.lit(LEAST_SHARE))

    def index(i: int) -> Column:
        moved = F.zip_with(f"f{i}.col1", f"f{i}.col2", lambda p, q: (share(q, "current_rows") - share(p, "train_rows"))
                           * F.ln(share(q, "current_rows") / share(p, "train_rows")))
        return F.when((F.col("train_rows") > 0) & (F.col("current_rows") > 0),
                      F.aggregate(moved, F.lit(0.0), lambda total, x: total + x))
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), "train_rows", "current_rows", index(i).alias("psi")) for i, c in enumerate(edges)])))
