"""Exact stratified train/test split, reproducible and independent of partitioning.

Rows of a class are ordered by a seeded hash of their id, and the first ones
train.  No row has to move for that: counts per hash prefix show in which prefix
the last training row lies, only the rows of that prefix are ranked, and every
row is then compared with the last training row of its class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hexadecimal digits of the prefix: at most 4096 counts per class reach the driver.
PREFIX = 3


def split_quotas(class_sizes: dict, test_tenths: int = 3) -> dict:
    """Test rows per class: t = ceil(test_tenths/10 * n), shared by largest remainder.

    Integer arithmetic, so t is exact (no floating-point rounding of 0.3 n);
    equal remainders favour the smaller label.
    """
    n = sum(class_sizes.values())
    if n == 0:
        return {}
    t = -(-test_tenths * n // 10)
    floors = {c: (size * t) // n for c, size in class_sizes.items()}
    rema = {c: (size * t) % n for c, size in class_sizes.items()}
    left = t - sum(floors.values())
    for c in sorted(class_sizes, key=lambda c: (-rema[c], c))[:left]:
        floors[c] += 1
    return floors


def stratified_split(df: DataFrame, id_col: str, label: str, seed: int = 42,
                     test_tenths: int = 3) -> DataFrame:
    """``df`` with a ``split`` column ('train' or 'test'), exact per-class sizes.

    Within a class, rows are ordered by the lower-case hex MD5 of
    '<seed>:split:<id>', then by id; the first (size - test quota) rows train.
    Rows that share an id are never split up.
    """
    order = F.md5(F.concat(F.lit(f"{seed}:split:"), F.col(id_col)))
    keys = df.select(F.col(label).alias("label"), F.col(id_col).alias("id"), order.alias("hash"),
                     F.substring(order, 1, PREFIX).alias("prefix"))
    counts: dict = {}
    for r in keys.groupBy("label", "prefix").agg(F.count("*").alias("n")).collect():
        counts.setdefault(r["label"], []).append((r["prefix"], r["n"]))
    quotas = split_quotas({c: sum(n for _, n in parts) for c, parts in counts.items()}, test_tenths)
    in_cut, is_last, train = F.lit(False), F.lit(False), F.lit(False)
    for value, parts in counts.items():
        left = sum(n for _, n in parts) - quotas[value]
        for prefix, n in sorted(parts):
            if 0 < left <= n:  # the last training row has this rank within this prefix
                here = F.col("label").eqNullSafe(F.lit(value)) & (F.col("prefix") == prefix)
                in_cut, is_last = in_cut | here, is_last | (here & (F.col("rank") == left))
            left -= n
    by_hash = Window.partitionBy("label").orderBy("hash", "id")
    for r in keys.where(in_cut).withColumn("rank", F.row_number().over(by_hash)).where(is_last).collect():
        before = (order < r["hash"]) | ((order == r["hash"]) & (F.col(id_col) <= F.lit(r["id"])))
        train = train | (F.col(label).eqNullSafe(F.lit(r["label"])) & before)
    return df.withColumn("split", F.when(train, "train").otherwise("test"))
