"""Ordered scans within a key (lag, lead, row number, running aggregates) that
stay balanced when one key holds a large share of the rows.

``Window.partitionBy(key)`` sends every row of a key to one task, so a house
account, a busy host or one of two model names would serialize the job.  Here
rows are range-partitioned on (key, order) instead: the sampled range bounds
cut a hot key into many partitions.  Each task scans its own chunk of a key
with ordinary window functions, and the values that cross a partition edge
(previous row, next row, counts and running totals of earlier chunks) are
patched in from a carry table with at most two rows per partition.

The chunk table is written once to the shared folder (an action), and the
carry table and the result are both read from that copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlab.sources.stage import stage

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
# How the totals of earlier chunks combine into a carried value.
_CARRY = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``agg`` of ``column`` over the earlier rows of the key.

    ``inclusive`` also counts the current row.  ``agg`` is sum, max, min or count.
    """

    name: str
    agg: str
    column: str
    inclusive: bool = True


def _combine(agg: str, local: Column, carry: Column) -> Column:
    if agg in ("sum", "count"):
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)))
    if agg == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def ordered_scan(df: DataFrame, keys: list[str], order: list[Column | str], *,
                 lag: dict[str, str] | None = None, lead: dict[str, str] | None = None,
                 running: list[Running] | None = None, row_number: str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add per-key ordered columns to ``df``; ``order`` must be a total order within a key.

    ``lag``/``lead`` map an output name to the column whose previous/next value
    (within the key) it takes; ``running`` adds running aggregates;
    ``row_number`` numbers rows from 1 within each key.
    """
    lag, lead, running = dict(lag or {}), dict(lead or {}), list(running or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    key_cols = [F.col(k) for k in keys]
    out_cols = df.columns

    # An explicit partition count keeps adaptive execution from re-cutting the ranges.
    ranged = df.repartitionByRange(n, *key_cols, *order_cols).withColumn(
        "_pid", F.spark_partition_id())

    part = Window.partitionBy("_pid").orderBy(*key_cols, *order_cols)
    part_all = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunk = Window.partitionBy("_pid", *keys).orderBy(*order_cols)
    chunk_all = chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    key_struct = F.struct(*key_cols)

    local = (ranged
             .withColumn("_pfirst", F.first(key_struct).over(part_all))
             .withColumn("_plast", F.last(key_struct).over(part_all))
             .withColumn("_rn", F.row_number().over(chunk))
             .withColumn("_cnt", F.count(F.lit(1)).over(chunk_all)))
    for name, c in lag.items():
        local = (local.withColumn(f"_lag_{name}", F.lag(c).over(chunk))
                 .withColumn(f"_last_{name}", F.last(c).over(chunk_all)))
    for name, c in lead.items():
        local = (local.withColumn(f"_lead_{name}", F.lead(c).over(chunk))
                 .withColumn(f"_first_{name}", F.first(c).over(chunk_all)))
    for r in running:
        frame = chunk.rowsBetween(Window.unboundedPreceding, 0 if r.inclusive else -1)
        fn = _AGGS[r.agg]
        local = (local.withColumn(f"_run_{r.name}", fn(r.column).over(frame))
                 .withColumn(f"_tot_{r.name}", fn(r.column).over(chunk_all)))

    # Both branches below read one written copy, so they agree on the partition ids
    # even when the input's row order (and so the sampled range bounds) would vary.
    local = stage(local, "ordered_scan")

    # Chunks that touch a partition edge: the first and last key of each partition.
    edge = (local.filter((F.col("_rn") == 1) & ((key_struct == F.col("_pfirst")) |
                                                (key_struct == F.col("_plast"))))
            .select("_pid", *keys, "_cnt", *[f"_last_{x}" for x in lag],
                    *[f"_first_{x}" for x in lead], *[f"_tot_{r.name}" for r in running]))
    # At most two rows per partition, so windows over it and its broadcast are small.
    along = Window.partitionBy(*keys).orderBy("_pid")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.select(
        "_pid", *keys,
        F.sum("_cnt").over(before).alias("_c_cnt"),
        *[F.lag(f"_last_{x}").over(along).alias(f"_c_lag_{x}") for x in lag],
        *[F.lead(f"_first_{x}").over(along).alias(f"_c_lead_{x}") for x in lead],
        *[_CARRY[r.agg](f"_tot_{r.name}").over(before).alias(f"_c_run_{r.name}")
          for r in running])

    carry = carry.select(F.col("_pid").alias("_cpid"), *[F.col(k).alias(f"_ck_{k}") for k in keys],
                         *[c for c in carry.columns if c.startswith("_c_")])
    on = [F.col("_pid") == F.col("_cpid")] + [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys]
    joined = local.join(F.broadcast(carry), on, "left")

    result = [F.col(c) for c in out_cols]
    if row_number:
        result.append((F.col("_rn") + F.coalesce(F.col("_c_cnt"), F.lit(0))).cast("int")
                      .alias(row_number))
    for name in lag:
        result.append(F.when(F.col("_rn") == 1, F.col(f"_c_lag_{name}"))
                      .otherwise(F.col(f"_lag_{name}")).alias(name))
    for name in lead:
        result.append(F.when(F.col("_rn") == F.col("_cnt"), F.col(f"_c_lead_{name}"))
                      .otherwise(F.col(f"_lead_{name}")).alias(name))
    for r in running:
        result.append(_combine(r.agg, F.col(f"_run_{r.name}"), F.col(f"_c_run_{r.name}"))
                      .alias(r.name))
    return joined.select(*result)
