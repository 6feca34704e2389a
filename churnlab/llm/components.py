"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.sources.stage import stage


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the least node around it: the larger ones, or the smaller and itself."""
    ways = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        ways = ways.where("b < a")
    least = ways.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    linked = ways.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for all nodes with an edge ``a``-``b`` but the least ones.

    Every round turns neighbourhoods into stars around smaller nodes, until all
    components are stars.  Rounds are kept as tables, so none is repeated.
    """
    edges = stage(edges.where("a != b").select("a", "b"), "edges")
    before = None
    while True:
        edges = stage(_to_least(_to_least(edges, larger=True), larger=False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
