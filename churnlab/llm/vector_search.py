"""Exact top-k search by inner product with vector-approximation files.

Vectors are dealt into blocks.  Each block keeps a coarse cell per component and
how far each vector lies from the middle of its cells.  A query first scans the
cells, which bound every score from both sides, and then reads exact vectors,
highest bound first, until no other vector of the block can reach its best k.
The best k of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows in a block of vectors or queries, about.
BLOCK = 2048
# Cells per component.
CELLS = 64
# Exact vectors read between two looks at the bounds.
STEP = 64
SCALE = 64


class CellFile:
    """A block of integer vectors with their approximation, in ascending order of id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: int = CELLS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.exact = vectors[order]
        low = self.vectors.min(axis=0)
        width = np.maximum((self.vectors.max(axis=0) - low) / cells, 1e-9)
        cell = np.minimum((self.vectors - low) // width, cells - 1)
        self.middle = low + (cell + 0.5) * width
        self.apart = np.sqrt(((self.vectors - self.middle) ** 2).sum(axis=1)) * (1 + 1e-9)

    def search(self, own_id: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best ``k`` rows of each query besides its own id: query position, row id, score."""
        if float(np.abs(queries).max(initial=0)) * np.abs(self.vectors).max() * queries.shape[1] >= 2.0 ** 53:
            return self._search_long(own_id, queries, k)
        wanted = queries.astype(np.float64)
        near = wanted @ self.middle.T
        slack = np.sqrt((wanted ** 2).sum(axis=1))[:, None] * self.apart + 1e-6 * (1 + np.abs(near))
        out = []
        for q in range(len(wanted)):
            high = near[q] + slack[q]
            other = self.ids != own_id[q]
            low = np.where(other, near[q] - slack[q], -np.inf)
            # At least k rows reach this score, so rows that cannot are out.
            floor = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            rows = np.flatnonzero(other & (high >= floor))
            rows = rows[np.argsort(-high[rows], kind="stable")]
            scores, read = np.zeros(0), 0
            while read < len(rows):
                part = rows[read:read + STEP]
                if len(scores) >= k and np.partition(scores, -k)[-k] > high[part[0]]:
                    break
                scores = np.concatenate([scores, self.vectors[part] @ wanted[q]])
                read += len(part)
            best = np.lexsort((self.ids[rows[:read]], -scores))[:k]
            out.append((np.full(len(best), q), self.ids[rows[best]], scores[best].astype(np.int64)))
        return tuple(np.concatenate(part) for part in zip(*out))

    def _search_long(self, own_id: np.ndarray, queries: np.ndarray, k: int):
        """The same for components too large for exact floating-point sums."""
        out = []
        exact = self.exact.astype(object)
        for q in range(len(queries)):
            rows = np.flatnonzero(self.ids != own_id[q])
            scores = exact[rows] @ queries[q].astype(object)
            best = sorted(range(len(rows)), key=lambda i: (-scores[i], self.ids[rows[i]]))[:k]
            cut = [int(min(max(scores[i], -2 ** 63), 2 ** 63 - 1)) for i in best]
            out.append((np.full(len(best), q), self.ids[rows[best]], np.array(cut, np.int64)))
        return tuple(np.concatenate(part) for part in zip(*out))


def _matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    column = table.column("vector").combine_chunks()
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), out


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: every component scaled and rounded down, as long.

    Rows without id or vector, and vectors with a null or non-finite component,
    are left out.  Of rows that share an id the smallest vector counts.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("vector")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows, ties to the smaller id.

    Every block of queries meets every block of vectors once; shorter vectors
    count as padded with zeros.  Returns query_id, rank (from 1), vec_id, score.
    """
    seen = vectors.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("queries"),
                       F.max(F.size("vector")).alias("dimensions")).first()
    blocks, query_blocks = -(-seen["n"] // block) or 1, -(-seen["queries"] // block) or 1
    dimensions = max(seen["dimensions"] or 0, 1)
    part = F.xxhash64("vec_id")
    rows = (vectors.withColumn("block", F.pmod(part, F.lit(blocks)).cast("int"))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (vectors.where(is_query).withColumn("query_block", F.pmod(part, F.lit(query_blocks)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(wanted: pa.Table, own: pa.Table) -> pa.Table:
        if not wanted.num_rows or not own.num_rows:
            found = (np.zeros(0, np.int64),) * 3
        else:
            query_id, query = _matrix(wanted, dimensions)
            at, ids, scores = CellFile(*_matrix(own, dimensions)).search(query_id, query, k)
            found = query_id[at], ids, scores
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    found = (queries.groupBy("query_block", "block").cogroup(rows.groupBy("query_block", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20."""
    vectors = integer_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
