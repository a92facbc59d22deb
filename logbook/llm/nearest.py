"""Exact nearest neighbours of many query vectors by a block matrix join.

Vectors are laid out in blocks.  Products of whole blocks of 8-bit numbers give every distance up to a
known rounding error.  Only pairs that may still be among the nearest are computed again in double
precision, and heaps keep the best.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbook.llm.shared import saved

QUERY_BLOCK, SHARE, TILE = 1024, 16384, 2048


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, the scale of each row, and how far each rounded row lies from its original."""
    scale = np.maximum(np.abs(x).max(axis=1), 1e-300) / 127
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((small * scale[:, None] - x) ** 2).sum(axis=1)) * (1 + 1e-9)


def distance_bounds(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible distance of every pair of rows of two quantised blocks.

    The products run in 32-bit floating point, which holds sums of 8-bit products exactly up to 1040
    components; longer rows are multiplied in parts.  The true distance differs from that of the rounded
    rows by at most the sum of both rounding errors.
    """
    (x, sx, ex), (y, sy, ey) = a, b
    dot = np.zeros((len(x), len(y)))
    for i in range(0, x.shape[1], 1024):
        dot += x[:, i : i + 1024].astype(np.float32) @ y[:, i : i + 1024].astype(np.float32).T
    norms = np.add.outer(*((m.astype(np.float64) ** 2).sum(axis=1) * s**2 for m, s in ((x, sx), (y, sy))))
    square = norms - 2 * dot * sx[:, None] * sy
    error = ex[:, None] + ey
    return np.sqrt(np.maximum(square - 1e-13 * norms, 0)) - error, np.sqrt(np.maximum(square, 0) + 1e-13 * norms) + error


class NearestHeaps:
    """The k nearest candidates of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.small = quantised(vectors)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.bound = np.full(len(ids), np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Takes in a tile of candidates."""
        low, high = distance_bounds(self.small, quantised(vectors))
        own = self.ids[:, None] == ids
        low[own] = high[own] = np.inf
        if len(ids) >= self.k:
            self.bound = np.minimum(self.bound, np.partition(high, self.k - 1, axis=1)[:, self.k - 1])
        q, c = np.nonzero((low <= self.bound[:, None]) & ~own)
        exact = np.empty(len(q))
        for i in range(0, len(q), 50_000):
            part = slice(i, i + 50_000)
            exact[part] = np.sqrt(((self.vectors[q[part]] - vectors[c[part]]) ** 2).sum(axis=1))
        order = np.lexsort((ids[c], exact, q))
        q, c, exact = q[order], c[order], exact[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < self.k
        for i, distance, other in zip(q[best].tolist(), exact[best].tolist(), ids[c[best]].tolist(), strict=True):
            entry, heap = (-distance, -other), self.heaps[i]
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.bound[i] = min(self.bound[i], -heap[0][0])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance in double precision.

    Both tables have vec_id and embedding (an array of numbers, all of one length); other columns are
    not read.  A query is never its own neighbour, that is no row with its vec_id.  Rows with a null
    vec_id and vectors that are null, empty, zero or not finite take no part.  Repeated rows of
    ``vectors`` are each a candidate; a vec_id repeated among the queries is searched once, with the
    smallest of its vectors.  With fewer candidates than ``k`` all are returned.

    Queries are dealt into blocks and vectors into shares of fixed size.  Each task compares one block
    with one share, so its memory doesn't grow with the data, and returns k rows a query at most.
    Columns: query_id, rank (from 1), vec_id and score (the distance).
    """

    def clean(df: DataFrame) -> DataFrame:
        fine = df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        return fine.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    def dealt(df: DataFrame, size: int, own: str, other: str, others: int) -> DataFrame:
        """Rows with the number of their own group, once for each group of the other side."""
        group = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(size)).cast("int").alias(own)
        return df.select(group, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), "vec_id", "embedding")

    chosen = saved(clean(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "nearest-queries")
    rows = clean(vectors)
    blocks, shares = max(1, -(-chosen.count() // QUERY_BLOCK)), max(1, -(-rows.count() // SHARE))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        heaps = NearestHeaps(left.column("vec_id").to_numpy(), _matrix(left.column("embedding")), k)
        ids, matrix = right.column("vec_id").to_numpy(), _matrix(right.column("embedding"))
        for i in range(0, len(ids), TILE):
            heaps.add(ids[i : i + TILE], matrix[i : i + TILE])
        found = [(q, -other, -distance) for q, heap in zip(heaps.ids.tolist(), heaps.heaps, strict=True) for distance, other in heap]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema) if found else schema.empty_table()

    left = dealt(chosen, blocks, "block", "share", shares).groupBy("block", "share")
    right = dealt(rows, shares, "share", "block", blocks).groupBy("block", "share")
    found = left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
