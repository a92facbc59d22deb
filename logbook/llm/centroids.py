"""k-means clustering over zone maps: vectors lie in blocks along a Hilbert curve, each with its bounding box.

A block's box shows which centroids can be the nearest of any vector in it, so most are ruled out for the
whole block at once.  All numbers are whole, so results are exact and don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbook.llm.shared import saved

BLOCK, CURVE_BITS = 256, 4
BLOCKS = "ids array<long>, vectors array<long>, low array<long>, high array<long>"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of points on the Hilbert curve through a cube of 2^bits cells a side, as rows of bytes.

    Works on all points at once, one bit and one axis at a time: cells are reflected and turned so that
    neighbours on the curve are neighbours in the cube.
    """
    x = points.T.astype(np.int64)
    masks = [1 << b for b in range(bits - 1, 0, -1)]
    for high in masks:
        low = high - 1
        for axis in x:
            swapped = np.where(axis & high, 0, (x[0] ^ axis) & low)
            flipped = np.where(axis & high, low, swapped)
            x[0] ^= flipped
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for high in masks:
        turn ^= np.where(x[-1] & high, high - 1, 0)
    x ^= turn
    planes = np.stack([x >> b & 1 for b in range(bits - 1, -1, -1)])
    return np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a point of the box, ties included."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def assigned(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a block and its squared distance; ties go to the smaller number."""
    near = candidates(low, high, centroids)
    reach = int(max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()))
    # Sums of whole numbers are exact in double precision up to 2^53; beyond that, whole numbers are slower.
    kind = np.float64 if len(low) * (2 * reach) ** 2 < 2**53 else np.int64
    x, c = vectors.astype(kind), centroids[near].astype(kind)
    square = (x**2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c**2).sum(axis=1)
    best = square.argmin(axis=1)
    return near[best], square[np.arange(len(x)), best].astype(np.int64)


def _blocks(rows: DataFrame, length: int) -> DataFrame:
    """Blocks of up to 256 vectors that lie close together, each with the least and greatest of every component."""
    edges = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    least, greatest = edges[0] or 0, edges[1] or 0
    # Up to here the squared distance of any two vectors fits in 64 bits.
    if length * (greatest - least) ** 2 >= 2**62 or max(-least, greatest) >= 2**28:
        raise ValueError(f"components reach from {least} to {greatest}, too far apart for whole-number distances")
    step = max(1, -(-(greatest - least + 1) // (1 << CURVE_BITS)))

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_rows(batch.column("vector"), length) - least) // step
            keys = [k.tobytes() for k in hilbert_keys(cells, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vec_id", "vector", "key"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)]
            matrices = [_rows(p.column("vector"), length) for p in parts]
            columns = [
                [p.column("vec_id") for p in parts],
                [m.ravel() for m in matrices],
                [m.min(axis=0) for m in matrices],
                [m.max(axis=0) for m in matrices],
            ]
            yield pa.RecordBatch.from_arrays([pa.array([pa.array(v) for v in c], pa.list_(pa.int64())) for c in columns], ["ids", "vectors", "low", "high"])

    keyed = rows.mapInArrow(with_keys, "vec_id long, vector array<long>, key binary")
    # The second key parts equal vectors, so that one which is very common doesn't end in a single task.
    along = keyed.repartitionByRange("key", F.xxhash64("vec_id")).sortWithinPartitions("key").select("vec_id", "vector")
    return saved(along.mapInArrow(blocks, BLOCKS), "vector-blocks")


def _each(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        low, high = (_rows(batch.column(c), length) for c in ("low", "high"))
        for i in range(batch.num_rows):
            vectors = batch.column("vectors")[i].values.to_numpy().reshape(-1, length)
            yield batch.column("ids")[i].values, vectors, low[i], high[i]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the mean, rounded down, of the vectors nearest to them; those without vectors stay."""
    k, length = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, length + 1), np.int64)
        for _, vectors, low, high in _each(batches, length):
            cluster, _ = assigned(vectors, low, high, centroids)
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                total[c] += np.append(own.sum(axis=0), len(own))
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, place, total[cluster, place])], ["cluster", "place", "total"])

    found = blocks.select("ids", "vectors", "low", "high").mapInArrow(sums, "cluster long, place long, total long")
    total = [[0] * (length + 1) for _ in range(k)]
    for c, place, value in found.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        total[c][place] = int(value)
    return np.array([[s // t[-1] for s in t[:-1]] if t[-1] else old for t, old in zip(total, centroids.tolist(), strict=True)], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, length: int = 64, scale: int = 64) -> DataFrame:
    """Clusters ``vectors`` (vec_id, embedding) around ``k`` centroids by squared Euclidean distance.

    Embeddings of exactly ``length`` components, none null or not finite, take part, each component x as
    the whole number floor(``scale`` * x); other rows are left out and other columns not read.  Repeated
    rows count each time.  The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256, a null vec_id last.  With fewer vectors than ``k`` each is a centroid; without any, the result
    is empty.  Components so large that distances would not fit in 64 bits raise a ValueError.

    Only the k centroids and their sums reach the driver.
    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the
    cluster and over all) and centroid, the cluster's last centroid.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where((F.size("embedding") == length) & fine).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    kept = saved(rows, "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.vector for r in kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()], np.int64).reshape(-1, length)
    blocks = _blocks(kept, length)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own, low, high in _each(batches, length):
            cluster, distance = assigned(own, low, high, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = saved(blocks.mapInArrow(nearest, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    clusters = found.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
