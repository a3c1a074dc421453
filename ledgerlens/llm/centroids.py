"""Centroid clustering in whole numbers, with a search that skips far centroids.

Components become floor(scale x component), so every distance and every new centroid is
exact and doesn't depend on how the rows are dealt. A round finds each vector's nearest
centroid and moves every centroid to the floor of its vectors' mean.

The search sorts the centroids by the mean of their components and goes outward from the
vector's own mean. With S the sum of n components and V the root of n x (sum of squares) - S^2,

    n x distance >= (S - S')^2 + (V - V')^2.

The first part grows on the way out, so it ends the search; both together skip single
centroids. What is left is measured exactly.

Vectors stay where they are. A round sends one row of sums for each centroid and task, and
only the centroids pass through the driver.

Defined results: vectors that are NULL, have another number of components, hold NULL or
non-finite components, or exceed ``REACH`` after scaling (their distances may not fit 64 bits)
take no part. Equally near centroids rank by number. Repeated rows count as often as they
occur; only one of equal ids starts as a centroid. Fewer vectors than ``k`` give fewer
centroids, an empty table no rows. Centroids that lose all vectors stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.topk_search import whole_numbers

REACH = 1 << 25


def _shape(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum S, spread V and the rounding error that V may have."""
    total = vectors.sum(1).astype(np.float64)
    squares = vectors.shape[1] * (vectors.astype(np.float64) ** 2).sum(1)
    return total, np.sqrt(np.maximum(squares - total ** 2, 0)), np.sqrt(squares) * 2.0 ** -24


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each vector."""
    dims, k = vectors.shape[1], len(centroids)
    total, spread, error = _shape(vectors)
    mark_total, mark_spread, mark_error = _shape(centroids)
    order = np.argsort(mark_total, kind="stable")
    # A wall at both ends, so that a search that has seen one side goes on with the other.
    line = np.concatenate([[-np.inf], mark_total[order], [np.inf]])
    right = np.searchsorted(mark_total[order], total) + 1
    left = right - 1
    best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), k)
    active = np.arange(len(vectors))
    while len(active):
        below, above = total[active] - line[left[active]], line[right[active]] - total[active]
        up, gap = above < below, np.minimum(above, below) ** 2
        bound = dims * best[active].astype(np.float64) * (1 + 1e-12)
        open_ = (gap * (1 - 1e-12) <= bound) & np.isfinite(gap)
        active, up, gap, bound = active[open_], up[open_], gap[open_], bound[open_]
        mark = order[np.where(up, right[active], left[active]) - 1]
        right[active[up]] += 1
        left[active[~up]] -= 1
        apart = np.abs(spread[active] - mark_spread[mark]) - error[active] - mark_error[mark]
        near = gap * (1 - 1e-12) + np.maximum(apart, 0) ** 2 <= bound
        rows, mark = active[near], mark[near]
        distance = ((vectors[rows] - centroids[mark]) ** 2).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (mark < number[rows]))
        best[rows[closer]], number[rows[closer]] = distance[closer], mark[closer]
    return number, best


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            matrix = _matrix(batch, dims)
            number, _ = nearest(matrix, centroids)
            for own in np.unique(number):
                sums[own] += matrix[number == own].sum(0)
            counts += np.bincount(number, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used], pa.int64()),
            "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))})

    parts = vectors.select("v").mapInArrow(run, "cluster int, n long, sums array<long>")
    whole = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.get("sums", F.lit(i))) for i in range(dims)]).alias("sums"))
    moved = centroids.copy()
    for row in whole.collect():  # one row for each centroid
        moved[row.cluster] = np.array(row.sums, np.int64) // row.n
    return moved


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, key: str = "vec_id",
            vector: str = "embedding", dims: int = 64, scale: int = 1024) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid`` of each vector.

    The first centroids are the ``k`` vectors whose "seed:id" has the least SHA-256.
    """
    numbers = whole_numbers(F.col(vector), scale)
    usable = (F.size(vector) == dims) & F.forall(numbers, lambda x: F.abs(x) <= REACH)
    kept = stored(vectors.where(usable).select(F.col(key).cast("long").alias("id"), numbers.cast("array<int>").alias("v"))
                  .where("id is not null"), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.groupBy("id").agg(F.min("v").alias("v")).orderBy(draw).limit(k).collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(first) else 0):
        moved = _moved(kept, centroids)
        if (moved == centroids).all():  # later rounds would repeat this one
            break
        centroids = moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_matrix(batch, dims), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                ["id", "cluster", "distance"])

    found = stored(kept.mapInArrow(run, "id long, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in
               found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row for each centroid
    marks = found.sparkSession.createDataFrame(
        [(number, own, sum(inertia.values()), centroids[number].tolist()) for number, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (found.join(F.broadcast(marks), "cluster")  # at most k rows
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
