"""K-means over integer vectors, with most distances ruled out by a table of pivots.

The distances from every vector to a few fixed pivots are computed and stored
once. In each round the same few distances are computed for the centroids. By
the triangle inequality, a vector is at least as far from a centroid as their
distances to any pivot differ. Only centroids that this leaves in question are
compared in full, in whole numbers, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import materialize

#: One unit of a component becomes so many steps.
STEPS = 256
#: Components beyond this size would not leave room for squared distances in 64 bits.
LARGEST = float(1 << 19)
PIVOTS = 8
#: Vectors compared at once.
BLOCK = 1 << 14


def whole_vectors(vectors: DataFrame, dimensions: int, column: str = "embedding") -> DataFrame:
    """(vec_id, point): vectors of the given length with every component finite, as whole steps.

    Other vectors are left out, and so are those with a component of `LARGEST` or more.
    """
    values = F.col(column).cast("array<double>")
    usable = (F.size(values) == dimensions) & F.forall(values, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform(values, lambda x: F.floor(x * STEPS).cast("int")).alias("point"))


def _squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.einsum("ij,ij->i", gap, gap)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def choose_pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Some of `points` that lie far from each other."""
    chosen = [0]
    far = np.sqrt(_squared(points, points[0]))
    while len(chosen) < min(n, len(points)):
        far[chosen] = -1
        chosen.append(int(far.argmax()))
        far += np.sqrt(_squared(points, points[chosen[-1]]))
    return points[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each point's nearest centroid; of several, the one with the smallest number."""
    of_centroids = np.stack([np.sqrt(_squared(centroids, p)) for p in pivots], axis=1)
    least = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - of_centroids[None, :, p]), out=least)
    # Rounding must not rule out a centroid that is just as near.
    least = np.square(np.maximum(least * (1 - 1e-9) - 1e-6, 0))
    number = least.argmin(axis=1)
    distance = _squared(points, centroids[number])
    for c, centre in enumerate(centroids):
        open_rows = np.flatnonzero((least[:, c] <= distance) & (number != c))
        found = _squared(points[open_rows], centre)
        better = (found < distance[open_rows]) | ((found == distance[open_rows]) & (c < number[open_rows]))
        number[open_rows[better]], distance[open_rows[better]] = c, found[better]
    return number, distance


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    The first centroids are the vectors whose id and `seed` have the smallest
    SHA-256. Each round assigns all vectors to their nearest centroid and moves
    every centroid that has vectors to their mean, rounded down. `distance` is
    squared. With fewer vectors than clusters each starts one. Rows that repeat an
    id are vectors of their own, and equal hashes go by their components; a vector
    without an id never starts a cluster before one with an id.
    """
    points = whole_vectors(vectors, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = points.orderBy(order.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    result = "vec_id long, cluster int, distance long"
    if not start:
        return vectors.sparkSession.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["point"] for r in start], dtype=np.int64)
    pivots = choose_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("point"), np.int64)
            far = np.stack([np.sqrt(_squared(own, p)) for p in pivots], axis=1)
            yield pa.record_batch([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], ["vec_id", "point", "to_pivots"])

    table = materialize(points.mapInArrow(measure, "vec_id long, point array<int>, to_pivots array<double>"), "pivot_table")

    def blocks(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                own = _matrix(part.column("point"), np.int64)
                yield part, own, *nearest(own, _matrix(part.column("to_pivots"), np.float64), centres, pivots)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(centres), np.zeros(len(centres), dtype=np.int64)
            for _, own, number, _ in blocks(batches, centres):
                np.add.at(sums, number, own)
                sizes += np.bincount(number, minlength=len(centres))
            yield pa.record_batch([pa.array(np.arange(len(centres), dtype=np.int32)), pa.array(sizes), pa.array(list(sums), pa.list_(pa.int64()))],
                                  ["cluster", "size", "sums"])

        parts = table.mapInArrow(add_up, "cluster int, size long, sums array<long>").where("size > 0")
        totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dimensions)])
        moved = centroids.copy()
        for row in totals.collect():  # at most one row per cluster
            moved[row["cluster"]] = np.array(row[2:], dtype=np.int64) // row["size"]
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in blocks(batches, centroids):
            yield pa.record_batch([part.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = materialize(table.mapInArrow(assign, result), "clusters")
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    whole = sum(r["cluster_inertia"] for r in sums)
    facts = vectors.sparkSession.createDataFrame([(r["cluster"], r["cluster_inertia"], whole, digests[r["cluster"]]) for r in sums],
                                                 "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
