"""Centroid clustering of vectors with a table of pivot distances.

The distances of every vector to a few fixed pivots are stored once. By the
triangle inequality, the difference of two such distances bounds the distance
between a vector and a centroid from below. In each round the centroid with the
lowest bound is tried first; only centroids whose bound is not above the
distance found there get an exact distance.

Components are whole numbers, so distances, ties and centroids are exact and
the same for every spread of the rows. Tasks hand in one sum for each centroid,
so no cluster, however large, is gathered anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.store import stored
from jobtide.llm.vectors import complete, integers, matrix, products, summed

#: Squared distances of vectors with larger components could leave the range of a long.
LARGEST = 1 << 27
#: Vectors compared at once, which bounds the memory of a worker.
BLOCK = 256


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those taken before it."""
    chosen, nearest = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, pivot_distances(vectors, vectors[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    gaps = vectors[:, None, :] - pivots[None]
    return np.sqrt(np.einsum("ijk,ijk->ij", gaps, gaps))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      centroid_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(centroid, squared distance) of every vector, and how many exact distances that took; ties go to the first."""
    bound = np.abs(to_pivots[:, None, :] - centroid_pivots[None]).max(axis=2)
    first = vectors - centroids[bound.argmin(axis=1)]
    reach = np.sqrt(np.einsum("ij,ij->i", first, first))
    # Roots are rounded; the margin keeps every centroid that may be as near.
    row, column = np.nonzero(bound <= reach[:, None] + 1e-12 * (1 + to_pivots.max(initial=0)))
    gaps = vectors[row] - centroids[column]
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[row, column] = np.einsum("ij,ij->i", gaps, gaps)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best], len(row)


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2, pivots: int = 16, pivot_sample: int = 512) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors around ``count`` centroids: (vec_id, cluster, distance) and (cluster, centroid, inertia).

    ``vectors`` has ``vec_id`` and ``embedding``. Components are taken times
    ``scale`` and rounded down. The first centroids are the vectors whose ids have
    the smallest SHA-256 together with ``seed``; each round assigns every vector to
    the nearest one (squared distance, ties to the smaller number) and moves every
    centroid to the mean of its vectors, rounded down. A centroid without vectors
    stays. Pivots are chosen among ``pivot_sample`` vectors; they decide the work,
    never the result.

    Vectors that are null, have another number of dimensions, or hold null or
    non-finite components are left out; repeated rows count each time; fewer
    vectors than ``count`` give fewer clusters, and none give empty tables.
    Components beyond 2^27 after scaling are an error.
    """
    spark = vectors.sparkSession
    kept = (vectors.filter(complete(F.col("embedding")) & (F.size("embedding") == dimensions))
            .select("vec_id", integers(F.col("embedding"), scale).alias("point")))
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = [r.point for r in kept.orderBy(lot, "vec_id", "point").limit(max(count, pivot_sample)).collect()]
    sample = np.array(drawn, np.int64).reshape(-1, dimensions)
    centroids = sample[:count]
    fixed = spread_pivots(sample, pivots) if len(sample) else sample

    def measure(batches):
        for batch in batches:
            points = matrix(batch, "point")
            if np.abs(points).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} have no exact distances")
            far = np.concatenate([pivot_distances(points[i:i + BLOCK], fixed) for i in range(0, len(points), BLOCK)]
                                 or [np.zeros((0, len(fixed)))])
            offsets = np.arange(0, far.size + 1, len(fixed), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, far.ravel())],
                                             ["vec_id", "point", "to_pivots"])

    table = stored(kept.mapInArrow(measure, "vec_id long, point array<long>, to_pivots array<double>"), "pivot-table")

    def assigned(batches, centres):
        centre_pivots = pivot_distances(centres, fixed)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                points = matrix(part, "point")
                yield part, points, *nearest_centroids(points, matrix(part, "to_pivots"), centres, centre_pivots)[:2]

    for _ in range(rounds):
        def add_up(batches, centres=centroids):
            sums = np.zeros((len(centres), dimensions + 1), np.int64)
            for _, points, best, _ in assigned(batches, centres):
                members = (np.arange(len(centres))[:, None] == best).astype(np.int64)
                sums += products(members, np.column_stack([points, np.ones(len(points), np.int64)]))
            met = np.flatnonzero(sums[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(sums[met].tolist(), pa.list_(pa.int64()))],
                                             ["key", "sums"])

        before, centroids = centroids, centroids.copy()
        totals = summed(table.mapInArrow(add_up, "key long, sums array<long>"), dimensions + 1) if len(before) else {}
        for cluster, (*total, size) in totals.items():
            centroids[cluster] = [int(t) // int(size) for t in total]
        if (before == centroids).all():
            break

    def place(batches):
        for part, _, best, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    members = stored(table.mapInArrow(place, "vec_id long, cluster int, distance long"), "clusters")
    centres = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    spent = members.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    return members, centres.join(spent, "cluster", "left").fillna(0, "inertia")
