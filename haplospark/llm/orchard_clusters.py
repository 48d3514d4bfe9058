"""Clusters around centroids, with each vector's nearest centroid found by Orchard's search.

Every centroid has a list of the others, nearest first.  A vector walks along the
list of the closest centroid it knows.  As soon as it meets a closer one it goes on
along that one's list, past centroids it has met already.  It stops where the next
centroid is more than twice as far from the current one as the vector is: by the
triangle inequality neither that centroid nor a later one can be as close.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.vectors import TOTAL_COLUMNS, floor_means, integer_vectors, total_rows, unpack
from haplospark.session import stage

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
DIMENSIONS = 64


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties take the smaller number."""
    n, k = len(vectors), len(centroids)
    between = squared_distance(centroids[:, None], centroids[None])
    neighbours = np.argsort(between + np.where(np.eye(k, dtype=bool), -1, 0), axis=1, kind="stable")[:, 1:]
    nearest = np.zeros(n, np.int64)
    distance = squared_distance(vectors, centroids[0])
    met = np.zeros((n, k), bool)
    met[:, 0] = True
    place = np.zeros(n, np.int64)  # along the current centroid's list
    walking = np.arange(n)
    while True:
        walking = walking[place[walking] < k - 1]
        here = nearest[walking]
        ahead = neighbours[here, place[walking]] if k > 1 else here
        near = between[here, ahead] <= 4 * distance[walking]
        walking, here, ahead = walking[near], here[near], ahead[near]
        if not len(walking):
            return nearest, distance
        place[walking] += 1
        new = ~met[walking, ahead]
        compared, candidate = walking[new], ahead[new]
        met[compared, candidate] = True
        apart = squared_distance(vectors[compared], centroids[candidate])
        closer = (apart < distance[compared]) | (apart == distance[compared]) & (candidate < nearest[compared])
        moved = compared[closer]
        nearest[moved], distance[moved], place[moved] = candidate[closer], apart[closer], 0


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    dimensions: int = DIMENSIONS, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of each vector, and the centroids.

    Components become floor(scale * x); see ``integer_vectors`` for the vectors that
    are dropped.  The first centroids are the vectors whose ids have the smallest
    hashes with ``seed``.  Each round moves a centroid to the componentwise
    floor(sum / count) of its vectors, or leaves it where it is if it has none.
    Repeated rows count as often as they occur.  With fewer vectors than clusters
    there are fewer centroids; without any, the result is empty.
    """
    vectors = stage(integer_vectors(table, scale, dimensions, "vec_id"))
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(chance.asc_nulls_last(), "components").limit(clusters).select("components").toArrow()
    centroids = unpack(first.column("components"), dimensions)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unpack(batch.column("components"), dimensions)
            nearest, _ = nearest_centroids(points, centroids)
            sums = np.zeros((len(centroids), dimensions + 1), np.int64)
            np.add.at(sums, nearest, np.column_stack([points, np.ones(len(points), np.int64)]))
            yield total_rows(sums)

    for _ in range(rounds if len(centroids) else 0):
        centroids = floor_means(vectors.mapInArrow(moved, TOTAL_COLUMNS), len(centroids), dimensions, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = nearest_centroids(unpack(batch.column("components"), dimensions), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = table.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.ravel().tolist())).encode()).hexdigest()


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds cluster_inertia and inertia (summed distances, of the cluster and of all) and centroid_sha256."""
    assigned = stage(assigned)
    sums = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    known = assigned.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), centroid_digest(centroids[c])) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(*assigned.columns, *known.columns[1:])
