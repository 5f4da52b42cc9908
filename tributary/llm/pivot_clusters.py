"""K-means over integer vectors, with a table of pivot distances (LAESA).

The distance of every vector to a few fixed pivots is computed once and stored
beside it.  In each round, the difference between a vector's and a centroid's
distance to a pivot is a lower bound of the distance between the two.  Centroids
are tried in the order of that bound, until it exceeds the best distance found;
only those tried are measured, exactly and in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import materialize

_LIMIT = 1 << 27  # components below it keep squared distances within 64 bits, up to 128 of them
_SLACK = 1e-5  # above the rounding error of a distance between such vectors
_CHUNK = 4096  # vectors compared at a time


@dataclass(frozen=True)
class ClusterRules:
    """``scale`` turns a component x into the integer floor(scale * x); ``seed``
    orders the vectors that the centroids start from."""

    clusters: int = 40
    rounds: int = 5
    size: int = 64
    scale: int = 256
    pivots: int = 6
    seed: int = 2


def _root(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float))


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all ``vectors`` (n, size) to all ``pivots``: (n, pivots)."""
    return np.stack([_root(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def choose_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the ``vectors`` that lie far from each other."""
    chosen = [0]
    nearest = _to_pivots(vectors, vectors[:1])[:, 0]
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _to_pivots(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def nearest_centroids(vectors: np.ndarray, distances: np.ndarray, centroids: np.ndarray,
                      centroid_distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its squared distance.

    ``distances`` and ``centroid_distances`` are those to the pivots.
    """
    bound = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(distances.T, centroid_distances.T):
        np.maximum(bound, np.abs(own[:, None] - theirs), out=bound)
    order = bound.argsort(axis=1, kind="stable")
    cluster = np.full(len(vectors), len(centroids))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    left = np.arange(len(vectors))
    for turn in range(len(centroids)):
        tried = order[left, turn]
        near = bound[left, tried] <= _root(best[left]) + _SLACK
        left, tried = left[near], tried[near]
        if not len(left):
            break
        apart = vectors[left] - centroids[tried]
        square = np.einsum("ij,ij->i", apart, apart)
        closer = (square < best[left]) | ((square == best[left]) & (tried < cluster[left]))
        best[left[closer]], cluster[left[closer]] = square[closer], tried[closer]
    return cluster, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _assign(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    """Splits Arrow batches of the pivot table into chunks with their nearest centroids."""
    centroid_distances = _to_pivots(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(at, _CHUNK)
                vectors = _matrix(part.column("vector"), np.int64)
                yield part, vectors, *nearest_centroids(vectors, _matrix(part.column("distances"), float), centroids, centroid_distances)

    return run


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their vectors; those without any stay."""
    assign = _assign(centroids, pivots)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, cluster, _ in assign(batches):
            counts += np.bincount(cluster, minlength=len(counts))
            np.add.at(totals, cluster, vectors)
        used = counts.nonzero()[0]
        yield pa.RecordBatch.from_pydict({"cluster": used, "n": counts[used], "total": list(totals[used])})

    found = (table.mapInArrow(sums, "cluster long, n long, total array<long>")
             .select("cluster", "n", F.posexplode("total").alias("at", "total"))
             .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    moved = centroids.copy()
    for r in found:  # one number per centroid and component
        moved[r["cluster"], r["at"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(rows: DataFrame, rules: ClusterRules = ClusterRules(), key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """One row per usable vector: key, ``cluster``, ``distance`` (squared, to its
    centroid), ``cluster_inertia`` and ``inertia`` (distances summed over its
    cluster and over all) and ``centroid`` (its components).

    A vector is usable if it has exactly ``rules.size`` components, none of them
    null, infinite, NaN or beyond 2**27 after scaling; other rows are left out.
    Repeated keys are clustered each.  The centroids start from the vectors whose
    ``seed:key`` has the smallest SHA-256; with fewer vectors than clusters
    there are fewer clusters.  Only centroids pass through the driver.
    """
    scaled = F.transform(rows[vector], lambda x: F.floor(F.lit(float(rules.scale)) * x.cast("double")))
    sound = F.forall(rows[vector], lambda x: F.coalesce(F.abs(x.cast("double") * rules.scale) < _LIMIT, F.lit(False)))
    usable = (rows.where((F.size(rows[vector]) == rules.size) & sound)
              .select(rows[key].alias("key"), scaled.cast("array<int>").alias("vector")))
    place = F.sha2(F.concat(F.lit(f"{rules.seed}:"), F.col("key").cast("string")), 256)
    first = usable.orderBy(place.asc_nulls_last(), "vector").limit(rules.clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, rules.size)
    pivots = choose_pivots(centroids, rules.pivots) if len(centroids) else centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = _to_pivots(_matrix(batch.column("vector"), np.int64), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(distances))], ["key", "vector", "distances"])

    kind = usable.schema["key"].dataType.simpleString()
    table = materialize(usable.mapInArrow(measure, f"key {kind}, vector array<int>, distances array<double>"), "pivot-table")
    for _ in range(rules.rounds if first else 0):
        centroids = _moved(table, centroids, pivots)
    assign = _assign(centroids, pivots) if first else iter

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, square in assign(batches):
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(cluster, pa.int32()), pa.array(square)], ["key", "cluster", "distance"])

    labelled = materialize(table.mapInArrow(label, f"key {kind}, cluster int, distance long"), "clusters")
    per_cluster = {r["cluster"]: r["d"] for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    clusters = rows.sparkSession.createDataFrame(
        [(c, d, sum(per_cluster.values()), centroids[c].tolist()) for c, d in per_cluster.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (labelled.join(F.broadcast(clusters), "cluster")  # as many rows as clusters
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def centroid_digest(centroid: str = "centroid") -> Column:
    """SHA-256 of a centroid's components, as decimal integers joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ","), 256)
