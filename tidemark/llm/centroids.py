"""Centroid clustering with the threshold algorithm, in exact integer arithmetic.

For every dimension the centroids are kept in a sorted list.  A vector walks all
lists outward from its own values, so each step meets the centroids that are
next nearest in some dimension, and their exact distances are taken at once.  A
centroid not met yet is at least as far away in every dimension as the frontier
is.  Once the sum of the squared frontier distances exceeds the best exact
distance, no other centroid can be nearer or tie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.stages import write_once

_ROWS = 2048
# Up to this size of a component, squared distances over thousands of dimensions fit 64 bits.
LARGEST = 1 << 24


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each of ``points``; ties go to the smaller number."""
    n, k = len(points), len(centroids)
    dims = np.arange(points.shape[1])
    order = np.argsort(centroids, axis=0, kind="stable")
    listed = np.take_along_axis(centroids, order, axis=0)
    # The next places to look at, upward and downward, in each list.
    up = np.stack([np.searchsorted(listed[:, d], points[:, d]) for d in dims], axis=1)
    down = up - 1
    best, who = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    met = np.zeros((n, k), dtype=bool)
    open_ = np.arange(n)
    while len(open_):
        x, above, below = points[open_], up[open_], down[open_]
        rise = listed[np.minimum(above, k - 1), dims] - x
        fall = x - listed[np.maximum(below, 0), dims]
        rising = (below < 0) | ((above < k) & (rise <= fall))
        frontier = np.where(rising, rise, fall)
        now = np.zeros((len(open_), k), dtype=bool)
        now[np.arange(len(open_))[:, None], order[np.where(rising, above, below), dims]] = True
        now &= ~met[open_]
        met[open_] |= now
        for c in np.flatnonzero(now.any(axis=0)):
            rows = open_[now[:, c]]
            away = ((points[rows] - centroids[c]) ** 2).sum(axis=1)
            wins = (away < best[rows]) | ((away == best[rows]) & (c < who[rows]))
            best[rows[wins]], who[rows[wins]] = away[wins], c
        up[open_], down[open_] = above + rising, below - ~rising
        open_ = open_[~met[open_].all(axis=1) & ((frontier**2).sum(axis=1) <= best[open_])]
    return who, best


def _scaled(batches: Iterator[pa.RecordBatch], dims: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer vectors of the usable rows, some thousand at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            vectors = part["vector"]
            fits = np.asarray(pc.equal(pc.list_value_length(vectors), dims).fill_null(False))
            part = part.filter(pa.array(fits))
            flat = np.array(part["vector"].flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
            values = np.floor(scale * flat.reshape(-1, dims))
            kept = (np.abs(values) <= LARGEST).all(axis=1)
            if kept.any():
                yield part["id"].filter(pa.array(kept)), values[kept].astype(np.int64)


def _first(vectors: DataFrame, k: int, dims: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors with the least keyed hash of their id."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _scaled(batches, dims, scale):
            # Only the first of each part can be among the first of all.
            keys = [hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i in ids.to_pylist()]
            rows = sorted((key, v.tolist()) for key, v in zip(keys, values))[:k]
            yield pa.RecordBatch.from_pydict({"key": [r[0] for r in rows], "point": pa.array([r[1] for r in rows], pa.list_(pa.int64()))})

    rows = vectors.mapInArrow(usable, "key string, point array<bigint>").orderBy("key", "point").limit(k).collect()
    return np.array([r.point for r in rows], dtype=np.int64).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray, dims: int, scale: int) -> np.ndarray:
    """Each centroid at the floor of the mean of its vectors; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, values in _scaled(batches, dims, scale):
            who, _ = nearest_centroids(values, centroids)
            np.add.at(total, who, values)
            count += np.bincount(who, minlength=len(centroids))
        some = np.flatnonzero(count)
        at = np.repeat(some, dims)
        columns = [at, np.tile(np.arange(dims), len(some)), total[some].ravel(), np.repeat(count[some], dims)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "dim", "total", "n"])

    moved = centroids.copy()
    parts = vectors.mapInArrow(sums, "cluster long, dim long, total long, n long").groupBy("cluster", "dim")
    for r in parts.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[r.cluster, r.dim] = int(r.total) // r.n
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 16, dims: int = 64, scale: int = 64, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, list[list[int]]]:
    """``id, cluster, distance`` of every usable vector, and the centroids.

    ``vectors`` has ``id`` and ``vector``.  Components become the integers
    ``floor(scale * x)``.  Vectors that are NULL, have another number of
    components, or hold one that is NULL, not finite or beyond ``LARGEST`` once
    scaled, take no part.  With fewer than ``k`` usable vectors each of them is
    a centroid; with none the result is empty.  Repeated rows count each.

    The centroids, ``k`` times ``dims`` numbers, are all that meets on the driver.
    """
    vectors = vectors.select("id", "vector")
    centroids = _first(vectors, k, dims, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, dims, scale)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _scaled(batches, dims, scale):
            who, away = nearest_centroids(values, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(who, pa.int32()), pa.array(away)], ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"id {kind}, cluster int, distance long"), centroids.tolist()


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every vector, with a checksum of its centroid."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    assigned, centroids = cluster_vectors(vectors)
    assigned = write_once(assigned, "assigned")
    # One row for each cluster.
    found = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    rows = [(c, inertia, sum(found.values()), digest(c)) for c, inertia in found.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
