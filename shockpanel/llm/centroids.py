"""Exact k-means over vectors of whole numbers, without measuring most distances.

Every vector keeps its cluster and a lower bound of its distance to all other centroids. When the
centroids move, the bound is loosened, and only a vector whose own centroid is not nearer than that
is compared with all of them. How much a centroid can have come nearer to any vector of a cluster
follows from plane geometry: the vectors lie in a sphere around their old centroid, and in the plane
through the sphere's centre and the old and new place of the other centroid, the gain is largest on
an arc of the sphere's outline. That is often far less than the way the centroid has moved, and
nothing if it moved away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.components import store

#: Components are held within this range, so that every squared distance of 64 of them fits 64 bits.
LARGEST = 1 << 27
#: Pieces that the outline of a sphere is cut into.
ARCS = 64
#: Share of a distance by which a bound must be clear, far more than rounding can take.
SLACK = 1e-9
STATE = "vector array<int>, cluster int, was int, distance long, other double"


def whole_vectors(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``_id`` and ``vector``, floor(scale * x) of each component, for all complete, finite vectors."""
    complete = F.expr(f"size(`{vector}`) = {size} AND forall(`{vector}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    scaled = F.expr(f"transform(`{vector}`, x -> cast(greatest(least(floor({scale} * double(x)), {LARGEST}), -{LARGEST}) AS int))")
    return vectors.where(complete).select(F.col(key).alias("_id"), scaled.alias("vector"))


def gains(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster (rows), how much nearer each moved centroid (columns) can be to any of its vectors.

    The vectors of cluster ``i`` lie within ``radii[i]`` of ``old[i]``.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    moves = new - old
    way = np.sqrt((moves**2).sum(axis=1))
    axis = moves / np.where(way > 0, way, 1)[:, None]
    from_middle = old[:, None, :] - ((old + new) / 2)[None, :, :]
    along = (from_middle * axis[None]).sum(axis=2)
    aside = np.sqrt(np.maximum((from_middle**2).sum(axis=2) - along**2, 0))
    # The gain grows along the way and shrinks aside of it, so each arc is bounded by its best corner.
    angles = np.linspace(0, np.pi / 2, ARCS + 1)
    along = along[..., None] + radii[:, None, None] * np.cos(angles[:-1])
    aside = np.maximum(aside[..., None] - radii[:, None, None] * np.sin(angles[1:]), 0)
    half = way[None, :, None] / 2
    gained = np.hypot(along + half, aside) - np.hypot(along - half, aside)
    return np.clip(gained.max(axis=2), 0, way[None, :])


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors - centroids) ** 2).sum(axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, its squared distance, and the distance of the next one."""
    every = np.stack([squared(vectors, c) for c in centroids], axis=1)
    cluster = every.argmin(axis=1)
    distance = every[np.arange(len(every)), cluster]
    every[np.arange(len(every)), cluster] = np.iinfo(np.int64).max
    return cluster, distance, np.sqrt(every.min(axis=1).astype(np.float64)) if len(centroids) > 1 else np.full(len(every), np.inf)


def assign(vectors: np.ndarray, cluster: np.ndarray, other: np.ndarray, centroids: np.ndarray, loosened: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Clusters, squared distances and bounds under moved centroids, and which vectors had to be scanned."""
    distance = squared(vectors, centroids[cluster])
    own, bound = np.sqrt(distance.astype(np.float64)), other - loosened[cluster]
    unclear = ~(own + SLACK * (own + other) < bound)
    cluster, bound = cluster.copy(), bound.copy()
    if unclear.any():
        cluster[unclear], distance[unclear], bound[unclear] = nearest(vectors[unclear], centroids)
    return cluster, distance, bound, unclear


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _assigned(centroids: np.ndarray, loosened: np.ndarray | None):
    """A round over all vectors; ``loosened`` is missing in the first one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), centroids.shape[1])
            if loosened is None:
                was = np.full(len(vectors), -1, np.int32)
                cluster, distance, other = nearest(vectors, centroids)
            else:
                was = batch.column(2).to_numpy()
                cluster, distance, other, _ = assign(vectors, was, batch.column(3).to_numpy(), centroids, loosened)
            columns = [*batch.columns[:2], pa.array(cluster, pa.int32()), pa.array(was, pa.int32()), pa.array(distance), pa.array(other)]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "vector", "cluster", "was", "distance", "other"])

    return run


def _moved_sums(clusters: int, size: int):
    """What each batch adds to the component sums of the clusters that its vectors joined or left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, size), np.int64)
        for batch in batches:
            vectors, joined, left = _matrix(batch.column(0), size), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for c in range(clusters):
                total[c] += vectors[joined == c].sum(axis=0) - vectors[left == c].sum(axis=0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "total"])

    return run


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Clusters of vectors: one table with a row per vector, one with a row per centroid.

    Vectors with exactly ``size`` components, none of them null or infinite, are turned into whole
    numbers, floor(``scale`` * x) within ±``LARGEST``; others are left out. The first centroids are the
    vectors with the smallest SHA-256 of "``seed``:key". Each round assigns all vectors to the nearest
    centroid (the smaller number among equals) and moves every centroid to the mean of its vectors,
    rounded down; a centroid without vectors stays. At the end all vectors are assigned once more.

    Returns the key with ``cluster`` and ``distance`` (squared), and ``cluster``, ``centroid``, ``members``
    and ``inertia`` (the distances summed). With fewer vectors than ``clusters`` there are fewer
    centroids; repeated rows count as often as they occur; an empty table gives two empty ones.
    """
    spark = vectors.sparkSession
    kept = store(whole_vectors(vectors, key, vector, size, scale))
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), size)
    if not first:
        return kept.select(F.col("_id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), spark.createDataFrame([], "cluster int, centroid array<long>, members long, inertia long")

    schema = f"_id {kept.schema['_id'].dataType.simpleString()}, {STATE}"
    state = store(kept.mapInArrow(_assigned(centroids, None), schema))
    sums = np.zeros(centroids.size, np.int64)
    for _ in range(rounds):
        moved = state.where("cluster <> was").select("vector", "cluster", "was").mapInArrow(_moved_sums(len(centroids), size), "place long, total long")
        for r in moved.groupBy("place").agg(F.sum("total").alias("total")).collect():  # one row for each component of a centroid
            sums[r.place] += r.total
        members, radii = np.zeros(len(centroids), np.int64), np.zeros(len(centroids))
        for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far")).collect():
            members[r.cluster], radii[r.cluster] = r.n, np.sqrt(float(r.far)) * (1 + SLACK)
        means = sums.reshape(centroids.shape) // np.maximum(members, 1)[:, None]
        moved_to = np.where(members[:, None] > 0, means, centroids)
        nearer = gains(centroids, moved_to, radii)
        np.fill_diagonal(nearer, 0)
        centroids = moved_to
        state = store(state.select("_id", "vector", "cluster", "other").mapInArrow(_assigned(centroids, nearer.max(axis=1)), schema))

    totals = {r.cluster: r for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia")).collect()}
    rows = [(c, place.tolist(), totals[c].n if c in totals else 0, totals[c].inertia if c in totals else 0) for c, place in enumerate(centroids)]
    return state.select(F.col("_id").alias(key), "cluster", "distance"), spark.createDataFrame(rows, "cluster int, centroid array<long>, members long, inertia long")
