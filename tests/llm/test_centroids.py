"""Exact clustering against plain k-means on whole numbers."""

import hashlib
import math

import numpy as np

from shockpanel.llm import centroids
from shockpanel.llm.centroids import cluster_vectors, gains


def plain_means(rows: list[tuple], size: int, clusters: int, rounds: int) -> tuple[dict, list]:
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    places = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    measure = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        found = [min((measure(v, p), c) for c, p in enumerate(places)) for _, v in kept]
        for c in range(len(places)) if turn < rounds else ():
            own = [v for (_, v), (_, at) in zip(kept, found) if at == c]
            if own:
                places[c] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((key, c, d) for (key, _), (d, c) in zip(kept, found)), places


def test_clusters_equal_plain_means(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(7, 6))
    rows = [(i, (middles[i % 7] + rng.normal(scale=0.3, size=6)).tolist()) for i in range(600)]
    rows += [(i, rows[3][1]) for i in range(600, 700)] + [(5, rows[5][1]), (5, rows[5][1])]  # a common vector and repeated rows
    odd = [(801, None), (802, []), (803, [1.0] * 5), (804, [1.0] * 5 + [None]), (805, [math.nan] * 6), (806, [math.inf] * 6)]
    table = spark.createDataFrame([(k, v, -1) for k, v in [*rows, *odd]], "vec_id long, embedding array<double>, cluster int")
    for k, rounds in ((5, 3), (12, 4), (1, 2)):
        found, clusters = cluster_vectors(table, size=6, clusters=k, rounds=rounds)
        expected, places = plain_means([*rows, *odd], 6, k, rounds)
        assert sorted(tuple(r) for r in found.collect()) == expected
        own = {r.cluster: r for r in clusters.collect()}
        assert [own[c].centroid for c in range(len(places))] == places
        assert sum(r.members for r in own.values()) == len(expected) and sum(r.inertia for r in own.values()) == sum(d for *_, d in expected)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [2.0, 1e30])], "vec_id long, embedding array<float>")
    found, clusters = cluster_vectors(table, size=2, clusters=4)
    assert {(r.vec_id, r.distance) for r in found.collect()} == {(1, 0), (2, 0)} and clusters.count() == 2
    found, clusters = cluster_vectors(table.limit(0), size=2)
    assert found.count() == 0 and clusters.count() == 0 and found.columns == ["vec_id", "cluster", "distance"]


def test_bound_is_safe_and_below_the_full_way():
    rng = np.random.default_rng(8)
    for _ in range(50):
        old, new = rng.normal(scale=20, size=(2, 4, 5))
        radii = rng.uniform(0, 15, size=4)
        bound = gains(old, new, radii)
        for i in range(4):
            steps = rng.normal(size=(2000, 5))
            inside = old[i] + radii[i] * steps / np.linalg.norm(steps, axis=1)[:, None]
            gained = np.linalg.norm(inside[:, None] - old, axis=2) - np.linalg.norm(inside[:, None] - new, axis=2)
            assert (gained.max(axis=0) <= bound[i] + 1e-9).all()
        assert (bound <= np.linalg.norm(new - old, axis=1) + 1e-9).all() and bound.mean() < 0.9 * np.linalg.norm(new - old, axis=1).mean()


def test_most_vectors_are_not_scanned_again():
    rng = np.random.default_rng(9)
    middles = rng.normal(scale=100, size=(8, 16))
    vectors = np.floor(np.repeat(middles, 200, axis=0) + rng.normal(scale=10, size=(1600, 16))).astype(np.int64)
    old = np.floor(middles + 5).astype(np.int64)
    new = np.floor(middles).astype(np.int64)
    cluster, distance, other = centroids.nearest(vectors, old)
    radii = np.array([np.sqrt(distance[cluster == c].max()) for c in range(8)])
    nearer = gains(old, new, radii)
    np.fill_diagonal(nearer, 0)
    *found, scanned = centroids.assign(vectors, cluster, other, new, nearer.max(axis=1))
    assert (found[0] == centroids.nearest(vectors, new)[0]).all() and scanned.mean() < 0.05
