"""Clustering with heaps of bounds, against a plain loop over all vectors."""

import hashlib

import numpy as np

from gavel.llm.clusters import Heaps, cluster_vectors, reassign, squared_distances

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string"


def plain(rows, clusters, rounds, seed=3):
    points = np.floor(np.array([v for _, v in rows]) * 1024).astype(int)
    order = sorted(range(len(rows)), key=lambda k: hashlib.sha256(f"{seed}:{rows[k][0]}".encode()).hexdigest())
    centroids = points[order[:clusters]]

    def assign():
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        own = assign()[0]
        centroids = np.array([points[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    own, distance = assign()
    return centroids.tolist(), sorted((i, int(k), int(d)) for (i, _), k, d in zip(rows, own, distance))


def test_equals_plain_clustering(spark):
    random = np.random.default_rng(1)
    rows = [(i, (random.normal(size=4) + 3 * (i % 3)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(50)]  # Copies tie everywhere.
    odd = [(900, None), (901, [1.0] * 3), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [1e300] * 4), (905, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows + odd], SCHEMA).repartition(3)
    found = cluster_vectors(table, size=4, clusters=5, rounds=6)
    centroids, expected = plain(rows, 5, 6)
    assert found.centroids == centroids
    assert sorted(map(tuple, found.assigned.collect())) == expected


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 0.0], 0, ""), (2, [5.0, 5.0], 0, "")], SCHEMA)
    found = cluster_vectors(two, size=2, rounds=2)
    assert len(found.centroids) == 2 and [r["distance"] for r in found.assigned.collect()] == [0, 0]
    none = cluster_vectors(two.limit(0), size=2)
    assert none.centroids == [] and none.assigned.columns == ["id", "cluster", "distance"] and none.assigned.count() == 0


def test_only_expired_bounds_are_compared_again():
    points = np.array([[0], [10], [90], [100]])
    centroids, heaps = np.array([[0], [100]]), Heaps.new(4, 2)
    reassign(points, heaps, centroids, np.zeros(2))
    # Gaps are 100, 80, 80 and 100; the centroids drift by 85 in all.
    popped, _ = heaps.pop(np.array([85.0, 85.0, 0.0]))
    assert sorted(popped) == [1, 2]


def test_distances_of_large_components_are_exact():
    far = (1 << 27) - 1
    assert squared_distances(np.array([[far] * 64]), np.array([[-far] * 64]))[0, 0] == 64 * (2 * far) ** 2
