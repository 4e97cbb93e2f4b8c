"""Clustering against plain k-means that computes every distance."""

import hashlib
import math

import numpy as np
import pytest

from taxaflow.llm import centroid_clustering as clustering

ROWS = "vec_id long, embedding array<float>, vector string"


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([v for _, v in kept])
    numbered = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = np.array([v for _, v in numbered[:k]])

    def nearest():
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        own, _ = nearest()
        centroids = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else old
                              for c, old in enumerate(centroids)])
    own, distance = nearest()
    return sorted(((i, int(c), int(d), int(distance[own == c].sum()), int(distance.sum()),
                    hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                   for (i, _), c, d in zip(kept, own, distance)), key=str)


@pytest.mark.parametrize("spread, k", [(0.2, 16), (3.0, 16), (0.02, 5), (0.2, 200)])
def test_clusters_match_plain_k_means(spark, spread, k):
    rng = np.random.default_rng(int(spread * 100))
    centres = rng.normal(0, 0.2, (6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(0, spread, 64)).astype(np.float32).tolist(), "x") for i in range(150)]
    rows += [(500 + i, rows[i][1], None) for i in range(30)] + [(3, rows[9][1], None), (None, rows[4][1], None)]
    rows += [(900, None, None), (901, [], None), (902, [1.0] * 63, None), (903, [None] + [1.0] * 63, None),
             (904, [math.nan] + [1.0] * 63, None), (905, [math.inf] + [0.0] * 63, None), (906, [0.0] * 64, None)]
    found = clustering.cluster(spark.createDataFrame(rows, ROWS), k)
    assert sorted(map(tuple, found.collect()), key=str) == plain_clusters(rows, k, 3)


def test_few_equal_or_no_vectors(spark):
    same = [(i, [0.5] * 64, None) for i in range(4)]
    assert sorted(map(tuple, clustering.cluster(spark.createDataFrame(same, ROWS)).collect())) == plain_clusters(same, 16, 3)
    for rows in ([], [(None, [0.5] * 64, None)]):
        found = clustering.cluster(spark.createDataFrame(rows, ROWS))
        assert found.count() == 0 and found.columns[:3] == ["vec_id", "cluster", "distance"]


def test_bounds_hold_and_save_distances():
    rng = np.random.default_rng(4)
    points = rng.integers(-30, 30, (400, 64)) + 40 * rng.integers(-1, 2, (400, 1))
    centroids = points[:16]
    base = clustering.Base(centroids)
    apexes, above = base.project(points), base.project(centroids)
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    flat = ((apexes[:, None, :-1] - above[None, :, :-1]) ** 2).sum(2)
    height, other = apexes[:, -1:], above[:, -1]
    assert (flat + (height - other) ** 2 <= distances * (1 + 1e-9) + 1e-6).all()
    assert (flat + (height + other) ** 2 >= distances * (1 - 1e-9) - 1e-6).all()
    best, nearest, computed = clustering.nearest(points, apexes, centroids, above)
    assert (best == distances.argmin(1)).all() and (nearest == distances.min(1)).all()
    assert computed < distances.size / 2
