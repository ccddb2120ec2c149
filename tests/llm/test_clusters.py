"""Clustering against plain Lloyd rounds, and the geometry of its bounds."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from kvadrat.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain_rounds(vectors, k, rounds):
    """vec_id to (cluster, distance), and the centroids, by comparing everything with Python numbers."""
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"1:{v}".encode()).hexdigest())
    centroids = [list(vectors[v]) for v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))[::-1]

    for _ in range(rounds):
        groups = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[0], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v) for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("k, rounds", [(5, 3), (16, 3), (1, 2)])
def test_clusters_equal_plain_rounds(spark, k, rounds):
    rng = np.random.default_rng(k)
    middles = rng.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] + rng.normal(size=8) * 0.4).astype(np.float32).tolist(), None, "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], 1, None) for i in range(20)]
    odd = [(900, None, 1, "x"), (901, [1.0] * 7, 1, "x"), (902, [1.0] * 7 + [math.nan], 1, "x"),
           (903, [1.0] * 7 + [None], 1, "x"), (904, [math.inf] + [0.0] * 7, 1, "x"), (905, [], 1, "x")]
    got = clusters.cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), k, rounds, dim=8).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v, _, _ in rows}
    expected, centroids = plain_rounds(whole, k, rounds)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == expected
    for r in got:
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5] * 4, 1, "x"), (1, [0.5] * 4, 1, "x"), (2, [1.5] * 4, 1, "x")]
    got = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=9, dim=4).collect()
    assert sorted(r["vec_id"] for r in got) == [1, 1, 2] and {r["distance"] for r in got} == {0}
    assert clusters.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_point_of_a_sphere_comes_nearer_than_the_bound():
    rng = np.random.default_rng(3)
    for _ in range(50):
        old = rng.normal(size=(4, 3)) * 10
        new, radii = old + rng.normal(size=(4, 3)) * rng.choice([0, 1, 5], size=(4, 1)), rng.random(4) * 12
        bound = clusters.loosening(old, new, radii)
        assert (bound <= np.linalg.norm(new - old, axis=1) + 1e-9).all()
        ways = rng.normal(size=(4000, 3))
        ways /= np.linalg.norm(ways, axis=1, keepdims=True)
        for i in range(4):
            points = old[i] + ways * radii[i] * rng.random((4000, 1)) ** 0.3
            nearer = np.linalg.norm(points[:, None] - old, axis=2) - np.linalg.norm(points[:, None] - new, axis=2)
            assert (nearer.max(axis=0) <= bound[i] + 1e-9).all()


def test_small_moves_scan_few_vectors():
    rng = np.random.default_rng(4)
    middles = rng.integers(-400, 400, (10, 16)).astype(float)
    vectors = np.concatenate([m + rng.integers(-20, 20, (200, 16)) for m in middles])
    before, moved = clusters.scan(vectors, middles), middles + 3
    after, plain = clusters.reassign(vectors, before, middles, moved), clusters.scan(vectors, moved)
    assert (after.cluster == plain.cluster).all() and (after.distance == plain.distance).all()
    assert after.scanned < len(vectors) / 20
