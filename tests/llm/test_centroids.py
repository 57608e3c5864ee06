"""Centroid clustering against a plain loop over made-up vectors."""

import hashlib
import math
import random

import numpy as np

from scholarlake.llm import centroids as C


def plain_clusters(rows, dims, k, rounds):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(points, key=lambda p: hashlib.sha256(f"1:{p[0]}".encode()).hexdigest())
    centers = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers))

    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(nearest(v)[1], []).append(v)
        centers = [[sum(c) // len(groups[j]) for c in zip(*groups[j])] if j in groups else old for j, old in enumerate(centers)]
    out = [(i, nearest(v)) for i, v in points]
    total = lambda j: sum(d for _, (d, c) in out if j is None or c == j)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, c, d, total(c), total(None), digest[c]) for i, (d, c) in out)


def test_equals_plain_clustering(spark, folder):
    rng = random.Random(3)
    middles = [[rng.uniform(-3, 3) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in middles[i % 5]]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]  # copies
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0] * 5 + [None]), (404, [math.nan] * 6), (405, [math.inf] + [0.0] * 5)]
    vectors = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, cluster long").repartition(4)
    for k in (1, 7, 1000):
        got = C.cluster_vectors(spark, vectors, f"{folder}-{k}", clusters=k, dims=6, pivots=4).collect()
        assert sorted(map(tuple, got)) == plain_clusters(rows, 6, k, 3)
    assert C.cluster_vectors(spark, vectors.limit(0), folder).count() == 0


def test_bounds_leave_out_far_centroids_only():
    rng = np.random.default_rng(5)
    centers = rng.integers(-300, 300, (16, 64))
    x = centers[rng.integers(0, 16, 2000)] + rng.integers(-20, 20, (2000, 64))
    simplex = C.Simplex(centers[:8])
    cluster, distance, compared = C.nearest(x, simplex.apexes(simplex.distances(x)), centers, simplex)
    every = ((x[:, None] - centers) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared < 0.6 * len(x) * 16
