"""Clusters against the plain rule in whole numbers; vectors are made up."""

import hashlib
import math

import numpy as np

from ledgerlane.llm.centroids import cluster, nearest_centroid, sequency_order, transform


def plain_clusters(rows, count, rounds, scale, seed):
    """Rows of key, cluster and distance, and the centroids, by the definition alone."""
    kept = [(k, [math.floor(scale * x) for x in v]) for k, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, i) in zip(kept, near, strict=True) if i == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(k, i, d) for (k, _), (d, i) in zip(kept, assign(), strict=True)], centroids


def test_the_transform_keeps_distances():
    x = np.random.default_rng(1).integers(-9, 9, (6, 16))
    y = transform(x)
    assert (((y[0] - y[1]) ** 2).sum() == 16 * ((x[0] - x[1]) ** 2).sum()) and (transform(y) == 16 * x).all()
    assert sequency_order(8)[0] == 0 and sorted(sequency_order(8)) == list(range(8))


def test_the_nearest_centroid_is_exact_with_ties_and_large_numbers():
    draw = np.random.default_rng(2)
    for high in (3, 1000, 1 << 26):
        x, c = draw.integers(-high, high, (300, 16)), draw.integers(-high, high, (5, 16))
        c[3] = c[1]
        near, distance = nearest_centroid(transform(x), transform(c), step=4)
        whole = ((x[:, None].astype(object) - c[None].astype(object)) ** 2).sum(2)
        assert near.tolist() == whole.argmin(1).tolist() and distance.tolist() == whole.min(1).tolist()


def test_clusters_equal_the_definition(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(i % 5, 0.7, 16)]) for i in range(400)] + [(7, [1.0] * 16), (7, [1.0] * 16)]
    odd = [(900, None), (901, [1.0] * 15), (902, [float("nan")] * 16), (903, [1.0] * 15 + [None]), (904, [float("inf")] * 16), (905, [1e30] * 16)]
    frame = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "id long, vector array<float>, cluster string").repartition(5)
    found = cluster(frame, "id", "vector", 4, size=16, rounds=10, scale=64, seed="3").collect()
    expected, centroids = plain_clusters(rows, 4, 10, 64, "3")
    assert sorted((r.id, r.cluster, r.distance) for r in found) == sorted(expected)
    inertia = [sum(d for _, i, d in expected if i == c) for c in range(4)]
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_rows_or_none(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (None, [3.0, 5.0])], "id long, vector array<double>")
    found = cluster(frame, "id", "vector", 8, size=2, scale=1).collect()
    assert sorted((r.cluster, r.id, r.distance) for r in found) == [(0, 1, 0), (1, None, 0)]
    assert cluster(frame.limit(0), "id", "vector", 8, size=2).collect() == []
