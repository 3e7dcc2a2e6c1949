"""Nearest vectors against brute force; vectors are made up."""

import numpy as np

from ledgerlane.llm.neighbours import nearest


def found_and_true(spark, x):
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = nearest(frame, frame.where("id % 20 = 0"), "id", "vector", 10).collect()
    true = {}
    for q in range(0, len(x), 20):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        true[q] = set(np.argsort(distance, kind="stable")[:10].tolist())
    return found, true


def test_outliers_and_data_off_the_centre_find_ten_neighbours(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(2200, 16)) + 30 * np.eye(16)[0] + draw.integers(0, 5, (2200, 1))
    x[0], x[40] = -500.0, 1e6
    found, true = found_and_true(spark, x)
    assert {q: sum(r.query_id == q for r in found) for q in true} == dict.fromkeys(true, 10)
    hits = sum(r.id in true[r.query_id] for r in found)
    assert hits >= 0.9 * 10 * len(true)
    for r in found:
        assert abs(r.score - np.sqrt(((x[r.query_id] - x[r.id]) ** 2).sum())) <= 1e-9 * (1 + r.score)
