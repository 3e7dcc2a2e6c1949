"""Hard negatives against all pairs; vectors are made up."""

import math

import numpy as np

from ledgerlane.llm.hard_negatives import cover_tree, hard_negatives


def all_pairs(rows, scale, positives, negatives):
    """The rule by comparing every anchor with every row."""
    kept = {k: (label, [math.floor(scale * x) for x in v]) for k, v, label in rows}
    found = []
    for a in (k for k in kept if k % 10 == 0):
        score = {k: sum(x * y for x, y in zip(kept[a][1], v, strict=True)) for k, (_, v) in kept.items() if k != a}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if kept[k][0] == kept[a][0]][:positives]:
            near = [k for k in order if kept[k][0] != kept[a][0] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            found += [(a, p, i, k, score[p], score[k]) for i, k in enumerate(near[:negatives], 1)]
    return sorted(found)


def test_every_node_covers_its_members():
    x = np.random.default_rng(1).normal(size=(500, 3))

    def check(node):
        assert np.sqrt(((x[node.members] - x[node.centre]) ** 2).sum(1)).max() <= node.radius + 1e-6
        if node.below:
            assert sorted(np.concatenate([b.members for b in node.below])) == sorted(node.members)
        return 1 + sum(map(check, node.below))

    assert check(cover_tree(x)) > 20


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + draw.normal(0, 0.4, 8)], int(draw.integers(4))) for i in range(600)]
    rows += [(600 + i, [1.0] * 8, i % 2) for i in range(80)] + [(700 + i, [0.0] * 8, i % 2) for i in range(20)]
    rows += [(1000, [5.0] * 8, 9), (1010, [-1.0] * 8, 8)]
    odd = [(2000, None, 1), (2010, [1.0] * 8, None), (2020, [1.0] * 7 + [None], 1), (2030, [float("nan")] * 8, 1), (2040, [1.0], 1), (None, [1.0] * 8, 1), (2050, [1e30] * 8, 1)]
    frame = spark.createDataFrame(rows + odd + rows[:5], "id long, vector array<float>, label int")
    import ledgerlane.llm.hard_negatives as module

    monkeypatch.setattr(module, "TASK_ROWS", 300)
    monkeypatch.setattr(module, "TREE_ROWS", 120)
    monkeypatch.setattr(module, "ANCHORS_PER_TASK", 50)
    found = hard_negatives(frame, frame.where("id % 10 = 0"), "id", "vector", "label", positives=5, negatives=3, scale=256)
    expected = all_pairs(rows, 256, 5, 3)
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == expected
    assert hard_negatives(frame.limit(0), frame, "id", "vector", "label").collect() == []
