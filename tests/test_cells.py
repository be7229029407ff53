"""Boxes of points give the same sums as their points, and most are never opened."""

import numpy as np

from centroidal.operators.cells import Boxes, boxes_of, id_hashes
from centroidal.operators.lloyd import BatchSums, Lloyd


def sums(centroids, ids, xs, boxes=None):
    total, opened = BatchSums(centroids), 0
    if boxes is not None:
        left = total.add_boxes(boxes)
        ids, xs = boxes.points(left)
        opened = len(ids)
    total.add([id_hashes(ids, seed) for seed in (1, 2)], xs)
    return total, opened


def test_boxes_equal_points():
    rng = np.random.default_rng(3)
    # Whole numbers, so that many points are as near to one centroid as to another.
    xs = rng.integers(0, 60, (3, 20_000)).astype(float)
    ids = np.arange(20_000)
    boxes = Boxes.read(boxes_of(ids, xs.T))
    for k in (1, 2, 5, 80):
        centroids = xs[:, :k].T.copy()
        plain, _ = sums(centroids, ids, xs)
        quick, opened = sums(centroids, ids, xs, boxes)
        assert (plain.n == quick.n).all() and (plain.hashes == quick.hashes).all()
        assert np.allclose(plain.sums, quick.sums) and np.allclose(plain.sse, quick.sse)
        assert opened < 12_000 or k == 80


def test_silhouettes_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    xs = np.vstack([rng.normal(0, 1, (20, 2)), rng.normal(6, 1, (15, 2)), [[40.0, 40.0]]])
    points = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(xs)], "row_id long, features array<double>")
    centroids = [[0.0, 0.0], [6.0, 6.0], [40.0, 40.0]]
    engine = Lloyd(points, width=2, shared=True)
    try:
        found = engine.silhouettes({3: centroids, 1: centroids[:1]})
    finally:
        engine.close()
    apart = ((xs[:, None] - xs) ** 2).sum(axis=2)
    cluster = ((xs[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)
    scores = []
    for i, own in enumerate(cluster):
        if (cluster == own).sum() == 1:
            scores.append(0.0)
            continue
        a = apart[i, cluster == own].sum() / ((cluster == own).sum() - 1)
        b = min(apart[i, cluster == j].mean() for j in range(3) if j != own)
        scores.append((b - a) / max(a, b))
    assert np.isclose(found[3], np.mean(scores)) and found[1] == 0.0
