"""The centroid index finds what a full search finds, with fewer distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators import assign as assignment
from centroidal.operators.index import CentroidIndex


def full_search(points, centroids):
    best, cluster = np.full(len(points), np.inf), np.zeros(len(points), int)
    for j, c in enumerate(centroids):
        total = np.zeros(len(points))
        for x, y in zip(points.T, c):
            total += (x - y) * (x - y)
        cluster[total < best] = j
        best = np.minimum(best, total)
    return cluster, best


@pytest.mark.parametrize("k,width,step", [(1, 3, 0), (63, 2, 0), (64, 10, 0), (900, 10, 0), (500, 2, 1), (300, 1, 0.5)])
def test_index_equals_a_full_search(k, width, step):
    rng = np.random.default_rng(k)
    middles = rng.uniform(-50, 50, (12, width))
    centroids = middles[rng.integers(0, 12, k)] + rng.normal(0, 1, (k, width))
    points = np.vstack([middles[rng.integers(0, 12, 3000)] + rng.normal(0, 1, (3000, width)), centroids[:20]])
    if step:  # many equal distances and equal centroids
        centroids, points = np.round(centroids / step) * step, np.round(points / step) * step
    index = CentroidIndex(centroids)
    cluster, distance = index.nearest(points.T)
    want = full_search(points, centroids)
    assert (cluster == want[0]).all() and (distance == want[1]).all()
    if k >= 300:
        assert index.computed < len(points) * k / 4


def test_equal_centroids_and_no_points():
    index = CentroidIndex(np.ones((100, 4)))
    assert index.nearest(np.zeros((4, 5)))[0].tolist() == [0] * 5
    assert len(index.nearest(np.zeros((4, 0)))[0]) == 0


def test_assignment_does_not_depend_on_the_way(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = rng.integers(0, 6, (40, 3)).astype(float).tolist()
    points = spark.createDataFrame([(i, rng.integers(0, 6, 3).astype(float).tolist()) for i in range(300)],
                                   "row_id int, features array<double>").repartition(3)
    one = assignment.assign(points, centroids).orderBy("row_id").collect()
    monkeypatch.setattr(assignment, "UNROLL_LIMIT", 10)
    other = assignment.assign(points, centroids)
    assert other.orderBy("row_id").collect() == one
    assert other.filter(F.col("row_id") < 0).count() == 0
