"""Nearest-centroid assignment against a set held on the driver (k rows).

The centroids become literals of one projection, so points are never
shuffled and the distance arithmetic stays in generated code. Sets that are too
large for that are searched through an index, which skips most distances.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import element_columns, nearest, second_nearest, sq_dist
from centroidal.operators.index import CentroidIndex

# Coordinates of a centroid set that generated code can hold.
UNROLL_LIMIT = 200


def _check(centroids: Sequence[Sequence[float]]) -> int:
    if not centroids:
        raise ValueError("empty centroid set")
    width = len(centroids[0])
    if any(len(c) != width for c in centroids):
        raise ValueError("centroids differ in width")
    return width


def distance_columns(features: str, centroids: Sequence[Sequence[float]]) -> list[F.Column]:
    """Squared distance of the point to each centroid, as expressions."""
    width = _check(centroids)
    xs = element_columns(features, width)
    return [sq_dist(xs, c) for c in centroids]


def nearest_columns(features: str, centroids) -> tuple[F.Column, F.Column]:
    """(cluster_id, sq_dist) expressions of the nearest centroid."""
    width = _check(centroids)
    if len(centroids) * width <= UNROLL_LIMIT:
        return nearest(distance_columns(features, centroids))

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = CentroidIndex(centroids)
        for batch in batches:
            xs = np.array(batch.to_list(), np.float64).reshape(len(batch), width).T
            cluster, distance = index.nearest(np.ascontiguousarray(xs))
            yield pd.DataFrame({"cluster_id": cluster, "sq_dist": distance})

    best = F.pandas_udf(search, "cluster_id int, sq_dist double")(features)
    return best["cluster_id"], best["sq_dist"]


def assign(points: DataFrame, centroids, features: str = "features") -> DataFrame:
    """Points plus ``cluster_id`` and ``sq_dist`` of their nearest centroid."""
    width = _check(centroids)
    if len(centroids) * width > UNROLL_LIMIT:
        cid, d = nearest_columns(features, centroids)
        return points.withColumn("cluster_id", cid).withColumn("sq_dist", d)
    names = [f"_d{j}" for j in range(len(centroids))]
    with_d = points.select("*", *[c.alias(n) for c, n in zip(distance_columns(features, centroids), names)])
    cid, d = nearest([F.col(n) for n in names])
    return with_d.withColumn("cluster_id", cid).withColumn("sq_dist", d).drop(*names)


def assign_two(points: DataFrame, centroids, features: str = "features") -> DataFrame:
    """Points plus the nearest and second-nearest centroid and their distances."""
    if len(centroids) < 2:
        raise ValueError("need at least two centroids")
    names = [f"_d{j}" for j in range(len(centroids))]
    with_d = points.select("*", *[c.alias(n) for c, n in zip(distance_columns(features, centroids), names)])
    dists = [F.col(n) for n in names]
    first_id, first_d = nearest(dists)
    with_first = with_d.withColumn("nearest_id", first_id).withColumn("nearest_sq_dist", first_d)
    second_id, second_d = second_nearest(dists, F.col("nearest_id"))
    return (
        with_first.withColumn("second_id", second_id)
        .withColumn("second_sq_dist", second_d)
        .drop(*names)
    )
