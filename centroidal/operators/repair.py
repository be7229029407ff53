"""Incomplete points: the nearest centroid over the cells that are there."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_finite
from centroidal.operators.features import cell
from centroidal.schema import FILE_ORDER, VECTOR_ORDER


# Distances that are held at once.
_TOGETHER = 1 << 20


def nearest_over_present(centroids: Sequence[Sequence[float]]) -> Callable[[pd.Series], pd.Series]:
    """A function from vectors, NaN where a cell is missing, to their nearest centroids."""
    sets = np.asarray(centroids, np.float64)

    def search(vectors: pd.Series) -> pd.Series:
        xs = np.array(vectors.to_list(), np.float64).reshape(len(vectors), sets.shape[1])
        out, step = np.zeros(len(xs), np.int32), max(1, _TOGETHER // len(sets))
        for start in range(0, len(xs), step):
            total = np.zeros((len(xs[start:start + step]), len(sets)))
            for x, c in zip(xs[start:start + step].T, sets.T):
                gap = np.where(np.isnan(x)[:, None], 0.0, x[:, None] - c)
                total += gap * gap
            out[start:start + step] = total.argmin(axis=1)
        return pd.Series(out)
    return search


def repair_points(points: DataFrame, centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Grouped points with every missing cell taken from the nearest centroid.

    A cell is missing when it or its group is null, or when it is not finite. Only the
    other cells count towards the distance; ties go to the lowest id. Returns
    ``row_id, row_key, cluster_id``, the ten fields in file order and ``filled``, the
    names of the fields that were missing. A row without any cell has a null
    ``cluster_id`` and null fields.
    """
    here = {c: F.when(is_finite(cell(c)), cell(c)) for c in FILE_ORDER}
    rows = points.select("row_id", "row_key", *[x.alias(c) for c, x in here.items()])
    some = F.coalesce(*[F.col(c) for c in FILE_ORDER]).isNotNull()
    cells = F.array(*[F.coalesce(F.col(c), F.lit(float("nan"))) for c in VECTOR_ORDER])
    cluster = F.pandas_udf(nearest_over_present(centroids), "int")(cells)
    near = rows.withColumn("_near", cluster).withColumn("cluster_id", F.when(some, F.col("_near")))
    values = {c: F.array(*[F.lit(float(v[i])) for v in centroids]) for i, c in enumerate(VECTOR_ORDER)}
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FILE_ORDER])
    return near.select(
        "row_id", "row_key", "cluster_id",
        *[F.coalesce(F.col(c), F.get(values[c], F.col("cluster_id"))).alias(c) for c in FILE_ORDER],
        F.filter(missing, lambda c: c.isNotNull()).alias("filled"))
