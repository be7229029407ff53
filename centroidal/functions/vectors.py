"""Vector arithmetic as built-in column expressions (whole-stage codegen friendly).

Vectors are carried either as ``ARRAY<DOUBLE>`` or, inside the fit, as one
double column per coordinate. Distances are squared Euclidean, summed in
vector order; ties between centroids go to the lowest cluster id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_finite


def sq_dist(xs: Sequence[Column], cs: Sequence[Column | float]) -> Column:
    """Squared Euclidean distance, summed left to right in vector order."""
    total = None
    for x, c in zip(xs, cs):
        c_col = c if isinstance(c, Column) else F.lit(float(c))
        diff = x - c_col
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest(dists: Sequence[Column]) -> tuple[Column, Column]:
    """(cluster_id, sq_dist) of the smallest distance; ties to the lowest id.

    Null distances (padding for runs with fewer centroids) never win.
    """
    best = dists[0] if len(dists) == 1 else F.least(*dists)
    cid = None
    for j, d in enumerate(dists):
        cid = F.when(d == best, F.lit(j)) if cid is None else cid.when(d == best, F.lit(j))
    return cid.cast("int"), best


def second_nearest(dists: Sequence[Column], first_id: Column) -> tuple[Column, Column]:
    """(cluster_id, sq_dist) of the best centroid other than ``first_id``."""
    masked = [F.when(first_id != F.lit(j), d) for j, d in enumerate(dists)]
    return nearest(masked)


def element_columns(features: Column | str, width: int) -> list[Column]:
    """The coordinates of an array column as separate expressions."""
    arr = F.col(features) if isinstance(features, str) else features
    return [F.get(arr, i) for i in range(width)]


def all_finite(arr: Column | str, width: int) -> Column:
    """True when the array has ``width`` elements, all non-null and finite."""
    a = F.col(arr) if isinstance(arr, str) else arr
    ok = F.coalesce(F.size(a) == width, F.lit(False))
    for x in element_columns(a, width):
        ok = ok & is_finite(x)
    return ok


def array_sq_dist(a: Column | str, b: Column | str) -> Column:
    """Squared distance between two array columns of equal width (in order)."""
    a_col = F.col(a) if isinstance(a, str) else a
    b_col = F.col(b) if isinstance(b, str) else b
    return F.aggregate(
        F.zip_with(a_col, b_col, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda s, v: s + v,
    )
