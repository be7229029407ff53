"""How far a centroid set moved in one update, and the stop test.

Two rules: ``nested`` folds the squared moves in cluster order as
``s = sqrt(s + m_i)`` from s = 0, which depends on cluster order and is far
stricter than its tolerance suggests; ``l2`` is the Euclidean norm of all
moves. Both stop when the shift is at most the tolerance (inclusive).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import array_sq_dist

RULES = ("nested", "l2")


def squared_move(old: Sequence[float], new: Sequence[float]) -> float:
    """Squared Euclidean distance, summed in coordinate order."""
    total = 0.0
    for a, b in zip(old, new):
        total += (a - b) * (a - b)
    return total


def nested_shift(moves: Sequence[float]) -> float:
    s = 0.0
    for m in moves:
        s = math.sqrt(s + m)
    return s


def l2_shift(moves: Sequence[float]) -> float:
    total = 0.0
    for m in moves:
        total += m
    return math.sqrt(total)


def shift_of(moves: Sequence[float], rule: str) -> float:
    if rule == "nested":
        return nested_shift(moves)
    if rule == "l2":
        return l2_shift(moves)
    raise ValueError(f"unknown stop rule {rule!r}")


def nested_fold(sorted_moves: F.Column) -> F.Column:
    """Nested shift of an array of moves already in cluster order."""
    return F.aggregate(sorted_moves, F.lit(0.0), lambda s, m: F.sqrt(s + m))


def l2_fold(sorted_moves: F.Column) -> F.Column:
    return F.sqrt(F.aggregate(sorted_moves, F.lit(0.0), lambda s, m: s + m))


def centroid_shift(old: DataFrame, new: DataFrame, rule: str = "nested", tol: float = 0.1,
                   by: Sequence[str] = ()) -> DataFrame:
    """Per cluster: ``sq_move``, and the set's ``shift`` and ``converged``.

    ``old`` and ``new`` hold ``cluster_id, centroid`` (plus the ``by`` keys
    when several sets are compared at once); ids are paired by equality.
    """
    if rule not in RULES:
        raise ValueError(f"unknown stop rule {rule!r}")
    keys = list(by) + ["cluster_id"]
    pairs = old.select(*keys, F.col("centroid").alias("_old")).join(
        new.select(*keys, F.col("centroid").alias("_new")), keys
    )
    moves = pairs.select(*keys, array_sq_dist("_old", "_new").alias("sq_move"))
    # One row per set holding its k moves in cluster order (bounded by k).
    sets = moves.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "sq_move"))).alias("_moves")
    )
    ordered = F.transform("_moves", lambda x: x["sq_move"])
    fold = nested_fold(ordered) if rule == "nested" else l2_fold(ordered)
    out = sets.select(*by, F.explode("_moves").alias("_m"), fold.alias("shift"))
    return out.select(
        *by,
        F.col("_m.cluster_id").alias("cluster_id"),
        F.col("_m.sq_move").alias("sq_move"),
        "shift",
        (F.col("shift") <= F.lit(tol)).alias("converged"),
    )
