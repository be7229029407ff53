"""Checks on stored centroid sets: completeness, integrity and loading.

A run's k is its number of distinct cluster ids at iteration 0. A stored
iteration is complete when, exact repeats counted once, its ids are exactly
0..k-1 on one row each and every centroid has ``width`` non-null finite
elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from centroidal.functions.numbers import is_finite
from centroidal.schema import WIDTH


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with exact repeats removed."""
    return snapshots.dropDuplicates()


def run_k(snapshots: DataFrame) -> DataFrame:
    """``run_id, k``: distinct cluster ids at iteration 0, for runs that have one."""
    return (
        snapshots.filter(F.col("iteration") == 0)
        .groupBy("run_id")
        .agg(F.countDistinct("cluster_id").cast("int").alias("k"))
    )


def _bad_width(width: int) -> F.Column:
    return F.coalesce(F.size("centroid") != width, F.lit(True))


def _bad_values() -> F.Column:
    return F.coalesce(F.exists("centroid", lambda x: ~is_finite(x)), F.lit(True))


def iteration_status(snapshots: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per (run_id, iteration) with what is present and ``complete``.

    Columns: run_id, iteration, k, rows, repeated_rows, missing_ids,
    extra_ids, bad_width, bad_values, stored_at (latest), complete.
    """
    raw_counts = snapshots.groupBy("run_id", "iteration").agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct_snapshots(snapshots)
    per_id = distinct.groupBy("run_id", "iteration", "cluster_id").agg(
        F.count(F.lit(1)).alias("id_rows"),
        F.sum(_bad_width(width).cast("long")).alias("w"),
        F.sum(_bad_values().cast("long")).alias("v"),
        F.max("stored_at").alias("stored_at"),
    )
    ks = run_k(snapshots)
    per_id = per_id.join(ks, "run_id", "left")
    in_range = (F.col("cluster_id") >= 0) & (F.col("cluster_id") < F.col("k"))
    extra = F.when(
        F.col("k").isNull(), F.col("id_rows") > 1
    ).otherwise(~in_range | (F.col("id_rows") > 1))
    status = per_id.groupBy("run_id", "iteration", "k").agg(
        F.sum("id_rows").alias("distinct_rows"),
        F.array_sort(F.collect_set(F.when(in_range, F.col("cluster_id")))).alias("_present"),
        F.array_sort(F.collect_set(F.when(extra, F.col("cluster_id")))).alias("extra_ids"),
        F.sum("w").alias("bad_width"),
        F.sum("v").alias("bad_values"),
        F.max("stored_at").alias("stored_at"),
    )
    expected = F.when(F.col("k") >= 1, F.sequence(F.lit(0), F.col("k") - 1))
    missing = F.coalesce(
        F.array_except(expected, F.col("_present")), F.array().cast("array<int>")
    )
    status = status.join(raw_counts, ["run_id", "iteration"]).select(
        "run_id",
        "iteration",
        "k",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.array_sort(missing).alias("missing_ids"),
        F.col("extra_ids"),
        F.col("bad_width").cast("long"),
        F.col("bad_values").cast("long"),
        "stored_at",
    )
    complete = (
        F.coalesce(F.col("k") >= 1, F.lit(False))
        & (F.size("missing_ids") == 0)
        & (F.size("extra_ids") == 0)
        & (F.col("bad_width") == 0)
        & (F.col("bad_values") == 0)
    )
    return status.withColumn("complete", complete)


def latest_complete(snapshots: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per run: k, highest complete iteration, its latest stored_at, counts."""
    status = iteration_status(snapshots, width)
    best = Window.partitionBy("run_id").orderBy(F.col("complete").desc(), F.col("iteration").desc())
    ranked = status.withColumn("_r", F.row_number().over(best))
    summary = status.groupBy("run_id").agg(
        F.sum(F.col("complete").cast("int")).cast("int").alias("complete_iterations"),
        F.max("iteration").cast("int").alias("last_iteration"),
    )
    top = ranked.filter(F.col("_r") == 1).select(
        "run_id",
        "k",
        F.when(F.col("complete"), F.col("iteration")).alias("iteration"),
        F.when(F.col("complete"), F.col("stored_at")).alias("stored_at"),
    )
    ks = run_k(snapshots)
    return (
        top.drop("k")
        .join(ks, "run_id", "left")
        .join(summary, "run_id")
        .select(
            "run_id",
            F.col("k").cast("int"),
            F.col("iteration").cast("int"),
            "stored_at",
            "complete_iterations",
            "last_iteration",
        )
    )


def complete_iterations(snapshots: DataFrame, width: int = WIDTH) -> DataFrame:
    """``run_id, iteration, k, stored_at`` of every complete stored iteration."""
    return iteration_status(snapshots, width).filter("complete").select(
        "run_id", "iteration", "k", "stored_at"
    )


def default_run(snapshots: DataFrame, width: int = WIDTH) -> str:
    """The run whose latest complete set was stored most recently."""
    row = (
        latest_complete(snapshots, width)
        .filter(F.col("iteration").isNotNull())
        .orderBy(F.col("stored_at").desc(), F.col("run_id"))
        .select("run_id")
        .first()
    )
    if row is None:
        raise ValueError("no run has a complete stored centroid set")
    return row[0]


def run_status(snapshots: DataFrame, run_id: str, width: int = WIDTH) -> dict:
    """``{iteration: status row}`` of one run (one small job)."""
    rows = iteration_status(snapshots.filter(F.col("run_id") == run_id), width).collect()
    return {int(r["iteration"]): r for r in rows}


def resolve_iteration(snapshots: DataFrame, run_id: str, iteration: int | None,
                      width: int = WIDTH, status: dict | None = None) -> int:
    """``iteration`` itself, or the run's latest complete iteration when None."""
    if iteration is not None:
        return int(iteration)
    status = status if status is not None else run_status(snapshots, run_id, width)
    complete = [i for i, r in status.items() if r["complete"]]
    if not complete:
        raise ValueError(f"run {run_id} has no complete stored centroid set")
    return max(complete)


def previous_complete(snapshots: DataFrame, run_id: str, before: int, width: int = WIDTH,
                      status: dict | None = None) -> int:
    """The highest complete iteration of a run below ``before``."""
    status = status if status is not None else run_status(snapshots, run_id, width)
    earlier = [i for i, r in status.items() if r["complete"] and i < before]
    if not earlier:
        raise ValueError(f"run {run_id} has no complete iteration before {before}")
    return max(earlier)


def load_set(snapshots: DataFrame, run_id: str, iteration: int | None = None,
             width: int = WIDTH, status: dict | None = None) -> list[list[float]]:
    """The k centroids of a complete stored set, ordered by cluster id.

    Fails unless the set is complete. Only k rows reach the driver.
    """
    status = status if status is not None else run_status(snapshots, run_id, width)
    it = resolve_iteration(snapshots, run_id, iteration, width, status)
    if it not in status or not status[it]["complete"]:
        raise ValueError(f"stored set {run_id}/{it} is incomplete or malformed")
    got = distinct_snapshots(
        snapshots.filter((F.col("run_id") == run_id) & (F.col("iteration") == it))
    ).select("cluster_id", "centroid").orderBy("cluster_id").collect()
    return [list(r["centroid"]) for r in got]


def load_set_frame(snapshots: DataFrame, run_id: str, iteration: int | None = None,
                   width: int = WIDTH) -> DataFrame:
    """A complete stored set as rows ``cluster_id, centroid, n`` (checked)."""
    status = run_status(snapshots, run_id, width)
    it = resolve_iteration(snapshots, run_id, iteration, width, status)
    load_set(snapshots, run_id, it, width, status)
    return distinct_snapshots(
        snapshots.filter((F.col("run_id") == run_id) & (F.col("iteration") == it))
    ).select("cluster_id", "centroid", "n")
