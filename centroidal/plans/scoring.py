"""Scoring jobs: assign points or landed lines to a stored centroid set.

The set (k rows) is checked complete and becomes literals of one projection,
so points are never shuffled for the assignment; only per-cluster results
are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.operators.assign import assign, assign_two, nearest_columns
from centroidal.operators.snapshots import load_set, resolve_iteration
from centroidal.operators.update import update_centroids
from centroidal.plans.common import point_vectors, resolve_run, snapshots, table, with_line_vector
from centroidal.plans.snapshots import shift_iterations
from centroidal.sources.centroids import centroid_frame


def stored_set(spark: SparkSession, data_dir: str, run_id=None, iteration=None) -> list:
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    return load_set(snaps, run, iteration)


def assign_nearest_centroid(spark: SparkSession, data_dir: str, run_id: str | None = None,
                            iteration: int | None = None) -> DataFrame:
    """Every valid stored point's nearest centroid of a stored set, with the distance."""
    cents = stored_set(spark, data_dir, run_id, iteration)
    return assign(point_vectors(spark, data_dir), cents).select("row_id", "cluster_id", "sq_dist")


def update_centroid_means(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          iteration: int | None = None) -> DataFrame:
    """One update step from a stored set: member counts and new means."""
    cents = stored_set(spark, data_dir, run_id, iteration)
    assigned = assign(point_vectors(spark, data_dir), cents)
    return update_centroids(assigned, cents)


def _all_ids(spark: SparkSession, k: int) -> DataFrame:
    return spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))


def within_cluster_sse(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per cluster of a run's final set: members, sum, mean and max of squared distances."""
    cents = stored_set(spark, data_dir, run_id)
    assigned = assign(point_vectors(spark, data_dir), cents)
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sse"), F.max("sq_dist").alias("max_sq_dist")
    )
    out = _all_ids(spark, len(cents)).join(stats, "cluster_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "cluster_id",
        n.alias("n"),
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
        F.when(n > 0, F.col("sse") / n).alias("mean_sq_dist"),
        F.col("max_sq_dist"),
    )


def farthest_points_per_cluster(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                top: int = 10) -> DataFrame:
    """The ``top`` members farthest from their centroid in every cluster.

    The row-number filter lets Spark keep only ``top`` rows per cluster in
    each partition before the shuffle, so a large cluster never moves whole.
    """
    cents = stored_set(spark, data_dir, run_id)
    assigned = assign(point_vectors(spark, data_dir), cents)
    w = Window.partitionBy("cluster_id").orderBy(F.col("sq_dist").desc(), F.col("row_id").asc())
    return (
        assigned.select("cluster_id", "row_id", "sq_dist")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("cluster_id", F.col("rank").cast("int"), "row_id", "sq_dist")
    )


def assignment_margin(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Nearest and second-nearest centroid of every valid point and the gap."""
    cents = stored_set(spark, data_dir, run_id)
    if len(cents) < 2:
        raise ValueError("the set needs k >= 2")
    two = assign_two(point_vectors(spark, data_dir), cents)
    return two.select(
        "row_id", "nearest_id", "nearest_sq_dist", "second_id", "second_sq_dist",
        (F.col("second_sq_dist") - F.col("nearest_sq_dist")).alias("margin"),
    )


def assignment_changes_between_iterations(spark: SparkSession, data_dir: str,
                                          run_id: str | None = None,
                                          iteration_a: int | None = None,
                                          iteration_b: int | None = None) -> DataFrame:
    """Valid points whose cluster differs between two stored iterations of a run."""
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    a, b = shift_iterations(snaps, run, iteration_a, iteration_b)
    set_a, set_b = load_set(snaps, run, a), load_set(snaps, run, b)
    if len(set_a) != len(set_b):
        raise ValueError("the two sets differ in k")
    points = point_vectors(spark, data_dir)
    from_a = assign(points, set_a).withColumnRenamed("cluster_id", "from_cluster").drop("sq_dist")
    both = assign(from_a, set_b).withColumnRenamed("cluster_id", "to_cluster")
    return both.filter(F.col("from_cluster") != F.col("to_cluster")).select(
        "row_id", "from_cluster", "to_cluster"
    )


def approx_distance_quantiles_per_cluster(spark: SparkSession, data_dir: str,
                                          run_id: str | None = None,
                                          accuracy: int = 10000) -> DataFrame:
    """Per cluster: exact size and approximate median and 90th percentile distance."""
    cents = stored_set(spark, data_dir, run_id)
    assigned = assign(point_vectors(spark, data_dir), cents)
    q = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sq_dist", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("cluster_id", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))


def score_lines(lines: DataFrame, cents) -> DataFrame:
    """Valid landed lines with ``cluster_id`` and ``sq_dist`` (invalid lines dropped)."""
    return assign(with_line_vector(lines), cents)


def score_lines_with_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Every valid landed line's nearest centroid of a run's latest complete set."""
    cents = stored_set(spark, data_dir, run_id)
    lines = table(spark, data_dir, "energy_lines")
    return score_lines(lines, cents).select("file_path", "line_no", "landed_at", "cluster_id", "sq_dist")


def site_cluster_mix(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per site: how its valid lines spread over the clusters, as counts and shares."""
    cents = stored_set(spark, data_dir, run_id)
    scored = score_lines(table(spark, data_dir, "energy_lines"), cents)
    counts = scored.groupBy("site", "cluster_id").agg(F.count(F.lit(1)).alias("lines"))
    site_total = F.sum("lines").over(Window.partitionBy("site"))
    return counts.select("site", "cluster_id", "lines", (F.col("lines") / site_total).alias("share"))
