"""Jobs on stored centroid sets: completeness, integrity, shifts and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import normalize_zero
from centroidal.functions.vectors import array_sq_dist
from centroidal.operators.assign import assign
from centroidal.operators.shift import centroid_shift, l2_fold, nested_fold
from centroidal.operators.snapshots import (
    complete_iterations, distinct_snapshots, iteration_status, latest_complete, load_set,
    load_set_frame, previous_complete, resolve_iteration,
)
from centroidal.plans.common import output_path, resolve_run, snapshots
from centroidal.schema import VECTOR_ORDER
from centroidal.sources.centroids import read_centroid_table as scan_centroids
from centroidal.sources.centroids import write_centroid_table as store_centroids


def latest_complete_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: k, the highest complete stored iteration and when it was stored."""
    return latest_complete(snapshots(spark, data_dir))


def snapshot_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored iterations that are incomplete or malformed, with what is wrong."""
    status = iteration_status(snapshots(spark, data_dir))
    return status.filter(~F.col("complete")).select(
        "run_id", "iteration", "rows", "repeated_rows", "missing_ids", "extra_ids",
        "bad_width", "bad_values",
    )


def duplicate_seed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose seed set (iteration 0) holds two or more equal centroids."""
    seeds = distinct_snapshots(snapshots(spark, data_dir).filter(F.col("iteration") == 0))
    seeds = seeds.filter(~F.exists("centroid", lambda x: x.isNull()))
    keyed = seeds.withColumn("_key", F.transform("centroid", normalize_zero))
    groups = keyed.groupBy("run_id", "_key").agg(
        F.array_sort(F.collect_set("cluster_id")).alias("cluster_ids")
    )
    return groups.filter(F.size("cluster_ids") >= 2).select(
        "run_id", "cluster_ids", F.col("_key").alias("centroid")
    )


def snapshot_shift_history(spark: SparkSession, data_dir: str, tol: float = 0.1) -> DataFrame:
    """Nested and Euclidean shift between consecutive complete stored iterations."""
    snaps = snapshots(spark, data_dir)
    complete = complete_iterations(snaps).select("run_id", "iteration")
    rows = distinct_snapshots(snaps).join(complete, ["run_id", "iteration"], "left_semi").select(
        "run_id", "iteration", "cluster_id", "centroid"
    )
    old = rows.select(
        "run_id", (F.col("iteration") + 1).alias("iteration"), "cluster_id",
        F.col("centroid").alias("_old"),
    )
    moves = rows.join(old, ["run_id", "iteration", "cluster_id"]).select(
        "run_id", "iteration", "cluster_id", array_sq_dist("_old", "centroid").alias("sq_move")
    )
    sets = moves.groupBy("run_id", "iteration").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("cluster_id", "sq_move"))), lambda m: m["sq_move"]
        ).alias("_moves")
    )
    out = sets.select(
        "run_id",
        F.col("iteration").cast("int"),
        nested_fold(F.col("_moves")).alias("shift_nested"),
        l2_fold(F.col("_moves")).alias("shift_l2"),
    )
    return out.withColumn("converged_nested", F.col("shift_nested") <= tol).withColumn(
        "converged_l2", F.col("shift_l2") <= tol
    )


def read_centroid_table(spark: SparkSession, data_dir: str, run_id: str | None = None,
                        iteration: int | None = None) -> DataFrame:
    """One stored set, checked complete: ``cluster_id, centroid``."""
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    return load_set_frame(snaps, run, iteration).select("cluster_id", "centroid")


def write_centroid_table(spark: SparkSession, data_dir: str, run_id: str | None = None,
                         output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Store a run's latest complete set as a whole and read it back."""
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    path = output_path(spark, output, "centroids")
    store_centroids(load_set_frame(snaps, run), path, mode)
    return scan_centroids(spark, path)


def centroids_long_form(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """A run's final centroids as one row per cluster and named field."""
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    names = F.array(*[F.lit(c) for c in VECTOR_ORDER])
    return load_set_frame(snaps, run).select(
        "cluster_id", F.posexplode("centroid").alias("dim", "value")
    ).select(
        "cluster_id", F.col("dim").cast("int"), F.element_at(names, F.col("dim") + 1).alias("column"),
        "value",
    )


def centroid_separation(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Squared distance between every pair of centroids of a run's final set."""
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    cents = load_set(snaps, run)
    k = len(cents)
    one = spark.range(1).select(
        F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in cents]).alias("_c")
    )
    ids = F.sequence(F.lit(0), F.lit(k - 1))
    pairs = one.select("_c", F.explode(ids).alias("id_a")).select(
        "_c", "id_a", F.explode(ids).alias("id_b")
    ).filter(F.col("id_b") > F.col("id_a"))
    return pairs.select(
        F.col("id_a").cast("int"),
        F.col("id_b").cast("int"),
        array_sq_dist(F.element_at("_c", F.col("id_a") + 1), F.element_at("_c", F.col("id_b") + 1)).alias("sq_dist"),
    )


def second_run(snaps: DataFrame, first: str) -> str:
    """The run other than ``first`` whose complete set was stored last, or ``first``."""
    row = (
        latest_complete(snaps).filter(F.col("iteration").isNotNull() & (F.col("run_id") != first))
        .orderBy(F.col("stored_at").desc(), F.col("run_id")).select("run_id").first()
    )
    return row[0] if row else first


def compare_runs_centroids(spark: SparkSession, data_dir: str, run_a: str | None = None,
                           run_b: str | None = None) -> DataFrame:
    """For each final centroid of run A, the nearest final centroid of run B."""
    snaps = snapshots(spark, data_dir)
    a = resolve_run(snaps, run_a)
    b = run_b if run_b is not None else second_run(snaps, a)
    set_b = load_set(snaps, b)
    rows_a = load_set_frame(snaps, a).select("cluster_id", F.col("centroid").alias("features"))
    matched = assign(rows_a.withColumnRenamed("cluster_id", "_id"), set_b)
    return matched.select(
        F.col("_id").cast("int").alias("cluster_id"), F.col("cluster_id").alias("match_id"), "sq_dist"
    )


def shift_iterations(snaps: DataFrame, run: str, iteration_a, iteration_b) -> tuple[int, int]:
    """Defaults: B the latest complete iteration, A the complete one before it."""
    b = resolve_iteration(snaps, run, iteration_b)
    a = iteration_a if iteration_a is not None else previous_complete(snaps, run, b)
    return int(a), int(b)


def _shift(spark, data_dir, rule, run_id, iteration_a, iteration_b, tol) -> DataFrame:
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    a, b = shift_iterations(snaps, run, iteration_a, iteration_b)
    old, new = load_set_frame(snaps, run, a), load_set_frame(snaps, run, b)
    if old.count() != new.count():
        raise ValueError("the two sets differ in k")
    return centroid_shift(old, new, rule=rule, tol=tol)


def centroid_shift_nested(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          iteration_a: int | None = None, iteration_b: int | None = None,
                          tol: float = 0.1) -> DataFrame:
    """Stop test between two stored sets with the nested square-root shift."""
    return _shift(spark, data_dir, "nested", run_id, iteration_a, iteration_b, tol)


def centroid_shift_l2(spark: SparkSession, data_dir: str, run_id: str | None = None,
                      iteration_a: int | None = None, iteration_b: int | None = None,
                      tol: float = 0.1) -> DataFrame:
    """Stop test between two stored sets with the Euclidean norm of all moves."""
    return _shift(spark, data_dir, "l2", run_id, iteration_a, iteration_b, tol)
