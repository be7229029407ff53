"""End-to-end jobs: the whole clustering program and its restartable pieces."""

from __future__ import annotations

import datetime as dt
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.operators.features import valid_points
from centroidal.operators.lloyd import Lloyd, RunSpec, fit
from centroidal.operators.parsing import classify_lines, number_lines
from centroidal.operators.shift import shift_of, squared_move
from centroidal.operators.snapshots import (
    complete_iterations, distinct_snapshots, iteration_status, load_set, load_set_frame,
)
from centroidal.operators.seeding import first_k_per_group
from centroidal.plans.common import fit_frame, output_path, point_vectors, snapshots, table, with_line_vector
from centroidal.plans.fits import grouped_frame
from centroidal.schema import FILE_ORDER, SNAPSHOT_SCHEMA, VECTOR_ORDER
from centroidal.session import path_status
from centroidal.sources.centroids import append_snapshot, centroid_frame, write_centroid_table
from centroidal.sources.lines import numbered_file_lines, read_text_lines
from centroidal.sources.points import read_point_table as scan_points
from centroidal.sources.points import write_point_table as store_points

STOP_RULES = ["nested", "l2"]
SEED_ORDERS = ["row_key", "row_id"]

# Fit requests that share their passes over the lines.
REQUESTS_AT_ONCE = 200


def validated_requests(requests: DataFrame) -> DataFrame:
    """Fit requests with defaults filled, spelling normalised and a validity reason."""
    def spelled(name: str, default: str):
        return F.coalesce(F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")), F.lit(default))

    rule, order = spelled("stop_rule", "nested"), spelled("seed_order", "row_key")
    max_iter = F.coalesce(F.col("max_iter"), F.lit(100)).cast("int")
    tol = F.coalesce(F.col("tol"), F.lit(0.1)).cast("double")
    reason = (
        F.when(F.col("k").isNull(), F.lit("k_missing"))
        .when(F.col("k") < 1, F.lit("k_below_1"))
        .when(max_iter < 1, F.lit("max_iter_below_1"))
        .when(tol < 0, F.lit("tol_negative"))
        .when(~rule.isin(STOP_RULES), F.lit("bad_stop_rule"))
        .when(~order.isin(SEED_ORDERS), F.lit("bad_seed_order"))
    )
    return requests.select(
        "run_id",
        F.col("k").cast("int").alias("k"),
        max_iter.alias("max_iter"),
        tol.alias("tol"),
        rule.alias("stop_rule"),
        order.alias("seed_order"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "site",
    )


def validate_fit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fit request with defaults filled, normalised and flagged valid or not."""
    return validated_requests(table(spark, data_dir, "fit_runs")).drop("site")


def cluster_lines(numbered: DataFrame, k: int, output: str, mode: str = "errorifexists", **fit_args) -> DataFrame:
    """From numbered lines to stored points and final centroids.

    Invalid lines go to ``output/quarantine``, valid ones to the grouped point table
    ``output/points``; the stored points are fitted and the final set is stored in
    ``output/centroids``. Further arguments go to the fit.
    """
    spark = numbered.sparkSession
    classified = classify_lines(numbered).persist()
    try:
        store_points(classified.filter(F.col("reason").isNull()).select("row_id", "row_key", *FILE_ORDER),
                     f"{output}/points", mode)
        classified.filter(F.col("reason").isNotNull()).select(
            "row_id", "file_path", "line_no", "value", "reason").write.mode(mode).parquet(f"{output}/quarantine")
    finally:
        classified.unpersist()
    points = valid_points(scan_points(spark, f"{output}/points"))
    result = fit(points, k, **fit_args)
    write_centroid_table(centroid_frame(spark, result.centroids, result.sizes), f"{output}/centroids", mode)
    return fit_frame(spark, result)


def cluster_energy_file(spark: SparkSession, data_dir: str, k: int = 4, output: str | None = None,
                        mode: str = "errorifexists", tol: float = 0.1, max_iter: int = 100) -> DataFrame:
    """The whole program: landed lines to a stored point table and final centroids.

    Lines are numbered in file order; see :func:`cluster_lines` for what is stored.
    """
    numbered = number_lines(table(spark, data_dir, "energy_lines"))
    return cluster_lines(numbered, k, output_path(spark, output, "cluster-file"), mode, tol=tol, max_iter=max_iter)


def cluster_text_files(spark: SparkSession, data_dir: str, k: int = 4, output: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """The whole program on raw text files that landed as one row each.

    All kinds of line end give the same result; see :func:`cluster_lines` for what is
    stored.
    """
    numbered = numbered_file_lines(table(spark, data_dir, "energy_text_files"))
    return cluster_lines(numbered, k, output_path(spark, output, "cluster-text"), mode)


def cluster_landed_folder(spark: SparkSession, path: str, k: int, output: str,
                          mode: str = "errorifexists", **fit_args) -> DataFrame:
    """The whole program on a file or folder of tab-separated text files."""
    return cluster_lines(read_text_lines(spark, path), k, output, mode, **fit_args)


def _start_set(snaps: DataFrame, run_id: str) -> list:
    """A run's stored seed set, checked: ids 0..k-1 once each, finite, ten wide."""
    status = iteration_status(snaps.filter(F.col("run_id") == run_id)).filter(
        F.col("iteration") == 0).first()
    if status is None or not status["complete"]:
        raise ValueError(f"run {run_id} has no valid seed set")
    return load_set(snaps, run_id, 0)


def default_seeded_run(snaps: DataFrame) -> str:
    """The first run id, in order, whose stored seed set is valid."""
    row = complete_iterations(snaps).filter(F.col("iteration") == 0).agg(F.min("run_id")).first()
    if row is None or row[0] is None:
        raise ValueError("no run has a valid stored seed set")
    return row[0]


def iterate_from_snapshot(spark: SparkSession, data_dir: str, run_id: str | None = None,
                          output: str | None = None, mode: str = "errorifexists",
                          tol: float = 0.1, max_iter: int = 100) -> DataFrame:
    """Refine a run's stored seed set over the point table; store the final set."""
    snaps = snapshots(spark, data_dir)
    run = run_id if run_id is not None else default_seeded_run(snaps)
    seeds = _start_set(snaps, run)
    result = fit(point_vectors(spark, data_dir), len(seeds), init=seeds, tol=tol, max_iter=max_iter)
    write_centroid_table(centroid_frame(spark, result.centroids, result.sizes),
                         output_path(spark, output, "centroids"), mode)
    return fit_frame(spark, result)


def run_parameters(spark: SparkSession, data_dir: str, run_id: str) -> tuple[float, int, str]:
    """(tol, max_iter, rule) of a run's request, or the defaults without one."""
    row = validated_requests(table(spark, data_dir, "fit_runs")).filter(F.col("run_id") == run_id).first()
    if row is None:
        return 0.1, 100, "nested"
    rule = row["stop_rule"] if row["stop_rule"] in STOP_RULES else "nested"
    return float(row["tol"]), int(row["max_iter"]), rule


def default_stopped_run(spark: SparkSession, data_dir: str, snaps: DataFrame) -> str:
    """The most recently submitted stopped run that has a complete stored set.

    If there is none, the most recent run of any status that has one.
    """
    runs = table(spark, data_dir, "fit_runs")
    has_set = complete_iterations(snaps).select("run_id").distinct()
    row = runs.join(has_set, "run_id", "left_semi").orderBy(
        F.col("status") != "stopped", F.col("submitted_at").desc(), "run_id").select("run_id").first()
    if row is None:
        raise ValueError("no run with a complete stored set")
    return row[0]


def resume_stopped_run(spark: SparkSession, data_dir: str, run_id: str | None = None,
                       store: str | None = None) -> DataFrame:
    """Continue a run from its last complete stored iteration to where an
    uninterrupted fit would stop; new iterations are appended to ``store``
    (a snapshot store, created when missing) and found there on the next restart.
    """
    snaps = snapshots(spark, data_dir)
    run = run_id if run_id is not None else default_stopped_run(spark, data_dir, snaps)
    store = output_path(spark, store, "snapshots")
    snaps = snaps.filter(F.col("run_id") == run)
    if path_status(spark, store) != "missing":
        # An iteration that was stored anew replaces what a stopped run left of it.
        extra = spark.read.schema(SNAPSHOT_SCHEMA).parquet(store).filter(F.col("run_id") == run)
        snaps = snaps.join(extra.select("iteration").distinct(), "iteration", "left_anti").select(*SNAPSHOT_SCHEMA.names).unionByName(extra)
    tol, max_iter, rule = run_parameters(spark, data_dir, run)
    done = complete_iterations(snaps).filter(F.col("run_id") == run).select("iteration").collect()
    complete = sorted(int(r[0]) for r in done)
    if not complete:
        raise ValueError(f"run {run} has no complete stored iteration")
    last = complete[-1]
    before = [i for i in complete if i < last]
    current = load_set(snaps, run, last)
    k = len(current)
    if last >= 1 and before:
        prev = load_set(snaps, run, before[-1])
        moves = [squared_move(a, b) for a, b in zip(prev, current)]
        stopped = shift_of(moves, rule) <= tol
    else:
        prev, stopped = None, False
    if stopped or last >= max_iter:
        stored = load_set_frame(snaps, run, last).select("cluster_id", "n", "centroid")
        return stored.select(
            F.col("cluster_id").cast("int"), F.col("n").cast("long"), "centroid",
            F.lit(last).cast("int").alias("iterations"), F.lit(bool(stopped)).alias("converged"),
        )
    points = point_vectors(spark, data_dir)
    engine = Lloyd(points, width=len(VECTOR_ORDER))

    def keep(stored: dict) -> None:
        for _, (iteration, cents, sizes) in stored.items():
            append_snapshot(spark, store, run, iteration, cents, sizes)

    try:
        previous = {"all": prev} if prev is not None and before[-1] == last - 1 else None
        result = engine.run({"all": current}, {"all": RunSpec(k, max_iter, tol, rule, endless=True)},
                            start={"all": last}, previous=previous, on_iteration=keep)["all"]
    finally:
        engine.close()
    return fit_frame(spark, result)


def site_request_points(spark: SparkSession, lines: DataFrame, requests: list) -> DataFrame:
    """Points of the site requests, tagged ``run_id``: each request site's valid
    lines numbered within the site (a line belongs to one site, so no copies
    unless two requests name the same site)."""
    site_runs = [(r["run_id"], r["site"]) for r in requests]
    by_site = with_line_vector(number_lines(lines, partition_by=["site"]))
    runs = spark.createDataFrame(site_runs, "run_id string, site string")
    return by_site.join(F.broadcast(runs), "site").select("run_id", "row_id", "row_key", "features")


def _fit_site_requests(spark, lines, requests) -> dict:
    points = site_request_points(spark, lines, requests).persist()
    try:
        counts = dict(points.groupBy("run_id").count().collect())
        runnable = [r for r in requests if counts.get(r["run_id"], 0) >= r["k"]]
        seeds = {}
        for order in SEED_ORDERS:
            group = {r["run_id"]: r["k"] for r in runnable if r["seed_order"] == order}
            if group:
                seeds.update(first_k_per_group(
                    points.filter(F.col("run_id").isin(list(group))), "run_id", group, order))
        if not seeds:
            return {}
        specs = {r["run_id"]: RunSpec(r["k"], r["max_iter"], r["tol"], r["stop_rule"]) for r in runnable}
        engine = Lloyd(points, group_col="run_id", width=len(VECTOR_ORDER))
        try:
            return engine.run(seeds, {g: specs[g] for g in seeds})
        finally:
            engine.close()
    finally:
        points.unpersist()


def _fit_all_site_requests(spark, lines, requests) -> dict:
    """Requests over all sites share one cached copy of the globally numbered
    lines; every pass serves all of them."""
    from centroidal.operators.seeding import first_k

    points = with_line_vector(number_lines(lines)).select("row_id", "row_key", "features").persist()
    try:
        n_points = points.count()
        runnable = [r for r in requests if r["k"] <= n_points]
        seeds = {}
        for order in SEED_ORDERS:
            wanted = [r for r in runnable if r["seed_order"] == order]
            if wanted:
                rows = first_k(points, max(r["k"] for r in wanted), order)
                for r in wanted:
                    seeds[r["run_id"]] = [v for _, v in rows[: r["k"]]]
        if not seeds:
            return {}
        specs = {r["run_id"]: RunSpec(r["k"], r["max_iter"], r["tol"], r["stop_rule"]) for r in runnable}
        engine = Lloyd(points, width=len(VECTOR_ORDER), shared=True)
        try:
            return engine.run(seeds, {g: specs[g] for g in seeds})
        finally:
            engine.close()
    finally:
        points.unpersist()


def run_fit_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate the fit requests and run every valid one on its site's landed lines.

    Site requests are fitted together on their sites' lines; requests over
    all sites are fitted together over one copy of all lines, ``REQUESTS_AT_ONCE``
    at a time. Final centroids are stored under ``output/centroids/run_id=<id>``.
    Requests that are not valid, fail, or ask for more clusters than there are
    lines are stored with the reason in ``output/rejected``; they stop no other.
    """
    base = output_path(spark, output, "fit-runs")
    checked = validated_requests(table(spark, data_dir, "fit_runs"))
    lines = table(spark, data_dir, "energy_lines")
    out, rejected = None, checked.filter(~F.col("valid")).select("run_id", "reason")
    requests = checked.filter("valid").toLocalIterator()
    while group := list(islice(requests, REQUESTS_AT_ONCE)):
        results, failed = _fit_requests(spark, lines, group)
        fitted = grouped_frame(spark, results, "run_id", T.StringType())
        out = fitted if out is None else out.unionByName(fitted)
        if failed:
            rejected = rejected.unionByName(spark.createDataFrame(list(failed.items()), "run_id string, reason string"))
    rejected.write.mode("errorifexists").parquet(f"{base}/rejected")
    if out is None:
        out = grouped_frame(spark, {}, "run_id", T.StringType())
    out.write.mode("errorifexists").partitionBy("run_id").parquet(f"{base}/centroids")
    return out


def _fit_requests(spark, lines, requests: list) -> tuple[dict, dict]:
    """Results by run id, and the reasons of those without one."""
    results, failed, sound = {}, {}, []
    for r in requests:
        try:
            RunSpec(r["k"], r["max_iter"], r["tol"], r["stop_rule"]).check()
            sound.append(r)
        except ValueError as error:
            failed[r["run_id"]] = str(error)
    for fit_some, some in ((_fit_site_requests, [r for r in sound if r["site"] is not None]),
                           (_fit_all_site_requests, [r for r in sound if r["site"] is None])):
        if some:
            results.update(fit_some(spark, lines, some))
    failed.update({r["run_id"]: "fewer_lines_than_k" for r in sound if r["run_id"] not in results})
    return results, failed


def main(argv=None) -> int:
    """Command line: ``python -m centroidal.plans.jobs INPUT K OUTPUT [--replace]``."""
    import argparse

    from centroidal.session import build_session

    parser = argparse.ArgumentParser(description="Cluster landed energy design lines with k-means.")
    parser.add_argument("input", help="file or folder of tab-separated design lines")
    parser.add_argument("k", type=int, help="number of clusters")
    parser.add_argument("output", help="folder for points, quarantine and centroids")
    parser.add_argument("--replace", action="store_true", help="replace existing output tables")
    parser.add_argument("--max-iter", type=int, default=100)
    parser.add_argument("--tol", type=float, default=0.1)
    parser.add_argument("--rule", choices=["nested", "l2"], default="nested")
    args = parser.parse_args(argv)
    spark = build_session()
    result = cluster_landed_folder(spark, args.input, args.k, args.output,
                                   mode="overwrite" if args.replace else "errorifexists",
                                   max_iter=args.max_iter, tol=args.tol, rule=args.rule)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
