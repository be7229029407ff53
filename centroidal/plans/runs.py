"""How stored runs do: progress, agreement with each other, and fit to new designs."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.assign import assign
from centroidal.operators.index import squared_distances
from centroidal.operators.snapshots import distinct_snapshots, latest_complete, load_set, load_set_frame
from centroidal.plans.common import (
    output_path, point_vectors, resolve_run, snapshots, table, utc_date, with_line_vector,
)
from centroidal.plans.jobs import STOP_RULES, validated_requests
from centroidal.plans.lines import dedupe_deliveries
from centroidal.plans.snapshots import second_run, snapshot_shift_history
from centroidal.schema import DESIGN_ORDER, VECTOR_ORDER
from centroidal.sources.centroids import centroid_frame, write_centroid_table

# Share of an attribute's spread that may be rounding once the others explain it.
COLLINEAR = 1e-9


def fit_progress_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored run: iterations stored, the last shift under its own rule, and
    whether that reached its tolerance."""
    snaps = snapshots(spark, data_dir)
    stored = snaps.groupBy("run_id").agg(F.countDistinct("iteration").cast("int").alias("iterations_stored"))
    last = latest_complete(snaps).select("run_id", F.col("iteration").alias("last_complete"))
    asked = validated_requests(table(spark, data_dir, "fit_runs")).select("run_id", "stop_rule", "tol")
    shifts = snapshot_shift_history(spark, data_dir).select(
        "run_id", F.col("iteration").alias("last_complete"), "shift_nested", "shift_l2")
    shift = F.when(F.col("stop_rule") == "nested", F.col("shift_nested")).when(
        F.col("stop_rule") == "l2", F.col("shift_l2"))
    progress = stored.join(last, "run_id").join(asked, "run_id", "left").fillna(
        {"stop_rule": STOP_RULES[0]}).withColumn("tol", F.when(F.col("tol").isNull(), 0.1).otherwise(F.col("tol"))).join(
        shifts, ["run_id", "last_complete"], "left")
    # Spark holds NaN for larger than any number.
    return progress.withColumn("shift", shift).select(
        "run_id", "iterations_stored", "last_complete", "stop_rule", "tol", "shift",
        ((F.col("shift") <= F.col("tol")) & ~F.isnan("tol")).alias("reached"))


def adjusted_rand_index(shared: dict[tuple[int, int], int]) -> float:
    """Agreement of two groupings from the points that each pair of clusters shares."""
    def pairs(n: int) -> int:
        return n * (n - 1) // 2

    sizes: tuple[dict, dict] = ({}, {})
    for ids, n in shared.items():
        for side, i in zip(sizes, ids):
            side[i] = side.get(i, 0) + n
    both = sum(pairs(n) for n in shared.values())
    one, other = (sum(pairs(n) for n in side.values()) for side in sizes)
    every = pairs(sum(shared.values()))
    expected = Fraction(one * other, every) if every else Fraction(0)
    span = Fraction(one + other, 2) - expected
    return float((both - expected) / span) if every and span else 1.0


def run_agreement(spark: SparkSession, data_dir: str, run_a: str | None = None,
                  run_b: str | None = None) -> DataFrame:
    """Stored points shared by each pair of clusters of two runs, and one agreement score.

    By default the two runs whose complete sets were stored last are compared.
    """
    snaps = snapshots(spark, data_dir)
    a = resolve_run(snaps, run_a)
    b = run_b if run_b is not None else second_run(snaps, a)
    points = assign(point_vectors(spark, data_dir), load_set(snaps, a)).select(
        F.col("cluster_id").alias("cluster_a"), "features")
    # At most one row per pair of clusters.
    shared = assign(points, load_set(snaps, b)).groupBy("cluster_a", F.col("cluster_id").alias("cluster_b")).count().collect()
    agreement = adjusted_rand_index({(r[0], r[1]): r[2] for r in shared})
    return spark.createDataFrame([(*r, agreement) for r in shared],
                                 "cluster_a int, cluster_b int, points long, agreement double")


def cluster_drift_by_month(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per month of landing: how far new designs lie from a run's stored centroids, and
    how much their shares of the clusters differ from the stored ones."""
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    stored = load_set_frame(snaps, run).orderBy("cluster_id").collect()
    sizes = [r["n"] for r in stored]
    known = None not in sizes and sum(sizes) > 0
    lines = dedupe_deliveries(spark, data_dir)
    request = table(spark, data_dir, "fit_runs").filter(F.col("run_id") == run).select("site").first()
    if request and request["site"] is not None:
        lines = lines.filter(F.col("site") == request["site"])
    scored = assign(with_line_vector(lines), [r["centroid"] for r in stored])
    month = F.trunc(utc_date(spark, "landed_at"), "month").alias("month")
    counts = scored.groupBy(month, "cluster_id").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sq_dist"))
    months = counts.groupBy("month").agg(
        F.sum("n").alias("designs"), F.sum("sq_dist").alias("sq_dist"),
        F.map_from_entries(F.collect_list(F.struct("cluster_id", "n"))).alias("members"))
    drift = F.lit(None).cast("double")
    if known:
        shares = F.array(*[F.lit(n / sum(sizes)) for n in sizes])
        gaps = F.transform(shares, lambda share, j: F.abs(
            F.coalesce(F.try_element_at("members", j), F.lit(0)) / F.col("designs") - share))
        drift = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap) / 2
    return months.select("month", "designs", (F.col("sq_dist") / F.col("designs")).alias("mean_sq_dist"), drift.alias("drift"))


def latest_sets(snaps: DataFrame) -> dict[str, list[list[float]]]:
    """Every run's latest complete centroid set, for runs that have one."""
    last = latest_complete(snaps).filter(F.col("iteration").isNotNull()).select("run_id", "iteration")
    rows = distinct_snapshots(snaps).join(last, ["run_id", "iteration"], "left_semi").orderBy("run_id", "cluster_id").select(
        "run_id", "centroid").collect()
    sets: dict[str, list[list[float]]] = {}
    for r in rows:
        sets.setdefault(r["run_id"], []).append(list(r["centroid"]))
    return sets


def separation_scores(points: DataFrame, sets: dict[str, list[list[float]]]) -> dict[str, tuple[int, float, float]]:
    """Per centroid set: points, and the means of their squared distance and of their score.

    A point's score is one minus its distance to the nearest centroid over that to the
    second-nearest, and 0 between equal centroids. All sets are scored in one pass.
    """
    names = list(sets)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(names), 3))
        for batch in batches:
            if not len(batch):
                continue
            xs = np.array(batch["features"].to_list(), np.float64).T
            for i, name in enumerate(names):
                near = squared_distances(xs, np.array(sets[name]))
                if near.shape[1] > 1:
                    near = np.partition(near, 1, axis=1)[:, :2]
                    a, b = np.sqrt(near).T
                    sums[i, 2] += np.sum(1 - np.divide(a, b, out=np.ones_like(a), where=b > 0))
                sums[i, :2] += len(near), near[:, 0].sum()
        yield pd.DataFrame({"nr": range(len(names)), "n": sums[:, 0].astype(np.int64), "sq": sums[:, 1], "score": sums[:, 2]})

    parts = points.select("features").mapInPandas(score, "nr int, n long, sq double, score double")
    added = parts.groupBy("nr").agg(*[F.sum(c).alias(c) for c in ("n", "sq", "score")]).filter("n > 0").collect()
    return {names[r["nr"]]: (r["n"], r["sq"] / r["n"], r["score"] / r["n"]) for r in added}


def publish_best_run(spark: SparkSession, data_dir: str, output: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Score every stored run on all stored points and publish the centroids of the best.

    ``output`` receives the centroid table. Nothing is written if no run or no point
    can be scored.
    """
    sets = latest_sets(snapshots(spark, data_dir))
    if not sets:
        raise ValueError("no run has a complete stored centroid set")
    scores = separation_scores(point_vectors(spark, data_dir), sets)
    if not scores:
        raise ValueError("no valid point to score the runs on")
    rows = [(run, len(sets[run]), sq, score if len(sets[run]) > 1 else None) for run, (_, sq, score) in scores.items()]
    # Runs without a score come last; ties go to the first run id, bytewise.
    best = min(rows, key=lambda r: (r[3] is None, -(r[3] or 0), r[0].encode()))[0]
    write_centroid_table(centroid_frame(spark, sets[best]), output_path(spark, output, "published"), mode)
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "run_id string, k int, mean_sq_dist double, score double, published boolean")


def least_squares(products: np.ndarray, varies: np.ndarray) -> tuple[list[float | None], float | None]:
    """Slopes of a load on the attributes, and r2, from centred sums of products.

    The load stands last, in ``varies`` too. Attributes that don't vary get no slope,
    and none does if several choices fit equally well. A load that doesn't vary has no r2.
    """
    slopes: list[float | None] = [None] * (len(varies) - 1)
    used = np.flatnonzero(varies[:-1])
    explained = 0.0
    if len(used):
        spread = np.sqrt(np.diag(products)[used])
        values, directions = np.linalg.eigh(products[np.ix_(used, used)] / np.outer(spread, spread))
        real = values > COLLINEAR * len(used)
        along = directions.T @ (products[used, -1] / spread)
        explained = (along[real] ** 2 / values[real]).sum()
        if real.all():
            for i, slope in zip(used, directions @ (along / values) / spread):
                slopes[i] = float(slope)
    return slopes, float(min(1.0, explained / products[-1, -1])) if varies[-1] else None


def load_drivers_by_cluster(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """How both loads change with each design attribute within a run's clusters.

    Two passes add up the means and the centred products of all fields per cluster; only
    those sums reach the driver, which solves one small system per cluster and load.
    """
    snaps = snapshots(spark, data_dir)
    centroids = load_set(snaps, resolve_run(snaps, run_id))
    assigned = assign(point_vectors(spark, data_dir), centroids)
    width = range(len(VECTOR_ORDER))
    x = [F.col("features")[i] for i in width]
    stats = {r["cluster_id"]: r for r in assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)],
        *[(F.min(c) < F.max(c)).alias(f"v{i}") for i, c in enumerate(x)]).collect()}

    def mean(i: int):
        return F.get(F.array(*[F.lit(stats[j][f"m{i}"] if j in stats else None).cast("double")
                               for j in range(len(centroids))]), F.col("cluster_id"))

    pairs = [(i, j) for i in width for j in width if i <= j]
    centred = assigned.select("cluster_id", *[(c - mean(i)).alias(f"c{i}") for i, c in enumerate(x)])
    sums = centred.groupBy("cluster_id").agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"p{i}_{j}") for i, j in pairs])
    rows = []
    for r in sums.collect():
        own, products = stats[r["cluster_id"]], np.zeros((len(width), len(width)))
        for i, j in pairs:
            products[i, j] = products[j, i] = r[f"p{i}_{j}"]
        varies = np.array([own[f"v{i}"] for i in width])
        for load, field in (("heating", "Y1"), ("cooling", "Y2")):
            at = [*range(len(DESIGN_ORDER)), VECTOR_ORDER.index(field)]
            slopes, r2 = least_squares(products[np.ix_(at, at)], varies[at])
            rows += [(r["cluster_id"], load, c, own["n"], slope, r2) for c, slope in zip(DESIGN_ORDER, slopes)]
    return spark.createDataFrame(rows, "cluster_id int, load string, column string, n long, slope double, r2 double")
