"""k-means fits over the stored points, landed lines and the shared tables.

Seeds are the first k valid points by row_key in bytewise order unless a
job says otherwise; the nested square-root shift with tolerance 0.1 and at
most 100 updates are the defaults. Jobs that fit several models (per site,
per k, per restart) fit them together, one distributed pass per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import all_finite, element_columns
from centroidal.operators.assign import assign
from centroidal.operators.features import cell
from centroidal.operators.lloyd import Lloyd, RunSpec, fit
from centroidal.operators.numbering import with_row_keys
from centroidal.operators.parsing import number_lines
from centroidal.operators.seeding import distance_weighted, first_k, first_k_per_group, oversampled_sets
from centroidal.plans.common import (
    fit_frame, output_path, point_vectors, table, unpivot, with_line_vector,
)
from centroidal.functions.numbers import is_finite
from centroidal.schema import AREA, DESIGN_ORDER, FILE_ORDER, VECTOR_ORDER
from centroidal.sources.centroids import centroid_frame, read_centroid_table, write_centroid_table

DEFAULT_K = 4


def fit_centroids_nested(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                         tol: float = 0.1, max_iter: int = 100) -> DataFrame:
    """Fit the valid stored points with first-k seeding and the nested stop rule."""
    return fit_frame(spark, fit(point_vectors(spark, data_dir), k, tol=tol, max_iter=max_iter))


def fit_centroids_l2(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                     tol: float = 0.1, max_iter: int = 100) -> DataFrame:
    """As the nested fit, stopping on the Euclidean norm of all centroid moves."""
    return fit_frame(spark, fit(point_vectors(spark, data_dir), k, tol=tol, max_iter=max_iter, rule="l2"))


def fit_capped_three_iterations(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """A budgeted fit: at most three updates."""
    return fit_frame(spark, fit(point_vectors(spark, data_dir), k, max_iter=3))


def embedding_points(spark: SparkSession, data_dir: str, width: int = 64) -> DataFrame:
    """Shared embedding vectors as points: row_id = vec_id + 1, row_key 'row<id>'."""
    emb = table(spark, data_dir, "embeddings")
    vec = F.col("embedding").cast("array<double>")
    row_id = (F.col("vec_id") + 1).cast("long")
    return emb.select(
        row_id.alias("row_id"),
        F.concat(F.lit("row"), row_id.cast("string")).alias("row_key"),
        vec.alias("features"),
    ).filter(F.col("features").isNotNull() & all_finite("features", width))


def fit_embeddings_flagship(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Split the embedding vectors into k clusters; sizes, centroids, iterations."""
    return fit_frame(spark, fit(embedding_points(spark, data_dir), k))


# Order lines recast into the ten-column record layout (field, expression).
LINEITEM_LAYOUT = {
    "X1": "l_discount",
    "X2": "l_partkey",
    "X3": "l_suppkey",
    "X4": "l_quantity",
    "X5": "l_linenumber",
    "X6": "month(l_shipdate)",
    "X7": "l_tax",
    "X8": "day(l_shipdate)",
    "Y1": "l_extendedprice",
    "Y2": "year(l_shipdate)",
}

LINEITEM_ORDER = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"]


def lineitem_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines as ten-column points, numbered by key columns then values."""
    li = table(spark, data_dir, "lineitem")
    cols = [F.expr(e).cast("double").alias(c) for c, e in LINEITEM_LAYOUT.items()]
    rows = li.select(*LINEITEM_ORDER, *cols).dropna(subset=FILE_ORDER)
    # An order has few lines, so a thousand orders are a small piece.
    numbered = with_row_keys(rows, LINEITEM_ORDER + FILE_ORDER, pieces=[F.floor(F.col("l_orderkey") / 1000)])
    return numbered.select(
        "row_id", "row_key", F.array(*[F.col(c) for c in VECTOR_ORDER]).alias("features")
    ).filter(all_finite("features", len(VECTOR_ORDER)))


def fit_lineitem_ten_columns(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """A many-row fit: order lines in the ten-column layout, k = 4."""
    return fit_frame(spark, fit(lineitem_points(spark, data_dir), k, width=len(VECTOR_ORDER)))


def grouped_frame(spark: SparkSession, results: dict, group_name: str, group_type) -> DataFrame:
    """Fit results of many groups as rows keyed by the group."""
    rows = []
    for g, r in sorted(results.items(), key=lambda kv: str(kv[0])):
        for j, c in enumerate(r.centroids):
            rows.append((g, j, int(r.sizes[j]), [float(v) for v in c], int(r.iterations), bool(r.converged)))
    schema = T.StructType([
        T.StructField(group_name, group_type),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def fit_groups(points: DataFrame, group_col: str, k: int, *, order_by: str = "row_key",
               width: int = len(VECTOR_ORDER)) -> dict:
    """Fit every group of ``points`` with its first k points as seeds; groups with
    fewer points are left out. The points are read once."""
    engine = Lloyd(points, group_col=group_col, width=width, order_by=order_by)
    try:
        cached = engine.cached_points()
        sizes = cached.groupBy("group").count().filter(F.col("count") >= k).collect()
        seeds = first_k_per_group(cached, "group", {r["group"]: k for r in sizes}, "order") if sizes else {}
        return engine.run(seeds, {g: RunSpec(k) for g in seeds})
    finally:
        engine.close()


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed lines numbered within their site, with vectors."""
    lines = table(spark, data_dir, "energy_lines")
    numbered = number_lines(lines, partition_by=["site"])
    return with_line_vector(numbered).select("site", "row_id", "row_key", "features")


def fit_per_site(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """One k-means model per site, all sites fitted together."""
    results = fit_groups(site_lines(spark, data_dir), "site", k)
    return grouped_frame(spark, results, "site", T.StringType())


def fit_area_family_only(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Cluster the stored points on the Area group alone (five coordinates)."""
    points = table(spark, data_dir, "point_rows")
    ok = F.col("Area").isNotNull()
    for c in AREA:
        ok = ok & is_finite(cell(c))
    pts = points.filter(ok).select("row_id", "row_key", F.array(*[cell(c) for c in AREA]).alias("features"))
    return fit_frame(spark, fit(pts, k))


def standardized(points: DataFrame, width: int) -> tuple[DataFrame, list[float], list[float]]:
    """Points with zero mean and unit population spread in each coordinate (0 where a
    coordinate has a single value), with the means and spreads that they had."""
    x = [F.col("features")[i] for i in range(width)]
    stats = points.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(x)]).first()
    if stats["m0"] is None:
        raise ValueError("no points")
    means, spreads = ([float(stats[f"{name}{i}"]) for i in range(width)] for name in "ms")
    scaled = [(c - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0) for c, m, s in zip(x, means, spreads)]
    return points.withColumn("features", F.array(*scaled)), means, spreads


def standardized_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit after scaling each coordinate to zero mean and unit population spread."""
    w = len(VECTOR_ORDER)
    scaled, means, sds = standardized(point_vectors(spark, data_dir), w)
    result = fit(scaled, k)
    rows = [
        (j, int(result.sizes[j]), [float(v) for v in c], result.iterations, result.converged,
         [means[i] + sds[i] * c[i] for i in range(w)])
        for j, c in enumerate(result.centroids)
    ]
    schema = "cluster_id int, n bigint, centroid array<double>, iterations int, converged boolean, centroid_raw array<double>"
    return spark.createDataFrame(rows, schema)


def convergence_trace(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The nested fit iteration by iteration: sizes, sum of squares and shifts."""
    result = fit(point_vectors(spark, data_dir), k)
    rows = [
        (h.iteration, [int(s) for s in h.sizes], float(h.sse), float(h.shift), float(h.shift_l2),
         bool(h.shift <= 0.1))
        for h in result.history
    ]
    schema = "iteration int, sizes array<bigint>, sse double, shift double, shift_l2 double, converged boolean"
    return spark.createDataFrame(rows, schema)


def empty_cluster_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Updates of the nested fit in which a cluster got no points and kept its centroid."""
    result = fit(point_vectors(spark, data_dir), k)
    rows = [
        (h.iteration, j, [float(v) for v in h.centroids[j]])
        for h in result.history for j in h.empty
    ]
    return spark.createDataFrame(rows, "iteration int, cluster_id int, centroid array<double>")


def last_assignment_set(result) -> list:
    """The centroids that the final update assigned points to."""
    return result.seeds if result.iterations <= 1 or len(result.history) < 2 else result.history[-2].centroids


def cluster_profile(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Per fitted cluster and field: members, min, max, mean and sample stddev."""
    pts = point_vectors(spark, data_dir)
    result = fit(pts, k)
    assigned = assign(pts, last_assignment_set(result))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(VECTOR_ORDER):
        x = F.col("features")[i]
        aggs += [F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max"), F.avg(x).alias(f"{c}_mean"),
                 F.stddev_samp(x).alias(f"{c}_sd")]
    stats = assigned.groupBy("cluster_id").agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column"), F.col("n").cast("long").alias("n"),
                 F.col(f"{c}_min").alias("min"), F.col(f"{c}_max").alias("max"),
                 F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_sd").alias("stddev"))
        for c in FILE_ORDER
    ]
    return unpivot(stats, ["cluster_id"], structs)


def design_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid stored points with the eight design fields as ``features``, and their loads."""
    # Single elements are read from their columns; a slice would build the whole vector for each.
    return point_vectors(spark, data_dir, VECTOR_ORDER).select(
        "row_id", "row_key", F.array(*element_columns("features", len(DESIGN_ORDER))).alias("features"),
        F.col("features")[8].alias("Y1"), F.col("features")[9].alias("Y2"))


def load_by_design_cluster(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Cluster on the eight design fields; mean heating and cooling load per cluster."""
    design = design_points(spark, data_dir)
    result = fit(design, k)
    assigned = assign(design, last_assignment_set(result))
    loads = {r["cluster_id"]: (r["h"], r["c"]) for r in assigned.groupBy("cluster_id").agg(
        F.avg("Y1").alias("h"), F.avg("Y2").alias("c")).collect()}
    rows = [
        (j, int(result.sizes[j]), [float(v) for v in c],
         loads.get(j, (None, None))[0] if result.sizes[j] else None,
         loads.get(j, (None, None))[1] if result.sizes[j] else None,
         result.iterations, result.converged)
        for j, c in enumerate(result.centroids)
    ]
    schema = ("cluster_id int, n bigint, centroid array<double>, heating_mean double, "
              "cooling_mean double, iterations int, converged boolean")
    return spark.createDataFrame(rows, schema)


def write_assignments(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                      output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Fit, then store every valid point's cluster under the final centroids.

    ``output`` receives ``assignments/`` and ``centroids/``.
    """
    base = output_path(spark, output, "assignments")
    pts = point_vectors(spark, data_dir)
    result = fit(pts, k)
    write_centroid_table(centroid_frame(spark, result.centroids, result.sizes), f"{base}/centroids", mode)
    assign(pts, result.centroids).select("row_id", "row_key", "cluster_id", "sq_dist").write.mode(
        mode).parquet(f"{base}/assignments")
    return spark.read.parquet(f"{base}/assignments")


def seed_first_k_by_row_id(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Seed variant: the first k valid points in numeric row_id order."""
    seeds = first_k(point_vectors(spark, data_dir), k, order_by="row_id")
    return spark.createDataFrame(
        [(j, int(rid), v) for j, (rid, v) in enumerate(seeds)],
        "cluster_id int, row_id bigint, centroid array<double>",
    )


def seed_centroid_table(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                        output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Seed job: store the first k valid points by row_key as the starting set."""
    seeds = first_k(point_vectors(spark, data_dir), k, order_by="row_key")
    path = output_path(spark, output, "seeds")
    write_centroid_table(centroid_frame(spark, [v for _, v in seeds]), path, mode)
    stored = {r["cluster_id"]: r["centroid"] for r in read_centroid_table(spark, path).collect()}
    return spark.createDataFrame(
        [(j, key, list(stored[j])) for j, (key, _) in enumerate(seeds)],
        "cluster_id int, row_key string, centroid array<double>",
    )


def _seeded_fit_rows(result, sse: float) -> list:
    return [(j, int(result.sizes[j]), [float(v) for v in c], int(result.iterations), float(sse))
            for j, c in enumerate(result.centroids)]


def distance_weighted_seed_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                               seed: int = 42, max_updates: int = 300) -> DataFrame:
    """Fit from distance-weighted random seeds until no point changes cluster."""
    pts = point_vectors(spark, data_dir)
    seeds = distance_weighted(pts, k, seed)
    engine = Lloyd(pts, width=len(VECTOR_ORDER))
    try:
        result = engine.run({"all": seeds}, {"all": RunSpec(k, max_updates, 0.0, "unchanged")})["all"]
        if not result.converged:
            raise RuntimeError(f"assignments still changing after {max_updates} updates")
        sizes, sse = engine.evaluate({"all": result.centroids})["all"]
    finally:
        engine.close()
    result.sizes = sizes
    return spark.createDataFrame(
        _seeded_fit_rows(result, sse), "cluster_id int, n bigint, centroid array<double>, iterations int, sse double"
    )


def random_restart_best_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                            restarts: int = 5, seed: int = 7) -> DataFrame:
    """Several distance-weighted random starts fitted together over one cached
    copy of the points; keep the fit with the lowest SSE."""
    pts = point_vectors(spark, data_dir).persist()
    starts = oversampled_sets(pts, k, [seed + r for r in range(restarts)])
    seeds = {r: starts[seed + r] for r in range(restarts)}
    engine = Lloyd(pts, width=len(VECTOR_ORDER), shared=True)
    try:
        results = engine.run(seeds, {r: RunSpec(k) for r in seeds})
        scores = engine.evaluate({r: res.centroids for r, res in results.items()})
    finally:
        engine.close()
        pts.unpersist()
    best = min(results, key=lambda r: (scores[r][1], r))
    res = results[best]
    rows = [(j, int(res.sizes[j]), [float(v) for v in c], res.iterations, res.converged,
             float(scores[best][1]), int(best)) for j, c in enumerate(res.centroids)]
    return spark.createDataFrame(
        rows, "cluster_id int, n bigint, centroid array<double>, iterations int, converged boolean, "
        "sse double, restart int")


def sampled_fit_then_assign(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                            fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Fit on a Bernoulli sample of the valid points, then assign every point."""
    pts = point_vectors(spark, data_dir)
    result = fit(pts.sample(fraction=fraction, seed=seed), k)
    return assign(pts, result.centroids).select("row_id", "cluster_id", "sq_dist")


def k_sweep_inertia(spark: SparkSession, data_dir: str, k_max: int = 10) -> DataFrame:
    """Fit k = 1..k_max together (one pass per iteration serves every k, over
    one cached copy of the points) and report each fit's sum of squares."""
    engine = Lloyd(point_vectors(spark, data_dir), width=len(VECTOR_ORDER), shared=True, order_by="row_key")
    try:
        cached = engine.cached_points()
        ks = list(range(1, min(k_max, cached.count()) + 1))
        first = first_k(cached, max(ks, default=1), "order")
        seeds = {k: [v for _, v in first[:k]] for k in ks}
        results = engine.run(seeds, {k: RunSpec(k) for k in ks})
        scores = engine.evaluate({k: r.centroids for k, r in results.items()})
    finally:
        engine.close()
    rows = [(k, results[k].iterations, results[k].converged, float(scores[k][1]),
             sum(1 for s in results[k].sizes if s == 0)) for k in ks]
    return spark.createDataFrame(rows, "k int, iterations int, converged boolean, sse double, empty_clusters int")


def silhouette_by_k(spark: SparkSession, data_dir: str, ks: Sequence[int] = (2, 3, 4, 5, 6)) -> DataFrame:
    """Mean silhouette of the nested fit for each k, with squared Euclidean distance.

    The mean squared distance from a point to the members of a cluster follows
    from that cluster's count, mean and spread, so the exact silhouette never pairs
    points. All fits share their passes over the points.
    """
    engine = Lloyd(point_vectors(spark, data_dir), width=len(VECTOR_ORDER), shared=True, order_by="row_key")
    try:
        first = first_k(engine.cached_points(), max(ks), "order")
        results = engine.run({k: [v for _, v in first[:k]] for k in ks}, {k: RunSpec(k) for k in ks})
        scores = engine.silhouettes({k: r.centroids for k, r in results.items()})
    finally:
        engine.close()
    return spark.createDataFrame(
        [(int(k), scores[k], float(results[k].sse or 0.0), results[k].iterations, results[k].converged) for k in ks],
        "k int, silhouette double, sse double, iterations int, converged boolean")
