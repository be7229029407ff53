"""Regular refresh of a stored run with the designs that have landed since."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.operators.assign import assign
from centroidal.operators.features import valid_points
from centroidal.operators.lloyd import fit
from centroidal.operators.parsing import number_lines, parse_records
from centroidal.operators.shift import squared_move
from centroidal.operators.snapshots import latest_complete, load_set
from centroidal.plans.common import output_path, resolve_run, snapshots, table
from centroidal.plans.fits import last_assignment_set
from centroidal.plans.lines import dedupe_deliveries
from centroidal.schema import SNAPSHOT_SCHEMA
from centroidal.session import path_status
from centroidal.sources.points import read_point_table, write_point_table

# A stored refresh: its final centroids, and the folder with the points that it added.
REFRESH_SCHEMA = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("part", T.StringType())])


def stored_refreshes(spark: SparkSession, output: str, run_id: str) -> DataFrame:
    """Earlier refreshes of a run under ``output``."""
    if path_status(spark, f"{output}/refreshes") == "missing":
        return spark.createDataFrame([], REFRESH_SCHEMA)
    return spark.read.schema(REFRESH_SCHEMA).parquet(f"{output}/refreshes").filter(F.col("run_id") == run_id)


def refreshed_points(spark: SparkSession, data_dir: str, output: str, run_id: str) -> DataFrame:
    """The stored point table with all points that refreshes of the run have added."""
    points = table(spark, data_dir, "point_rows").select("row_id", "row_key", "Area", "Property")
    for row in stored_refreshes(spark, output, run_id).select("part").distinct().collect():
        points = points.unionByName(read_point_table(spark, f"{output}/points/{row['part']}"))
    return points


def refresh_clusters(spark: SparkSession, data_dir: str, run_id: str | None = None,
                     output: str | None = None) -> DataFrame:
    """Continue a run's centroids over the stored points and the newly landed designs.

    New are the files whose first delivery came after the run's latest complete set was
    stored. Returns, per cluster, what the fit gives, how many new designs it ``added``
    and how far its centroid ``moved``.

    Under ``output``, ``points/`` receives the new designs, with row ids above all
    earlier ones, and ``refreshes/`` the final centroids. That is written last, in one
    file, and its time is that of the newest file seen. So the next refresh with the same
    ``output`` starts from here and neither repeats nor misses a file, even if this one
    is stopped.
    """
    snaps = snapshots(spark, data_dir)
    run = resolve_run(snaps, run_id)
    base = output_path(spark, output, "refresh")
    snaps = snaps.filter(F.col("run_id") == run).unionByName(stored_refreshes(spark, base, run).drop("part"))
    last = latest_complete(snaps).first()
    if last is None or last["iteration"] is None:
        raise ValueError(f"run {run} has no complete stored centroid set")
    start = load_set(snaps, run, last["iteration"])

    landed = table(spark, data_dir, "energy_lines").groupBy("file_path").agg(F.min("landed_at").alias("first_at"))
    files = landed.filter(F.col("first_at") > F.lit(last["stored_at"])).persist()
    try:
        newest = files.agg(F.max("first_at")).first()[0] or last["stored_at"]
        old = refreshed_points(spark, data_dir, base, run)
        highest = old.agg(F.max("row_id")).first()[0] or 0
        lines = number_lines(dedupe_deliveries(spark, data_dir).join(files, "file_path", "left_semi"))
        row_id = F.col("row_id") + highest
        part = f"refresh-{uuid.uuid4().hex}"
        write_point_table(parse_records(lines).withColumn("row_id", row_id).withColumn(
            "row_key", F.concat(F.lit("row"), F.col("row_id").cast("string"))), f"{base}/points/{part}")
    finally:
        files.unpersist()
    new = valid_points(read_point_table(spark, f"{base}/points/{part}"))
    result = fit(valid_points(old).unionByName(new), len(start), init=start)
    if not sum(result.sizes):
        raise ValueError("no valid point to refresh the clusters with")
    added = dict(assign(new, last_assignment_set(result)).groupBy("cluster_id").count().collect())
    iteration = last["iteration"] + result.iterations
    spark.createDataFrame(
        [(run, iteration, j, c, int(n), newest, part) for j, (c, n) in enumerate(zip(result.centroids, result.sizes))],
        REFRESH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/refreshes")
    return spark.createDataFrame(
        [(j, int(n), c, result.iterations, result.converged, added.get(j, 0), squared_move(start[j], c) ** 0.5)
         for j, (c, n) in enumerate(zip(result.centroids, result.sizes))],
        "cluster_id int, n long, centroid array<double>, iterations int, converged boolean, added long, moved double")
