"""One k-means update: each centroid becomes the mean of its members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.sources.centroids import centroid_frame


def update_centroids(assigned: DataFrame, previous, features: str = "features",
                     on_empty: str = "keep") -> DataFrame:
    """``cluster_id, n, centroid`` for every id of ``previous`` (k vectors).

    Members are averaged coordinate by coordinate (partial aggregation before
    the shuffle, so only k rows per partition move). A cluster without
    members keeps its previous centroid with n = 0, or fails with
    ``on_empty="error"``.
    """
    width = len(previous[0])
    spark = assigned.sparkSession
    means = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col(features)[i]) for i in range(width)]).alias("mean"),
    )
    prev = centroid_frame(spark, previous).select("cluster_id", F.col("centroid").alias("old"))
    out = prev.join(means, "cluster_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    centroid = F.when(n > 0, F.col("mean")).otherwise(F.col("old"))
    if on_empty == "error":
        centroid = F.when(n > 0, F.col("mean")).otherwise(
            F.raise_error(F.lit("a cluster received no points")).cast("array<double>")
        )
    return out.select(F.col("cluster_id").cast("int"), n.alias("n"), centroid.alias("centroid"))
