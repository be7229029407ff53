"""Centroid tables and the centroid snapshot store.

A centroid table holds one set: ``cluster_id, centroid, n``, written as a
whole. The snapshot store keeps every stored set of every run:
``run_id, iteration, cluster_id, centroid, n, stored_at``, appended to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.schema import CENTROID_TABLE_SCHEMA, SNAPSHOT_SCHEMA


def write_centroid_table(centroids: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a centroid set as a whole; replacing needs ``mode='overwrite'``."""
    cols = [F.col(f.name).cast(f.dataType) for f in CENTROID_TABLE_SCHEMA.fields]
    centroids.select(*cols).coalesce(1).write.mode(mode).parquet(path)


def read_centroid_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored centroid set with its ids."""
    return spark.read.schema(CENTROID_TABLE_SCHEMA).parquet(path)


def centroid_frame(
    spark: SparkSession, centroids, sizes=None
) -> DataFrame:
    """A centroid-table DataFrame from k vectors held on the driver."""
    rows = [
        (j, [float(v) for v in c], None if sizes is None else int(sizes[j]))
        for j, c in enumerate(centroids)
    ]
    return spark.createDataFrame(rows, CENTROID_TABLE_SCHEMA)



def append_snapshot(
    spark: SparkSession, path: str, run_id: str, iteration: int, centroids, sizes=None,
    stored_at: dt.datetime | None = None,
) -> None:
    """Append one stored set (k rows) of a run to the snapshot store."""
    when = stored_at or dt.datetime.now(dt.timezone.utc)
    rows = [
        (run_id, int(iteration), j, [float(v) for v in c],
         None if sizes is None else int(sizes[j]), when)
        for j, c in enumerate(centroids)
    ]
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
