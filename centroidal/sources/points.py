"""The stored point table: a row key and ten doubles in two column groups.

``Area`` holds X2 X3 X4 X7 X8 and ``Property`` holds X1 X5 X6 Y1 Y2. Writing
creates the table and fails when it exists unless ``mode="overwrite"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.schema import FILE_ORDER, GROUPS, group_of


def group_columns(records: DataFrame) -> DataFrame:
    """Records with flat X1..Y2 columns to the grouped point layout."""
    groups = [
        F.struct(*[F.col(c).cast("double").alias(c) for c in cols]).alias(name)
        for name, cols in GROUPS.items()
    ]
    return records.select(F.col("row_id").cast("long"), F.col("row_key"), *groups)


def flatten_groups(points: DataFrame) -> DataFrame:
    """Grouped point table to flat columns row_id, row_key, X1..Y2 (file order)."""
    return points.select(
        "row_id", "row_key", *[F.col(f"{group_of(c)}.{c}").alias(c) for c in FILE_ORDER]
    )


def write_point_table(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store records as the grouped point table."""
    group_columns(records).write.mode(mode).parquet(path)


def read_point_table(spark: SparkSession, path: str) -> DataFrame:
    """Full scan of a stored point table, in its grouped layout."""
    return spark.read.parquet(path).select("row_id", "row_key", *GROUPS.keys())
