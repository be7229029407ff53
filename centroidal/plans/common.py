"""Helpers shared by the batch jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import parsed_fields, invalid_reason
from centroidal.operators.features import valid_points
from centroidal.operators.lloyd import FitResult, result_rows
from centroidal.operators.snapshots import default_run
from centroidal.schema import FILE_ORDER, FIT_RESULT_SCHEMA, VECTOR_ORDER
from centroidal.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the input folder.

    A table stored in fewer splits than the cluster has cores (one small
    file, one row group) is spread round-robin so per-row work such as line
    parsing uses every core; large tables already scan in many splits.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def utc_date(spark: SparkSession, ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(col, tz))


def point_vectors(spark: SparkSession, data_dir: str,
                  columns: Sequence[str] = VECTOR_ORDER) -> DataFrame:
    """Valid stored points as ``row_id, row_key, features`` in ``columns`` order."""
    return valid_points(table(spark, data_dir, "point_rows"), columns)


def with_line_vector(lines: DataFrame, columns: Sequence[str] = VECTOR_ORDER) -> DataFrame:
    """Valid landed lines only, with ``features`` in ``columns`` order."""
    from centroidal.operators.parsing import classify_lines

    classified = classify_lines(lines)
    return classified.filter(F.col("reason").isNull()).select(
        *lines.columns, F.array(*[F.col(c) for c in columns]).alias("features")
    )


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "centroid_snapshots")


def resolve_run(snaps: DataFrame, run_id: str | None) -> str:
    """``run_id`` itself, or the run whose complete set was stored last."""
    return run_id if run_id is not None else default_run(snaps)


def fit_frame(spark: SparkSession, result: FitResult) -> DataFrame:
    """Fit result as ``cluster_id, n, centroid, iterations, converged``."""
    return spark.createDataFrame(result_rows(result), FIT_RESULT_SCHEMA)


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """The caller's output path, or a fresh folder under the checkpoint root."""
    return output if output else scratch_path(spark, name)


def unpivot(df: DataFrame, keep: Sequence[str], structs: Sequence[Column]) -> DataFrame:
    """One row per struct per input row (structs must share one schema)."""
    return df.select(*keep, F.explode(F.array(*structs)).alias("_u")).select(*keep, "_u.*")
