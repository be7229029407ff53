"""Jobs on the stored point table: scans, validation, profiles and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_finite
from centroidal.operators.features import assemble_features, cell, point_problems
from centroidal.operators.parsing import classify_lines, number_lines
from centroidal.plans.common import output_path, snapshots, table, unpivot
from centroidal.plans.lines import energy_lines
from centroidal.schema import FILE_ORDER, VECTOR_ORDER
from centroidal.sources.points import flatten_groups, read_point_table as scan_points
from centroidal.sources.points import write_point_table as store_points
from centroidal.sources.union import union_sources

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "point_rows")


def read_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored points with Area and Property flattened into X1..Y2."""
    return flatten_groups(point_rows(spark, data_dir))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored point's ten-element vector in vector order, and whether it is valid."""
    return assemble_features(point_rows(spark, data_dir))


def validate_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points that cannot enter a fit, with reason and offending columns."""
    return point_problems(point_rows(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field: rows, null, non-finite and finite cells, and finite min/max/mean/stddev.

    One aggregation pass over the table; the one-row result is unpivoted.
    """
    points = point_rows(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in FILE_ORDER:
        x = cell(c)
        fin = F.when(is_finite(x), x)
        aggs += [
            F.sum(x.isNull().cast("long")).alias(f"{c}_nulls"),
            F.sum((x.isNotNull() & ~is_finite(x)).cast("long")).alias(f"{c}_non_finite"),
            F.count(fin).alias(f"{c}_finite"),
            F.min(fin).alias(f"{c}_min"),
            F.max(fin).alias(f"{c}_max"),
            F.avg(fin).alias(f"{c}_mean"),
            F.stddev_samp(fin).alias(f"{c}_stddev"),
        ]
    summary = points.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col("rows").cast("long").alias("rows"),
            F.coalesce(F.col(f"{c}_nulls"), F.lit(0)).cast("long").alias("nulls"),
            F.coalesce(F.col(f"{c}_non_finite"), F.lit(0)).cast("long").alias("non_finite"),
            F.col(f"{c}_finite").cast("long").alias("finite"),
            F.col(f"{c}_min").alias("min"),
            F.col(f"{c}_max").alias("max"),
            F.col(f"{c}_mean").alias("mean"),
            F.col(f"{c}_stddev").alias("stddev"),
        )
        for c in FILE_ORDER
    ]
    return unpivot(summary, [], structs)


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate q01, q25, q50, q75 and q99 of each field's finite cells.

    One pass with a mergeable quantile sketch per field (rank error about
    1/accuracy), so no column is sorted or shuffled.
    """
    points = point_rows(spark, data_dir)
    aggs = []
    for c in FILE_ORDER:
        fin = F.when(is_finite(cell(c)), cell(c))
        aggs += [
            F.count(fin).alias(f"{c}_n"),
            F.percentile_approx(fin, QUANTILES, accuracy).alias(f"{c}_q"),
        ]
    sketch = points.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}_n").cast("long").alias("finite"),
            *[F.get(F.col(f"{c}_q"), i).alias(name) for i, name in
              enumerate(["q01", "q25", "q50", "q75", "q99"])],
        )
        for c in FILE_ORDER
    ]
    return unpivot(sketch, [], structs).filter(F.col("finite") >= 1)


def write_point_table(spark: SparkSession, data_dir: str, output: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Store the parsed records as the grouped point table and read it back."""
    from centroidal.plans.lines import parse_energy_records

    path = output_path(spark, output, "points")
    store_points(parse_energy_records(spark, data_dir), path, mode)
    return scan_points(spark, path)


def load_point_table(spark: SparkSession, data_dir: str, output: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Load job: number landed lines, store valid ones as the point table and the
    rest in a quarantine beside it; returns the stored points, flattened.

    ``output`` receives ``points/`` and ``quarantine/``.
    """
    base = output_path(spark, output, "load")
    classified = classify_lines(number_lines(energy_lines(spark, data_dir)))
    classified = classified.persist()
    try:
        valid = classified.filter(F.col("reason").isNull()).select("row_id", "row_key", *FILE_ORDER)
        store_points(valid, f"{base}/points", mode)
        classified.filter(F.col("reason").isNotNull()).select(
            "row_id", "file_path", "line_no", "value", "reason"
        ).write.mode(mode).parquet(f"{base}/quarantine")
    finally:
        classified.unpersist()
    return flatten_groups(scan_points(spark, f"{base}/points"))


def union_point_and_centroid_sources(
    spark: SparkSession, data_dir: str, keep=("point_rows", "centroid_snapshots")
) -> DataFrame:
    """Points and stored centroid sets as one input tagged by source table."""
    points = assemble_features(point_rows(spark, data_dir), VECTOR_ORDER).select(
        "row_id", "row_key", "features"
    )
    snaps = snapshots(spark, data_dir).select(
        "run_id", "iteration", "cluster_id", F.col("centroid").alias("features")
    )
    tagged = union_sources({"point_rows": points, "centroid_snapshots": snaps}, keep)
    return tagged.select(
        "source_table", "row_id", "row_key", "run_id", "iteration", "cluster_id", "features"
    )
