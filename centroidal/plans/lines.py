"""Jobs on landed lines: scan, numbering, parsing, quarantine and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import invalid_reason, normalize_zero, parsed_fields
from centroidal.operators.parsing import number_lines as number_line_rows
from centroidal.operators.parsing import parse_records, quarantine
from centroidal.plans.common import output_path, table, utc_date
from centroidal.schema import FILE_ORDER
from centroidal.sources.lines import LINE_COLUMNS, file_date


def energy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "energy_lines").select(*LINE_COLUMNS)


def read_energy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line, unchanged, with its file path, position and delivery time."""
    return energy_lines(spark, data_dir).select("file_path", "line_no", "landed_at", "value")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense row numbers 1..N in file order (path, line, delivery) and row keys."""
    numbered = number_line_rows(energy_lines(spark, data_dir))
    return numbered.select("row_id", "row_key", "file_path", "line_no", "landed_at", "value")


def parse_energy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ten-column records of the valid numbered lines."""
    return parse_records(number_line_rows(energy_lines(spark, data_dir)))


def quarantine_invalid_lines(spark: SparkSession, data_dir: str, output: str | None = None,
                             mode: str = "errorifexists") -> DataFrame:
    """Invalid numbered lines with their reason, written to a quarantine table.

    The quarantine holds exactly the numbered rows that parsing leaves out.
    """
    path = output_path(spark, output, "quarantine")
    quarantine(number_line_rows(energy_lines(spark, data_dir))).write.mode(mode).parquet(path)
    return spark.read.parquet(path).select("row_id", "file_path", "line_no", "value", "reason")


def _with_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", invalid_reason("value"))


def _classified(lines: DataFrame) -> DataFrame:
    from centroidal.operators.parsing import classify_lines

    return classify_lines(lines)


def line_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery (file_path, landed_at): lines, valid and invalid lines, first bad line."""
    lines = _classified(energy_lines(spark, data_dir))
    bad = F.col("reason").isNotNull()
    return lines.groupBy("file_path", "landed_at").agg(
        F.min("site").alias("site"),
        F.count(F.lit(1)).alias("lines"),
        F.sum((~bad).cast("long")).alias("valid_lines"),
        F.sum(bad.cast("long")).alias("invalid_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_invalid_line_no"),
    ).select("file_path", "landed_at", "site", "lines", "valid_lines", "invalid_lines",
             "first_invalid_line_no")


def invalid_reason_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid lines per site and reason, with the number of files they came from."""
    lines = _with_reason(energy_lines(spark, data_dir)).filter(F.col("reason").isNotNull())
    return lines.groupBy("site", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files")
    )


def design_values(lines: DataFrame) -> DataFrame:
    """Valid lines with ``values``: the ten parsed numbers in file order, -0 as 0."""
    return _classified(lines).filter(F.col("reason").isNull()).select(
        *lines.columns, F.array(*[normalize_zero(F.col(c)) for c in FILE_ORDER]).alias("values")
    )


def duplicate_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-number records that occur on two or more landed lines.

    Counted in three partial aggregations (per file, per site, per record)
    instead of distinct counts; a file path names one site.
    """
    designs = design_values(energy_lines(spark, data_dir))
    per_file = designs.groupBy("values", "site", "file_path").agg(F.count(F.lit(1)).alias("rows"))
    per_site = per_file.groupBy("values", "site").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    return (
        per_site.groupBy("values")
        .agg(F.sum("rows").alias("rows"), F.sum("files").alias("files"), F.count(F.lit(1)).alias("sites"))
        .filter(F.col("rows") >= 2)
        .select("values", F.col("rows").cast("long"), F.col("files").cast("long"), F.col("sites").cast("long"))
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered at two or more instants, and whether all deliveries agree."""
    lines = energy_lines(spark, data_dir)
    files = lines.groupBy("file_path").agg(
        F.min("site").alias("site"),
        F.countDistinct("landed_at").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).filter(F.col("deliveries") >= 2)
    # A (line_no, value) pair is common to all deliveries when it occurs in
    # as many distinct deliveries as the file has.
    pairs = (
        lines.select("file_path", "landed_at", "line_no", "value").distinct()
        .groupBy("file_path", "line_no", "value").agg(F.count(F.lit(1)).alias("_in"))
        .groupBy("file_path").agg(F.min("_in").alias("_min_in"))
    )
    return files.join(pairs, "file_path").select(
        "file_path",
        "site",
        F.col("deliveries").cast("long"),
        "first_landed_at",
        "last_landed_at",
        (F.col("_min_in") == F.col("deliveries")).alias("same_lines"),
    )


def late_files(spark: SparkSession, data_dir: str, min_days: int = 2) -> DataFrame:
    """Files whose first delivery came ``min_days`` or more after their path date."""
    lines = energy_lines(spark, data_dir)
    firsts = lines.groupBy("file_path").agg(
        F.min("site").alias("site"), F.min("landed_at").alias("first_landed_at")
    )
    out = firsts.select(
        "file_path",
        "site",
        file_date(F.col("file_path")).alias("file_date"),
        "first_landed_at",
    ).withColumn("days_late", F.datediff(utc_date(spark, "first_landed_at"), F.col("file_date")))
    return out.filter(F.col("days_late") >= min_days)


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current copy per file line: the latest delivery of each file, repeats once."""
    lines = energy_lines(spark, data_dir)
    latest = lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    current = lines.join(latest, ["file_path", "landed_at"], "left_semi")
    return current.select("file_path", "line_no", "site", "landed_at", "value").dropDuplicates()


def daily_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day and site: deliveries, lines and valid lines."""
    lines = _with_reason(energy_lines(spark, data_dir)).withColumn(
        "day", utc_date(spark, "landed_at")
    )
    return lines.groupBy("day", "site").agg(
        F.countDistinct("file_path", "landed_at").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("reason").isNull().cast("long")).alias("valid_lines"),
    )


def approx_distinct_designs(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per site: exact valid lines and an estimate of distinct ten-number designs.

    A HyperLogLog++ sketch per site (relative standard deviation ``rsd``),
    merged across partitions; the estimate is capped at the line count.
    """
    designs = design_values(energy_lines(spark, data_dir))
    per_site = designs.groupBy("site").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.approx_count_distinct(F.xxhash64("values"), rsd).alias("_est"),
    )
    return per_site.select(
        "site", "valid_lines", F.least(F.col("_est"), F.col("valid_lines")).cast("long").alias("distinct_designs")
    )
