"""The curated design table: current valid lines, keyed by file and line.

A delivery replaces its whole file. A batch writes the files that it touches into a
part of its own and then lists them in ``files``, in one file. Only listed parts count,
so a batch that was stopped leaves nothing behind that is read, and one that comes again
changes nothing. A file's lines are those of the part that lists it last. One writer at
a time may merge.

Under the table's folder lie ``files/`` (file_path, landed_at, version, part), ``lines/``
and ``quarantine/``, both with one folder per part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.numbers import invalid_reason, parsed_fields
from centroidal.schema import FILE_ORDER, LINE_SCHEMA
from centroidal.session import path_status

KEYS = [f for f in LINE_SCHEMA.fields if f.name != "value"]
DESIGNS = T.StructType(KEYS + [T.StructField(c, T.DoubleType()) for c in FILE_ORDER])
INVALID = T.StructType(LINE_SCHEMA.fields + [T.StructField("reason", T.StringType())])
LISTED = "file_path string, landed_at timestamp, version long, part string"


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """Every listing of a file, of all batches."""
    if path_status(spark, f"{path}/files") == "missing":
        return spark.createDataFrame([], LISTED)
    return spark.read.schema(LISTED).parquet(f"{path}/files")


def current_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file's last listing: the delivery that counts and the part with its lines."""
    last = F.max(F.struct("version", "landed_at", "part")).alias("_last")
    return listed_files(spark, path).groupBy("file_path").agg(last).select("file_path", "_last.*")


def _read_parts(spark: SparkSession, path: str, parts: list[str], schema: T.StructType) -> DataFrame:
    """Rows of some parts with the ``part`` that they come from."""
    if not parts:
        return spark.createDataFrame([], schema).withColumn("part", F.lit(None).cast("string"))
    rows = spark.read.schema(schema).parquet(*[f"{path}/{p}" for p in parts])
    return rows.withColumn("part", F.regexp_extract(F.col("_metadata.file_path"), r"(merge-\d+-[0-9a-f]+)/[^/]*$", 1))


def _parts(files: DataFrame) -> list[str]:
    """The distinct parts of some listings, at most one per merge."""
    return [r[0] for r in files.select("part").distinct().collect()]


def merge_lines(lines: DataFrame, path: str) -> None:
    """Merge landed lines into the table under ``path``.

    Batches may hold deliveries in any order, whole or in pieces. The latest delivery
    of a file counts; exactly repeated rows count once.
    """
    spark = lines.sparkSession
    version = (listed_files(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    part = f"merge-{version}-{uuid.uuid4().hex}"
    landed = lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    known = current_files(spark, path).select("file_path", F.col("landed_at").alias("known_at"), F.col("part").alias("old"))
    # Deliveries older than the one that counts are left out.
    touched = landed.join(known, "file_path", "left").filter(
        F.col("known_at").isNull() | (F.col("landed_at") >= F.col("known_at"))).persist()
    try:
        new = lines.join(touched.select("file_path", "landed_at"), ["file_path", "landed_at"], "left_semi").withColumn(
            "reason", invalid_reason("value"))
        parsed = [x.alias(c) for c, x in zip(FILE_ORDER, parsed_fields("value"))]
        valid = new.filter(F.col("reason").isNull()).select(*[f.name for f in KEYS], *parsed)
        # The rest of a delivery whose first lines came in an earlier batch.
        begun = touched.filter(F.col("landed_at") == F.col("known_at")).select("file_path", F.col("old").alias("part"))
        before = _read_parts(spark, f"{path}/lines", _parts(begun), DESIGNS).join(begun, ["file_path", "part"], "left_semi")
        merged = valid.unionByName(before.select(*DESIGNS.names)).dropDuplicates()
        merged.write.parquet(f"{path}/lines/{part}")
        new.filter(F.col("reason").isNotNull()).select(*INVALID.names).write.parquet(f"{path}/quarantine/{part}")
        touched.select("file_path", "landed_at", F.lit(version).cast("long").alias("version"), F.lit(part).alias("part")).coalesce(
            1).write.mode("append").parquet(f"{path}/files")
    finally:
        touched.unpersist()


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The current valid lines: file_path, line_no, site, landed_at and X1 to Y2."""
    files = current_files(spark, path)
    rows = _read_parts(spark, f"{path}/lines", _parts(files), DESIGNS)
    return rows.join(files.select("file_path", "part"), ["file_path", "part"], "left_semi").select(*DESIGNS.names)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every invalid line that landed in a delivery that counted when it came, with the reason."""
    rows = _read_parts(spark, f"{path}/quarantine", _parts(listed_files(spark, path)), INVALID)
    return rows.select(*INVALID.names).dropDuplicates()
