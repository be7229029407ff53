"""The landed-line stream and helpers to run a streaming query to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from centroidal.schema import LINE_SCHEMA
from centroidal.session import path_status, scratch_path


def landed_lines(spark: SparkSession, source: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line-table files of ``source`` (oldest first) with the line schema.

    ``file_glob`` restricts the files read (for example one table's file in a
    folder of tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def table_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed-line stream of ``source``, or of the energy_lines table in ``data_dir``.

    The table may be one file or a folder of part files.
    """
    if source:
        return landed_lines(spark, source, max_files_per_trigger=max_files_per_trigger)
    stored = f"{data_dir.rstrip('/')}/energy_lines.parquet"
    if path_status(spark, stored) == "folder":
        return landed_lines(spark, stored, max_files_per_trigger=max_files_per_trigger)
    return landed_lines(spark, data_dir, "energy_lines.parquet", max_files_per_trigger)


def checkpoint_for(spark: SparkSession, checkpoint: str | None, name: str) -> str:
    return checkpoint if checkpoint else scratch_path(spark, f"{name}-checkpoint")


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
