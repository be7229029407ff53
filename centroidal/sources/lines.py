"""Landed design lines: the parquet line table and a raw text scan.

Each row is one line of a landed file with its file path, 1-based position
in the file, site and delivery time. Values are kept exactly as landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.numbering import piece_starts, with_row_keys
from centroidal.schema import LINE_SCHEMA

LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

# Site code and file date embedded in a landed file path.
SITE_IN_PATH = r"site=([^/]+)"
DATE_IN_PATH = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"



def file_date(file_path_col) -> F.Column:
    """The ``dt=YYYY-MM-DD`` date of a landed file path."""
    text = F.regexp_extract(file_path_col, DATE_IN_PATH, 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text scan of landed files, one row per line, numbered in file order.

    Keeps each line's file path, its 1-based position in the file (``line_no``), its
    number among the lines of all files (``row_id``, ``row_key``), the site taken from
    the path and the file's modification time as delivery time. Line order within a
    file comes from the scan: rows of one split keep their order, and splits are
    ordered by their start offset.
    """
    raw = spark.read.text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_scan_pos"),
    )
    numbered = with_row_keys(
        raw, ["_scan_pos"], pieces=[F.col("_block")], partition_by=["file_path"], id_col="line_no",
        key_col=None, overall_col="row_id",
    )
    return numbered.select(
        "row_id",
        F.concat(F.lit("row"), F.col("row_id").cast("string")).alias("row_key"),
        "file_path",
        "line_no",
        F.regexp_extract("file_path", SITE_IN_PATH, 1).alias("site"),
        "landed_at",
        "value",
    )


def file_lines(content: Column) -> Column:
    """The lines of a whole text file, as an array.

    A byte order mark at the start is no text. A line ends at a line feed, a carriage
    return or the two together; the last line needs no end. An empty file has no line.
    """
    text = F.regexp_replace(content, "^\ufeff", "")
    parts = F.split(text, r"\r\n|\r|\n", -1)
    return F.when(F.get(parts, F.size(parts) - 1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def numbered_file_lines(files: DataFrame) -> DataFrame:
    """The lines of whole text files (``file_path``, ``content``), numbered in file order.

    Files stand in the order of their paths (bytewise). Only their line counts are
    sorted; each line's number is its file's start plus its position.
    """
    split = files.select(F.struct("file_path").alias("_piece"), file_lines(F.col("content")).alias("_lines"))
    starts, few = piece_starts(split.select("_piece", F.size("_lines").cast("long").alias("_n")))
    lines = split.join(F.broadcast(starts) if few else starts, "_piece").select(
        "_piece.file_path", "_start", F.posexplode("_lines").alias("_pos", "value"))
    row_id = F.col("_start") + F.col("_pos") + 1
    return lines.select(
        row_id.alias("row_id"), F.concat(F.lit("row"), row_id.cast("string")).alias("row_key"),
        "file_path", (F.col("_pos") + 1).cast("long").alias("line_no"), "value")
