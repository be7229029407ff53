"""Landed lines to typed ten-column records, with a quarantine for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import invalid_reason, parsed_fields
from centroidal.operators.numbering import with_row_keys
from centroidal.schema import FILE_ORDER

# Order of the lines of one file: position, then delivery time; rows equal in both
# are identical copies. Files stand in the order of their paths (bytewise).
LINE_ORDER = ["line_no", "landed_at"]


# Lines of a file that are numbered in one task.
LINES_TOGETHER = 1_000_000


def number_lines(lines: DataFrame, partition_by=()) -> DataFrame:
    """Give every landed line a dense row_id in file order and its row_key."""
    pieces = [F.col("file_path"), F.floor(F.col("line_no") / LINES_TOGETHER)]
    return with_row_keys(lines, LINE_ORDER, pieces=pieces, partition_by=partition_by)


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null when valid) and the ten parsed fields X1..Y2.

    X1..Y2 are meaningful for valid lines only. Validity is one regex pass
    over the line, so a filter on ``reason`` stays cheap even where Spark
    evaluates it next to the projection.
    """
    parsed = parsed_fields(value_col)
    return lines.select(
        "*",
        invalid_reason(value_col).alias("reason"),
        *[p.alias(c) for p, c in zip(parsed, FILE_ORDER)],
    )


def valid_line(value_col: str = "value") -> F.Column:
    """Predicate: the line parses into a record."""
    return invalid_reason(value_col).isNull()


def parse_records(numbered: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Typed records ``row_id, row_key, X1..Y2`` of the valid numbered lines.

    ``on_invalid="drop"`` leaves invalid lines out (see :func:`quarantine`);
    ``"error"`` fails the job on the first invalid line.
    """
    if on_invalid not in ("drop", "error"):
        raise ValueError("on_invalid must be 'drop' or 'error'")
    classified = classify_lines(numbered)
    if on_invalid == "error":
        classified = classified.filter(
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("invalid line, reason "), F.col("reason"))),
            ).isNull()
        )
    return classified.filter(F.col("reason").isNull()).select("row_id", "row_key", *FILE_ORDER)


def quarantine(numbered: DataFrame) -> DataFrame:
    """Every numbered line that cannot become a record, with its reason."""
    return (
        numbered.select("row_id", "file_path", "line_no", "value", invalid_reason("value").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
