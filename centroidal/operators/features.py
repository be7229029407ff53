"""Feature vectors from the grouped point table, and their validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_finite
from centroidal.schema import FILE_ORDER, VECTOR_ORDER, group_of


def cell(field: str) -> F.Column:
    """A cell of the grouped point table (null when its group is null)."""
    return F.col(f"{group_of(field)}.{field}")


def assemble_features(points: DataFrame, columns: Sequence[str] = VECTOR_ORDER,
                      grouped: bool = True) -> DataFrame:
    """``row_id, row_key, features, valid`` with features in ``columns`` order.

    ``valid`` is true exactly when every element is non-null and finite.
    """
    cells = [cell(c) if grouped else F.col(c).cast("double") for c in columns]
    valid = F.lit(True)
    for c in cells:
        valid = valid & is_finite(c)
    return points.select("row_id", "row_key", F.array(*cells).alias("features"), valid.alias("valid"))


def valid_points(points: DataFrame, columns: Sequence[str] = VECTOR_ORDER,
                 grouped: bool = True) -> DataFrame:
    """Points that can enter a fit: ``row_id, row_key, features``."""
    return assemble_features(points, columns, grouped).filter("valid").drop("valid")


def point_problems(points: DataFrame) -> DataFrame:
    """Stored points that cannot enter a fit, with reason and offending columns.

    The reason is the first of missing_area, missing_property, null_cell and
    not_finite; bad_columns lists every X1..Y2 that is null, NaN or infinite.
    """
    bad = [F.when(~is_finite(cell(c)), F.lit(c)) for c in sorted(FILE_ORDER)]
    any_null = F.lit(False)
    for c in FILE_ORDER:
        any_null = any_null | cell(c).isNull()
    reason = (
        F.when(F.col("Area").isNull(), F.lit("missing_area"))
        .when(F.col("Property").isNull(), F.lit("missing_property"))
        .when(any_null, F.lit("null_cell"))
    )
    all_ok = F.lit(True)
    for c in FILE_ORDER:
        all_ok = all_ok & is_finite(cell(c))
    reason = reason.when(~all_ok, F.lit("not_finite"))
    return (
        points.select(
            "row_id",
            "row_key",
            reason.alias("reason"),
            F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_columns"),
        )
        .filter(F.col("reason").isNotNull())
    )
