"""Dense row numbering in parallel.

``row_number()`` over an unpartitioned window runs in a single task, and
``monotonically_increasing_id`` leaves gaps. Here the order is cut into pieces,
such as the files of a landed table. The rows of each piece are counted, the
sorted counts give every piece the number it starts from, and rows are numbered
within their piece. Only keys and counts are stored on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.session import checkpoint_root

# Pieces whose start numbers are small enough to send to every task.
FEW_PIECES = 200_000


def piece_starts(pieces: DataFrame) -> tuple[DataFrame, bool]:
    """``_piece`` and ``_start``, the number of rows that stand before it, and whether
    there are few pieces, so that the table can be sent to every task.

    ``pieces`` has one row per piece: the struct ``_piece``, which sorts like the
    rows, and their number ``_n``. Only few pieces are added up in one task.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint(eager=True)
    if pieces.count() <= FEW_PIECES:
        before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
        return pieces.select("_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), True
    # A range partition samples its bounds, so its outcome is fixed once.
    placed = pieces.repartitionByRange("_piece").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum("_n").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(
        F.broadcast(parts), "_part").select("_piece", (F.col("_before") + F.col("_inside")).alias("_start")), False


def with_row_keys(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    pieces: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
    id_col: str = "row_id",
    key_col: str | None = "row_key",
    prefix: str = "row",
    overall_col: str | None = None,
) -> DataFrame:
    """Number rows 1..N in ``order_by`` order (within ``partition_by`` groups).

    ``pieces`` cuts the rows: those smaller in these expressions come first, and
    ``order_by`` orders the rows of one piece, which are numbered in one task. By
    default rows equal in the first order column are a piece. Nulls come first. Rows
    equal in every order column may take their numbers in any order. ``key_col``
    receives ``prefix`` followed by the number, unpadded; ``overall_col`` the number
    among the rows of all groups.
    """
    cuts = [F.col(c) for c in partition_by] + list(pieces or [F.col(order_by[0])])
    # Structs compare nulls as equal, both in the join and in the window.
    cut = df.withColumn("_piece", F.struct(*[c.alias(f"p{i}") for i, c in enumerate(cuts)]))
    starts, few = piece_starts(cut.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n")))
    ahead = F.col("_start")
    if partition_by:
        group = Window.partitionBy(*[F.col("_piece")[f"p{i}"] for i in range(len(partition_by))])
        starts = starts.withColumn("_first", F.min("_start").over(group))
        ahead = ahead - F.col("_first")
    # Start numbers differ between pieces and sort faster than their keys. Many starts
    # are joined by the key, and rows stay where that join has put them.
    place = Window.partitionBy("_start", *([] if few else ["_piece"])).orderBy(
        *[F.col(c).asc_nulls_first() for c in order_by])
    numbered = cut.join(F.broadcast(starts) if few else starts, "_piece").withColumn(
        id_col, (ahead + F.row_number().over(place)).cast("long"))
    if overall_col:
        first = F.col("_first") if partition_by else F.lit(0)
        numbered = numbered.withColumn(overall_col, F.col(id_col) + first)
    if key_col:
        numbered = numbered.withColumn(key_col, F.concat(F.lit(prefix), F.col(id_col).cast("string")))
    return numbered.drop("_piece", "_start", "_first")
