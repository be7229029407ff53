"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (one node of its component) for every node of ``edges`` (a, b).

    Each round, every node joins the neighbour that comes first in a random order,
    and merged nodes become one. An order holds for two rounds: the first leads
    each node of a star to its centre or the centre to its first leaf, the second
    joins what is left. Fresh orders shrink a long chain by a fixed share each time.
    Self links and repeated links do no harm.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = nodes.withColumn("root", F.col("node"))
    left = staged(edges.filter("a <> b").select("a", "b").distinct(), "links")
    turn = 0
    while left.head(1):
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = [F.min(F.struct(F.xxhash64(F.lit(turn // 2), c).alias("luck"), F.col(c).alias("id"))) for c in ("a", "b")]
        joined = staged(both.groupBy("a").agg(F.least(*first)["id"].alias("to")), "joined")
        roots = staged(roots.join(joined.withColumnRenamed("a", "root"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")), "roots")
        ends = left.join(joined, "a").select(F.col("to").alias("x"), "b").join(
            joined.withColumnRenamed("a", "b"), "b").select("x", F.col("to").alias("y"))
        left = staged(ends.filter("x <> y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    return roots
