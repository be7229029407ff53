"""Customer segments from how often, how much and how recently customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_finite
from centroidal.operators.assign import assign
from centroidal.operators.lloyd import fit
from centroidal.plans.common import output_path, table
from centroidal.plans.fits import DEFAULT_K, standardized

HABITS = ["orders", "spend", "days_since"]


def order_habits(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with an order: number of orders, their total price, and days from
    the customer's last order to the last of all.

    Orders of unknown customers, without a date or without a finite price don't count.
    """
    price = F.col("o_totalprice").cast("double")
    counted = orders.filter(F.col("o_orderdate").isNotNull() & is_finite(price)).select(
        F.col("o_custkey").alias("c_custkey"), price.alias("price"), F.to_date("o_orderdate").alias("day"))
    habits = counted.join(customers.select("c_custkey"), "c_custkey", "left_semi").groupBy("c_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("spend"), F.max("day").alias("last"))
    newest = habits.agg(F.max("last")).first()[0]
    return habits.select("c_custkey", "orders", "spend", F.datediff(F.lit(newest), "last").alias("days_since"))


def segment_customers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, output: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Each ordering customer's segment; ``output`` receives a profile of every segment.

    Habits are scaled before the fit, so neither currency nor units matter.
    """
    habits = order_habits(table(spark, data_dir, "orders"), table(spark, data_dir, "customer")).persist()
    try:
        key = F.col("c_custkey").cast("long")
        points = habits.select("*", key.alias("row_id"), F.concat(F.lit("row"), key.cast("string")).alias("row_key"),
                               F.array(*[F.col(c).cast("double") for c in HABITS]).alias("features"))
        scaled, _, _ = standardized(points, len(HABITS))
        result = fit(scaled, k, width=len(HABITS))
        segments = assign(scaled, result.centroids).select("c_custkey", F.col("cluster_id").alias("segment"), *HABITS)
        segments.groupBy("segment").agg(
            F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(c) for c in HABITS],
        ).write.mode(mode).parquet(output_path(spark, output, "segments"))
        return segments
    finally:
        habits.unpersist()
