"""Rankings and approximate statistics per school.

Top-k per group uses ``row_number() <= k`` over a window; Spark inserts a
partial group limit before the shuffle, so a school with millions of vendors
still ships at most k rows per map partition.  Quantiles and distinct counts
use mergeable sketches (Greenwald-Khanna and HyperLogLog++), which aggregate
partially on the map side instead of gathering a school's lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY_SUM


def top_vendors(attributed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` vendors with the largest attributed totals at each school."""
    per_vendor = (
        attributed.where(F.col("vendor_name").isNotNull())
        .groupBy("school", "vendor_name")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("total"))
        .where(F.col("total").isNotNull())
    )
    order = Window.partitionBy("school").orderBy(F.col("total").desc(), F.col("vendor_name").asc())
    return (
        per_vendor.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("school", F.col("rank").cast("int"), "vendor_name", "total")
    )


def top_schools_per_student(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` schools with the highest spending per student.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    k rows per partition move.
    """
    top = (
        summary.where(F.col("per_student").isNotNull())
        .orderBy(F.col("per_student").desc(), F.col("school").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("per_student").desc(), F.col("school").asc())
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "school", "students", "per_student"
    )


def amount_quantiles(attributed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per school.

    ``percentile_approx`` has rank error at most n / ``accuracy``; 10,000 keeps
    it well inside one percent of a school's lines.
    """
    return (
        attributed.where(F.col("amount").isNotNull())
        .groupBy("school")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "school",
            "lines",
            F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        )
    )


def approx_distinct_vendors(attributed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vendors per school (1% standard error)."""
    return attributed.groupBy("school").agg(
        F.approx_count_distinct("vendor_name", rsd).cast("bigint").alias("vendors")
    )
