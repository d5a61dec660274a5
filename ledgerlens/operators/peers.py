"""Peer normalisation of category spending.

A school's category total is divided by the unweighted mean over the schools
that have that category.  Categories are kept for charts only when enough
schools share them and no school exceeds a multiple of the mean.

Plan: the (school, category) totals are shuffled once by category, and window
aggregates over each category give the school count, the exact sum and the
extreme amounts next to every row, with no join and no second pass.  A
category's window holds one row per school that has it, however many payment
lines the category has.  The outlier test is exact: for a positive sum S over
n schools, a ratio exceeds r exactly when ``amount * n > r * S``, so only the
largest amount of each category needs checking (the smallest one when S is
negative).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import MAX_RATIO, MIN_SCHOOLS, MONEY_SUM


def _category_stats(categories: DataFrame) -> DataFrame:
    return categories.groupBy("account_desc").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum("amount").cast(MONEY_SUM).alias("_sum"),
        F.max("amount").alias("_max"),
        F.min("amount").alias("_min"),
        F.count_if(F.col("amount").isNull() | (F.col("amount") != 0)).alias("_not_zero"),
    )


def _mean(schools: F.Column, total: F.Column) -> F.Column:
    return total.cast("double") / schools


def category_means(categories: DataFrame) -> DataFrame:
    """Schools having each category and their unweighted mean total (double)."""
    stats = _category_stats(categories)
    return stats.select(
        "account_desc",
        F.col("schools").cast("bigint"),
        _mean(F.col("schools"), F.col("_sum")).alias("mean"),
    )


def _with_stats(categories: DataFrame) -> DataFrame:
    # NULL account_desc is a category of its own: window partitions group NULLs.
    per_category = Window.partitionBy("account_desc")
    return categories.select(
        "*",
        F.count(F.lit(1)).over(per_category).alias("schools"),
        F.sum("amount").over(per_category).cast(MONEY_SUM).alias("_sum"),
        F.max("amount").over(per_category).alias("_max"),
        F.min("amount").over(per_category).alias("_min"),
        F.count_if(F.col("amount").isNull() | (F.col("amount") != 0)).over(per_category).alias("_not_zero"),
    )


def _ratio() -> F.Column:
    # amount / (sum / schools), computed from the exact decimals; NULL when the
    # mean is zero or unknown, so the result is never NaN or infinite.
    exact = F.col("amount").cast("double") * F.col("schools") / F.col("_sum").cast("double")
    return F.when((F.col("_sum") != 0) & F.col("amount").isNotNull(), exact)


def peer_ratios(categories: DataFrame) -> DataFrame:
    """Each category total over the category mean, which includes this school."""
    return _with_stats(categories).select("school", "account_desc", "amount", _ratio().alias("ratio"))


def normalize_categories(
    categories: DataFrame, min_schools: int = MIN_SCHOOLS, max_ratio: int = MAX_RATIO
) -> DataFrame:
    """Peer ratios of categories shared by enough schools and free of outliers.

    Kept: at least ``min_schools`` schools, and either a non-zero mean with no
    ratio above ``max_ratio`` (exactly ``max_ratio`` is fine) or a zero mean
    with every amount zero.  One outlier drops the category for every school;
    means are not recomputed after dropping.
    """
    limit = F.lit(max_ratio).cast("decimal(10,0)")
    total = F.col("_sum")
    schools = F.col("schools").cast("decimal(20,0)")
    no_outlier = F.when(total > 0, F.col("_max") * schools <= limit * total).when(
        total < 0, F.col("_min") * schools >= limit * total
    )
    keep = (F.col("schools") >= min_schools) & (
        ((total != 0) & F.coalesce(no_outlier, F.lit(True)))
        | ((total == 0) & (F.col("_not_zero") == 0))
    )
    return (
        _with_stats(categories)
        .where(keep)
        .select("school", "account_desc", _ratio().alias("ratio"))
    )
