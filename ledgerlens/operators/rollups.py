"""Per-school rollups of attributed payment lines.

All sums are exact decimals (``decimal(28,2)``), so results never depend on
row order or partitioning.  Every rollup is a hash aggregate with a partial
(map-side) step: a school holding a large share of all lines contributes one
partial row per map partition to the shuffle, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import ratio_half_up, round_half_up
from ledgerlens.schemas import MONEY_SUM


def _money_sum(col: str = "amount") -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def school_summary(attributed: DataFrame) -> DataFrame:
    """Total per school with rounded spending per student, per line and per year."""
    return summary_with_payments(attributed).drop("payments")


def summary_with_payments(attributed: DataFrame) -> DataFrame:
    """The summary of each school with its number of lines.

    ``years`` counts distinct years with lines.  The per-figures round half up
    from the exact quotient; per-student is NULL without a positive enrolment,
    and all three are NULL when the total is NULL.
    """
    per_school = attributed.groupBy("school", "students").agg(
        _money_sum().alias("total"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("year").alias("years"),
    )
    return per_school.select(
        "school",
        F.col("students").cast("int"),
        "total",
        "payments",
        ratio_half_up("total", "students").alias("per_student"),
        ratio_half_up("total", "payments").alias("per_payment"),
        ratio_half_up("total", "years").alias("per_year"),
    )


def monthly_costs(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("school", "year", F.col("month_num").alias("month")).agg(
        _money_sum().alias("cost")
    )


def yearly_costs(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("school", "year").agg(_money_sum().alias("cost"))


def fiscal_year_costs(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("school", "fiscal_year").agg(_money_sum().alias("cost"))


def category_costs(attributed: DataFrame) -> DataFrame:
    """Sum per school and category; spellings are distinct categories, NULL is one."""
    return attributed.groupBy("school", "account_desc").agg(_money_sum().alias("amount"))


def school_category_year_costs(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("school", "account_desc", "year").agg(_money_sum().alias("amount"))


def simple_entries(attributed: DataFrame) -> DataFrame:
    """Five-column view of every attributed line; equal lines stay separate rows."""
    return attributed.select(
        "school", "account_desc", "year", F.col("month_num").alias("month"), "amount"
    )


def distinct_categories(attributed: DataFrame) -> DataFrame:
    return attributed.select("account_desc").distinct()


def category_sets(attributed: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL categories of each school.

    Distinct (school, category) pairs are formed first, so the per-school set
    is built from at most one row per category, never from the raw lines.
    """
    pairs = attributed.select("school", "account_desc").distinct()
    return pairs.groupBy("school").agg(
        F.array_sort(F.collect_list("account_desc")).alias("categories")
    )


def distinct_schools(df: DataFrame) -> DataFrame:
    return df.select("school").distinct()


def whole_dollars_per_student(summary: DataFrame) -> DataFrame:
    """Whole-dollar total divided by enrolment with truncating integer division."""
    dollars = round_half_up("total")
    base = summary.where((F.col("students") > 0) & F.col("total").isNotNull()).select(
        "school", dollars.alias("dollars"), "students"
    )
    magnitude = F.abs(F.col("dollars")).cast("decimal(38,0)")
    divisor = F.col("students").cast("decimal(38,0)")
    whole = (magnitude - F.pmod(magnitude, divisor)) / divisor
    truncated = F.when(F.col("dollars") >= 0, whole).otherwise(-whole)
    return base.select("school", "dollars", "students", truncated.cast("bigint").alias("per_student"))


def reconcile_summary_totals(
    summary: DataFrame, monthly: DataFrame, yearly: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per school, whether monthly, yearly and category sums equal the total."""
    m = monthly.groupBy("school").agg(_money_sum("cost").alias("monthly_total"))
    y = yearly.groupBy("school").agg(_money_sum("cost").alias("yearly_total"))
    c = categories.groupBy("school").agg(_money_sum("amount").alias("category_total"))
    joined = (
        summary.select("school", "total")
        .join(m, "school", "left")
        .join(y, "school", "left")
        .join(c, "school", "left")
    )
    consistent = (
        F.col("monthly_total").eqNullSafe(F.col("total"))
        & F.col("yearly_total").eqNullSafe(F.col("total"))
        & F.col("category_total").eqNullSafe(F.col("total"))
    )
    return joined.select(
        "school", "total", "monthly_total", "yearly_total", "category_total", consistent.alias("consistent")
    )
