"""Further spending checks: supplier dependence, what schools pay the same
supplier, restatement effects and unmatched spending over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import LINE_KEY, MONEY_SUM


def vendor_concentration(attributed: DataFrame) -> DataFrame:
    """Per school: distinct vendors, the top vendor and its share of the money.

    Vendor totals are aggregated first (partial aggregation), so a school's
    lines never meet in one task; the top vendor is a ``row_number() = 1``
    over the per-vendor totals, which Spark limits per partition before the
    shuffle.  The total includes lines without a vendor; schools with no vendor
    at all are left out, and the share is NULL when the total is not positive.
    """
    per_vendor = (
        attributed.where(F.col("amount").isNotNull())
        .groupBy("school", "vendor_name")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("vendor_total"))
    )
    per_school = per_vendor.groupBy("school").agg(
        F.count("vendor_name").cast("bigint").alias("vendors"),
        F.sum("vendor_total").cast(MONEY_SUM).alias("total"),
    )
    order = Window.partitionBy("school").orderBy(F.col("vendor_total").desc(), F.col("vendor_name").asc())
    top = (
        per_vendor.where(F.col("vendor_name").isNotNull()).withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("school", F.col("vendor_name").alias("top_vendor"), F.col("vendor_total").alias("top_total"))
    )
    share = F.when(F.col("total") > 0, F.col("top_total").cast("double") / F.col("total").cast("double"))
    return per_school.join(top, "school").select(
        "school", "vendors", "total", "top_vendor", "top_total", share.alias("top_share")
    )


def vendor_category_spend(attributed: DataFrame) -> DataFrame:
    """Per vendor and category: schools buying, lines, total and the top school.

    Lets schools compare what they pay one supplier for one kind of purchase.
    Per-school totals are aggregated first, so a vendor that serves every
    school ships one partial row per school and map partition, never its lines.
    The top school is the one with the largest total, the smallest name on a
    tie, taken with one ``min`` over (negated total, school) instead of a
    window.  Lines without a vendor or an amount are left out; a missing
    category is a group of its own.
    """
    keys = ["vendor_name", "account_desc"]
    per_school = (
        attributed.where(F.col("vendor_name").isNotNull() & F.col("amount").isNotNull())
        .groupBy(*keys, "school")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").cast(MONEY_SUM).alias("_school_total"))
    )
    top = F.min(F.struct((-F.col("_school_total")).alias("neg"), F.col("school").alias("school")))
    grouped = per_school.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("schools"),
        F.sum("_lines").cast("bigint").alias("payments"),
        F.sum("_school_total").cast(MONEY_SUM).alias("total"),
        top.alias("_top"),
    )
    return grouped.select(
        *keys,
        "schools",
        "payments",
        "total",
        (F.col("total").cast("double") / F.col("schools")).alias("mean_per_school"),
        F.col("_top.school").alias("top_school"),
        (-F.col("_top.neg")).cast(MONEY_SUM).alias("top_school_total"),
    )


def restatement_impact(versions: DataFrame, version_col: str = "extracted_at") -> DataFrame:
    """Per school, how restated lines moved its total from first to current amounts.

    ``versions`` holds every delivered ledger row, with ``school`` NULL where it
    reaches none.  One aggregate by line key gives the first and the current
    version, each with its own school.  A line that moved between schools
    counts at both: its first amount at the old one, its current at the new.
    """
    ts, held = F.col(version_col), F.struct("school", "amount")
    per_line = (
        versions.groupBy(*LINE_KEY)
        .agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"), F.min_by(held, ts).alias("old"), F.max_by(held, ts).alias("new"))
        .where(F.col("_from") < F.col("_to"))
    )
    side = lambda school, first, current: F.struct(
        school.alias("school"), first.alias("first_amount"), current.alias("current_amount")
    )
    old, new, nothing = F.col("old"), F.col("new"), F.lit(None).cast(versions.schema["amount"].dataType)
    stayed = F.array(side(new["school"], old["amount"], new["amount"]))
    moved = F.array(side(old["school"], old["amount"], nothing), side(new["school"], nothing, new["amount"]))
    sides = per_line.select(F.explode(F.when(old["school"].eqNullSafe(new["school"]), stayed).otherwise(moved)).alias("s"))
    return sides.select("s.*").where(F.col("school").isNotNull()).groupBy("school").agg(
        F.count(F.lit(1)).cast("bigint").alias("restated_lines"),
        F.sum("first_amount").cast(MONEY_SUM).alias("first_total"),
        F.sum("current_amount").cast(MONEY_SUM).alias("current_total"),
        (
            F.coalesce(F.sum("current_amount"), F.lit(0)) - F.coalesce(F.sum("first_amount"), F.lit(0))
        ).cast(MONEY_SUM).alias("change"),
    )


def unmatched_program_months(resolved: DataFrame) -> DataFrame:
    """Scoped lines that reach no school, per program, year and month."""
    return (
        resolved.where(F.col("school").isNull())
        .groupBy("program", "year", "month_num")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payments"),
            F.sum("amount").cast(MONEY_SUM).alias("total"),
        )
    )
