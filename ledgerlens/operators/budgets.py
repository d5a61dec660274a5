"""Budget figures: forecasts, shared central costs, spending to date and what schools of a size usually spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import is_school_program
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.sources.tables import written


def spending_forecast(yearly: DataFrame, first: int, last: int) -> DataFrame:
    """The cost of the year after ``last``, on the least-squares line through a school's whole years.

    Years without a cost are gaps.  Fewer than two years give no forecast.
    """
    known = F.col("year").between(first, last) & F.col("cost").isNotNull()
    # Years count from the one forecast, so its value is where the line crosses zero.
    x, y = F.when(known, F.col("year") - (last + 1)).cast("double"), F.when(known, F.col("cost")).cast("double")
    return yearly.groupBy("school").agg(
        F.lit(last + 1).alias("year"), F.count(x).alias("years"),
        F.max(F.when(F.col("year") == last, F.col("cost"))).alias("last_cost"),
        F.when(F.count(x) > 1, F.regr_intercept(y, x)).alias("forecast"),
    )


def full_cost_per_student(yearly: DataFrame, roster: DataFrame, department: DataFrame) -> DataFrame:
    """Each school's yearly cost with its share of the department's central spending, by enrolment.

    ``department`` holds the department's current lines.  A year's shares add up
    to its central spending, unless no school of the year has students.
    """
    central = (
        department.where(F.col("program").isNotNull() & ~is_school_program())
        .groupBy("year").agg(F.sum("amount").cast("double").alias("central"))
    )
    schools = yearly.join(roster.select("school", F.col("students").cast("int")), "school", "left")
    pupils = F.coalesce("students", F.lit(0))
    years = schools.groupBy("year").agg(F.sum(pupils).alias("everyone")).join(central, "year", "left")
    share = F.when(F.col("everyone") != 0, F.coalesce("central", F.lit(0.0)) * pupils / F.col("everyone"))
    return schools.join(years, "year").select(
        "school", "year", "cost", "students", share.alias("central_share"),
        F.when(F.col("students") != 0, (F.col("cost").cast("double") + share) / F.col("students")).alias("full_per_student"),
    )


def year_to_date(attributed: DataFrame) -> DataFrame:
    """Every school's spending so far in each month of its fiscal years, beside the year before.

    Months without lines count as zero.  The newest fiscal year ends at the last
    month that any school has a line for.
    """
    spent = attributed.where(F.col("fiscal_month").between(1, 12)).groupBy("school", "fiscal_year", "fiscal_month").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("cost")
    )
    spent = written(attributed.sparkSession, spent, "fiscal_months")
    newest, last = spent.agg(F.max(F.struct("fiscal_year", "fiscal_month")).alias("end")).first()["end"] or (None, None)
    months = F.sequence(F.lit(1), F.when(F.col("fiscal_year") == F.lit(newest), F.lit(last)).otherwise(12).cast("int"))
    every = spent.select("school", "fiscal_year").distinct().withColumn("fiscal_month", F.explode(months))
    so_far = Window.partitionBy("school", "fiscal_year").orderBy("fiscal_month").rowsBetween(Window.unboundedPreceding, 0)
    year_before = Window.partitionBy("school", "fiscal_month").orderBy("fiscal_year").rangeBetween(-1, -1)
    return (
        every.join(spent, ["school", "fiscal_year", "fiscal_month"], "left")
        .withColumn("cost", F.coalesce("cost", F.lit(0)).cast(MONEY_SUM))
        .withColumn("to_date", F.sum("cost").over(so_far).cast(MONEY_SUM))
        .withColumn("prior_to_date", F.max("to_date").over(year_before))
    )


def size_adjusted(summary: DataFrame, roster: DataFrame) -> DataFrame:
    """Each school's yearly spending beside the usual one of its type and enrolment.

    ``expected`` lies on the least-squares line of yearly spending over
    enrolment through all schools of the type.  A type whose schools all have
    the same enrolment has no line.
    """
    schools = summary.where("per_year is not null and students > 0").select("school", F.col("students").cast("int"), "per_year")
    schools = schools.join(roster.select("school", "school_type"), "school")
    size, cost = F.col("students").cast("double"), F.col("per_year").cast("double")
    lines = schools.groupBy(F.col("school_type").alias("_type")).agg(
        F.avg(size).alias("_size"), F.avg(cost).alias("_cost"),
        F.when(F.min("students") < F.max("students"), F.regr_slope(cost, size)).alias("_slope"),
    )
    return schools.join(lines, F.col("school_type").eqNullSafe(F.col("_type"))).select(
        "school", "school_type", "students", "per_year", (F.col("_cost") + F.col("_slope") * (size - F.col("_size"))).alias("expected")
    )
