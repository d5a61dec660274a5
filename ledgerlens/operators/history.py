"""Totals as they stood after every monthly extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import LINE_KEY, MONEY_SUM


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def totals_as_published(delivered: DataFrame, version_col: str = "extracted_at") -> DataFrame:
    """(school, as_of, payments, total) for every extract month, from every delivered version with its school or NULL.

    A version of a line adds itself to its school in the month of its extract
    and takes its predecessor away from that one's school, so a line that moves
    between schools takes its money along, and copies cancel out.  The changes
    are summed per school and month and then accumulated.  The ledger is
    shuffled once, however many months there are.  Schools without any line in
    a month's ledger have no row for it.
    """
    history = Window.partitionBy(*LINE_KEY).orderBy(version_col)
    state = F.struct("school", "amount")
    versions = delivered.select(*LINE_KEY, version_col, state.alias("now"), utc_month(F.col(version_col)).alias("month"))
    changed = versions.withColumn("before", F.lag("now").over(history))
    side = lambda name, sign: F.struct(
        F.col(f"{name}.school").alias("school"), F.lit(sign).alias("lines"),
        F.when(F.col(f"{name}.amount").isNotNull(), sign).otherwise(0).alias("amounts"),
        (F.coalesce(f"{name}.amount", F.lit(0)) * sign).cast(MONEY_SUM).alias("amount"),
    )
    changes = (
        changed.select("month", F.explode(F.array(side("now", 1), side("before", -1))).alias("c")).where("c.school is not null")
        .groupBy("c.school", "month").agg(*(F.sum(f"c.{name}").alias(name) for name in ("lines", "amounts", "amount")))
    )
    months = delivered.select(utc_month(F.col(version_col)).alias("month")).distinct()
    last = months.agg(F.max("month")).first()[0]
    so_far = Window.partitionBy("school").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("month").over(Window.partitionBy("school").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last).cast("date"))
    running = changes.select(
        "school", "month", until.alias("until"), *(F.sum(name).over(so_far).alias(name) for name in ("lines", "amounts", "amount"))
    )
    every = running.withColumn("month", F.explode(F.expr("sequence(month, until, interval 1 month)"))).where("lines > 0")
    return every.join(months, "month", "left_semi").select(
        "school", F.last_day("month").alias("as_of"), F.col("lines").alias("payments"),
        F.when(F.col("amounts") > 0, F.col("amount")).cast(MONEY_SUM).alias("total"),
    )
