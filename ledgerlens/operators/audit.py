"""Data-quality audits of the ledger.

Each audit is a single aggregate over the lines it inspects.  Listings that
need an order expose it as a ``position`` column computed without a
single-task window (see ``ordering.with_position``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import round_half_up
from ledgerlens.functions.names import folded
from ledgerlens.operators.ordering import with_position
from ledgerlens.schemas import LINE_KEY, MONEY_SUM


def ledger_counts(department: DataFrame) -> DataFrame:
    """One row of line counts by amount class, in one pass over the lines."""
    amount = F.col("amount")
    return department.agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_if(amount == 0).cast("bigint").alias("zero_amounts"),
        F.count_if((amount > 0) & (amount < 1)).cast("bigint").alias("small_amounts"),
        F.count_if(amount < 0).cast("bigint").alias("negative_amounts"),
        F.count_if(amount.isNull()).cast("bigint").alias("null_amounts"),
    )


def program_totals(department: DataFrame) -> DataFrame:
    """Line count and whole-dollar total per program, positioned by program.

    NULL is a program of its own and comes first; names sort by code point.
    """
    per_program = department.groupBy("program").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast(MONEY_SUM).alias("_sum"),
    )
    totals = per_program.select("program", "payments", round_half_up("_sum").alias("total"))
    return with_position(totals, [F.col("program").asc_nulls_first()]).select(
        "program", "payments", "total", "position"
    )


def page_rows(positioned: DataFrame, start: int, stop: int) -> DataFrame:
    """Rows of a positioned listing in the half-open, zero-based slice [start, stop)."""
    return positioned.where((F.col("position") > start) & (F.col("position") <= stop))


def period_counts(current: DataFrame) -> DataFrame:
    """Lines per calendar month and year, positioned month first, then year."""
    counts = current.groupBy("month_num", "year").agg(F.count(F.lit(1)).cast("bigint").alias("payments"))
    return with_position(counts, [F.col("month_num").asc(), F.col("year").asc()]).select(
        "month_num", "year", "payments", "position"
    )


def magnitude_bucket(amount: F.Column) -> F.Column:
    """The integer k with 10^k <= amount < 10^(k+1), for positive money amounts.

    Computed from the digits of the whole part, so it is exact where a
    floating-point ``log10`` can land on the wrong side of a power of ten.
    Amounts below 1 have two decimals, so only -1 and -2 remain.
    """
    whole_digits = F.length(F.floor(amount).cast("decimal(38,0)").cast("string"))
    return (
        F.when(amount >= 1, whole_digits - 1)
        .when(amount >= F.lit(0.1).cast("decimal(3,2)"), F.lit(-1))
        .when(amount > 0, F.lit(-2))
        .cast("int")
    )


def magnitude_histogram(department: DataFrame) -> DataFrame:
    """Lines by sign and order of magnitude of a non-NULL amount."""
    amount = F.col("amount")
    sign = F.when(amount > 0, F.lit("positive")).when(amount == 0, F.lit("zero")).otherwise(F.lit("negative"))
    return (
        department.where(amount.isNotNull())
        .groupBy(sign.alias("sign"), magnitude_bucket(amount).alias("bucket"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("payments"))
    )


def duplicate_payment_lines(payments: DataFrame, version_col: str = "extracted_at") -> DataFrame:
    """Rows delivered more than once.

    Rows equal in line key and extract time are whole copies of each other, so
    grouping on those four columns finds them while shuffling only the key.
    """
    return (
        payments.groupBy(*LINE_KEY, version_col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def restated_payment_lines(payments: DataFrame, version_col: str = "extracted_at") -> DataFrame:
    """Line keys delivered in more than one extract, first and current amounts."""
    ts = F.col(version_col)
    per_key = payments.groupBy(*LINE_KEY).agg(
        F.size(F.collect_set(ts)).cast("bigint").alias("versions"),
        F.min(ts).alias("first_extracted_at"),
        F.max(ts).alias("last_extracted_at"),
        F.min_by("amount", ts).alias("first_amount"),
        F.max_by("amount", ts).alias("current_amount"),
    )
    return per_key.where(F.col("versions") > 1).withColumn(
        "changed", ~F.col("first_amount").eqNullSafe(F.col("current_amount"))
    )


def days_after_month_end(year: F.Column, month: F.Column, ts: F.Column) -> F.Column:
    """Days from the last day of (year, month) to the UTC calendar date of ``ts``.

    The UTC date comes from epoch arithmetic, so the session time zone does not
    matter.
    """
    utc_date = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    month_end = F.last_day(F.make_date(year, month, F.lit(1)))
    return F.datediff(utc_date, month_end)


def late_postings(current: DataFrame, days: int = 90, version_col: str = "extracted_at") -> DataFrame:
    late = days_after_month_end(F.col("year"), F.col("month_num"), F.col(version_col))
    return (
        current.select(*LINE_KEY, "year", "month_num", version_col, late.cast("int").alias("days_late"))
        .where(F.col("days_late") > days)
    )


def canonical_category(c: F.Column) -> F.Column:
    """Category without surrounding white space, lower-cased by Unicode rules."""
    return folded(c)


def category_spelling_variants(current: DataFrame) -> DataFrame:
    """Raw spellings of categories that are written more than one way."""
    spellings = (
        current.where(F.col("account_desc").isNotNull())
        .groupBy("account_desc")
        .agg(F.count(F.lit(1)).cast("bigint").alias("payments"))
        .withColumn("canonical", canonical_category(F.col("account_desc")))
    )
    variants = (
        spellings.groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") > 1)
        .select("canonical")
    )
    return spellings.join(variants, "canonical", "left_semi").select("account_desc", "canonical", "payments")


def attribution_rate_by_month(resolved: DataFrame) -> DataFrame:
    """Per month, scoped versus attributed lines and money, and the money share.

    ``resolved`` holds the scoped lines with ``school`` NULL where attribution
    misses, so one aggregate over one pass gives both sides.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    hit = F.col("school").isNotNull()
    per_month = resolved.groupBy("year", "month_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("scoped_lines"),
        F.count_if(hit).cast("bigint").alias("attributed_lines"),
        F.coalesce(F.sum("amount").cast(MONEY_SUM), zero).alias("scoped_total"),
        F.coalesce(F.sum(F.when(hit, F.col("amount"))).cast(MONEY_SUM), zero).alias("attributed_total"),
    )
    share = F.when(
        F.col("scoped_total") != 0,
        F.col("attributed_total").cast("double") / F.col("scoped_total").cast("double"),
    )
    return per_month.withColumn("share", share)
