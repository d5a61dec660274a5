"""Exact money arithmetic.

Amounts are ``decimal(18,2)`` and sums ``decimal(28,2)``.  Rounding is half up
in the arithmetic sense (``floor(x + 0.5)``), so -2.5 rounds to -2; neither of
Spark's ``round`` (half away from zero) nor ``bround`` (half even) does that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(numerator: Column, denominator: Column) -> Column:
    """Floor division of whole numbers held as decimals, for a positive denominator.

    Subtracting the non-negative remainder first makes the division exact, so
    the decimal quotient carries no rounding.
    """
    return (numerator - F.pmod(numerator, denominator)) / denominator


def round_half_up(c: Column | str) -> Column:
    """Round a money value to a whole number, ties upward; returns bigint."""
    return F.floor(_col(c) + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")


def ratio_half_up(total: Column | str, count: Column | str) -> Column:
    """``floor(total / count + 1/2)`` computed exactly in integer cents.

    ``total`` is a two-decimal money value and ``count`` a positive whole
    number.  Decimal division would round the quotient to a fixed scale, which
    can flip a result that lies within 1e-12 of a half; working in cents keeps
    the answer exact for any group size.  NULL when ``count`` is NULL or not
    positive, or when ``total`` is NULL.
    """
    total = _col(total)
    count = _col(count).cast("decimal(20,0)")
    cents = (total * 100).cast("decimal(38,0)")
    numerator = cents * 2 + count * 100
    denominator = count * 200
    result = _floor_div(numerator, denominator).cast("bigint")
    return F.when((count > 0) & total.isNotNull(), result)


def dollars_text(c: Column | str) -> Column:
    """``$`` then the whole number with thousands separators; the sign follows ``$``.

    1234567 gives ``$1,234,567`` and -123 gives ``$-123``; NULL stays NULL.
    """
    value = _col(c)
    return F.when(value.isNotNull(), F.concat(F.lit("$"), F.format_number(value.cast("bigint"), 0)))
