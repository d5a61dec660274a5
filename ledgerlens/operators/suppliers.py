"""One name for each supplier, bills that may have been paid twice, and purchases that may have been split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.attribution import bounded_broadcast
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.sources.tables import written

#: Words that name a legal form, not a supplier.
LEGAL_FORMS = ("inc", "llc", "ltd", "co", "corp")


def supplier_form(name: Column) -> Column:
    """What spellings of one supplier share: its words in lower case, without punctuation and legal forms.

    Letters, marks and digits are told apart by Unicode's classes, so accents
    count and any punctuation or white space separates words.
    """
    words = F.split(F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+", " "), " ")
    return F.array_join(F.filter(words, lambda w: (w != "") & ~w.isin(*LEGAL_FORMS)), " ")


def _supplier() -> Column:
    """Equal for all spellings of one supplier; a name of nothing but punctuation and legal forms stays alone."""
    form = supplier_form(F.col("vendor_name"))
    return F.to_json(F.struct(form.alias("words"), F.when(form == "", F.col("vendor_name")).alias("alone")))


def _named(spellings: DataFrame) -> DataFrame:
    """``spellings`` (vendor_name, payments and more) with the ``vendor`` that each stands for."""
    spellings = written(spellings.sparkSession, spellings.withColumn("form", _supplier()), "suppliers")
    chosen = spellings.groupBy("form").agg(F.min(F.struct(-F.col("payments"), "vendor_name")).alias("first"))
    return spellings.join(chosen, "form").withColumn("vendor", F.col("first.vendor_name")).drop("form", "first")


def consolidated_vendors(current: DataFrame) -> DataFrame:
    """(vendor_name, vendor, payments, total) for every spelling of the current ledger.

    ``vendor`` is the supplier's spelling with the most lines, then the smallest
    by code point.  A spelling of nothing but punctuation and legal forms stays
    alone.  The ledger is summed per spelling first; only spellings are compared.
    """
    spellings = current.where("vendor_name is not null").groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_SUM).alias("total")
    )
    return _named(spellings).select("vendor_name", "vendor", "payments", "total")


def _with_vendor(rows: DataFrame, payments: Column) -> DataFrame:
    """``rows`` with the name of their supplier, chosen by the ``payments`` that all rows stand for."""
    spellings = rows.groupBy("vendor_name").agg(payments.alias("payments"))
    names = written(rows.sparkSession, _named(spellings).select("vendor_name", "vendor"), "suppliers")
    return rows.join(bounded_broadcast(names), "vendor_name")


def possible_double_payments(current: DataFrame) -> DataFrame:
    """Groups of equal supplier, program, fiscal year and amount that span several vouchers.

    ``months`` tells charges that recur from bills repeated at once.  One line of
    each voucher in a group is marked while a voucher's lines are together, so
    that vouchers are counted by adding up marks and never shuffled again.
    """
    group = [F.col("program"), F.col("fiscal_year"), F.col("amount")]
    in_bill = Window.partitionBy("voucher", _supplier(), *group).orderBy("year", "month_num")
    lines = current.where("vendor_name is not null").select(
        "vendor_name", *group, "year", "month_num", (F.row_number().over(in_bill) == 1).cast("int").alias("first")
    )
    lines = written(current.sparkSession, lines, "supplier_lines")
    return (
        _with_vendor(lines, F.count(F.lit(1))).where("amount > 0")
        .groupBy("vendor", "program", "fiscal_year", "amount")
        .agg(F.sum("first").alias("vouchers"), F.count(F.lit(1)).alias("payments"), F.count_distinct("year", "month_num").alias("months"))
        .where("vouchers > 1")
        .withColumn("at_risk", (F.col("amount") * (F.col("vouchers") - 1)).cast(MONEY_SUM))
    )


def entry_date(entered: Column) -> Column:
    """The day of an entry written ``MM/DD/YYYY`` or ``YYYY-MM-DD 00:00:00``; NULL for anything else, impossible days too."""
    iso = F.when(entered.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00\z"), F.substring(entered, 1, 10)).when(
        entered.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.concat_ws("-", F.substring(entered, 7, 4), F.substring(entered, 1, 2), F.substring(entered, 4, 2)),
    )
    return iso.try_cast("date")


def split_purchases(current: DataFrame, limit: int = 10_000, days: int = 7) -> DataFrame:
    """Bills below ``limit`` from one supplier to one program that reach it together within ``days`` days.

    Bills are summed per day before the periods are formed, so a period reads at
    most one row for each of its days, however many bills a supplier sends.
    """
    lines = current.where("vendor_name is not null").groupBy("voucher", "vendor_name", "program").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"), F.min(entry_date(F.col("entered"))).alias("day")
    )
    # A supplier can be spelled in several ways on one voucher; the first spelling stands for the whole bill.
    in_bill = Window.partitionBy("voucher", _supplier(), "program")
    lines = lines.select(
        "vendor_name", "program", "payments", F.sum("amount").over(in_bill).cast(MONEY_SUM).alias("amount"), F.min("day").over(in_bill).alias("first_day"),
        (F.row_number().over(in_bill.orderBy("vendor_name")) == 1).alias("first"),
    )
    lines = written(current.sparkSession, lines, "supplier_lines")
    bills = _with_vendor(lines, F.sum("payments")).where("first")
    small = bills.where((F.col("amount") > 0) & (F.col("amount") < limit) & F.col("first_day").isNotNull())
    daily = small.groupBy("vendor", "program", "first_day").agg(F.count(F.lit(1)).alias("bills"), F.sum("amount").cast(MONEY_SUM).alias("total"))
    period = Window.partitionBy("vendor", "program").orderBy(F.unix_date("first_day")).rangeBetween(0, days - 1)
    return daily.select(
        "vendor", "program", "first_day", F.sum("bills").over(period).alias("bills"), F.sum("total").over(period).cast(MONEY_SUM).alias("total")
    ).where((F.col("bills") > 1) & (F.col("total") >= limit))
