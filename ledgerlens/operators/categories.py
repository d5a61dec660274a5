"""Spending categories repaired from their spellings and account codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.names import folded, trimmed
from ledgerlens.operators.attribution import bounded_broadcast
from ledgerlens.operators.peers import normalize_categories, peer_ratios
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.sources.tables import written


def repaired_categories(spellings: DataFrame) -> DataFrame:
    """(account, account_desc, category) from how many lines hold each account and description.

    Descriptions that differ only in case or surrounding white space share the
    spelling with the most lines.  Lines without a description take the category
    most common under their account; without an account or any described line
    they stay without one.  Ties go to the smallest name by code point.
    """
    counted = spellings.groupBy("account", "account_desc").agg(F.sum("lines").alias("lines"))
    counted = counted.withColumns({"_key": F.nullif(folded("account_desc"), F.lit("")), "_name": trimmed("account_desc")})
    described = counted.where("_key is not null")
    by_spelling = described.groupBy("_key", "_name").agg(F.sum("lines").alias("lines"))
    names = by_spelling.groupBy("_key").agg(F.min(F.struct(-F.col("lines"), "_name"))["_name"].alias("_described"))
    by_account = described.where("account is not null").groupBy("account", "_key").agg(F.sum("lines").alias("lines")).join(names, "_key")
    usual = by_account.groupBy("account").agg(F.min(F.struct(-F.col("lines"), "_described"))["_described"].alias("_usual"))
    return counted.join(names, "_key", "left").join(usual, "account", "left").select(
        "account", "account_desc", F.when(F.col("_key").isNull(), F.col("_usual")).otherwise(F.col("_described")).alias("category")
    )


def recategorised_spending(attributed: DataFrame) -> DataFrame:
    """(school, category, amount, ratio, charted) over repaired categories.

    The lines are read once and summed per school, account and description;
    categories are found and applied on those sums.
    """
    spark = attributed.sparkSession
    sums = written(
        spark,
        attributed.groupBy("school", "account", "account_desc").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(MONEY_SUM).alias("amount")),
        "category_sums",
    )
    names = written(spark, repaired_categories(sums), "categories")
    lookup = bounded_broadcast(names.select(F.col("account").alias("_account"), F.col("account_desc").alias("_desc"), "category"))
    same = F.col("account").eqNullSafe(F.col("_account")) & F.col("account_desc").eqNullSafe(F.col("_desc"))
    totals = sums.join(lookup, same).groupBy("school", F.col("category").alias("account_desc")).agg(F.sum("amount").cast(MONEY_SUM).alias("amount"))
    totals = written(spark, totals, "category_totals")
    charted = normalize_categories(totals).select(F.col("account_desc").alias("_charted"), F.lit(True).alias("_kept")).distinct()
    return peer_ratios(totals).join(charted, F.col("account_desc").eqNullSafe(F.col("_charted")), "left").select(
        "school", F.col("account_desc").alias("category"), "amount", "ratio", F.coalesce("_kept", F.lit(False)).alias("charted")
    )
