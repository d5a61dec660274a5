"""Exact medians of very large groups, and payments far above them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.attribution import bounded_broadcast
from ledgerlens.schemas import LINE_KEY
from ledgerlens.sources.tables import written

#: A sketch of this accuracy misses a rank by at most 1 / ACCURACY of a group.
ACCURACY = 2000


def exact_medians(values: DataFrame) -> DataFrame:
    """(category, low, high): the middle value twice, or the middle two of an even number.

    ``values`` holds (category, value); NULL is a category of its own.  A sketch
    brackets the middle of each category, everything below the bracket is only
    counted, and the middle is selected among the different values inside it.
    So no task sorts a category, even one that holds most rows.
    """
    width = 2 / ACCURACY
    bracket = values.groupBy("category").agg(
        F.percentile_approx("value", [0.5 - width, 0.5 + width], ACCURACY).alias("q"), F.count(F.lit(1)).alias("n")
    )
    bracket = written(values.sparkSession, bracket.select(F.col("category").alias("of"), "n", F.col("q")[0].alias("from"), F.col("q")[1].alias("to")), "medians")
    inside = values.join(bounded_broadcast(bracket), F.col("category").eqNullSafe(F.col("of"))).where(F.col("value") <= F.col("to"))
    counted = inside.groupBy("category", "n", F.when(F.col("value") >= F.col("from"), F.col("value")).alias("value")).count()
    upwards = Window.partitionBy("category").orderBy(F.col("value").asc_nulls_first())
    ranked = counted.withColumn("last", F.sum("count").over(upwards)).where("value is not null")
    holds = lambda rank: F.when((F.col("last") - F.col("count") < rank) & (rank <= F.col("last")), F.col("value"))
    return ranked.groupBy("category").agg(
        F.max(holds(F.floor((F.col("n") + 1) / 2))).alias("low"), F.max(holds(F.floor(F.col("n") / 2) + 1)).alias("high")
    )


def extreme_payments(attributed: DataFrame, factor: int = 1000) -> DataFrame:
    """Lines whose absolute amount is at least ``factor`` times the median of their category's."""
    lines = attributed.where("amount <> 0").select(*LINE_KEY, "school", "account_desc", "amount", F.abs("amount").alias("value"))
    lines = written(attributed.sparkSession, lines, "medians")
    medians = written(attributed.sparkSession, exact_medians(lines.select(F.col("account_desc").alias("category"), "value")), "medians")
    median = ((F.col("low") + F.col("high")).cast("double") / 2).alias("category_median")
    return (
        lines.join(bounded_broadcast(medians), F.col("account_desc").eqNullSafe(F.col("category")))
        .where(2 * F.col("value") >= factor * (F.col("low") + F.col("high")))
        .select(*LINE_KEY, "school", "account_desc", "amount", median, (F.col("value").cast("double") / median).alias("ratio"))
    )
