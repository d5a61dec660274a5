"""Connected components of a link table, without gathering it anywhere.

Alternates two steps until nothing changes.  In the first, every node hands its
larger neighbours over to its smallest one; in the second, it does the same
with its smaller neighbours and itself.  Each component shrinks to a star
around its smallest node in about as many rounds as the logarithm of its size.
Minima are combined before each shuffle and written before each join.  A join
then reads two plain shuffles, which Spark can split, so a component may hold
any share of the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written


def _handed_over(spark: SparkSession, links: DataFrame) -> DataFrame:
    keep = lambda rows: written(spark, rows, "components")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = keep(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
    moved = keep(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    least_below = keep(moved.groupBy("a").agg(F.min("b").alias("least")))
    joined = moved.join(least_below, "a")
    return (
        joined.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        .select("l.*").where("a <> b").distinct()
    )


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; links are pairs (a, b) of longs.

    The root is the component's smallest node.  Repeated and reversed links and
    links of a node to itself change nothing.
    """
    digest = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    current = written(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = digest(current)
    while before[0]:
        current = written(spark, _handed_over(spark, current), "components")
        after = digest(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
