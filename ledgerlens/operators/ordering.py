"""Global positions without funnelling rows through one task.

``row_number()`` over a window with no partitioning moves every row into a
single task.  ``with_position`` instead sorts with a range-partitioned shuffle,
writes the sorted rows once, counts those of each partition, and adds each
partition's running offset, so the work stays spread over the cluster whatever
the row count.  Rows and offsets come from the same written copy: sorting twice
could cut the partitions in different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import written


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the row's place in ``order``, counting from ``start``.

    ``order`` must be a total order (break ties explicitly) for the numbering
    to be repeatable.  ``monotonically_increasing_id`` numbers the rows of a
    partition consecutively after the partition index, so a partition's first
    id and row count are enough to turn ids into positions.
    """
    tagged = written(
        df.sparkSession,
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id()),
        "positions",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_first_id", "_offset")
    )
    # One row per partition of the sorted data: small by construction.
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(
        name, (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + F.lit(start)).cast("int")
    ).drop("_part", "_row_id", "_first_id", "_offset")
