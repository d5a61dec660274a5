"""What a new roster would change, before it is merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.attribution import bounded_broadcast
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.sources.tables import written


def release_changes(today: DataFrame, resulting: DataFrame, aliases: DataFrame, scoped: DataFrame) -> DataFrame:
    """One row per building that appears, or whose name or enrolment changes.

    ``today`` and ``resulting`` are rosters with cleaned names.  ``clash`` marks
    names that several resulting buildings share.  Where no resulting building
    bears the old name, ``aliases`` counts the crosswalk rows that would lose
    their school and ``lost_total`` is the spending they bring today.  Only
    lines of those programs are summed.
    """
    after = resulting.select("building_id", F.col("school").alias("new_school"), F.col("students").cast("int").alias("new_students"))
    before = today.select(
        "building_id", F.col("school").alias("old_school"), F.col("students").cast("int").alias("old_students"), F.lit(True).alias("_known")
    )
    names = after.groupBy("new_school").agg((F.count(F.lit(1)) > 1).alias("clash"))
    same = F.col("old_school").eqNullSafe(F.col("new_school")) & F.col("old_students").eqNullSafe(F.col("new_students"))
    changed = after.join(before, "building_id", "left").where(F.col("_known").isNull() | ~same).join(names, "new_school", "left")
    changed = written(today.sparkSession, changed, "roster_changes")

    gone = changed.where("old_school is not null").select(F.col("old_school").alias("school")).distinct()
    gone = gone.join(after.select(F.col("new_school").alias("school")), "school", "left_anti")
    orphans = written(today.sparkSession, aliases.select("program", "school").join(gone, "school", "left_semi"), "orphaned_aliases")
    lost = scoped.join(bounded_broadcast(orphans), "program").groupBy("school").agg(F.sum("amount").cast(MONEY_SUM).alias("lost_total"))
    counted = orphans.groupBy("school").agg(F.count(F.lit(1)).alias("aliases")).join(lost, "school", "left")
    return changed.join(counted.withColumnRenamed("school", "old_school"), "old_school", "left").select(
        "building_id", "old_school", "new_school", "old_students", "new_students",
        F.coalesce("clash", F.lit(False)).alias("clash"), F.coalesce("aliases", F.lit(0)).cast("bigint").alias("aliases"), "lost_total",
    )
