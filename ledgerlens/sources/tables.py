"""Read the input tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it as read back.

    Later steps then start from files that outlive any executor instead of
    repeating the work above them.
    """
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SpendingInputs:
    """The three tables that school attribution reads."""

    payments: DataFrame
    aliases: DataFrame
    buildings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "SpendingInputs":
        return cls(
            payments=read_table(spark, data_dir, "payments"),
            aliases=read_table(spark, data_dir, "program_aliases"),
            buildings=read_table(spark, data_dir, "buildings"),
        )
