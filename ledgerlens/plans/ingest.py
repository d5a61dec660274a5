"""Ingestion jobs: raw extract lines to typed tables, and upserts into the
current ledger and roster tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ledger, merge, roster
from ledgerlens.schemas import LEDGER_COLUMNS, LINE_KEY, ROSTER_COLUMNS
from ledgerlens.session import new_run_dir
from ledgerlens.sources import extracts, ledger_table, versioned
from ledgerlens.sources.tables import read_table


def split_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.split_ledger_lines(read_table(spark, data_dir, "ledger_lines"))


def ingest_ledger_lines(spark: SparkSession, data_dir: str) -> extracts.ParsedExtract:
    """Parse the ledger extract lines once and write typed rows and quarantine."""
    parsed = extracts.parse_ledger_lines(read_table(spark, data_dir, "ledger_lines"))
    return extracts.write_outcomes(parsed, new_run_dir(spark, "ledger_extracts"), LEDGER_COLUMNS)


def load_ledger_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ledger rows of the accepted extract lines, as written."""
    return ingest_ledger_lines(spark, data_dir).accepted


def ingest_roster_lines(spark: SparkSession, data_dir: str) -> extracts.ParsedExtract:
    parsed = extracts.parse_roster_lines(read_table(spark, data_dir, "roster_lines"))
    return extracts.write_outcomes(parsed, new_run_dir(spark, "roster_file"), ROSTER_COLUMNS)


def load_roster_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a roster file, write it, and fail on duplicate cleaned names."""
    loaded = ingest_roster_lines(spark, data_dir).accepted
    roster.require_unique_school_names(loaded)
    return loaded.select(*ROSTER_COLUMNS)


def ledger_updates(accepted: DataFrame) -> DataFrame:
    """Accepted extract rows, one per line key: the greatest (file, line) wins."""
    newest = merge.latest_per_key(
        accepted, LINE_KEY, [F.col("source_file").desc(), F.col("line_no").desc()]
    )
    return newest.withColumn("source", F.col("source_file")).select(*ledger_table.SCHEMA.names)


def apply_ledger_extract(spark: SparkSession, table_path: str, accepted: DataFrame) -> DataFrame:
    """Upsert accepted extract rows into the ledger table and return it whole.

    Only the blocks that the rows fall into are read and written again.
    """
    if versioned.latest_version(spark, table_path) is None:
        raise ValueError(f"no committed ledger table at {table_path}")
    current = ledger_table.read(spark, table_path, ledger_table.touched_blocks(accepted))
    ledger_table.commit(spark, merge.upsert(current, ledger_updates(accepted), LINE_KEY), table_path)
    return ledger_table.read(spark, table_path)


def initial_ledger_table(payments: DataFrame) -> DataFrame:
    """The current ledger from delivered payments, in the merged-table layout."""
    return (
        ledger.current_ledger(payments)
        .withColumn("source", F.lit(None).cast("string"))
        .select(*ledger_table.SCHEMA.names)
    )


def merge_ledger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current ledger table from payments, then upsert the extract lines."""
    table = new_run_dir(spark, "ledger_table")
    payments = read_table(spark, data_dir, "payments")
    ledger_table.commit(spark, initial_ledger_table(payments), table)
    return apply_ledger_extract(spark, table, ingest_ledger_lines(spark, data_dir).accepted)


def initial_roster_table(buildings: DataFrame) -> DataFrame:
    return roster.clean_roster(buildings).withColumn("source", F.lit("buildings"))


def latest_release_rows(accepted: DataFrame) -> DataFrame:
    """A release's rows with an id, one per building: the greatest (file, line) wins."""
    newest = [F.col("source_file").desc(), F.col("line_no").desc()]
    return merge.latest_per_key(accepted.where(F.col("building_id").isNotNull()), ["building_id"], newest)


def apply_roster_release(spark: SparkSession, table_path: str, accepted: DataFrame) -> DataFrame:
    """Upsert a release's kept rows by building id; fail on duplicate names after."""
    current = versioned.read_latest(spark, table_path)
    if current is None:
        raise ValueError(f"no committed roster table at {table_path}")
    release = latest_release_rows(accepted).select(*ROSTER_COLUMNS, F.lit("release").alias("source"))
    merged = merge.upsert(current, release, ["building_id"])
    roster.require_unique_school_names(merged)
    return spark.read.parquet(versioned.commit_version(spark, merged, table_path))


def merge_roster_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster table from buildings, then the newly published roster file upserted."""
    table = new_run_dir(spark, "roster_table")
    versioned.commit_version(spark, initial_roster_table(read_table(spark, data_dir, "buildings")), table)
    return apply_roster_release(spark, table, ingest_roster_lines(spark, data_dir).accepted)
