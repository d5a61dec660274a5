"""The periodic run from raw files to a published summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import attribution, ledger, roster, rollups
from ledgerlens.plans import ingest
from ledgerlens.plans.context import SpendingJob
from ledgerlens.session import new_run_dir
from ledgerlens.sources import ledger_table, versioned


def refresh(spark: SparkSession, data_dir: str, tables: str) -> DataFrame:
    """Merge new extracts and a new roster into the tables under ``tables``, then publish the summary.

    The ledger, the roster and the summary are committed one after the other,
    each as a whole.  A merge that is applied again changes nothing, so after a
    stop at any point the same call ends with the same tables.  Every check runs
    before the summary is written: a failed one publishes none, and readers
    keep the last.
    """
    job = SpendingJob(spark, data_dir)
    merged_ledger, roster_table, published = (f"{tables.rstrip('/')}/{name}" for name in ("ledger", "roster", "summary"))
    if versioned.latest_version(spark, merged_ledger) is None:
        ledger_table.commit(spark, ingest.initial_ledger_table(job.inputs.payments), merged_ledger)
    lines = ingest.apply_ledger_extract(spark, merged_ledger, ingest.ingest_ledger_lines(spark, data_dir).accepted)
    if versioned.latest_version(spark, roster_table) is None:
        versioned.commit_version(spark, ingest.initial_roster_table(job.inputs.buildings), roster_table)
    schools = ingest.apply_roster_release(spark, roster_table, ingest.ingest_roster_lines(spark, data_dir).accepted)

    alias_rows = roster.require_valid_attribution_inputs(job.inputs.aliases, schools)
    attributed = attribution.attribute_lines(ledger.scope_school_lines(lines), job.inputs.aliases, schools, alias_rows)
    now = rollups.summary_with_payments(attributed).drop("students")
    before = job.summary.select("school", F.col("total").alias("previous_total"))
    result = now.join(before, "school", "full").join(schools.select("school", F.col("students").cast("int")), "school", "left").select(
        "school", "students", "total", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        "per_student", "per_payment", "per_year", "previous_total",
    )
    path = versioned.begin_version(spark, published)
    result.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(result.schema).json(path)


def refresh_school_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run on new tables: every school's figures, beside its total before the refresh."""
    return refresh(spark, data_dir, new_run_dir(spark, "refresh"))
