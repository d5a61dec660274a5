"""Continuous ingestion of ledger extract files.

Extract files are read as a file stream, each file arriving whole.  Every line
is parsed exactly as the batch loader does, and accepted rows and quarantined
lines are appended through Spark's file sink, partitioned by status.  The
sink's commit log and the query checkpoint make the output exactly-once: a
restarted query resumes after the last committed batch, so no file is lost or
ingested twice.  Read the output with ``read_ingested``, which honours the
commit log; listing the folders directly could see files of an unfinished
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.schemas import LEDGER_COLUMNS
from ledgerlens.sources import extracts

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def start_ledger_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingestion stream from Parquet files of extract lines.

    ``available_now`` processes what has arrived, in batches of at most
    ``max_files_per_trigger`` files, then stops; otherwise the query runs on a
    ``processing_time`` trigger until stopped.  Lines are parsed one by one, so a
    batch of many files needs no more memory than one file but keeps all cores busy.
    """
    lines = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    parsed = extracts.parse_ledger_lines(lines)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    out = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).withColumn(
        "status", status
    )
    writer = (
        out.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, output_dir: str) -> extracts.ParsedExtract:
    """Committed output of the ingestion stream: typed rows and quarantined lines."""
    out = spark.read.parquet(output_dir)
    accepted = out.where(F.col("status") == "accepted").select("source_file", "line_no", *LEDGER_COLUMNS)
    rejected = out.where(F.col("status") == "quarantined").select("source_file", "line_no", "line", "reason")
    return extracts.ParsedExtract(accepted, rejected)


def ingested_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_ingested(spark, output_dir).accepted
