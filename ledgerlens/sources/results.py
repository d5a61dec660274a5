"""Result files: CSV tables with headers, JSON summaries, and reading them back.

CSV outputs use double-quote quoting with ``"`` as its own escape, so commas,
quotes and slashes in school names survive a round trip; whitespace trimming
(on by default in Spark's CSV writer) is turned off so padded values keep their
spaces.  Writes are parallel: each task writes its own part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import LEDGER_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Result tables also tell missing from empty text, and hold values with line breaks.
RESULT_OPTIONS = CSV_OPTIONS | {"nullValue": "\\N", "multiLine": "true"}


def _on_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    names = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, replacement) for name in names})


def _escaped(df: DataFrame) -> DataFrame:
    """Texts that read like the mark for NULL get one more backslash, as do those that already have more."""
    return _on_texts(df, r"^(\\+N)\z", r"\\$1")


def _unescaped(df: DataFrame) -> DataFrame:
    return _on_texts(df, r"^\\(\\+N)\z", "$1")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header line; ``single_file`` for small tables."""
    out = _escaped(df.repartition(1) if single_file else df)
    out.write.options(**RESULT_OPTIONS).csv(path)


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written result table by its header, inferring column types.

    Type inference costs one extra pass; result tables are small.
    """
    return _unescaped(
        spark.read.options(**RESULT_OPTIONS)
        .option("inferSchema", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read written CSV output by header with known column types."""
    return _unescaped(spark.read.schema(schema).options(**RESULT_OPTIONS).option("mode", "FAILFAST").csv(path))


def scan_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed ledger CSV files with a header and the fixed ledger schema.

    Empty fields read as NULL.  A line that does not fit the schema fails the
    read, so malformed extracts go through the raw-line loader instead.
    """
    return (
        spark.read.schema(LEDGER_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )


def write_ledger_csv(df: DataFrame, path: str) -> None:
    """Write ledger rows in the sixteen-column extract layout.

    NULL and empty text are both written as an empty field, as extract files
    carry them, so both read back as NULL.  Files are compressed, as the text of
    a ledger takes some ten times the space of its Parquet table.
    """
    columns = [F.col(f.name) for f in LEDGER_SCHEMA.fields]
    df.select(*columns).write.options(**CSV_OPTIONS).option("emptyValue", "").csv(path, compression="gzip")


# Keys of the summary as the comparison page embeds it.
PAGE_SUMMARY_KEYS = {
    "school": "school",
    "students": "students",
    "total": "total",
    "perStudent": "per_student",
    "perPayment": "per_payment",
    "perYear": "per_year",
}

_PAGE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("school", T.StringType()),
        T.StructField("students", T.IntegerType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("perStudent", T.LongType()),
        T.StructField("perPayment", T.LongType()),
        T.StructField("perYear", T.LongType()),
    ]
)


def _page_keys(summary: DataFrame) -> DataFrame:
    return summary.select(*[F.col(ours).alias(page) for page, ours in PAGE_SUMMARY_KEYS.items()])


def write_summary_json(summary: DataFrame, path: str) -> None:
    """Write the summary as JSON lines, one object per school, with the page's keys."""
    _page_keys(summary).write.option("ignoreNullFields", "false").json(path)


def write_summary_json_array(summary: DataFrame, path: str) -> None:
    """Write the summary as one JSON array over many lines, as the page embeds it.

    The array is assembled by a single task: use it only for a per-school
    table, never for line-level data.
    """
    objects = _page_keys(summary).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("o"))
    body = objects.agg(F.concat_ws(",\n", F.sort_array(F.collect_list("o"))).alias("b"))
    body.select(F.concat(F.lit("[\n"), F.col("b"), F.lit("\n]\n")).alias("value")).write.text(path)


def read_summary_json(spark: SparkSession, path: str, exact: bool = False) -> DataFrame:
    """Load a summary written as JSON lines or as one JSON array over many lines.

    The form is detected from the first non-blank character.  Missing or null
    keys give NULL.  With ``exact`` the total is the exact decimal, otherwise
    a double as the page uses it.
    """
    first = (
        spark.read.text(path)
        .select(F.ltrim(F.col("value")).alias("v"))
        .where(F.col("v") != "")
        .limit(1)
        .collect()
    )
    multi_line = bool(first) and first[0].v.startswith("[")
    raw = spark.read.schema(_PAGE_SUMMARY_SCHEMA).option("multiLine", str(multi_line).lower()).json(path)
    total = F.col("total") if exact else F.col("total").cast("double")
    return raw.select(
        "school",
        "students",
        total.alias("total"),
        F.col("perStudent").alias("per_student"),
        F.col("perPayment").alias("per_payment"),
        F.col("perYear").alias("per_year"),
    )
