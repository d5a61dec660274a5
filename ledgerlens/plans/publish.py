"""The batch that publishes every result table, and the per-school chart data.

``publish_outputs`` attributes payments once, writes the attributed lines as
Parquet (cutting the lineage of the dedup shuffle and the dimension join), and
derives every result from that table.  All seven outputs of a run go into one
new version folder that is marked committed only after the last write, so
readers see one complete run, never a mix of runs or a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import peers, reports, roster, rollups
from ledgerlens.plans.base_sql import with_base
from ledgerlens.plans.context import SpendingJob
from ledgerlens.session import job_dir
from ledgerlens.sources import results, versioned
from ledgerlens.sources.tables import written

CSV_OUTPUTS = ("schools", "years", "months", "simple", "descs", "normalized")
JSON_OUTPUTS = ("summary",)

# What the result tables are derived from; the ledger's other columns are never shuffled.
LINE_COLUMNS = ("school", "students", "year", "month_num", "account_desc", "amount")

NORMALIZED_SCHEMA = T.StructType(
    [
        T.StructField("school", T.StringType()),
        T.StructField("account_desc", T.StringType()),
        T.StructField("ratio", T.DoubleType()),
    ]
)
YEARS_SCHEMA = T.StructType(
    [
        T.StructField("school", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("cost", T.DecimalType(28, 2)),
    ]
)


def build_outputs(job: SpendingJob, attributed: DataFrame) -> dict[str, DataFrame]:
    """Every published table, derived from one attributed table."""
    categories = rollups.category_costs(attributed)
    return {
        "schools": roster.clean_roster(job.inputs.buildings),
        "years": rollups.yearly_costs(attributed),
        "months": rollups.monthly_costs(attributed),
        "simple": rollups.simple_entries(attributed),
        "descs": categories,
        "normalized": peers.normalize_categories(categories),
        "summary": rollups.school_summary(attributed),
    }


def publish_outputs(spark: SparkSession, data_dir: str, publish_root: str) -> str:
    """Write all seven outputs as a new committed version; return its path."""
    job = SpendingJob(spark, data_dir)
    job.validate()
    version = versioned.begin_version(spark, publish_root)
    attributed = written(spark, job.attributed.select(*LINE_COLUMNS), "attributed_lines")
    for name, df in build_outputs(job, attributed).items():
        if name in JSON_OUTPUTS:
            results.write_summary_json(df, f"{version}/{name}")
        else:
            results.write_csv(df, f"{version}/{name}")
    versioned.mark_committed(spark, version)
    return version


def read_output(spark: SparkSession, version: str, name: str) -> DataFrame:
    if name in JSON_OUTPUTS:
        return results.read_summary_json(spark, f"{version}/{name}", exact=True)
    return results.read_result_csv(spark, f"{version}/{name}")


def output_counts(spark: SparkSession, version: str) -> DataFrame:
    """One row per published output with its row count, read from the files."""
    counts = [(name, spark.read.options(**results.RESULT_OPTIONS).csv(f"{version}/{name}").count()) for name in CSV_OUTPUTS]
    counts += [(name, spark.read.text(f"{version}/{name}").count()) for name in JSON_OUTPUTS]
    return spark.createDataFrame(counts, "output string, rows bigint")


def publish_school_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch and report how many rows each output holds."""
    version = publish_outputs(spark, data_dir, job_dir(spark, "school_outputs"))
    return output_counts(spark, version)


def chart_datasets(spark: SparkSession, version: str) -> DataFrame:
    """Both chart datasets from a published version's written outputs."""
    normalized = results.read_csv_with_schema(spark, f"{version}/normalized", NORMALIZED_SCHEMA)
    years = results.read_csv_with_schema(spark, f"{version}/years", YEARS_SCHEMA)
    return reports.chart_rows(
        reports.category_profiles(normalized), reports.spending_histories(years, normalized)
    )


CHART_SCHEMA = T.StructType(
    [
        T.StructField("school", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("slug", T.StringType()),
        T.StructField("chart", T.StringType()),
    ]
)


def write_charts(charts: DataFrame, path: str) -> None:
    """One dataset per school and chart; schools that share a slug get one each.

    Datasets are small but many, so they are dealt to a fixed number of tasks:
    by size alone, a single task would write every file.
    """
    tasks = int(charts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        charts.repartition(tasks, "slug", "school", "chart")
        .write.partitionBy("slug", "school", "chart")
        .options(**results.RESULT_OPTIONS)
        .csv(path)
    )


def publish_school_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outputs, then write each school's two chart datasets from them."""
    version = publish_outputs(spark, data_dir, job_dir(spark, "school_outputs"))
    charts_root = job_dir(spark, "school_charts")
    target = versioned.begin_version(spark, charts_root)
    write_charts(chart_datasets(spark, version), target)
    back = results.read_csv_with_schema(spark, target, CHART_SCHEMA)
    return back.select("school", "slug", "chart", "label", F.col("value"))


PUBLISH_SCHOOL_OUTPUTS_SQL = with_base(
    """
SELECT 'schools' AS output, CAST(count(*) AS BIGINT) AS rows FROM roster
UNION ALL SELECT 'years', count(*) FROM yearly
UNION ALL SELECT 'months', count(*) FROM monthly
UNION ALL SELECT 'simple', count(*) FROM attributed
UNION ALL SELECT 'descs', count(*) FROM categories
UNION ALL SELECT 'normalized', count(*) FROM normalized
UNION ALL SELECT 'summary', count(*) FROM summary
"""
)

PUBLISH_SCHOOL_CHARTS_SQL = with_base(
    """
SELECT school, regexp_replace(school, '/', ' ') AS slug, 'categories' AS chart,
       account_desc AS label, ratio AS value
FROM normalized
UNION ALL
SELECT school, regexp_replace(school, '/', ' '), 'history', CAST(year AS VARCHAR), CAST(cost AS DOUBLE)
FROM yearly WHERE school IN (SELECT school FROM normalized)
"""
)
