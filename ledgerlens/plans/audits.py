"""Ledger and roster audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit, ledger, roster
from ledgerlens.plans.base_sql import with_base
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_table

# The page of the program listing shown by default: zero-based, half-open.
PAGE_START = 10
PAGE_STOP = 20


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def _department(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.department_lines(ledger.current_ledger(_payments(spark, data_dir)))


def program_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.program_totals(_department(spark, data_dir))


PROGRAM_TOTALS_SQL = with_base(
    """
SELECT program, CAST(count(*) AS BIGINT) AS payments,
       CAST(floor(sum(amount) + 0.5) AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY program NULLS FIRST) AS INTEGER) AS position
FROM dept GROUP BY program
"""
)


def program_totals_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.page_rows(program_totals(spark, data_dir), PAGE_START, PAGE_STOP)


PROGRAM_TOTALS_PAGE_SQL = with_base(
    f"""
, listing AS (
SELECT program, CAST(count(*) AS BIGINT) AS payments,
       CAST(floor(sum(amount) + 0.5) AS BIGINT) AS total,
       CAST(row_number() OVER (ORDER BY program NULLS FIRST) AS INTEGER) AS position
FROM dept GROUP BY program)
SELECT * FROM listing WHERE position > {PAGE_START} AND position <= {PAGE_STOP}
"""
)


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.period_counts(ledger.current_ledger(_payments(spark, data_dir)))


PERIOD_COUNTS_SQL = with_base(
    """
SELECT month_num, year, CAST(count(*) AS BIGINT) AS payments,
       CAST(row_number() OVER (ORDER BY month_num, year) AS INTEGER) AS position
FROM cur GROUP BY month_num, year
"""
)


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.magnitude_histogram(_department(spark, data_dir))


MAGNITUDE_HISTOGRAM_SQL = with_base(
    """
SELECT CASE WHEN amount > 0 THEN 'positive' WHEN amount = 0 THEN 'zero' ELSE 'negative' END AS sign,
       CASE WHEN amount > 0 THEN CAST(floor(log10(amount)) AS INTEGER) END AS bucket,
       CAST(count(*) AS BIGINT) AS payments
FROM dept WHERE amount IS NOT NULL GROUP BY 1, 2
"""
)


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts by amount class, delivered with the program, period and
    magnitude listings.

    The current ledger is deduplicated once, pruned to the five columns the
    four outputs read, and written; all four outputs are computed from that
    table and written beside it.  Returns the counts.
    """
    run = new_run_dir(spark, "ledger_audit")
    columns = ["dept_name", "program", "amount", "month_num", "year"]
    ledger.current_ledger(_payments(spark, data_dir)).select(*columns).write.parquet(f"{run}/current")
    current = spark.read.parquet(f"{run}/current")
    department = ledger.department_lines(current)
    outputs = {
        "counts": audit.ledger_counts(department),
        "program_totals": audit.program_totals(department),
        "period_counts": audit.period_counts(current),
        "magnitude_histogram": audit.magnitude_histogram(department),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{run}/{name}")
    return spark.read.parquet(f"{run}/counts")


AUDIT_LEDGER_SQL = with_base(
    """
SELECT CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amounts,
       CAST(count(*) FILTER (WHERE amount > 0 AND amount < 1) AS BIGINT) AS small_amounts,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amounts
FROM dept
"""
)


def duplicate_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_payment_lines(_payments(spark, data_dir))


DUPLICATE_PAYMENT_LINES_SQL = """
SELECT voucher, voucher_line, distribution_line, extracted_at, CAST(count(*) AS BIGINT) AS copies
FROM payments
GROUP BY voucher, voucher_line, distribution_line, entered, month_num, fiscal_month, month, year,
         fiscal_year, vendor_name, account, account_desc, dept, dept_name, program, amount, extracted_at
HAVING count(*) > 1
"""


def restated_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.restated_payment_lines(_payments(spark, data_dir))


RESTATED_PAYMENT_LINES_SQL = """
SELECT voucher, voucher_line, distribution_line,
       CAST(count(DISTINCT extracted_at) AS BIGINT) AS versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
       arg_min_null(amount, extracted_at) AS first_amount, arg_max_null(amount, extracted_at) AS current_amount,
       arg_min_null(amount, extracted_at) IS DISTINCT FROM arg_max_null(amount, extracted_at) AS changed
FROM payments
GROUP BY voucher, voucher_line, distribution_line
HAVING count(DISTINCT extracted_at) > 1
"""


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_postings(ledger.current_ledger(_payments(spark, data_dir)))


LATE_POSTINGS_SQL = with_base(
    """
, lag AS (
SELECT voucher, voucher_line, distribution_line, year, month_num, extracted_at,
       CAST(date_diff('day', last_day(make_date(year, month_num, 1)),
                      CAST(timezone('UTC', extracted_at) AS DATE)) AS INTEGER) AS days_late
FROM cur)
SELECT * FROM lag WHERE days_late > 90
"""
)


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.category_spelling_variants(ledger.current_ledger(_payments(spark, data_dir)))


CATEGORY_SPELLING_VARIANTS_SQL = with_base(
    r"""
, spellings AS (
SELECT account_desc, lower(regexp_replace(account_desc, '^\s+|\s+$', '', 'g')) AS canonical,
       CAST(count(*) AS BIGINT) AS payments
FROM cur WHERE account_desc IS NOT NULL GROUP BY account_desc)
SELECT account_desc, canonical, payments FROM spellings
WHERE canonical IN (SELECT canonical FROM spellings GROUP BY canonical HAVING count(*) > 1)
"""
)


def roster_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.roster_quality_audit(read_table(spark, data_dir, "buildings"))


ROSTER_QUALITY_AUDIT_SQL = r"""
SELECT building_id, 'missing_students' AS issue FROM buildings WHERE students IS NULL
UNION ALL SELECT building_id, 'zero_students' FROM buildings WHERE students = 0
UNION ALL SELECT building_id, 'missing_coordinates' FROM buildings WHERE latitude IS NULL OR longitude IS NULL
UNION ALL SELECT building_id, 'positive_longitude' FROM buildings WHERE longitude > 0
UNION ALL SELECT building_id, 'name_needs_cleaning' FROM buildings
  WHERE contains(school, '*') OR regexp_matches(school, '^[\x00-\x20]|[\x00-\x20]$')
"""


def preview_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster.preview_roster(read_table(spark, data_dir, "buildings"))


PREVIEW_ROSTER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY building_id) AS INTEGER) AS position, *
FROM buildings ORDER BY building_id LIMIT 10
"""
