"""Report jobs: the comparison page, chart data, trends and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import peers, rankings, reports, rollups
from ledgerlens.plans.base_sql import half_up, with_base
from ledgerlens.plans.context import SpendingJob
from ledgerlens.session import new_run_dir
from ledgerlens.sources import results
from ledgerlens.sources.tables import read_table, written

# The school the yearly comparison starts from, and the first year left out
# because it is still partial.
COMPARE_FIRST_SCHOOL = "Quilby Field High School"
COMPARE_CUTOFF_YEAR = 2019

_SUMMARY_SQL_BODY = f"""
, summ AS (
SELECT school, students, total,
       CASE WHEN students > 0 AND total IS NOT NULL THEN {half_up('total', 'students')} END AS per_student,
       CASE WHEN total IS NOT NULL THEN {half_up('total', 'years')} END AS per_year
FROM summary),
named AS (SELECT *, regexp_replace(school, '/', ' ') AS display_name FROM summ)
"""


def school_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.school_directory(SpendingJob(spark, data_dir).summary)


SCHOOL_DIRECTORY_SQL = with_base(
    _SUMMARY_SQL_BODY
    + """
SELECT school, display_name,
       CAST(row_number() OVER (ORDER BY upper(display_name), display_name, school) AS INTEGER) AS position
FROM named
"""
)


def build_school_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards for the comparison page, built from the summary as written to JSON."""
    job = SpendingJob(spark, data_dir)
    path = new_run_dir(spark, "school_summary")
    results.write_summary_json(job.summary, path)
    return reports.school_cards(results.read_summary_json(spark, path, exact=True))


def compare_school_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SpendingJob(spark, data_dir)
    requests = read_table(spark, data_dir, "comparison_requests")
    # One summary row per school at most, so the building roster bounds it.
    roster_rows = job.inputs.buildings.count()
    return reports.compare_school_pairs(requests, job.summary, lookup_rows=roster_rows)


COMPARE_SCHOOL_PAIRS_SQL = with_base(
    _SUMMARY_SQL_BODY
    + r"""
, lookup AS (
SELECT school, lower(regexp_replace(display_name, '^\s+|\s+$', '', 'g')) AS k, per_student, per_year FROM named),
req AS (SELECT DISTINCT request_id, left_name, right_name FROM comparison_requests)
SELECT req.request_id, l.school AS left_school, r.school AS right_school,
       l.per_student AS left_per_student, r.per_student AS right_per_student,
       l.per_year AS left_per_year, r.per_year AS right_per_year
FROM req
LEFT JOIN lookup l ON l.k = lower(regexp_replace(req.left_name, '^\s+|\s+$', '', 'g'))
LEFT JOIN lookup r ON r.k = lower(regexp_replace(req.right_name, '^\s+|\s+$', '', 'g'))
"""
)


def category_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_profiles(SpendingJob(spark, data_dir).normalized)


CATEGORY_PROFILES_SQL = with_base(
    "SELECT school, regexp_replace(school, '/', ' ') AS slug, account_desc, ratio FROM normalized"
)


def spending_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly costs for the charts; one written aggregate gives them and the list of charted schools."""
    costs = written(spark, rollups.school_category_year_costs(SpendingJob(spark, data_dir).attributed), "category_years")
    normalized = peers.normalize_categories(rollups.category_costs(costs))
    return reports.spending_histories(rollups.yearly_costs(costs), normalized)


SPENDING_HISTORIES_SQL = with_base(
    """
SELECT school, regexp_replace(school, '/', ' ') AS slug, year, cost FROM yearly
WHERE school IN (SELECT school FROM normalized)
"""
)


def compare_school_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly costs of the reference school and the busiest other school."""
    job = SpendingJob(spark, data_dir)
    return reports.compare_with_busiest(job.attributed, COMPARE_FIRST_SCHOOL, COMPARE_CUTOFF_YEAR)


COMPARE_SCHOOL_YEARS_SQL = with_base(
    f"""
, second AS (
SELECT school FROM attributed WHERE school <> '{COMPARE_FIRST_SCHOOL}'
GROUP BY school ORDER BY count(*) DESC, school LIMIT 1)
SELECT year,
  CAST(sum(cost) FILTER (WHERE school = '{COMPARE_FIRST_SCHOOL}') AS DECIMAL(28,2)) AS first_cost,
  CAST(sum(cost) FILTER (WHERE school IN (SELECT school FROM second)) AS DECIMAL(28,2)) AS second_cost
FROM yearly
WHERE year < {COMPARE_CUTOFF_YEAR}
  AND (school = '{COMPARE_FIRST_SCHOOL}' OR school IN (SELECT school FROM second))
GROUP BY year
"""
)


def yearly_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SpendingJob(spark, data_dir)
    return reports.yearly_per_student(job.yearly, job.roster)


YEARLY_PER_STUDENT_SQL = with_base(
    """
SELECT y.school, y.year, y.cost, r.students,
       CASE WHEN r.students > 0 AND y.cost IS NOT NULL THEN CAST(y.cost AS DOUBLE) / r.students END AS per_student
FROM yearly y LEFT JOIN roster r USING (school)
"""
)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_over_year_change(SpendingJob(spark, data_dir).yearly)


YEAR_OVER_YEAR_CHANGE_SQL = with_base(
    """
SELECT y.school, y.year, y.cost, p.cost AS prior_cost,
       CASE WHEN p.cost <> 0 THEN CAST(y.cost - p.cost AS DOUBLE) / abs(CAST(p.cost AS DOUBLE)) END AS change
FROM yearly y LEFT JOIN yearly p ON p.school = y.school AND p.year = y.year - 1
"""
)


def spend_by_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SpendingJob(spark, data_dir)
    return reports.spend_by_school_type(job.yearly, job.roster)


SPEND_BY_SCHOOL_TYPE_SQL = with_base(
    """
, t AS (
SELECT r.school_type, y.year, CAST(count(*) AS BIGINT) AS schools,
       CAST(sum(y.cost) AS DECIMAL(28,2)) AS total, CAST(sum(r.students) AS BIGINT) AS students
FROM yearly y LEFT JOIN roster r USING (school) GROUP BY r.school_type, y.year)
SELECT *, CASE WHEN students > 0 AND total IS NOT NULL THEN CAST(total AS DOUBLE) / students END AS per_student
FROM t
"""
)


def top_vendors_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_vendors(SpendingJob(spark, data_dir).attributed)


TOP_VENDORS_PER_SCHOOL_SQL = with_base(
    """
, v AS (
SELECT school, vendor_name, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM attributed WHERE vendor_name IS NOT NULL GROUP BY school, vendor_name HAVING sum(amount) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY school ORDER BY total DESC, vendor_name) AS INTEGER) AS rank FROM v)
SELECT school, rank, vendor_name, total FROM r WHERE rank <= 3
"""
)


def top_schools_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_schools_per_student(SpendingJob(spark, data_dir).summary)


TOP_SCHOOLS_PER_STUDENT_SQL = with_base(
    _SUMMARY_SQL_BODY
    + """
SELECT CAST(row_number() OVER (ORDER BY per_student DESC, school) AS INTEGER) AS rank,
       school, students, per_student
FROM summ WHERE per_student IS NOT NULL
ORDER BY per_student DESC, school LIMIT 10
"""
)


def payment_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.amount_quantiles(SpendingJob(spark, data_dir).attributed)


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.approx_distinct_vendors(SpendingJob(spark, data_dir).attributed)
