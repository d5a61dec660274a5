"""Reviews of spending over a folder of input tables: history, neighbours, outliers, suppliers and budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import budgets, extremes, history, nearby, suppliers
from ledgerlens.plans.base_sql import half_up, with_base
from ledgerlens.plans.context import SpendingJob


def school_totals_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's total as it stood after every monthly extract, to explain figures published earlier."""
    return history.totals_as_published(SpendingJob(spark, data_dir).delivered)


SCHOOL_TOTALS_AS_PUBLISHED_SQL = with_base(
    """
, extracts AS (SELECT DISTINCT last_day(CAST(extracted_at AS DATE)) AS as_of FROM payments),
known AS (
  SELECT e.as_of, p.*, row_number() OVER (
    PARTITION BY e.as_of, voucher, voucher_line, distribution_line ORDER BY extracted_at DESC) AS rn
  FROM extracts e JOIN payments p ON CAST(p.extracted_at AS DATE) <= e.as_of)
SELECT r.school, k.as_of, CAST(count(*) AS BIGINT) AS payments, CAST(sum(k.amount) AS DECIMAL(28,2)) AS total
FROM known k JOIN program_aliases a ON a.program = k.program JOIN roster r ON r.school = a.school
WHERE k.rn = 1 AND k.dept_name = 'Public School Dept'
  AND NOT (contains(k.program, 'AcadSup') OR contains(k.program, 'CBSD')
           OR contains(k.program, 'Superintendent') OR contains(k.program, 'Officer'))
GROUP BY r.school, k.as_of
"""
)


def nearby_school_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per student beside that of the three nearest schools of the same type."""
    job = SpendingJob(spark, data_dir)
    return nearby.nearby_spending(job.summary, job.roster)


NEARBY_SCHOOL_SPENDING_SQL = with_base(
    f"""
, placed AS (
  SELECT s.school, r.school_type, radians(r.latitude) AS lat, radians(r.longitude) AS lon,
         {half_up("s.total", "s.students")} AS per_student
  FROM summary s JOIN roster r ON r.school = s.school
  WHERE s.students > 0 AND s.total IS NOT NULL AND r.latitude IS NOT NULL AND r.longitude <= 0),
pairs AS (
  SELECT a.school, b.school AS neighbour, a.per_student, b.per_student AS neighbour_per_student,
         2 * 6371 * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS distance_km
  FROM placed a JOIN placed b ON a.school_type = b.school_type AND a.school <> b.school),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY school ORDER BY distance_km, neighbour) AS INTEGER) AS rank FROM pairs)
SELECT school, rank, neighbour, distance_km, per_student, neighbour_per_student FROM ranked WHERE rank <= 3
"""
)


def extreme_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed lines a thousand times above their category's median, which look like keying errors."""
    return extremes.extreme_payments(SpendingJob(spark, data_dir).attributed)


EXTREME_PAYMENTS_SQL = with_base(
    """
, sized AS (SELECT *, CAST(abs(amount) AS DOUBLE) AS size FROM attributed WHERE amount <> 0),
medians AS (SELECT account_desc, quantile_cont(size, 0.5) AS category_median FROM sized GROUP BY account_desc)
SELECT voucher, voucher_line, distribution_line, school, s.account_desc, amount, category_median, size / category_median AS ratio
FROM sized s JOIN medians m ON m.account_desc IS NOT DISTINCT FROM s.account_desc
WHERE size >= 1000 * category_median
"""
)


def consolidate_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor spelling of the ledger with the one name of its supplier."""
    return suppliers.consolidated_vendors(SpendingJob(spark, data_dir).current)


SUPPLIERS_CTE = r"""
, spelled AS (
  SELECT vendor_name, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
         array_to_string(list_filter(string_split(regexp_replace(lower(vendor_name), '[^\p{L}\p{M}\p{Nd}]', ' ', 'g'), ' '),
           lambda w: w NOT IN ('', 'inc', 'llc', 'ltd', 'co', 'corp')), ' ') AS form
  FROM cur WHERE vendor_name IS NOT NULL GROUP BY vendor_name),
named AS (
  SELECT *, first_value(vendor_name) OVER (
    PARTITION BY form, CASE WHEN form = '' THEN vendor_name END ORDER BY payments DESC, vendor_name) AS vendor
  FROM spelled)
"""
CONSOLIDATE_VENDOR_NAMES_SQL = with_base(SUPPLIERS_CTE + "SELECT vendor_name, vendor, payments, total FROM named")


def possible_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal bills of one supplier on different vouchers of a fiscal year."""
    return suppliers.possible_double_payments(SpendingJob(spark, data_dir).bills)


POSSIBLE_DOUBLE_PAYMENTS_SQL = with_base(
    SUPPLIERS_CTE
    + """
SELECT n.vendor, c.program, c.fiscal_year, c.amount, CAST(count(DISTINCT c.voucher) AS BIGINT) AS vouchers,
       CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT c.year * 100 + c.month_num) AS BIGINT) AS months,
       CAST(c.amount * (count(DISTINCT c.voucher) - 1) AS DECIMAL(28,2)) AS at_risk
FROM cur c JOIN named n ON n.vendor_name = c.vendor_name WHERE c.amount > 0
GROUP BY n.vendor, c.program, c.fiscal_year, c.amount HAVING count(DISTINCT c.voucher) > 1
"""
)


#: Calendar years that the ledger covers whole.
FIRST_WHOLE_YEAR, LAST_WHOLE_YEAR = 2013, 2018


def school_spending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's spending of every school, on the straight line through its history."""
    return budgets.spending_forecast(SpendingJob(spark, data_dir).yearly, FIRST_WHOLE_YEAR, LAST_WHOLE_YEAR)


SCHOOL_SPENDING_FORECAST_SQL = with_base(
    """
, h AS (SELECT school, year, cost FROM yearly WHERE year BETWEEN 2013 AND 2018 AND cost IS NOT NULL)
SELECT s.school, 2019 AS year, CAST(count(h.year) AS BIGINT) AS years,
       max(CASE WHEN h.year = 2018 THEN h.cost END) AS last_cost,
       CASE WHEN count(h.year) > 1 THEN regr_intercept(CAST(h.cost AS DOUBLE), h.year - 2019) END AS forecast
FROM (SELECT DISTINCT school FROM yearly) s LEFT JOIN h ON h.school = s.school GROUP BY s.school
"""
)


def full_cost_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a student costs once the central administration's spending is shared among the schools."""
    job = SpendingJob(spark, data_dir)
    return budgets.full_cost_per_student(job.yearly, job.roster, job.department)


FULL_COST_PER_STUDENT_SQL = with_base(
    """
, central AS (
  SELECT year, CAST(sum(amount) AS DOUBLE) AS central FROM dept
  WHERE contains(program, 'AcadSup') OR contains(program, 'CBSD') OR contains(program, 'Superintendent') OR contains(program, 'Officer')
  GROUP BY year),
rows_ AS (
  SELECT y.school, y.year, y.cost, r.students, coalesce(c.central, 0) AS central,
         sum(coalesce(r.students, 0)) OVER (PARTITION BY y.year) AS everyone
  FROM yearly y JOIN roster r ON r.school = y.school LEFT JOIN central c ON c.year = y.year),
shared AS (SELECT *, CASE WHEN everyone <> 0 THEN central * coalesce(students, 0) / everyone END AS central_share FROM rows_)
SELECT school, year, cost, students, central_share,
       CASE WHEN students <> 0 THEN (CAST(cost AS DOUBLE) + central_share) / students END AS full_per_student
FROM shared
"""
)
