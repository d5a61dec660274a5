"""Watching budgets, purchases, categories and the roster over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import budgets, categories, merge, releases, reports, suppliers
from ledgerlens.plans import ingest
from ledgerlens.plans.base_sql import half_up, with_base
from ledgerlens.plans.context import SpendingJob
from ledgerlens.plans.reviews import SUPPLIERS_CTE
from ledgerlens.schemas import ROSTER_COLUMNS
from ledgerlens.sources.tables import read_table


def recategorise_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer ratios over repaired categories, so that spelling variants and missing descriptions distort no chart."""
    return categories.recategorised_spending(SpendingJob(spark, data_dir).attributed)


RECATEGORISE_SPENDING_SQL = with_base(
    r"""
, lines AS (
  SELECT school, account, amount, regexp_replace(account_desc, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g') AS name
  FROM attributed),
keyed AS (SELECT *, nullif(lower(name), '') AS key FROM lines),
names AS (
  SELECT key, name AS described FROM keyed WHERE key IS NOT NULL GROUP BY key, name
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, name) = 1),
usual AS (
  SELECT account, described AS usual FROM keyed JOIN names USING (key) WHERE account IS NOT NULL GROUP BY account, described
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, described) = 1),
totals AS (
  SELECT school, CASE WHEN key IS NULL THEN usual ELSE described END AS category, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM keyed LEFT JOIN names USING (key) LEFT JOIN usual USING (account) GROUP BY ALL),
means AS (
  SELECT category, count(*) AS schools, sum(amount) AS s, max(amount) AS mx, min(amount) AS mn,
         count(*) FILTER (WHERE amount IS NULL OR amount <> 0) AS not_zero
  FROM totals GROUP BY category)
SELECT t.school, t.category, t.amount,
       CASE WHEN s <> 0 THEN CAST(t.amount AS DOUBLE) / (CAST(s AS DOUBLE) / schools) END AS ratio,
       coalesce(schools >= 6 AND ((s > 0 AND mx * schools <= 10 * s) OR (s < 0 AND mn * schools >= 10 * s) OR (s = 0 AND not_zero = 0)), false) AS charted
FROM totals t JOIN means m ON t.category IS NOT DISTINCT FROM m.category
"""
)


def check_roster_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the new roster file would change, and which spending would lose its school; no table is touched."""
    job = SpendingJob(spark, data_dir, validate=False)
    release = ingest.latest_release_rows(ingest.ingest_roster_lines(spark, data_dir).accepted)
    resulting = merge.upsert(job.roster, release.select(*ROSTER_COLUMNS), ["building_id"])
    return releases.release_changes(job.roster, resulting, job.inputs.aliases, job.scoped)


def year_to_date_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's spending so far in the fiscal year, next to the same point of the year before."""
    return budgets.year_to_date(SpendingJob(spark, data_dir).attributed)


YEAR_TO_DATE_SPENDING_SQL = with_base(
    """
, spent AS (
  SELECT school, fiscal_year, fiscal_month, coalesce(sum(amount), 0) AS cost FROM attributed
  WHERE fiscal_month BETWEEN 1 AND 12 GROUP BY ALL),
grid AS (
  SELECT y.school, y.fiscal_year, CAST(m.fiscal_month AS INTEGER) AS fiscal_month
  FROM (SELECT DISTINCT school, fiscal_year FROM spent) y, range(1, 13) m(fiscal_month)
  WHERE y.fiscal_year < (SELECT max(fiscal_year) FROM spent)
     OR m.fiscal_month <= (SELECT max(fiscal_month) FROM spent WHERE fiscal_year = (SELECT max(fiscal_year) FROM spent))),
summed AS (
  SELECT g.*, CAST(coalesce(s.cost, 0) AS DECIMAL(28,2)) AS cost,
         CAST((SELECT coalesce(sum(e.cost), 0) FROM spent e
               WHERE e.school = g.school AND e.fiscal_year = g.fiscal_year AND e.fiscal_month <= g.fiscal_month) AS DECIMAL(28,2)) AS to_date
  FROM grid g LEFT JOIN spent s USING (school, fiscal_year, fiscal_month))
SELECT a.school, a.fiscal_year, a.fiscal_month, a.cost, a.to_date, b.to_date AS prior_to_date
FROM summed a LEFT JOIN summed b ON b.school = a.school AND b.fiscal_month = a.fiscal_month AND b.fiscal_year = a.fiscal_year - 1
"""
)


def popular_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pairs of schools the page's visitors compare, counting people beside views."""
    return reports.popular_comparisons(read_table(spark, data_dir, "comparison_views"), SpendingJob(spark, data_dir).roster)


POPULAR_COMPARISONS_SQL = with_base(
    r"""
, lookup AS (
  SELECT lower(regexp_replace(regexp_replace(school, '/', ' '), '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')) AS k, min(school) AS school
  FROM roster GROUP BY k),
shown AS (
  SELECT DISTINCT view_id, visitor_id,
         lower(regexp_replace(left_name, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')) AS lk,
         lower(regexp_replace(right_name, '^[\x09-\x0D\x{85}\p{Z}]+|[\x09-\x0D\x{85}\p{Z}]+$', '', 'g')) AS rk
  FROM comparison_views)
SELECT least(l.school, r.school) AS school_a, greatest(l.school, r.school) AS school_b,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors, CAST(count(DISTINCT view_id) AS BIGINT) AS views
FROM shown JOIN lookup l ON l.k = lk JOIN lookup r ON r.k = rk WHERE l.school <> r.school GROUP BY 1, 2
"""
)


def size_adjusted_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's yearly spending beside what schools of its type and size usually spend."""
    job = SpendingJob(spark, data_dir)
    return budgets.size_adjusted(job.summary, job.roster)


SIZE_ADJUSTED_SPENDING_SQL = with_base(
    f"""
, sized AS (
  SELECT s.school, r.school_type, CAST(s.students AS INTEGER) AS students, {half_up("s.total", "s.years")} AS per_year
  FROM summary s JOIN roster r ON r.school = s.school WHERE s.students > 0 AND s.total IS NOT NULL),
fitted AS (
  SELECT school_type, count(DISTINCT students) AS sizes, regr_slope(per_year, students) AS slope, regr_intercept(per_year, students) AS start
  FROM sized GROUP BY school_type)
SELECT s.school, s.school_type, s.students, s.per_year, CASE WHEN f.sizes > 1 THEN f.start + f.slope * s.students END AS expected
FROM sized s JOIN fitted f ON f.school_type = s.school_type
"""
)


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small bills of one supplier to one program that together reach the bidding limit within a week."""
    return suppliers.split_purchases(SpendingJob(spark, data_dir).bills)


SPLIT_PURCHASES_SQL = with_base(
    SUPPLIERS_CTE
    + r"""
, bills AS (
  SELECT n.vendor, c.program, c.voucher, sum(c.amount) AS amount, min(CAST(coalesce(
           CASE WHEN regexp_full_match(entered, '\d\d/\d\d/\d{4}') THEN try_strptime(entered, '%m/%d/%Y') END,
           CASE WHEN regexp_full_match(entered, '\d{4}-\d\d-\d\d 00:00:00') THEN try_strptime(entered, '%Y-%m-%d %H:%M:%S') END) AS DATE)) AS day
  FROM cur c JOIN named n ON n.vendor_name = c.vendor_name GROUP BY n.vendor, c.program, c.voucher),
small AS (SELECT * FROM bills WHERE amount > 0 AND amount < 10000 AND day IS NOT NULL),
starts AS (SELECT DISTINCT vendor, program, day FROM small)
SELECT f.vendor, f.program, f.day AS first_day, CAST(count(*) AS BIGINT) AS bills, CAST(sum(s.amount) AS DECIMAL(28,2)) AS total
FROM starts f JOIN small s ON s.vendor = f.vendor AND s.program IS NOT DISTINCT FROM f.program AND s.day BETWEEN f.day AND f.day + 6
GROUP BY f.vendor, f.program, f.day HAVING count(*) > 1 AND sum(s.amount) >= 10000
"""
)
