"""Attribution and per-school spending jobs.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the input tables as
Parquet.  The ``*_SQL`` constants state the same results in DuckDB SQL over
the input tables and are used as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import attribution, ledger, peers, roster, rollups
from ledgerlens.plans.base_sql import half_up, with_base
from ledgerlens.plans.context import SpendingJob
from ledgerlens.schemas import LINE_KEY
from ledgerlens.session import new_run_dir
from ledgerlens.sources import results
from ledgerlens.sources.tables import read_table, written


def scoped_school_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current school-department lines of school programs."""
    return ledger.scoped_school_ledger(read_table(spark, data_dir, "payments"))


SCOPED_SCHOOL_LEDGER_SQL = with_base(
    """
SELECT voucher, voucher_line, distribution_line, year, month_num, program, account_desc, amount
FROM scoped
"""
)


def clean_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned name of every building."""
    return roster.clean_school_names(read_table(spark, data_dir, "buildings"))


CLEAN_SCHOOL_NAMES_SQL = with_base(
    """
SELECT b.building_id, b.school AS raw_school, r.school
FROM buildings b JOIN roster r USING (building_id)
"""
)


def roster_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each building in cleaned-name order."""
    return roster.roster_ordinals(read_table(spark, data_dir, "buildings"))


ROSTER_ORDINALS_SQL = with_base(
    """
SELECT building_id, school,
       CAST(row_number() OVER (ORDER BY school, building_id) - 1 AS BIGINT) AS ordinal
FROM roster
"""
)


def alias_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crosswalk and roster problem, one row per kind and value."""
    return roster.alias_validation(
        read_table(spark, data_dir, "program_aliases"), read_table(spark, data_dir, "buildings")
    )


ALIAS_VALIDATION_SQL = with_base(
    r"""
SELECT 'duplicate_program' AS kind, program AS value, CAST(count(*) AS BIGINT) AS rows
FROM program_aliases GROUP BY program HAVING count(*) > 1
UNION ALL
SELECT 'unknown_school', school, count(*) FROM program_aliases
WHERE school NOT IN (SELECT school FROM roster) GROUP BY school
UNION ALL
SELECT 'duplicate_school', school, count(*) FROM roster GROUP BY school HAVING count(*) > 1
UNION ALL
SELECT 'padded_program', program, count(*) FROM program_aliases
WHERE regexp_matches(program, '^[\x00-\x20]|[\x00-\x20]$') GROUP BY program
"""
)


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped lines with the alias school, NULL on a miss; roster not consulted."""
    job = SpendingJob(spark, data_dir, validate=False)
    return attribution.resolve_aliases(job.scoped, job.inputs.aliases).select(*LINE_KEY, "program", "school")


RESOLVE_ALIASES_SQL = with_base(
    """
SELECT s.voucher, s.voucher_line, s.distribution_line, s.program, a.school
FROM scoped s LEFT JOIN program_aliases a ON s.program = a.program
"""
)


def attribute_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dimensions, attribute scoped lines, write the attributed table.

    The written Parquet table is what later jobs read; returning it read back
    also cuts the lineage of the dedup shuffle.
    """
    job = SpendingJob(spark, data_dir)
    path = new_run_dir(spark, "attributed_payments")
    job.attributed_table().write.parquet(path)
    return spark.read.parquet(path)


ATTRIBUTE_PAYMENTS_SQL = with_base(
    """
SELECT voucher, voucher_line, distribution_line, year, month_num, program, vendor_name,
       account_desc, amount, school, students
FROM attributed
"""
)


def simple_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.simple_entries(SpendingJob(spark, data_dir).attributed)


SIMPLE_ENTRIES_SQL = with_base(
    "SELECT school, account_desc, year, month_num AS month, amount FROM attributed"
)


def join_exact_name(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SpendingJob(spark, data_dir, validate=False)
    return attribution.join_exact_name(job.scoped, job.inputs.buildings)


JOIN_EXACT_NAME_SQL = with_base(
    """
SELECT s.voucher, s.voucher_line, s.distribution_line, r.building_id, r.school, r.students, s.amount
FROM scoped s JOIN roster r ON s.program = r.school
"""
)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SpendingJob(spark, data_dir, validate=False)
    return attribution.match_coverage(job.scoped, job.inputs.aliases, job.inputs.buildings)


MATCH_COVERAGE_SQL = with_base(
    """
, progs AS (
  SELECT s.program, CAST(count(*) AS BIGINT) AS payments FROM scoped s GROUP BY s.program
), matched AS (
  SELECT p.program, r.school, p.payments
  FROM progs p LEFT JOIN program_aliases a ON p.program = a.program
  LEFT JOIN (SELECT DISTINCT school FROM roster) r ON r.school = a.school
)
SELECT program, school, payments,
       CASE WHEN school IS NULL THEN 'unmatched' ELSE 'matched' END AS status
FROM matched
UNION ALL
SELECT NULL, school, 0, 'no_payments' FROM (SELECT DISTINCT school FROM roster) r
WHERE school NOT IN (SELECT school FROM matched WHERE school IS NOT NULL)
"""
)


def unmatched_program_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    job = SpendingJob(spark, data_dir, validate=False)
    return attribution.unmatched_program_spend(job.scoped, job.inputs.aliases, job.inputs.buildings)


UNMATCHED_PROGRAM_SPEND_SQL = with_base(
    """
SELECT s.program,
       CASE WHEN a.program IS NULL THEN 'no_alias' ELSE 'unknown_school' END AS reason,
       CAST(count(*) AS BIGINT) AS payments, CAST(sum(s.amount) AS DECIMAL(28,2)) AS total
FROM scoped s LEFT JOIN program_aliases a ON s.program = a.program
WHERE a.program IS NULL OR a.school NOT IN (SELECT school FROM roster)
GROUP BY s.program, reason
"""
)


def school_spending_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-school totals and rounded ratios, written as JSON lines and read back."""
    job = SpendingJob(spark, data_dir)
    path = new_run_dir(spark, "school_summary")
    results.write_summary_json(job.summary, path)
    return results.read_summary_json(spark, path, exact=True)


SCHOOL_SPENDING_SUMMARY_SQL = with_base(
    f"""
SELECT school, students, total,
       CASE WHEN students > 0 AND total IS NOT NULL THEN {half_up('total', 'students')} END AS per_student,
       CASE WHEN total IS NOT NULL THEN {half_up('total', 'payments')} END AS per_payment,
       CASE WHEN total IS NOT NULL THEN {half_up('total', 'years')} END AS per_year
FROM summary
"""
)


def monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SpendingJob(spark, data_dir).monthly


MONTHLY_COSTS_SQL = with_base("SELECT school, year, month, cost FROM monthly")


def yearly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SpendingJob(spark, data_dir).yearly


YEARLY_COSTS_SQL = with_base("SELECT school, year, cost FROM yearly")


def category_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SpendingJob(spark, data_dir).categories


CATEGORY_COSTS_SQL = with_base("SELECT school, account_desc, amount FROM categories")


def school_category_year_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.school_category_year_costs(SpendingJob(spark, data_dir).attributed)


SCHOOL_CATEGORY_YEAR_COSTS_SQL = with_base(
    """
SELECT school, account_desc, year, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM attributed GROUP BY school, account_desc, year
"""
)


def fiscal_year_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.fiscal_year_costs(SpendingJob(spark, data_dir).attributed)


FISCAL_YEAR_COSTS_SQL = with_base(
    """
SELECT school, fiscal_year, CAST(sum(amount) AS DECIMAL(28,2)) AS cost
FROM attributed GROUP BY school, fiscal_year
"""
)


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.category_means(SpendingJob(spark, data_dir).categories)


CATEGORY_MEANS_SQL = with_base(
    """
SELECT account_desc, CAST(schools AS BIGINT) AS schools, CAST(s AS DOUBLE) / schools AS mean
FROM category_stats
"""
)


def peer_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.peer_ratios(SpendingJob(spark, data_dir).categories)


PEER_RATIOS_SQL = with_base("SELECT school, account_desc, amount, ratio FROM peer")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return SpendingJob(spark, data_dir).normalized


NORMALIZE_CATEGORIES_SQL = with_base("SELECT school, account_desc, ratio FROM normalized")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.distinct_categories(SpendingJob(spark, data_dir).attributed)


DISTINCT_CATEGORIES_SQL = with_base("SELECT DISTINCT account_desc FROM attributed")


def category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.category_sets(SpendingJob(spark, data_dir).attributed)


CATEGORY_SETS_SQL = with_base(
    """
SELECT school,
       coalesce(list_sort(list(DISTINCT account_desc) FILTER (WHERE account_desc IS NOT NULL)), []) AS categories
FROM attributed GROUP BY school
"""
)


def whole_dollars_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.whole_dollars_per_student(SpendingJob(spark, data_dir).summary)


WHOLE_DOLLARS_PER_STUDENT_SQL = with_base(
    """
SELECT school, CAST(floor(total + 0.5) AS BIGINT) AS dollars, students,
       CAST(trunc(CAST(floor(total + 0.5) AS HUGEINT) / students) AS BIGINT) AS per_student
FROM summary WHERE students > 0 AND total IS NOT NULL
"""
)


def distinct_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.distinct_schools(SpendingJob(spark, data_dir).normalized)


DISTINCT_SCHOOLS_SQL = with_base("SELECT DISTINCT school FROM normalized")


def reconcile_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the four roll-ups agree, each computed on its own from one written copy of the lines."""
    columns = ["school", "students", "year", "month_num", "account_desc", "amount"]
    lines = written(spark, SpendingJob(spark, data_dir).attributed.select(*columns), "attributed_lines")
    return rollups.reconcile_summary_totals(
        rollups.school_summary(lines), rollups.monthly_costs(lines), rollups.yearly_costs(lines), rollups.category_costs(lines)
    )


RECONCILE_SUMMARY_TOTALS_SQL = with_base(
    """
, m AS (SELECT school, CAST(sum(cost) AS DECIMAL(28,2)) AS t FROM monthly GROUP BY school),
y AS (SELECT school, CAST(sum(cost) AS DECIMAL(28,2)) AS t FROM yearly GROUP BY school),
c AS (SELECT school, CAST(sum(amount) AS DECIMAL(28,2)) AS t FROM categories GROUP BY school)
SELECT s.school, s.total, m.t AS monthly_total, y.t AS yearly_total, c.t AS category_total,
       (m.t IS NOT DISTINCT FROM s.total AND y.t IS NOT DISTINCT FROM s.total
        AND c.t IS NOT DISTINCT FROM s.total) AS consistent
FROM summary s LEFT JOIN m USING (school) LEFT JOIN y USING (school) LEFT JOIN c USING (school)
"""
)


def attribution_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.operators.audit import attribution_rate_by_month as rate

    return rate(SpendingJob(spark, data_dir).resolved)


ATTRIBUTION_RATE_BY_MONTH_SQL = with_base(
    """
, res AS (
  SELECT s.year, s.month_num, s.amount, r.school
  FROM scoped s LEFT JOIN program_aliases a ON s.program = a.program
  LEFT JOIN roster r ON r.school = a.school
), agg AS (
  SELECT year, month_num, CAST(count(*) AS BIGINT) AS scoped_lines,
         CAST(count(*) FILTER (WHERE school IS NOT NULL) AS BIGINT) AS attributed_lines,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS scoped_total,
         CAST(coalesce(sum(amount) FILTER (WHERE school IS NOT NULL), 0) AS DECIMAL(28,2)) AS attributed_total
  FROM res GROUP BY year, month_num
)
SELECT *, CASE WHEN scoped_total <> 0 THEN CAST(attributed_total AS DOUBLE) / CAST(scoped_total AS DOUBLE) END AS share
FROM agg
"""
)
