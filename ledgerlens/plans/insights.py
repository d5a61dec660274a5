"""Further spending checks over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import insights
from ledgerlens.plans.base_sql import with_base
from ledgerlens.plans.context import SpendingJob


def school_vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dependent each school's spending is on its largest supplier."""
    return insights.vendor_concentration(SpendingJob(spark, data_dir).attributed)


SCHOOL_VENDOR_CONCENTRATION_SQL = with_base(
    """
, v AS (
  SELECT school, vendor_name, CAST(sum(amount) AS DECIMAL(28,2)) AS vendor_total
  FROM attributed WHERE amount IS NOT NULL GROUP BY school, vendor_name),
s AS (SELECT school, CAST(count(vendor_name) AS BIGINT) AS vendors, CAST(sum(vendor_total) AS DECIMAL(28,2)) AS total
      FROM v GROUP BY school),
t AS (SELECT school, vendor_name AS top_vendor, vendor_total AS top_total,
             row_number() OVER (PARTITION BY school ORDER BY vendor_total DESC, vendor_name) AS rk FROM v
      WHERE vendor_name IS NOT NULL)
SELECT s.school, s.vendors, s.total, t.top_vendor, t.top_total,
       CASE WHEN s.total > 0 THEN CAST(t.top_total AS DOUBLE) / CAST(s.total AS DOUBLE) END AS top_share
FROM s JOIN t ON s.school = t.school AND t.rk = 1
"""
)


def vendor_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """What schools spend with each vendor per category, to compare prices paid."""
    return insights.vendor_category_spend(SpendingJob(spark, data_dir).attributed)


VENDOR_SPEND_BY_CATEGORY_SQL = with_base(
    """
, ps AS (
  SELECT vendor_name, account_desc, school, count(*) AS lines,
         CAST(sum(amount) AS DECIMAL(28,2)) AS school_total
  FROM attributed WHERE vendor_name IS NOT NULL AND amount IS NOT NULL
  GROUP BY vendor_name, account_desc, school),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_name, account_desc ORDER BY school_total DESC, school) AS rk
  FROM ps)
SELECT vendor_name, account_desc, CAST(count(*) AS BIGINT) AS schools,
       CAST(sum(lines) AS BIGINT) AS payments,
       CAST(sum(school_total) AS DECIMAL(28,2)) AS total,
       CAST(sum(school_total) AS DOUBLE) / count(*) AS mean_per_school,
       max(CASE WHEN rk = 1 THEN school END) AS top_school,
       CAST(max(CASE WHEN rk = 1 THEN school_total END) AS DECIMAL(28,2)) AS top_school_total
FROM ranked
GROUP BY vendor_name, account_desc
"""
)


def restatement_impact_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much restated lines changed each school's total, first versus current amounts."""
    return insights.restatement_impact(SpendingJob(spark, data_dir).delivered)


RESTATEMENT_IMPACT_BY_SCHOOL_SQL = with_base(
    """
, delivered AS (
  SELECT p.*, r.school,
         row_number() OVER (PARTITION BY voucher, voucher_line, distribution_line ORDER BY extracted_at) AS a,
         row_number() OVER (PARTITION BY voucher, voucher_line, distribution_line ORDER BY extracted_at DESC) AS b,
         min(extracted_at) OVER k < max(extracted_at) OVER k AS restated
  FROM payments p
  LEFT JOIN program_aliases al ON al.program = p.program AND p.dept_name = 'Public School Dept'
    AND NOT (contains(p.program, 'AcadSup') OR contains(p.program, 'CBSD')
             OR contains(p.program, 'Superintendent') OR contains(p.program, 'Officer'))
  LEFT JOIN roster r ON r.school = al.school
  WINDOW k AS (PARTITION BY voucher, voucher_line, distribution_line)),
sides AS (
  SELECT school, voucher, voucher_line, distribution_line, amount AS first_amount, NULL AS current_amount
  FROM delivered WHERE restated AND a = 1 AND school IS NOT NULL
  UNION ALL
  SELECT school, voucher, voucher_line, distribution_line, NULL, amount
  FROM delivered WHERE restated AND b = 1 AND school IS NOT NULL)
SELECT school, CAST(count(DISTINCT (voucher, voucher_line, distribution_line)) AS BIGINT) AS restated_lines,
       CAST(sum(first_amount) AS DECIMAL(28,2)) AS first_total,
       CAST(sum(current_amount) AS DECIMAL(28,2)) AS current_total,
       CAST(coalesce(sum(current_amount), 0) - coalesce(sum(first_amount), 0) AS DECIMAL(28,2)) AS change
FROM sides GROUP BY school
"""
)


def unmatched_program_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unattributed school-department spending per program and month."""
    return insights.unmatched_program_months(SpendingJob(spark, data_dir).resolved)


UNMATCHED_PROGRAM_TREND_SQL = with_base(
    """
SELECT s.program, s.year, s.month_num, CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(s.amount) AS DECIMAL(28,2)) AS total
FROM scoped s LEFT JOIN program_aliases a ON s.program = a.program
LEFT JOIN roster r ON r.school = a.school
WHERE r.school IS NULL
GROUP BY s.program, s.year, s.month_num
"""
)
