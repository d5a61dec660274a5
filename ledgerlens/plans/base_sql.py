"""Reference SQL fragments that state what the spending jobs return.

They are written for DuckDB over the input tables registered as views under
their table names, and serve as independent checks of the Spark jobs.  The
common table expressions define the current ledger, the scoped lines, the
cleaned roster and the attributed lines.
"""

CURRENT_LEDGER_CTE = r"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY voucher, voucher_line, distribution_line ORDER BY extracted_at DESC) AS rn
    FROM payments) WHERE rn = 1
),
dept AS (SELECT * FROM cur WHERE dept_name = 'Public School Dept'),
scoped AS (
  SELECT * FROM dept
  WHERE program IS NOT NULL
    AND NOT (contains(program, 'AcadSup') OR contains(program, 'CBSD')
             OR contains(program, 'Superintendent') OR contains(program, 'Officer'))
),
stripped AS (
  SELECT *, regexp_replace(replace(school, '*', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS n
  FROM buildings
),
roster AS (
  SELECT building_id,
         CASE WHEN suffix(n, 'High') OR suffix(n, 'Middle') OR suffix(n, 'Elementary')
              THEN n || ' School' ELSE n END AS school,
         address, latitude, longitude, school_type, grades, students
  FROM stripped
),
attributed AS (
  SELECT s.*, a.school, r.students, r.school_type
  FROM scoped s
  JOIN program_aliases a ON s.program = a.program
  JOIN roster r ON r.school = a.school
),
summary AS (
  SELECT school, students,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total,
         CAST(count(*) AS BIGINT) AS payments,
         CAST(count(DISTINCT year) AS BIGINT) AS years
  FROM attributed GROUP BY school, students
),
yearly AS (
  SELECT school, year, CAST(sum(amount) AS DECIMAL(28,2)) AS cost FROM attributed GROUP BY school, year
),
monthly AS (
  SELECT school, year, month_num AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS cost
  FROM attributed GROUP BY school, year, month_num
),
categories AS (
  SELECT school, account_desc, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM attributed GROUP BY school, account_desc
),
category_stats AS (
  SELECT account_desc, count(*) AS schools, sum(amount) AS s, max(amount) AS mx, min(amount) AS mn,
         count(*) FILTER (WHERE amount IS NULL OR amount <> 0) AS not_zero
  FROM categories GROUP BY account_desc
),
peer AS (
  SELECT c.school, c.account_desc, c.amount,
         CASE WHEN st.s <> 0 AND c.amount IS NOT NULL
              THEN CAST(c.amount AS DOUBLE) / (CAST(st.s AS DOUBLE) / st.schools) END AS ratio,
         st.schools, st.s, st.mx, st.mn, st.not_zero
  FROM categories c JOIN category_stats st ON c.account_desc IS NOT DISTINCT FROM st.account_desc
),
normalized AS (
  SELECT school, account_desc, ratio FROM peer
  WHERE schools >= 6 AND (
    (s > 0 AND mx * schools <= 10 * s) OR (s < 0 AND mn * schools >= 10 * s)
    OR (s = 0 AND not_zero = 0))
)
"""


def with_base(body: str) -> str:
    """A full query: the shared definitions followed by ``body``."""
    return "WITH " + CURRENT_LEDGER_CTE.strip() + "\n" + body.strip() + "\n"


def half_up(numerator: str, denominator: str) -> str:
    """SQL for ``floor(numerator / denominator + 0.5)`` as a bigint."""
    return f"CAST(floor(CAST({numerator} AS DOUBLE) / {denominator} + 0.5) AS BIGINT)"
