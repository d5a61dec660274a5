"""The current ledger and the school department's scoped lines.

Extracts can deliver a payment line more than once: as an exact copy, or as a
restatement with other values in a later extract.  The current ledger keeps the
latest version of each line key.  Scoping then keeps the school department's
lines that belong to a school rather than a central program.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schemas import CENTRAL_PROGRAM_TERMS, LINE_KEY, SCHOOL_DEPARTMENT


#: Rows that one task sorts at most; with all columns they take some 200 MB of its memory.
ROWS_PER_TASK = 500_000


def spread_by(rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` shuffled by ``keys`` into as many partitions as keep each task's share bounded.

    The session's number of shuffle partitions is used while it suffices.
    Parquet files tell their row counts, so counting reads no column.
    """
    needed = -(-rows.count() // rows_per_task)
    enough = needed <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(*keys) if enough else rows.repartition(needed, *keys)


def current_ledger(payments: DataFrame, version_col: str = "extracted_at", by: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per line key: the version with the latest ``version_col``.

    Copies share their key and version, so any one of them stands for all.
    The plan is one shuffle on ``by``, some or all columns of the line key; later
    steps that group by those need no further shuffle.  Rows are shuffled before
    they are ranked: few lines have older versions, so sorting them once more
    ahead of the shuffle would cost memory and disk and drop next to nothing.
    Columns the caller never selects are pruned before the shuffle.
    """
    latest_first = Window.partitionBy(*LINE_KEY).orderBy(F.col(version_col).desc())
    return (
        spread_by(payments, by)
        .withColumn("_version_rank", F.row_number().over(latest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def in_department(name: str = SCHOOL_DEPARTMENT) -> Column:
    """Exact, case-sensitive match on the department name."""
    return F.col("dept_name") == F.lit(name)


def is_school_program(terms: Sequence[str] = CENTRAL_PROGRAM_TERMS) -> Column:
    """Program is present and contains none of the central-program terms."""
    central = F.lit(False)
    for term in terms:
        central = central | F.col("program").contains(term)
    return F.col("program").isNotNull() & ~central


def department_lines(current: DataFrame, department: str = SCHOOL_DEPARTMENT) -> DataFrame:
    """Current lines of one department, with no program filter."""
    return current.where(in_department(department))


def scope_school_lines(
    current: DataFrame,
    department: str = SCHOOL_DEPARTMENT,
    central_terms: Sequence[str] = CENTRAL_PROGRAM_TERMS,
) -> DataFrame:
    """Current lines of the school department that belong to school programs."""
    return current.where(in_department(department) & is_school_program(central_terms))


def scoped_school_ledger(payments: DataFrame) -> DataFrame:
    """The scoped lines with the columns analysts browse."""
    return scope_school_lines(current_ledger(payments)).select(
        *LINE_KEY, "year", "month_num", "program", "account_desc", "amount"
    )
