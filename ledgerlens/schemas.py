"""Table schemas, key columns and the default scoping parameters."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# A payment line is identified by these three columns; a later extract can
# deliver the same line again with other values (a restatement).
LINE_KEY = ["voucher", "voucher_line", "distribution_line"]

# The sixteen ledger columns in extract-file order.
LEDGER_COLUMNS = [
    "voucher",
    "voucher_line",
    "distribution_line",
    "entered",
    "month_num",
    "fiscal_month",
    "month",
    "year",
    "fiscal_year",
    "vendor_name",
    "account",
    "account_desc",
    "dept",
    "dept_name",
    "program",
    "amount",
]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("voucher", T.StringType()),
        T.StructField("voucher_line", T.IntegerType()),
        T.StructField("distribution_line", T.IntegerType()),
        T.StructField("entered", T.StringType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("fiscal_month", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("account", T.IntegerType()),
        T.StructField("account_desc", T.StringType()),
        T.StructField("dept", T.StringType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("amount", MONEY),
    ]
)

ROSTER_COLUMNS = [
    "building_id",
    "school",
    "address",
    "latitude",
    "longitude",
    "school_type",
    "grades",
    "students",
]

# The department whose payments are attributed to schools.
SCHOOL_DEPARTMENT = "Public School Dept"

# Programs run centrally rather than by a school; a program whose name contains
# any of these (case-sensitive) is left out of school attribution.
CENTRAL_PROGRAM_TERMS = ("AcadSup", "CBSD", "Superintendent", "Officer")

# Roster names ending in one of these get ` School` appended when cleaned.
NAME_ENDINGS = ("High", "Middle", "Elementary")
NAME_SUFFIX = " School"

# Peer-normalisation thresholds: a category needs this many schools, and no
# school may exceed this multiple of the category mean.
MIN_SCHOOLS = 6
MAX_RATIO = 10
