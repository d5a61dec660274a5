"""Raw ledger and roster extract lines, parsed into typed tables in the JVM.

Extract files arrive as text and are dirty: unquoted vendor names with commas,
``$`` signs on amounts, short or blank rows, Windows line endings.  The input
is a table of physical lines (``source_file``, ``line_no``, ``line``), so the
parse is a narrow, per-row projection that scales with the number of lines and
never needs a shuffle.  Rejected lines are returned with a reason instead of
failing the job or disappearing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.csvline import fields_through_last_value, split_csv_fields
from ledgerlens.functions.names import clean_school_name
from ledgerlens.schemas import LEDGER_COLUMNS, MONEY, ROSTER_COLUMNS

LEDGER_WIDTH = len(LEDGER_COLUMNS)
# The vendor name is the tenth field; the six fields after it (account to
# amount) are taken from the end of the line when the vendor overflowed.
VENDOR_POSITION = 10
TAIL_WIDTH = 6

_INTEGER = r"^[+-]?[0-9]+\z"
_MONEY = r"^\$?[+-]?(?:[0-9]+(?:\.[0-9]{1,2})?|\.[0-9]{1,2})\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's header (line 1) and blank lines.

    One final carriage return is removed from every line first.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return lines.select("source_file", "line_no", text.alias("line")).where(
        (F.col("line_no") != 1) & (F.col("line") != "")
    )


def split_ledger_lines(lines: DataFrame) -> DataFrame:
    """Each data line as an array of unquoted fields and its field count."""
    fields = split_csv_fields("line")
    return data_lines(lines).select(
        "source_file", "line_no", fields.alias("fields"), F.size(fields).cast("int").alias("field_count")
    )


def _field(i: int) -> Column:
    """One-based field ``i`` of the repaired sixteen-field layout; NULL past the end."""
    return F.try_element_at(F.col("_f"), F.lit(i))


def _repaired(fields: Column) -> Column:
    """Sixteen fields: an overflowing vendor name is re-joined with commas."""
    n = F.size(fields)
    vendor = F.array_join(F.slice(fields, VENDOR_POSITION, n - (LEDGER_WIDTH - 1)), ",")
    head = F.slice(fields, 1, VENDOR_POSITION - 1)
    tail = F.slice(fields, -TAIL_WIDTH, TAIL_WIDTH)
    return F.when(n > LEDGER_WIDTH, F.concat(head, F.array(vendor), tail)).otherwise(fields)


def _evaluate_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` so that later filters cannot re-evaluate them.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the predicate, which here would repeat the field split
    for every typed column.  Emitting the row through a one-element generator
    keeps filters on its output above it, so each line is split once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _text(c: Column) -> Column:
    return F.when(c != "", c)


def _integer(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def _money(c: Column) -> Column:
    return F.when(c.rlike(_MONEY), F.regexp_replace(c, r"^\$", "").try_cast(MONEY))


@dataclass(frozen=True)
class ParsedExtract:
    """Typed rows of the accepted lines, and the rejected lines with a reason."""

    accepted: DataFrame
    rejected: DataFrame


_REQUIRED_INTEGERS = ("voucher_line", "distribution_line", "month_num", "fiscal_month", "year", "fiscal_year")


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed values and a rejection reason (NULL if accepted)."""
    split = data_lines(lines).withColumn("_raw", split_csv_fields("line"))
    typed = split.withColumn("_f", _repaired(F.col("_raw")))
    values = {}
    for position, name in enumerate(LEDGER_COLUMNS, start=1):
        raw = _field(position)
        if name in _REQUIRED_INTEGERS:
            values[name] = _integer(raw)
        elif name == "account":
            values[name] = F.when(raw == "", F.lit(None).cast("int")).otherwise(_integer(raw))
        elif name == "amount":
            values[name] = F.when(raw == "", F.lit(None).cast(MONEY)).otherwise(_money(raw))
        else:
            values[name] = _text(raw)
    short = F.size(F.col("_raw")) < LEDGER_WIDTH
    bad = [
        F.when(values[name].isNull(), F.lit(f"bad {name}")) for name in _REQUIRED_INTEGERS
    ] + [
        F.when((_field(11) != "") & values["account"].isNull(), F.lit("bad account")),
        F.when((_field(16) != "") & values["amount"].isNull(), F.lit("bad amount")),
    ]
    reason = F.when(short, F.lit(f"fewer than {LEDGER_WIDTH} fields")).otherwise(F.coalesce(*bad))
    return _evaluate_once(
        typed,
        [
            F.col("source_file"),
            F.col("line_no"),
            F.col("line"),
            *[values[name].alias(name) for name in LEDGER_COLUMNS],
            reason.alias("reason"),
        ],
    )


def _split_outcomes(parsed: DataFrame, columns: list[str]) -> ParsedExtract:
    accepted = parsed.where(F.col("reason").isNull()).select("source_file", "line_no", *columns)
    rejected = parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return ParsedExtract(accepted, rejected)


def load_ledger_extracts(lines: DataFrame) -> ParsedExtract:
    """Typed ledger rows of the accepted lines, and the quarantined lines."""
    return _split_outcomes(parse_ledger_lines(lines), LEDGER_COLUMNS)


def write_outcomes(parsed: DataFrame, path: str, columns: list[str]) -> ParsedExtract:
    """Write accepted rows and quarantined lines in one pass, and read them back.

    Rows land under ``status=accepted`` and ``status=quarantined``; the raw
    line is kept only for quarantined rows.  One scan and one parse serve both
    outputs.
    """
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    out = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).withColumn(
        "status", status
    )
    out.write.partitionBy("status").parquet(path)
    back = out.sparkSession.read.schema(out.schema).parquet(path)
    accepted = back.where(F.col("status") == "accepted").select("source_file", "line_no", *columns)
    rejected = back.where(F.col("status") == "quarantined").select("source_file", "line_no", "line", "reason")
    return ParsedExtract(accepted, rejected)


# Zero-based positions of the roster columns in a roster file line.
ROSTER_POSITIONS = {
    "building_id": 0,
    "school": 2,
    "address": 5,
    "latitude": 7,
    "longitude": 8,
    "school_type": 9,
    "grades": 10,
    "students": 26,
}
# A roster line needs more than this many fields, counted to its last value.
ROSTER_MIN_FIELDS = 30


def parse_roster_lines(lines: DataFrame) -> DataFrame:
    """Kept roster lines (long enough) with typed values and a rejection reason."""
    split = data_lines(lines).withColumn("_f", split_csv_fields("line"))
    kept = split.where(fields_through_last_value("_f") > ROSTER_MIN_FIELDS)

    def raw(name: str) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(ROSTER_POSITIONS[name] + 1))

    def number(name: str, pattern: str, spark_type: str) -> Column:
        c = raw(name)
        return F.when(c == "", F.lit(None).cast(spark_type)).otherwise(
            F.when(c.rlike(pattern), c.try_cast(spark_type))
        )

    values = {
        "building_id": number("building_id", _INTEGER, "bigint"),
        "school": clean_school_name(raw("school")),
        "address": raw("address"),
        "latitude": number("latitude", _DECIMAL, "double"),
        "longitude": number("longitude", _DECIMAL, "double"),
        "school_type": raw("school_type"),
        "grades": raw("grades"),
        "students": number("students", _INTEGER, "int"),
    }
    bad = [
        F.when((raw(name) != "") & values[name].isNull(), F.lit(f"bad {name}"))
        for name in ("building_id", "latitude", "longitude", "students")
    ]
    return _evaluate_once(
        kept,
        [
            F.col("source_file"),
            F.col("line_no"),
            F.col("line"),
            *[values[name].alias(name) for name in ROSTER_COLUMNS],
            F.coalesce(*bad).alias("reason"),
        ],
    )


def load_roster_lines(lines: DataFrame) -> ParsedExtract:
    """Cleaned roster rows of the kept lines, and the quarantined ones.

    Lines of 30 fields or fewer are dropped as incomplete, not quarantined.
    """
    return _split_outcomes(parse_roster_lines(lines), ROSTER_COLUMNS)
