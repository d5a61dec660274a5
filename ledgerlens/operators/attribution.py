"""Attribute scoped payment lines to schools through the alias crosswalk.

The ledger is the large side; the crosswalk and roster are dimensions.  The
dimension join is broadcast when its row count is below a checked bound, so the
ledger is never shuffled for attribution and a program holding a large share
of all lines costs nothing extra.  Above the bound the join falls back to a
shuffle join, where adaptive execution splits skewed ledger partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.roster import clean_roster
from ledgerlens.schemas import LINE_KEY

# Largest dimension (in rows) the library broadcasts.  A school roster or a
# program crosswalk holds thousands of rows, far below this.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the dimension, never the
    fact table.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def school_dimension(aliases: DataFrame, buildings: DataFrame) -> DataFrame:
    """Crosswalk joined to the cleaned roster: program -> school and its record."""
    roster = clean_roster(buildings)
    return aliases.select("program", "school").join(roster, "school", "inner")


def resolve_aliases(scoped: DataFrame, aliases: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Scoped lines with ``school`` from an exact program match, NULL on a miss."""
    lookup = bounded_broadcast(aliases.select("program", "school"), max_rows)
    return scoped.join(lookup, "program", "left")


def validated_dimension(
    aliases: DataFrame,
    buildings: DataFrame,
    alias_rows: int | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The school dimension, marked for broadcast when provably small.

    Valid inputs (unique programs and cleaned names, every alias school on
    the roster) give exactly one dimension row per alias, so the alias row
    count, as returned by ``require_valid_attribution_inputs``, bounds the
    dimension.  Without it the alias table is counted here.
    """
    dim = school_dimension(aliases, buildings)
    rows = aliases.limit(max_rows + 1).count() if alias_rows is None else alias_rows
    return F.broadcast(dim) if rows <= max_rows else dim


def attribute_lines(
    scoped: DataFrame,
    aliases: DataFrame,
    buildings: DataFrame,
    alias_rows: int | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Scoped lines that reach a school, with the school's roster record.

    Programs without an exact alias, or whose alias names no roster school, are
    dropped.  Call ``require_valid_attribution_inputs`` first: a duplicated
    program or school name would repeat lines.
    """
    dim = validated_dimension(aliases, buildings, alias_rows, max_rows)
    return scoped.join(dim, "program", "inner")


ATTRIBUTED_COLUMNS = [
    *LINE_KEY,
    "year",
    "month_num",
    "program",
    "vendor_name",
    "account_desc",
    "amount",
    "school",
    "students",
]


def join_exact_name(scoped: DataFrame, buildings: DataFrame) -> DataFrame:
    """Scoped lines whose program equals a cleaned roster name exactly.

    No crosswalk: this shows how far exact names go on their own.  A name
    shared by several buildings repeats the line once per building.
    """
    roster = bounded_broadcast(
        clean_roster(buildings).select(F.col("school").alias("program"), "building_id", "school", "students")
    )
    return scoped.join(roster, "program", "inner").select(
        *LINE_KEY, "building_id", "school", "students", "amount"
    )


def match_coverage(scoped: DataFrame, aliases: DataFrame, buildings: DataFrame) -> DataFrame:
    """Which programs matched which schools, which matched none, and which
    roster schools receive nothing.

    Lines are counted per program before any join, so the result is tiny
    whatever the ledger size.
    """
    per_program = scoped.groupBy("program").agg(F.count(F.lit(1)).alias("payments"))
    roster_names = clean_roster(buildings).select("school").distinct()
    valid_alias = aliases.select("program", "school").join(roster_names, "school", "left_semi")
    programs = per_program.join(valid_alias, "program", "left").select(
        "program",
        "school",
        "payments",
        F.when(F.col("school").isNotNull(), F.lit("matched")).otherwise(F.lit("unmatched")).alias("status"),
    )
    reached = programs.where(F.col("school").isNotNull()).select("school").distinct()
    idle = roster_names.join(reached, "school", "left_anti").select(
        F.lit(None).cast("string").alias("program"),
        "school",
        F.lit(0).cast("bigint").alias("payments"),
        F.lit("no_payments").alias("status"),
    )
    return programs.select("program", "school", F.col("payments").cast("bigint"), "status").unionByName(idle)


def unmatched_program_spend(scoped: DataFrame, aliases: DataFrame, buildings: DataFrame) -> DataFrame:
    """Scoped spending that reaches no school, per program, with the reason.

    Lines are aggregated per program first (partial aggregation before the
    shuffle), then the small per-program table is classified.
    """
    per_program = scoped.groupBy("program").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total")
    )
    roster_names = clean_roster(buildings).select("school").distinct()
    alias_status = aliases.select(
        "program", "school"
    ).join(roster_names.withColumn("_known", F.lit(True)), "school", "left")
    classified = per_program.join(alias_status, "program", "left")
    return classified.where(F.col("_known").isNull()).select(
        "program",
        F.when(F.col("school").isNull(), F.lit("no_alias")).otherwise(F.lit("unknown_school")).alias("reason"),
        F.col("payments").cast("bigint"),
        F.col("total").cast("decimal(28,2)"),
    )
