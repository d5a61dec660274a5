"""The school roster: cleaned names, ordinals, validation and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.names import clean_school_name, has_edge_control
from ledgerlens.operators.ordering import with_position
from ledgerlens.schemas import ROSTER_COLUMNS


def clean_school_names(buildings: DataFrame) -> DataFrame:
    """Each building's raw name next to its cleaned lookup name."""
    return buildings.select(
        "building_id",
        F.col("school").alias("raw_school"),
        clean_school_name("school").alias("school"),
    )


def clean_roster(buildings: DataFrame) -> DataFrame:
    """The roster with ``school`` replaced by its cleaned name."""
    return buildings.select(
        *[clean_school_name("school").alias("school") if c == "school" else F.col(c) for c in ROSTER_COLUMNS]
    )


def roster_ordinals(buildings: DataFrame) -> DataFrame:
    """0-based position of each building when sorted by cleaned name.

    Strings sort by code point, so ``Z`` comes before ``a``; ties go by
    building id.  A crosswalk that stores roster positions instead of names
    can be converted once by joining on ``ordinal``.
    """
    cleaned = clean_school_names(buildings).select("building_id", "school")
    return with_position(
        cleaned, [F.col("school").asc(), F.col("building_id").asc()], name="ordinal", start=0
    ).select("building_id", "school", F.col("ordinal").cast("bigint"))


def alias_validation(aliases: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every crosswalk and roster problem that would make attribution wrong.

    Kinds: ``duplicate_program`` (a program on several alias rows),
    ``unknown_school`` (an alias school that is no cleaned roster name),
    ``duplicate_school`` (a cleaned name shared by several buildings) and
    ``padded_program`` (a program with leading or trailing blanks or control
    characters, which can never equal a ledger spelling that lacks them).
    """
    roster_names = clean_school_names(buildings).select("school")
    duplicate_program = (
        aliases.groupBy("program")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("duplicate_program").alias("kind"), F.col("program").alias("value"), "rows")
    )
    unknown_school = (
        aliases.join(roster_names.distinct(), "school", "left_anti")
        .groupBy("school")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("unknown_school").alias("kind"), F.col("school").alias("value"), "rows")
    )
    duplicate_school = (
        roster_names.groupBy("school")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("duplicate_school").alias("kind"), F.col("school").alias("value"), "rows")
    )
    padded_program = (
        aliases.where(has_edge_control("program"))
        .groupBy("program")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("padded_program").alias("kind"), F.col("program").alias("value"), "rows")
    )
    return (
        duplicate_program.unionByName(unknown_school)
        .unionByName(duplicate_school)
        .unionByName(padded_program)
        .select("kind", "value", F.col("rows").cast("bigint"))
    )


class AttributionInputError(ValueError):
    """The crosswalk or roster would attribute payments wrongly."""


def require_valid_attribution_inputs(aliases: DataFrame, buildings: DataFrame) -> int:
    """Fail when a program is aliased twice, an alias names an unknown school,
    or two buildings share a cleaned name; return the crosswalk's row count.

    One small job over the two dimension tables returns a bounded summary:
    per problem kind, how many values are affected and one example, plus the
    number of alias rows.  With valid inputs the school dimension has exactly
    one row per alias, so that count bounds what attribution broadcasts.
    """
    names = clean_school_names(buildings).select("school")
    keyed = aliases.select(F.lit("duplicate_program").alias("kind"), F.col("program").alias("value")).unionByName(
        names.select(F.lit("duplicate_school").alias("kind"), F.col("school").alias("value"))
    )
    duplicates = keyed.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    unknown = aliases.join(names, "school", "left_anti").select(
        F.lit("unknown_school").alias("kind"), F.col("school").alias("value")
    )
    problems = (
        duplicates.select("kind", "value")
        .unionByName(unknown)
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("example"))
    )
    size = aliases.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("alias_rows").alias("kind"), "n", F.lit(None).cast("string").alias("example")
    )
    found = {r.kind: r for r in problems.unionByName(size).collect()}
    issues = [r for kind, r in sorted(found.items()) if kind != "alias_rows"]
    if issues:
        listed = "; ".join(f"{r.kind}: {r.n} values, e.g. {r.example!r}" for r in issues)
        raise AttributionInputError(f"crosswalk or roster is inconsistent: {listed}")
    return int(found["alias_rows"].n) if "alias_rows" in found else 0


def require_unique_school_names(roster: DataFrame, shown: int = 20) -> None:
    """Fail when two roster rows share a cleaned school name."""
    dup = (
        roster.groupBy("school")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .limit(shown)
        .collect()
    )
    if dup:
        listed = "; ".join(f"{r.school!r} ({r.rows} rows)" for r in dup)
        raise AttributionInputError(f"cleaned school names are not unique: {listed}")


def roster_quality_audit(buildings: DataFrame) -> DataFrame:
    """One row per building and suspicious value found."""
    issue_flags = F.array(
        F.when(F.col("students").isNull(), F.lit("missing_students")),
        F.when(F.col("students") == 0, F.lit("zero_students")),
        F.when(
            F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_coordinates")
        ),
        F.when(F.col("longitude") > 0, F.lit("positive_longitude")),
        F.when(
            F.col("school").contains("*") | has_edge_control("school"), F.lit("name_needs_cleaning")
        ),
    )
    return (
        buildings.select("building_id", F.explode(issue_flags).alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def preview_roster(buildings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buildings with the smallest ids, raw, numbered from 1."""
    first = buildings.orderBy(F.col("building_id").asc()).limit(n)
    return with_position(first, [F.col("building_id").asc()]).select("position", *ROSTER_COLUMNS)
