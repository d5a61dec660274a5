"""Report datasets: the comparison page, chart data and trend tables.

These work on per-school or per-school-year tables, which are small next to the
ledger; joins between them are broadcast when their size is checked small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import dollars_text
from ledgerlens.functions.names import display_name, encode_uri_component, folded
from ledgerlens.operators.attribution import MAX_BROADCAST_ROWS, bounded_broadcast
from ledgerlens.operators.ordering import with_position
from ledgerlens.schemas import MONEY_SUM
from ledgerlens.sources.tables import written

# Default chart image locations for the comparison page's cards.
CATEGORY_CHART_BASE = "https://charts.example.org/cats/"
HISTORY_CHART_BASE = "https://charts.example.org/history/"


def _directory_order() -> list[F.Column]:
    return [F.upper(F.col("display_name")).asc(), F.col("display_name").asc(), F.col("school").asc()]


def school_directory(summary: DataFrame) -> DataFrame:
    """Display names in case-insensitive order, positioned from 1."""
    named = summary.select("school", display_name("school").alias("display_name"))
    return with_position(named, _directory_order()).select("school", "display_name", "position")


def school_cards(
    summary: DataFrame,
    category_base: str = CATEGORY_CHART_BASE,
    history_base: str = HISTORY_CHART_BASE,
) -> DataFrame:
    """Per-school cards: display name, position, formatted figures and chart links."""
    named = summary.withColumn("display_name", display_name("school"))
    encoded = F.concat(encode_uri_component("display_name"), F.lit(".png"))
    cards = named.select(
        "school",
        "display_name",
        F.col("students").cast("int"),
        dollars_text("per_student").alias("per_student_text"),
        dollars_text("per_year").alias("per_year_text"),
        F.concat(F.lit(category_base), encoded).alias("category_url"),
        F.concat(F.lit(history_base), encoded).alias("history_url"),
    )
    return with_position(cards, _directory_order()).select(
        "school",
        "display_name",
        "position",
        "students",
        "per_student_text",
        "per_year_text",
        "category_url",
        "history_url",
    )


def _lookup_name(c: F.Column) -> F.Column:
    """Typed or chosen name as matched against display names."""
    return folded(c)


def compare_school_pairs(
    requests: DataFrame,
    summary: DataFrame,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Each distinct request with both chosen schools' figures side by side.

    Names are matched against the schools' display names (as on their
    cards).  The lookup has one row per school.  ``lookup_rows`` bounds
    that (the roster size, say); when it is within the broadcast limit the
    lookup is broadcast, so requests are never shuffled to meet it.  Without
    a bound the lookup is counted first.
    """
    lookup = summary.select(
        "school", _lookup_name(display_name("school")).alias("_name"), "per_student", "per_year"
    )
    # Two display names could fold to one lookup name; keep the first school.
    first = Window.partitionBy("_name").orderBy("school")
    lookup = lookup.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank")
    if lookup_rows is None:
        lookup = bounded_broadcast(lookup)
    elif lookup_rows <= MAX_BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    reqs = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        _lookup_name(F.col("left_name")).alias("_left"),
        _lookup_name(F.col("right_name")).alias("_right"),
    )
    # The same lookup meets both names, so its broadcast is built once and reused.
    left, right = lookup.alias("l"), lookup.alias("r")
    paired = reqs.join(left, F.col("_left") == F.col("l._name"), "left").join(
        right, F.col("_right") == F.col("r._name"), "left"
    )
    return paired.select(
        "request_id",
        F.col("l.school").alias("left_school"),
        F.col("r.school").alias("right_school"),
        F.col("l.per_student").alias("left_per_student"),
        F.col("r.per_student").alias("right_per_student"),
        F.col("l.per_year").alias("left_per_year"),
        F.col("r.per_year").alias("right_per_year"),
    )


def popular_comparisons(views: DataFrame, roster: DataFrame) -> DataFrame:
    """Visitors and views of every pair of schools compared, whichever side each stood on.

    Copies of a view count once.  Views that name no school, or one school
    twice, are left out.  Views are first counted per pair and visitor, so one
    visitor with very many views is combined before the shuffle.
    """
    named = roster.groupBy(_lookup_name(display_name("school")).alias("_name")).agg(F.min("school").alias("school"))
    lookup = bounded_broadcast(written(views.sparkSession, named, "school_names"))
    left, right = lookup.alias("l"), lookup.alias("r")
    shown = views.dropDuplicates(["view_id"]).select("visitor_id", _lookup_name(F.col("left_name")).alias("_left"), _lookup_name(F.col("right_name")).alias("_right"))
    paired = shown.join(left, F.col("_left") == F.col("l._name")).join(right, F.col("_right") == F.col("r._name")).where("l.school <> r.school")
    per_visitor = paired.groupBy(
        F.least("l.school", "r.school").alias("school_a"), F.greatest("l.school", "r.school").alias("school_b"), "visitor_id"
    ).agg(F.count(F.lit(1)).alias("views"))
    return per_visitor.groupBy("school_a", "school_b").agg(F.count("visitor_id").alias("visitors"), F.sum("views").alias("views"))


def category_profiles(normalized: DataFrame) -> DataFrame:
    """Normalised ratios tagged with each school's path-safe slug."""
    return normalized.select("school", display_name("school").alias("slug"), "account_desc", "ratio")


def spending_histories(yearly: DataFrame, normalized: DataFrame) -> DataFrame:
    """Yearly costs of the schools that have a category chart.

    Both sides are per-school aggregates; adaptive execution broadcasts the
    smaller one at run time.
    """
    charted = normalized.select("school").distinct()
    return yearly.join(charted, "school", "left_semi").select(
        "school", display_name("school").alias("slug"), "year", "cost"
    )


def compare_with_busiest(attributed: DataFrame, first: str, cutoff: int) -> DataFrame:
    """Yearly costs of ``first`` and of the busiest other school, side by side.

    A single (school, year) aggregate gives both the yearly costs and the line
    counts that pick the second school.  It is written first, so the ledger is
    read once.  The pick is a top-1 over per-school totals (one row), broadcast
    back by an equi-join, so nothing is collected to the driver.
    """
    per_year = attributed.groupBy("school", "year").agg(
        F.sum("amount").cast(MONEY_SUM).alias("cost"), F.count(F.lit(1)).alias("lines")
    )
    per_year = written(attributed.sparkSession, per_year, "school_years")
    second = (
        per_year.where(F.col("school") != first)
        .groupBy("school")
        .agg(F.sum("lines").alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("school").asc())
        .limit(1)
        .select(F.col("school").alias("_second"))
    )
    tagged = filter_before_year(per_year, cutoff).join(
        F.broadcast(second), F.col("school") == F.col("_second"), "left"
    )
    kept = tagged.where((F.col("school") == first) | F.col("_second").isNotNull())
    return kept.groupBy("year").agg(
        F.sum(F.when(F.col("school") == first, F.col("cost"))).cast(MONEY_SUM).alias("first_cost"),
        F.sum(F.when(F.col("_second").isNotNull(), F.col("cost"))).cast(MONEY_SUM).alias("second_cost"),
    )


def yearly_per_student(yearly: DataFrame, roster: DataFrame) -> DataFrame:
    """Yearly cost over the school's enrolment, as a double."""
    students = bounded_broadcast(roster.select("school", "students"))
    joined = yearly.join(students, "school", "left")
    per_student = F.when(
        (F.col("students") > 0) & F.col("cost").isNotNull(),
        F.col("cost").cast("double") / F.col("students"),
    )
    return joined.select("school", "year", "cost", "students", per_student.alias("per_student"))


def year_over_year_change(yearly: DataFrame) -> DataFrame:
    """Each yearly cost next to the same school's cost for the year before.

    A self-join on (school, year - 1), not a window: a gap year gives NULL
    rather than bridging to an older year, and no school's history has to sit
    in one task.
    """
    prior = yearly.select(
        "school", (F.col("year") + 1).alias("year"), F.col("cost").alias("prior_cost")
    )
    joined = yearly.join(prior, ["school", "year"], "left")
    change = F.when(
        F.col("cost").isNotNull() & F.col("prior_cost").isNotNull() & (F.col("prior_cost") != 0),
        (F.col("cost") - F.col("prior_cost")).cast("double") / F.abs(F.col("prior_cost")).cast("double"),
    )
    return joined.select("school", "year", "cost", "prior_cost", change.alias("change"))


def spend_by_school_type(yearly: DataFrame, roster: DataFrame) -> DataFrame:
    """Spending per school type and year, with enrolment and spending per student."""
    types = bounded_broadcast(roster.select("school", "school_type", "students"))
    per_type = (
        yearly.join(types, "school", "left")
        .groupBy("school_type", "year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("schools"),
            F.sum("cost").cast(MONEY_SUM).alias("total"),
            F.sum("students").cast("bigint").alias("students"),
        )
    )
    per_student = F.when(
        F.col("total").isNotNull() & (F.col("students") > 0),
        F.col("total").cast("double") / F.col("students"),
    )
    return per_type.withColumn("per_student", per_student)


def chart_rows(profiles: DataFrame, histories: DataFrame) -> DataFrame:
    """Both chart datasets in one long table: (school, slug, chart, label, value)."""
    categories = profiles.select(
        "school",
        "slug",
        F.lit("categories").alias("chart"),
        F.col("account_desc").alias("label"),
        F.col("ratio").cast("double").alias("value"),
    )
    history = histories.select(
        "school",
        "slug",
        F.lit("history").alias("chart"),
        F.col("year").cast("string").alias("label"),
        F.col("cost").cast("double").alias("value"),
    )
    return categories.unionByName(history)


def filter_before_year(df: DataFrame, cutoff: int) -> DataFrame:
    """Rows of years before ``cutoff``, to leave out a last, partial year."""
    return df.where(F.col("year") < cutoff)
