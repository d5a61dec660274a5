"""Operators on small hand-built tables, including odd rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audit, insights, ledger, peers, reports, rollups
from ledgerlens.operators.ordering import with_position
from ledgerlens.operators.roster import (
    AttributionInputError,
    require_valid_attribution_inputs,
)

CATEGORY_DDL = "school string, account_desc string, amount decimal(28,2)"


def _categories(spark, rows):
    return spark.createDataFrame(rows, CATEGORY_DDL)


def _kept(df):
    return sorted({r.account_desc for r in df.collect()})


def test_normalize_needs_six_schools(spark):
    five = [(f"s{i}", "Five", Decimal("10.00")) for i in range(5)]
    six = [(f"s{i}", "Six", Decimal("10.00")) for i in range(6)]
    out = peers.normalize_categories(_categories(spark, five + six))
    assert _kept(out) == ["Six"]
    assert {r.ratio for r in out.collect()} == {1.0}


def test_normalize_ratio_of_exactly_ten_is_kept(spark):
    rows = [("top", "Edge", Decimal("100.00"))] + [(f"s{i}", "Edge", Decimal("1.00")) for i in range(10)]
    out = peers.normalize_categories(_categories(spark, rows))
    assert max(r.ratio for r in out.collect()) == 10.0


def test_normalize_one_outlier_drops_the_category(spark):
    rows = [("top", "Over", Decimal("101.00"))] + [(f"s{i}", "Over", Decimal("1.00")) for i in range(10)]
    assert peers.normalize_categories(_categories(spark, rows)).count() == 0


def test_normalize_zero_means(spark):
    zeros = [(f"s{i}", "Zeros", Decimal("0.00")) for i in range(6)]
    mixed = [(f"s{i}", "Mixed", Decimal("1.00") if i < 3 else Decimal("-1.00")) for i in range(6)]
    out = peers.normalize_categories(_categories(spark, zeros + mixed))
    assert _kept(out) == ["Zeros"]
    assert {r.ratio for r in out.collect()} == {None}


def test_normalize_negative_sum_uses_smallest_amount(spark):
    rows = [(f"s{i}", "Refunds", Decimal("-1.00")) for i in range(10)] + [("big", "Refunds", Decimal("-100.00"))]
    out = peers.normalize_categories(_categories(spark, rows))
    assert max(r.ratio for r in out.collect()) == pytest.approx(10.0)
    rows[-1] = ("big", "Refunds", Decimal("-101.00"))
    assert peers.normalize_categories(_categories(spark, rows)).count() == 0


def test_peer_ratios_average_one_and_null_category_is_its_own(spark):
    rows = [("a", None, Decimal("1.00")), ("b", None, Decimal("3.00")), ("a", "X", Decimal("5.00"))]
    out = {(r.school, r.account_desc): r.ratio for r in peers.peer_ratios(_categories(spark, rows)).collect()}
    assert out == {("a", None): 0.5, ("b", None): 1.5, ("a", "X"): 1.0}


def _attributed(spark, rows):
    return spark.createDataFrame(
        rows, "school string, students int, year int, month_num int, account_desc string, amount decimal(18,2)"
    )


def test_summary_rounding_zero_students_and_years(spark):
    rows = [
        ("Up", 2, 2012, 1, "A", Decimal("5.00")),
        ("Up", 2, 2016, 2, "A", Decimal("0.00")),
        ("Down", 4, 2012, 1, "A", Decimal("-5.00")),
        ("Down", 4, 2012, 2, "A", Decimal("0.00")),
        ("Empty", 0, 2013, 1, "A", Decimal("10.00")),
        ("Nulls", 3, 2013, 1, "A", None),
    ]
    got = {r.school: r for r in rollups.school_summary(_attributed(spark, rows)).collect()}
    assert (got["Up"].per_student, got["Up"].per_payment, got["Up"].per_year) == (3, 3, 3)
    assert (got["Down"].per_student, got["Down"].per_payment, got["Down"].per_year) == (-1, -2, -5)
    assert got["Empty"].per_student is None and got["Empty"].per_year == 10
    assert got["Nulls"].total is None and got["Nulls"].per_payment is None


def test_whole_dollars_truncates_toward_zero(spark):
    summary = spark.createDataFrame(
        [("a", 10, Decimal("19.00")), ("b", 10, Decimal("-19.00")), ("c", 0, Decimal("5.00"))],
        "school string, students int, total decimal(28,2)",
    )
    got = {r.school: (r.dollars, r.per_student) for r in rollups.whole_dollars_per_student(summary).collect()}
    assert got == {"a": (19, 1), "b": (-19, -1)}


def test_category_sets_sorted_by_code_point(spark):
    rows = [("s", 1, 2012, 1, d, Decimal("1.00")) for d in ["b", "Z", "a", "b", None]]
    rows.append(("t", 1, 2012, 1, None, Decimal("1.00")))
    got = {r.school: r.categories for r in rollups.category_sets(_attributed(spark, rows)).collect()}
    assert got == {"s": ["Z", "a", "b"], "t": []}


def test_with_position_matches_a_sort(spark):
    # Made-up names with mixed case, accents and ties broken by id.
    names = ["de Oak", "Elm", "elm", "Éa", "Z", "a", "Elm"] * 50
    df = spark.createDataFrame(list(enumerate(names)), "id int, name string").repartition(7)
    got = [r.id for r in with_position(df, [F.col("name"), F.col("id")]).orderBy("position").collect()]
    want = [i for i, _ in sorted(enumerate(names), key=lambda p: (p[1].encode("utf-16-be"), p[0]))]
    assert got == want
    positions = [r.position for r in with_position(df, [F.col("name"), F.col("id")]).collect()]
    assert sorted(positions) == list(range(1, len(names) + 1))


def test_directory_sorts_case_insensitively(spark):
    summary = spark.createDataFrame([("Elm",), ("de Oak",), ("A/B",)], "school string")
    got = [r.display_name for r in reports.school_directory(summary).orderBy("position").collect()]
    assert got == ["A B", "de Oak", "Elm"]


def test_magnitude_histogram_signs(spark):
    df = spark.createDataFrame(
        [(Decimal(v) if v is not None else None,) for v in ["0", "-3", "0.50", "1", "999.99", "1000", None]],
        "amount decimal(18,2)",
    )
    got = {(r.sign, r.bucket): r.payments for r in audit.magnitude_histogram(df).collect()}
    assert got == {("zero", None): 1, ("negative", None): 1, ("positive", -1): 1, ("positive", 0): 1,
                   ("positive", 2): 1, ("positive", 3): 1}


def test_year_over_year_does_not_bridge_gaps(spark):
    yearly = spark.createDataFrame(
        [("s", 2012, Decimal("10")), ("s", 2013, Decimal("15")), ("s", 2015, Decimal("5")), ("t", 2013, Decimal("0")),
         ("t", 2014, Decimal("4"))],
        "school string, year int, cost decimal(28,2)",
    )
    got = {(r.school, r.year): (r.prior_cost, r.change) for r in reports.year_over_year_change(yearly).collect()}
    assert got[("s", 2013)] == (Decimal("10.00"), 0.5)
    assert got[("s", 2015)] == (None, None)
    assert got[("t", 2014)] == (Decimal("0.00"), None)


def test_validation_rejects_bad_crosswalks(spark):
    buildings = spark.createDataFrame(
        [(1, "Oak High"), (2, "Oak High School"), (3, "Elm")], "building_id long, school string"
    )
    aliases = spark.createDataFrame([("Oak", "Oak High School"), ("Elm", "Elm")], "program string, school string")
    with pytest.raises(AttributionInputError, match="duplicate_school"):
        require_valid_attribution_inputs(aliases, buildings)
    good = buildings.where("building_id != 2")
    require_valid_attribution_inputs(aliases, good)
    unknown = aliases.unionByName(spark.createDataFrame([("Ash", "Ash School")], "program string, school string"))
    with pytest.raises(AttributionInputError, match="unknown_school"):
        require_valid_attribution_inputs(unknown, good)


def test_compare_with_busiest_ties_and_missing_second(spark):
    rows = [
        ("First", 1, 2015, 1, "A", Decimal("10.00")),
        ("First", 1, 2019, 1, "A", Decimal("99.00")),
        ("Beta", 1, 2016, 1, "A", Decimal("2.00")),
        ("Alpha", 1, 2015, 1, "A", Decimal("1.00")),
        ("Alpha", 1, 2016, 1, "A", None),
        ("Beta", 1, 2017, 1, "A", Decimal("3.00")),
    ]
    got = {r.year: (r.first_cost, r.second_cost) for r in
           reports.compare_with_busiest(_attributed(spark, rows), "First", 2019).collect()}
    # Alpha and Beta tie on two lines each; the smaller name wins.
    assert got == {2015: (Decimal("10.00"), Decimal("1.00")), 2016: (None, None)}
    alone = _attributed(spark, rows[:2])
    got = {r.year: (r.first_cost, r.second_cost) for r in reports.compare_with_busiest(alone, "First", 2019).collect()}
    assert got == {2015: (Decimal("10.00"), None)}


def test_vendor_category_spend_ties_negatives_and_missing_values(spark):
    rows = [
        ("Oak", "Acme", "Paper", Decimal("5.00")),
        ("Oak", "Acme", "Paper", Decimal("-1.00")),
        ("Elm", "Acme", "Paper", Decimal("4.00")),
        ("Ash", "Acme", "Paper", Decimal("3.00")),
        ("Ash", "Acme", None, Decimal("2.00")),
        ("Ash", "Acme", "Ink", None),
        ("Ash", None, "Paper", Decimal("8.00")),
        ("Oak", "Byte", "Ink", Decimal("-2.00")),
    ]
    ddl = "school string, vendor_name string, account_desc string, amount decimal(18,2)"
    attributed = spark.createDataFrame(rows, ddl)
    got = {(r.vendor_name, r.account_desc): r for r in insights.vendor_category_spend(attributed).collect()}
    assert set(got) == {("Acme", "Paper"), ("Acme", None), ("Byte", "Ink")}
    paper = got[("Acme", "Paper")]
    # Oak and Elm both total 4.00; the smaller name is the top school.
    assert (paper.schools, paper.payments, paper.total) == (3, 4, Decimal("11.00"))
    assert (paper.top_school, paper.top_school_total) == ("Elm", Decimal("4.00"))
    assert paper.mean_per_school == pytest.approx(11 / 3)
    ink = got[("Byte", "Ink")]
    assert (ink.top_school, ink.top_school_total, ink.total) == ("Oak", Decimal("-2.00"), Decimal("-2.00"))


def test_ledger_is_sorted_once_in_shares_of_bounded_size(spark):
    assert ledger.spread_by(spark.range(100), ["id"], rows_per_task=5).rdd.getNumPartitions() == 20
    lines = spark.createDataFrame([("a", 1, 1, 1), ("a", 1, 1, 2), ("b", 1, 1, 1)], "voucher string, voucher_line int, distribution_line int, extracted_at int")
    current = ledger.current_ledger(lines)
    assert current._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert sorted((r.voucher, r.extracted_at) for r in current.collect()) == [("a", 2), ("b", 1)]
