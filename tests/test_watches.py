"""Budget, purchase, category and roster watches on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import budgets, categories, releases, reports, suppliers
from ledgerlens.plans import ingest
from ledgerlens.plans.watches import check_roster_release


def test_categories_follow_the_commonest_spelling_and_account(spark):
    rows = [(1, "Books", 3), (1, " books ", 2), (1, "BOOKS", 3), (1, "Tools", 7), (1, None, 1), (1, " ", 1), (2, None, 1), (None, None, 1), (None, "tools", 9)]
    found = categories.repaired_categories(spark.createDataFrame(rows, "account int, account_desc string, lines long")).collect()
    assert {(r.account, r.account_desc): r.category for r in found} == {
        (1, "Books"): "BOOKS", (1, " books "): "BOOKS", (1, "BOOKS"): "BOOKS", (1, "Tools"): "tools",
        (1, None): "BOOKS", (1, " "): "BOOKS", (2, None): None, (None, None): None, (None, "tools"): "tools",
    }


def test_recategorised_amounts_keep_every_line_and_match_charts(spark):
    rows = [(f"s{i}", 1, "Books" if i % 2 else "books ", Decimal(10)) for i in range(6)] + [("s0", 1, None, Decimal(6)), ("s1", None, None, None), ("s2", 3, "Rare", Decimal(5))]
    lines = spark.createDataFrame(rows, "school string, account int, account_desc string, amount decimal(18,2)")
    found = {(r.school, r.category): (r.amount, r.ratio, r.charted) for r in categories.recategorised_spending(lines).collect()}
    assert found.pop(("s1", None)) == (None, None, False) and found.pop(("s2", "Rare")) == (Decimal(5), 1.0, False)
    assert found == {(f"s{i}", "Books"): (Decimal(10), pytest.approx(10 / 11), True) for i in range(1, 6)} | {("s0", "Books"): (Decimal(16), pytest.approx(16 / 11), True)}


def test_roster_changes_name_clashes_and_lost_spending(spark):
    roster = "building_id long, school string, students int"
    today = spark.createDataFrame([(1, "A", 10), (2, "B", None), (3, "C", 5), (4, "D", 6), (5, "E", 7)], roster)
    after = spark.createDataFrame([(1, "A2", 10), (2, "B", None), (3, "D", 5), (4, "D", 6), (5, "E", None), (6, "C", 1)], roster)
    aliases = spark.createDataFrame([("pa", "A"), ("pb", "A"), ("pc", "C")], "program string, school string")
    scoped = spark.createDataFrame([("pa", Decimal(3)), ("pb", None), ("pc", Decimal(9)), ("px", Decimal(1))], "program string, amount decimal(18,2)")
    assert {tuple(r) for r in releases.release_changes(today, after, aliases, scoped).collect()} == {
        (1, "A", "A2", 10, 10, False, 2, Decimal(3)), (3, "C", "D", 5, 5, True, 0, None),
        (5, "E", "E", 7, None, False, 0, None), (6, None, "C", None, 1, False, 0, None),
    }
    assert releases.release_changes(today, today, aliases, scoped).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_roster_check_foretells_the_merge(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    before = {r.building_id: (r.school, r.students) for r in ingest.initial_roster_table(spark.read.parquet(f"{data_dir}/buildings.parquet")).collect()}
    after = {r.building_id: (r.school, r.students) for r in ingest.merge_roster_release(spark, data_dir).collect()}
    expected = {(key, *value) for key, value in after.items() if before.get(key) != value}
    found = check_roster_release(spark, data_dir)
    assert expected and {(r.building_id, r.new_school, r.new_students) for r in found.collect()} == expected


def fiscal_lines(spark, rows):
    return spark.createDataFrame([(s, y, m, None if a is None else Decimal(a)) for s, y, m, a in rows], "school string, fiscal_year int, fiscal_month int, amount decimal(18,2)")


def test_spending_to_date_fills_months_and_stops_at_the_newest(spark):
    rows = [("a", 2018, 2, 5), ("a", 2018, 12, -1), ("a", 2019, 1, 7), ("b", 2019, 3, None), ("b", 2017, 1, 4), ("b", 2019, 13, 50)]
    found = {(r.school, r.fiscal_year, r.fiscal_month): (int(r.cost), int(r.to_date), r.prior_to_date) for r in budgets.year_to_date(fiscal_lines(spark, rows)).collect()}
    assert len(found) == 12 + 3 + 3 + 12
    assert found["a", 2018, 1] == (0, 0, None) and found["a", 2018, 12] == (-1, 4, None)
    assert [found["a", 2019, m] for m in (1, 2, 3)] == [(7, 7, 0), (0, 7, 5), (0, 7, 5)]
    assert found["b", 2019, 3] == (0, 0, None)
    assert budgets.year_to_date(fiscal_lines(spark, [])).count() == 0


def test_expected_spending_adds_up_within_a_type(spark):
    summary = spark.createDataFrame([("a", 10, 100), ("b", 20, 150), ("c", 30, 260), ("d", 5, 9), ("e", 5, 11), ("f", 0, 1), ("g", 7, None)], "school string, students int, per_year long")
    roster = summary.select("school", F.when(F.col("school") < "d", "x").otherwise("y").alias("school_type"))
    found = {r.school: r.expected for r in budgets.size_adjusted(summary, roster).collect()}
    assert found == {"a": pytest.approx(90), "b": pytest.approx(170), "c": pytest.approx(250), "d": None, "e": None}


def test_visitors_count_once_for_a_pair_whichever_side(spark):
    roster = spark.createDataFrame([("A/B",), ("C",), ("c",)], "school string")
    rows = [(1, 7, "a b", "C "), (1, 7, "a b", "C "), (2, 7, "c", "A B"), (3, None, "A B ", "c"), (4, 8, "C", "c"), (5, 8, "C", None), (6, 8, "C", "none")]
    views = spark.createDataFrame(rows, "view_id long, visitor_id long, left_name string, right_name string")
    assert [tuple(r) for r in reports.popular_comparisons(views, roster).collect()] == [("A/B", "C", 1, 3)]


def test_small_bills_of_a_week_add_up(spark):
    rows = [
        ("Acme", None, "a", 4000, "03/01/2019"), ("ACME", None, "a", 1000, None), ("Acme Inc", None, "b", 5000, "2019-03-07 00:00:00"),
        ("Acme", None, "c", 6000, "03/08/2019"), ("Acme", None, "d", 10000, "03/08/2019"), ("Acme", None, "e", 9999, "02/30/2019"),
        ("Acme", "p", "f", 9999, "03/01/2019"), ("Solo", None, "g", 9999, "03/01/2019"), ("Solo", None, "h", -5, "03/01/2019"),
    ]
    lines = spark.createDataFrame([(v, p, b, Decimal(a), d) for v, p, b, a, d in rows], "vendor_name string, program string, voucher string, amount decimal(18,2), entered string")
    assert sorted(tuple(r) for r in suppliers.split_purchases(lines).collect()) == [
        ("Acme", None, dt.date(2019, 3, 1), 2, Decimal(10000)), ("Acme", None, dt.date(2019, 3, 7), 2, Decimal(11000)),
    ]


def test_bills_with_two_spellings_are_one_and_vouchers_are_not_shuffled_again(spark):
    rows = [("Acme", "a", 4000, None), ("ACME", "a", 3000, "03/02/2019"), ("Acme", "b", 3000, "03/01/2019")]
    lines = spark.createDataFrame([(v, None, b, Decimal(a), d) for v, b, a, d in rows], "vendor_name string, program string, voucher string, amount decimal(18,2), entered string")
    found = suppliers.split_purchases(lines)
    assert [tuple(r) for r in found.collect()] == [("Acme", None, dt.date(2019, 3, 1), 2, Decimal(10000))]
    assert "voucher#" not in found._jdf.queryExecution().executedPlan().toString()
