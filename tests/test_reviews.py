"""Spending reviews on hand-written rows, and the periodic refresh with its restarts."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import normalised
from ledgerlens.operators import audit, budgets, extremes, history, nearby, reports, suppliers
from ledgerlens.plans import ingest, refresh, spending
from ledgerlens.session import new_run_dir
from ledgerlens.sources import ledger_table, results, versioned

MONTHS = [dt.date(2019, 1, 31), dt.date(2019, 2, 28), dt.date(2019, 3, 31)]


def at(month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2019, month, day)


def test_totals_follow_a_line_that_changes_school(spark):
    rows = [
        ("v1", "A", 10, at(1)), ("v1", "A", 10, at(1)), ("v1", "B", 12, at(3)),  # a copy, then a move
        ("v2", "A", None, at(1)), ("v3", None, 99, at(2)), ("v4", "B", 5, at(1)), ("v4", "B", 7, at(1, 9)), ("v4", None, 7, at(2)),
    ]
    delivered = spark.createDataFrame(rows, "voucher string, school string, amount int, extracted_at timestamp")
    delivered = delivered.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    delivered = delivered.withColumns({"voucher_line": F.lit(1), "distribution_line": F.lit(1)})
    found = sorted(map(tuple, history.totals_as_published(delivered).collect()))
    assert found == [
        ("A", MONTHS[0], 2, Decimal(10)), ("A", MONTHS[1], 2, Decimal(10)), ("A", MONTHS[2], 1, None),
        ("B", MONTHS[0], 1, Decimal(7)), ("B", MONTHS[2], 1, Decimal(12)),
    ]


def test_last_published_totals_are_the_summary(spark, data_root):
    from ledgerlens.plans.reviews import school_totals_as_published

    data_dir = os.path.join(data_root, "sf0.001")
    totals = school_totals_as_published(spark, data_dir)
    last = totals.agg(F.max("as_of")).first()[0]
    summary = spending.school_spending_summary(spark, data_dir).select("school", "total")
    assert normalised(totals.where(F.col("as_of") == last).select("school", "total").collect()) == normalised(summary.collect())


def test_nearest_places_equal_a_comparison_of_all_pairs(spark):
    random.seed(8)
    spread = [(0.01, 40), (3, 30), (90, 20)]  # a dense quarter, a region, the globe with poles and date line
    places = [(f"p{len(str(i))}{i}-{s}", "ab"[i % 2], random.uniform(-s, s), random.uniform(-2 * s, 2 * s)) for s, n in spread for i in range(n)]
    places += [("lone", "c", 0.0, 0.0), ("one", "d", 1.0, 1.0), ("two", "d", -1.0, 179.9)] + [(f"same{i}", "a", 5.0, 5.0) for i in range(6)]
    found = nearby.nearest_places(spark.createDataFrame(places, "name string, kind string, latitude double, longitude double"), "kind").collect()

    def distance(a, b):
        p, q, half = math.radians(a[2]), math.radians(b[2]), math.radians(a[3] - b[3]) / 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(half) ** 2)))

    expected = set()
    for a in places:
        near = sorted((round(distance(a, b), 6), b[0]) for b in places if b[1] == a[1] and b[0] != a[0])[:3]
        expected |= {(a[0], i + 1, name, d) for i, (d, name) in enumerate(near)}
    assert {(r.name, r.rank, r.neighbour, round(r.distance_km, 6)) for r in found} == expected


def test_medians_are_exact_for_a_category_with_most_lines(spark):
    random.seed(9)
    groups = {"hot": 20_001, "even": 1_000, None: 7, "two": 2, "one": 1}
    values = [(name, round(random.lognormvariate(4, 2), 2)) for name, n in groups.items() for _ in range(n)]
    values += [("ties", 3.0)] * 5000 + [("ties", 4.0)] * 5000
    table = spark.createDataFrame(values, "category string, value double").withColumn("value", F.col("value").cast("decimal(18,2)")).repartition(7)
    for row in extremes.exact_medians(table).collect():
        held = [value for name, value in values if name == row.category]
        assert float(row.low) == statistics.median_low(held) and float(row.high) == statistics.median_high(held), row


def test_extreme_payments_count_refunds_and_the_limit_itself(spark):
    rows = [(f"v{i}", "x", "1.00") for i in range(9)] + [("limit", "x", "1000.00"), ("below", "x", "999.99"), ("back", "x", "-5000.00"), ("none", "x", None), ("zero", "x", "0.00")]
    lines = spark.createDataFrame(rows, "voucher string, account_desc string, amount string")
    lines = lines.withColumns({"amount": F.col("amount").cast("decimal(18,2)"), "voucher_line": F.lit(1), "distribution_line": F.lit(1), "school": F.lit("s")})
    found = {r.voucher: (r.category_median, r.ratio) for r in extremes.extreme_payments(lines).collect()}
    assert found == {"limit": (1.0, 1000.0), "back": (1.0, 5000.0)}


def ledger_rows(spark, rows):
    columns = "vendor_name string, program string, fiscal_year int, amount decimal(18,2), voucher string, year int, month_num int"
    return spark.createDataFrame([(v, p, 2019, None if a is None else Decimal(a), voucher, 2019, m) for v, p, a, voucher, m in rows], columns)


def test_suppliers_and_bills_paid_twice(spark):
    rows = [
        ("Acme, Inc.", None, 5, "a", 1), ("ACME  LLC", None, 5, "b", 1), ("ACME  LLC", None, 5, "b", 1), ("ACME  LLC", "p", 5, "c", 2),
        ("Acmé", None, 5, "d", 1), ("Inc.", None, 1, "e", 1), ("Co", None, 1, "f", 1), ("Solo", "p", 2, "g", 1), ("Solo", "p", 2, "g", 1), (None, "p", 2, "h", 1),
    ]
    table = ledger_rows(spark, rows)
    names = {r.vendor_name: r.vendor for r in suppliers.consolidated_vendors(table).collect()}
    assert names == {"Acme, Inc.": "ACME  LLC", "ACME  LLC": "ACME  LLC", "Acmé": "Acmé", "Inc.": "Inc.", "Co": "Co", "Solo": "Solo"}
    found = [tuple(r) for r in suppliers.possible_double_payments(table).collect()]
    assert found == [("ACME  LLC", None, 2019, Decimal(5), 2, 3, 1, Decimal(5))]


def test_forecasts_leave_gaps_and_need_two_years(spark):
    rows = [("line", 2013, 10), ("line", 2015, 20), ("line", 2018, 35), ("line", 2019, 999), ("one", 2018, 4), ("none", 2012, 4), ("null", 2017, None)]
    yearly = spark.createDataFrame([(s, y, None if c is None else Decimal(c)) for s, y, c in rows], "school string, year int, cost decimal(28,2)")
    found = {r.school: (r.years, r.last_cost, r.forecast) for r in budgets.spending_forecast(yearly, 2013, 2018).collect()}
    assert found.pop("line") == (3, Decimal(35), pytest.approx(40))
    assert found == {"one": (1, Decimal(4), None), "none": (0, None, None), "null": (0, None, None)}


def test_shares_add_up_to_the_central_spending(spark):
    yearly = spark.createDataFrame([("a", 2018, Decimal(10)), ("b", 2018, Decimal(30)), ("c", 2018, None), ("b", 2017, Decimal(1))], "school string, year int, cost decimal(28,2)")
    roster = spark.createDataFrame([("a", 30), ("b", None), ("c", 10)], "school string, students int")
    department = spark.createDataFrame([("CBSD Finance", 2018, Decimal(80)), ("Lane School", 2018, Decimal(500)), (None, 2018, Decimal(7))], "program string, year int, amount decimal(18,2)")
    found = {(r.school, r.year): (r.central_share, r.full_per_student) for r in budgets.full_cost_per_student(yearly, roster, department).collect()}
    assert found == {("a", 2018): (60.0, 70 / 30), ("b", 2018): (0.0, None), ("c", 2018): (20.0, None), ("b", 2017): (None, None)}


def test_a_stopped_refresh_ends_with_the_same_tables(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    whole = refresh.refresh_school_spending(spark, data_dir).collect()
    tables = new_run_dir(spark, "refresh")
    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "apply_roster_release", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh(spark, data_dir, tables)
    assert versioned.latest_version(spark, f"{tables}/summary") is None
    for _ in range(2):
        assert normalised(refresh.refresh(spark, data_dir, tables).collect()) == normalised(whole)
    merged = ingest.merge_ledger_extract(spark, data_dir)
    assert normalised(ledger_table.read(spark, f"{tables}/ledger").collect()) == normalised(merged.collect())
    before = {r.school: r.total for r in spending.school_spending_summary(spark, data_dir).collect()}
    assert {r.school: r.previous_total for r in whole if r.previous_total is not None or r.school in before} == before


def test_texts_that_look_like_missing_values_survive_csv(spark):
    texts = [(r"\N",), (r"\\N",), (r"\\\N",), (r"x\N",), ("",), (None,), ("\\N\n",)]
    path = new_run_dir(spark, "csv")
    table = spark.createDataFrame(texts, "name string")
    results.write_csv(table, path)
    assert normalised(results.read_csv_with_schema(spark, path, table.schema).collect()) == normalised(texts)
    assert normalised(results.read_result_csv(spark, path).collect()) == normalised(texts)


def test_surrounding_white_space_of_any_kind_is_ignored(spark):
    spellings = spark.createDataFrame([("Books",), ("books\u00a0",), ("\u2003Books",), ("Tools",)], "account_desc string")
    assert audit.category_spelling_variants(spellings).count() == 3
    folded = spellings.select(reports._lookup_name(F.col("account_desc"))).distinct().collect()
    assert {r[0] for r in folded} == {"books", "tools"}


def test_a_voucher_with_two_spellings_counts_once_and_is_not_shuffled_again(spark):
    rows = [("Acme", "p", 5, "a", 1), ("ACME Inc", "p", 5, "a", 2), ("Acme", "p", 5, "b", 1), ("ACME Inc", "q", 5, "c", 1), ("Acme", "q", 5, "c", 3)]
    found = suppliers.possible_double_payments(ledger_rows(spark, rows))
    assert [tuple(r) for r in found.collect()] == [("Acme", "p", 2019, Decimal(5), 2, 3, 2, Decimal(5))]
    assert "voucher#" not in found._jdf.queryExecution().executedPlan().toString()
