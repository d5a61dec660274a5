"""Reports, roster releases and restatements on small hand-written rows."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlens.operators import clusters, insights, reports
from ledgerlens.operators.roster import AttributionInputError
from ledgerlens.plans import ingest, insights as insight_jobs, reporting, spending

BUILDINGS = (
    "building_id long, school string, address string, latitude double, longitude double, "
    "school_type string, grades string, students int"
)


def _roster_line(building_id: str, school: str, students: int) -> str:
    """A made-up roster line with as many fields as a complete one has."""
    fields = [""] * 31
    fields[0], fields[2], fields[26], fields[30] = building_id, school, str(students), "end"
    return ",".join(fields)


def _write_roster(spark, folder: str, lines: list[tuple[str, int, str]]) -> None:
    spark.createDataFrame(lines, "source_file string, line_no int, line string").write.parquet(f"{folder}/roster_lines.parquet")


def test_roster_release_replaces_and_adds_buildings(spark, tmp_path):
    old = [(1, "Alder High", "a", 1.0, 2.0, "HS", "9-12", 10), (2, "Birch*", "b", 1.0, 2.0, "ES", "K-5", 20)]
    spark.createDataFrame(old, BUILDINGS).write.parquet(f"{tmp_path}/buildings.parquet")
    header = "id,,name"
    _write_roster(spark, str(tmp_path), [
        ("r1.csv", 1, header), ("r1.csv", 2, _roster_line("2", "Birch", 25)), ("r1.csv", 3, _roster_line("3", "Cedar Middle", 30)),
        ("r2.csv", 1, header), ("r2.csv", 2, _roster_line("2", "Birch", 27)), ("r2.csv", 3, "4,,Too short"),
    ])
    merged = ingest.merge_roster_release(spark, str(tmp_path))
    got = sorted((r.building_id, r.school, r.students, r.source) for r in merged.collect())
    assert got == [
        (1, "Alder High School", 10, "buildings"), (2, "Birch", 27, "release"), (3, "Cedar Middle School", 30, "release"),
    ]


def test_roster_file_with_one_name_twice_is_refused(spark, tmp_path):
    lines = [("r.csv", 1, "id,,name"), ("r.csv", 2, _roster_line("1", "Alder High", 1)), ("r.csv", 3, _roster_line("2", "Alder High*", 2))]
    _write_roster(spark, str(tmp_path), lines)
    with pytest.raises(AttributionInputError, match="Alder High School"):
        ingest.load_roster_file(spark, str(tmp_path))


def test_school_cards(spark):
    rows = [("oak/Elm School", 5, 1234, 10), ("Ash School", None, None, -7)]
    summary = spark.createDataFrame(rows, "school string, students int, per_student long, per_year long")
    cards = {r.school: r for r in reports.school_cards(summary, "cat/", "hist/").collect()}
    ash, oak = cards["Ash School"], cards["oak/Elm School"]
    assert (ash.position, ash.students, ash.per_student_text) == (1, None, None)
    assert (oak.position, oak.display_name, oak.students) == (2, "oak Elm School", 5)
    assert (oak.category_url, oak.history_url) == ("cat/oak%20Elm%20School.png", "hist/oak%20Elm%20School.png")
    assert "1,234" in oak.per_student_text and "10" in oak.per_year_text


def test_clusters_keep_separate_groups_apart(spark):
    rows = [(f"{group}{i}", category, ratio + i / 100) for group, category, ratio in (("a", "Books", 9.0), ("b", "Buses", 9.0)) for i in range(5)]
    found = clusters.spending_clusters(spark.createDataFrame(rows, "school string, account_desc string, ratio double"), k=2)
    groups = {}
    for r in found.collect():
        groups.setdefault(r.cluster, set()).add(r.school[0])
        assert r.distance < 0.1
    assert sorted(groups.values(), key=min) == [{"a"}, {"b"}]


def test_restated_line_counts_at_both_schools(spark):
    early, late = datetime(2017, 1, 1), datetime(2017, 2, 1)
    rows = [
        ("moved", 1, 1, "Ash", Decimal("5.00"), early), ("moved", 1, 1, "Oak", Decimal("7.00"), late),
        ("stayed", 1, 1, "Oak", Decimal("1.00"), early), ("stayed", 1, 1, "Oak", None, late),
        ("left", 1, 1, "Elm", Decimal("3.00"), early), ("left", 1, 1, None, Decimal("3.00"), late),
        ("copied", 1, 1, "Elm", Decimal("9.00"), early), ("copied", 1, 1, "Elm", Decimal("9.00"), early),
    ]
    versions = spark.createDataFrame(
        rows, "voucher string, voucher_line int, distribution_line int, school string, amount decimal(18,2), extracted_at timestamp"
    )
    got = {r.school: tuple(r)[1:] for r in insights.restatement_impact(versions).collect()}
    d = Decimal
    assert got == {
        "Ash": (1, d("5.00"), None, d("-5.00")),
        "Oak": (2, d("1.00"), d("7.00"), d("6.00")),
        "Elm": (1, d("3.00"), None, d("-3.00")),
    }


@pytest.mark.parametrize("job", [
    reporting.spending_histories, reporting.compare_school_years, spending.reconcile_summary_totals,
    insight_jobs.restatement_impact_by_school,
])
def test_reports_scan_the_ledger_once(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("payments.parquet") <= 1
