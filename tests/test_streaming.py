"""Streaming running totals on small hand-built rows, over a stop and restart."""

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlens.schemas import CENTRAL_PROGRAM_TERMS, SCHOOL_DEPARTMENT
from ledgerlens.streaming import ingest, totals

PAYMENT_DDL = (
    "voucher string, voucher_line int, distribution_line int, entered string, month_num int, "
    "fiscal_month int, month string, year int, fiscal_year int, vendor_name string, account int, "
    "account_desc string, dept string, dept_name string, program string, amount decimal(18,2), "
    "extracted_at timestamp"
)
T1, T2, T3 = datetime(2017, 1, 5), datetime(2017, 2, 5), datetime(2017, 3, 5)
DEPT = SCHOOL_DEPARTMENT


def _row(voucher, program, amount, extracted, dept=DEPT, month=1):
    amount = None if amount is None else Decimal(amount)
    return (
        voucher, 1, 1, "x", month, month, "Jan", 2016, 2016, "Vendor", 1, "Books", "D", dept, program, amount, extracted
    )


# Made-up ledger rows: repeated copies, a restatement, a newer version that
# arrives before an older one, a line restated into a central program, a
# school with only a missing amount, another department and an unknown program.
FIRST_WAVE = [
    _row("A", "P-ALDER", "10.00", T1),
    _row("A", "P-ALDER", "10.00", T1),
    _row("A", "P-ALDER", "10.00", T1),
    _row("B", "P-BIRCH", "20.00", T2),
    _row("C", "P-BIRCH", "7.00", T1),
    _row("D", "P-CEDAR", None, T1),
    _row("E", "P-ALDER", "99.00", T1, dept="Parks"),
    _row("F", "P-UNKNOWN", "5.00", T1),
]
SECOND_WAVE = [
    _row("A", "P-ALDER", "15.00", T3, month=2),
    _row("A", "P-ALDER", "10.00", T1),
    _row("B", "P-BIRCH", "5.00", T1),
    _row("C", "AcadSup Office", "7.00", T2),
    _row("G", "P-ALDER", "-2.50", T2),
]


def _brute_force(rows, aliases):
    """Newest version per line, then school totals, in plain Python."""
    newest = {}
    for r in rows:
        key = r[:3]
        if key not in newest or r[16] > newest[key][16]:
            newest[key] = r
    out = {}
    for r in newest.values():
        program = r[14]
        if r[13] != DEPT or any(t in program for t in CENTRAL_PROGRAM_TERMS) or program not in aliases:
            continue
        total, lines = out.get(aliases[program], (None, 0))
        if r[15] is not None:
            total = r[15] if total is None else total + r[15]
        out[aliases[program]] = (total, lines + 1)
    return {school: (total, lines) for school, (total, lines) in out.items()}


@pytest.mark.parametrize("buckets", [1, 100])
def test_totals_are_published_after_every_batch_and_survive_restarts(spark, buckets):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    alias_rows = [("P-ALDER", "Alder School"), ("P-BIRCH", "Birch School"), ("P-CEDAR", "Cedar School")]
    aliases = spark.createDataFrame(alias_rows, "program string, school string")
    buildings = spark.createDataFrame(
        [(i, name, "addr", 0.0, 0.0, "ES", "K-5", 100) for i, (_, name) in enumerate(alias_rows)],
        "building_id long, school string, address string, latitude double, longitude double, "
        "school_type string, grades string, students int",
    )
    schema = spark.createDataFrame([], PAYMENT_DDL).schema
    for wave, rows in enumerate([FIRST_WAVE, SECOND_WAVE]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{run}/arrivals/wave{wave}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{run}/arrivals")
        start = lambda checkpoint: totals.start_running_totals(
            stream, aliases, buildings, f"{run}/totals", f"{run}/{checkpoint}", buckets=buckets
        )
        start("checkpoint").awaitTermination()
        result = totals.read_running_totals(spark, f"{run}/totals", ["school"])
        got = {r.school: (r.total, r.lines) for r in result.collect()}
        seen = FIRST_WAVE if wave == 0 else FIRST_WAVE + SECOND_WAVE
        assert got == _brute_force(seen, dict(alias_rows))
    assert got == {
        "Alder School": (Decimal("12.50"), 2),
        "Birch School": (Decimal("20.00"), 1),
        "Cedar School": (None, 1),
    }
    by_month = {tuple(r) for r in totals.read_running_totals(spark, f"{run}/totals", ["school", "year", "month"]).collect()}
    assert by_month == {
        ("Alder School", 2016, 2, Decimal("15.00"), 1), ("Alder School", 2016, 1, Decimal("-2.50"), 1),
        ("Birch School", 2016, 1, Decimal("20.00"), 1), ("Cedar School", 2016, 1, None, 1),
    }
    with pytest.raises(ValueError, match="another checkpoint"):
        start("a_new_checkpoint")
    # A batch that is replayed after its totals were published changes nothing.
    replayed = spark.createDataFrame([("Alder School", 2016, 1, Decimal("1.00"), 1)], totals.CHANGES)
    totals._publisher(f"{run}/totals")(replayed, 1)
    assert {r.school: (r.total, r.lines) for r in totals.read_running_totals(spark, f"{run}/totals", ["school"]).collect()} == got


def test_buckets_grow_with_the_ledger():
    assert totals.buckets_for(10) == totals.BUCKETS
    assert 200_000_000 / totals.buckets_for(200_000_000) <= totals.LINES_PER_BUCKET


def test_extract_files_that_have_arrived_are_ingested_together(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in "abc":
        spark.createDataFrame([(name, 1, "header"), (name, 2, "too,short")], ingest.LINES_SCHEMA).coalesce(1).write.parquet(f"{run}/arrivals/{name}")
    query = ingest.start_ledger_ingest(spark, f"{run}/arrivals", f"{run}/ledger", f"{run}/checkpoint")
    query.awaitTermination()
    assert len([batch for batch in query.recentProgress if batch.numInputRows]) == 1
    assert {r.source_file for r in ingest.read_ingested(spark, f"{run}/ledger").rejected.collect()} == set("abc")
