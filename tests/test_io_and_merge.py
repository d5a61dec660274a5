"""Writers and readers round-trip values; merges are idempotent; sketches stay in bounds."""

import math
import os
import tempfile
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlens.operators import merge, rankings
from ledgerlens.plans import ingest, publish
from ledgerlens.plans.context import SpendingJob
from ledgerlens.schemas import LEDGER_SCHEMA
from ledgerlens.session import new_run_dir
from ledgerlens.sources import ledger_table, results, versioned
from ledgerlens.sources.tables import written


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up school names with padding, commas, quotes and slashes.
    rows = [(" Oak, \"The\" High ", 2015, 1.5), ("A/B/C", 2016, -2.25), ("Plain", 2017, 0.0)]
    df = spark.createDataFrame(rows, "school string, year int, cost double")
    path = os.path.join(_scratch(), "years")
    results.write_csv(df, path)
    back = results.read_result_csv(spark, path)
    assert dict(back.dtypes) == {"school": "string", "year": "int", "cost": "double"}
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_summary_json_both_forms(spark):
    summary = spark.createDataFrame(
        [("Café School", 10, Decimal("12.50"), 1, 2, 3), ("Null School", None, None, None, None, None)],
        "school string, students int, total decimal(28,2), per_student long, per_payment long, per_year long",
    )
    lines = os.path.join(_scratch(), "lines")
    array = os.path.join(_scratch(), "array")
    results.write_summary_json(summary, lines)
    results.write_summary_json_array(summary, array)
    want = sorted((tuple(r) for r in summary.collect()), key=str)
    for path in (lines, array):
        got = sorted((tuple(r) for r in results.read_summary_json(spark, path, exact=True).collect()), key=str)
        assert got == want


def test_summary_json_array_with_missing_keys(spark):
    path = os.path.join(_scratch(), "page")
    os.makedirs(path)
    with open(os.path.join(path, "avgs.json"), "w") as fh:
        fh.write('[\n{"school": "A", "total": 1.5, "perYear": 2},\n{"school": "B", "students": 3}\n]\n')
    got = {r.school: r for r in results.read_summary_json(spark, path).collect()}
    assert got["A"].total == 1.5 and got["A"].per_student is None and got["A"].per_year == 2
    assert got["B"].students == 3 and got["B"].total is None


def test_ledger_merge_is_idempotent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    table = new_run_dir(spark, "ledger_table_test")
    payments = SpendingJob(spark, data_dir).inputs.payments
    ledger_table.commit(spark, ingest.initial_ledger_table(payments), table)
    accepted = ingest.ingest_ledger_lines(spark, data_dir).accepted
    once = ingest.apply_ledger_extract(spark, table, accepted)
    twice = ingest.apply_ledger_extract(spark, table, accepted)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("voucher", "voucher_line", "distribution_line").distinct().count() == once.count()
    # A stopped attempt leaves an uncommitted folder, which readers skip.
    os.makedirs(os.path.join(table.replace("file:", ""), "v00099"))
    assert versioned.latest_version(spark, table).endswith("v00002")


def test_a_merge_rewrites_only_the_blocks_it_touches(spark):
    def lines(rows):
        known = spark.createDataFrame(rows, "voucher string, voucher_line int, distribution_line int, year int")
        missing = {f.name: F.lit(None).cast(f.dataType) for f in ledger_table.SCHEMA if f.name not in known.columns}
        return known.withColumns(missing | {"source_file": F.lit("new.csv"), "line_no": F.lit(1)})

    table = new_run_dir(spark, "ledger_table_test")
    old = [(f"PV{i:010d}", 1, 1, 2018) for i in range(0, 20_000_000, 500_000)] + [("odd", 1, 1, 2018), (None, 1, 1, 2018)]
    ledger_table.commit(spark, lines(old), table)
    new = [("PV0003000000", 1, 1, 2019), ("PV0003000001", 1, 1, 2019), (None, 1, 1, 2019)]
    for _ in range(2):
        merged = ingest.apply_ledger_extract(spark, table, lines(new))
        want = {(v, y) for v, _, _, y in old if v not in ("PV0003000000", None)} | {(v, y) for v, _, _, y in new}
        assert sorted(map(str, merged.select("voucher", "year").collect())) == sorted(str(Row(voucher=v, year=y)) for v, y in want)
        assert len(versioned.subfolders(spark, versioned.latest_version(spark, table))) == 2
    # Without its marker, as after a stop, a version counts for nothing.
    stopped = ledger_table.commit(spark, lines([("PV0005000000", 1, 1, 1999)]), table)
    os.remove(os.path.join(stopped.replace("file:", ""), "_SUCCESS"))
    assert ledger_table.read(spark, table).exceptAll(merged).count() == 0
    assert ingest.apply_ledger_extract(spark, table, lines([])).count() == merged.count()


def test_publish_rerun_replaces_outputs_whole(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    root = new_run_dir(spark, "publish_test")
    first = publish.publish_outputs(spark, data_dir, root)
    second = publish.publish_outputs(spark, data_dir, root)
    assert versioned.latest_version(spark, root) == second != first
    a = publish.read_output(spark, first, "simple")
    b = publish.read_output(spark, second, "simple")
    assert a.exceptAll(b).count() == 0 and b.count() == a.count()


def test_quantiles_within_one_percent_of_lines(spark, data_root):
    attributed = SpendingJob(spark, os.path.join(data_root, "sf0.01")).attributed
    approx = {r.school: r for r in rankings.amount_quantiles(attributed).collect()}
    amounts = {}
    for r in attributed.where(F.col("amount").isNotNull()).select("school", "amount").collect():
        amounts.setdefault(r.school, []).append(r.amount)
    assert set(approx) == set(amounts)
    for school, values in amounts.items():
        values.sort()
        n = len(values)
        assert approx[school].lines == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, approx[school].p50), (0.9, approx[school].p90)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(ranks) <= rank + slack and max(ranks) >= rank - slack, (school, q)


def test_distinct_vendors_within_five_percent(spark, data_root):
    attributed = SpendingJob(spark, os.path.join(data_root, "sf0.01")).attributed
    exact = {
        r.school: r.n
        for r in attributed.groupBy("school").agg(F.count_distinct("vendor_name").alias("n")).collect()
    }
    for r in rankings.approx_distinct_vendors(attributed).collect():
        assert abs(r.vendors - exact[r.school]) <= 0.05 * exact[r.school]


def test_attribution_plan_broadcasts_the_dimension(spark, data_root):
    attributed = SpendingJob(spark, os.path.join(data_root, "sf0.01")).attributed
    plan = attributed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_ledger_columns(spark, data_root):
    job = SpendingJob(spark, os.path.join(data_root, "sf0.01"))
    from ledgerlens.operators.rollups import yearly_costs

    plan = yearly_costs(job.attributed)._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.splitlines() if "payments" in line and "ReadSchema" in line]
    assert read_schema and all("vendor_name" not in line and "entered" not in line for line in read_schema)


def test_upsert_same_rows_with_broadcast_keys_and_shuffle_join(spark):
    current = spark.createDataFrame(
        [("a", 1, "old"), ("b", 1, "keep"), (None, 1, "null key"), ("c", None, "null part")],
        "k string, n int, v string",
    )
    updates = spark.createDataFrame(
        [("a", 1, "new"), ("d", 2, "added"), (None, 1, "null update")], "k string, n int, v string"
    )
    expected = sorted(
        [("a", 1, "new"), ("b", 1, "keep"), ("c", None, "null part"),
         ("d", 2, "added"), (None, 1, "null update")],
        key=repr,
    )
    for bound in (100, 0):
        merged = merge.upsert(current, updates, ["k", "n"], max_broadcast_keys=bound)
        assert sorted((tuple(r) for r in merged.collect()), key=repr) == expected


def test_ledger_csv_is_compressed_and_reads_back(spark):
    row = Row(**{f.name: None for f in LEDGER_SCHEMA.fields} | {"voucher": "a", "vendor_name": 'Oak, "The"', "amount": Decimal("1.50")})
    path = os.path.join(_scratch(), "ledger")
    results.write_ledger_csv(spark.createDataFrame([row], LEDGER_SCHEMA), path)
    assert [name for name in os.listdir(path) if name.startswith("part-") and not name.endswith(".csv.gz")] == []
    assert results.scan_ledger_csv(spark, path).collect() == [row]


def test_publishing_writes_only_the_ledger_columns_it_needs(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(publish, "written", lambda spark, df, job: seen.append(df.columns) or written(spark, df, job))
    publish.publish_outputs(spark, os.path.join(data_root, "sf0.001"), new_run_dir(spark, "outputs"))
    assert seen == [["school", "students", "year", "month_num", "account_desc", "amount"]]


def test_chart_datasets_are_written_by_several_tasks(spark):
    rows = [(f"s{i}", "1", 1.0, f"s{i}", "history") for i in range(40)]
    path = os.path.join(_scratch(), "charts")
    publish.write_charts(spark.createDataFrame(rows, publish.CHART_SCHEMA), path)
    files = [name for _, _, names in os.walk(path) for name in names if name.startswith("part-")]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1
