"""Values at the edges of parsing, ordering, merging and writing; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.csvline import split_csv_fields
from ledgerlens.functions.names import strip_control
from ledgerlens.operators import insights, merge
from ledgerlens.operators.audit import program_totals
from ledgerlens.sources import extracts, results


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "line string").select(expression("line").alias("x")).first()["x"]


@pytest.mark.parametrize(
    ("line", "fields"),
    [(",a,b", ["", "a", "b"]), (",", ["", ""]), ("", [""]), ('"",a', ["", "a"]), (',"x,y",', ["", "x,y", ""])],
)
def test_empty_fields_are_kept(spark, line, fields):
    assert one(spark, line, split_csv_fields) == fields


def test_line_breaks_at_the_end_do_not_count_as_part_of_a_number(spark):
    for pattern, good in ((extracts._INTEGER, "1"), (extracts._MONEY, "7.00"), (extracts._DECIMAL, "1e3")):
        assert one(spark, good, lambda c: F.col(c).rlike(pattern))
        assert not one(spark, f"{good}\r", lambda c: F.col(c).rlike(pattern))
    assert one(spark, " Oak \u0085", strip_control) == "Oak \u0085"


def test_positions_of_a_long_listing(spark, tmp_path):
    rows = 200_000
    lines = spark.range(rows).select(
        F.concat(F.lit("Program "), F.format_string("%07d", "id")).alias("program"), F.lit(1).cast("decimal(18,2)").alias("amount")
    )
    program_totals(lines).write.parquet(str(tmp_path / "totals"))
    back = spark.read.parquet(str(tmp_path / "totals"))
    found = back.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (rows, rows, 1, rows)
    assert back.where(F.substring("program", 9, 7).cast("int") + 1 != F.col("position")).isEmpty()


def test_updates_with_missing_keys_apply_once(spark):
    current = spark.createDataFrame([("a", 1, "old"), (None, 1, "old")], "k string, n int, v string")
    updates = spark.createDataFrame([(None, 1, "new"), ("b", None, "new")], "k string, n int, v string")
    once = merge.upsert(current, updates, ["k", "n"])
    twice = merge.upsert(once, updates, ["k", "n"])
    expected = {("a", 1, "old"), (None, 1, "new"), ("b", None, "new")}
    assert once.count() == twice.count() == 3
    assert set(map(tuple, once.collect())) == set(map(tuple, twice.collect())) == expected


def test_written_tables_keep_empty_missing_and_broken_values(spark, tmp_path):
    rows = [("a", ""), ("b", None), ("c", "two\nlines"), ("d", 'quote " and, comma'), ("e", " padded ")]
    table = spark.createDataFrame(rows, "k string, v string")
    results.write_csv(table, str(tmp_path / "t"))
    back = results.read_csv_with_schema(spark, str(tmp_path / "t"), table.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_share_of_the_largest_vendor_counts_lines_without_one(spark):
    lines = spark.createDataFrame(
        [("Oak School", "Ink", 30), ("Oak School", "Pen", 10), ("Oak School", None, 60)], "school string, vendor_name string, amount int"
    )
    row = insights.vendor_concentration(lines.withColumn("amount", F.col("amount").cast("decimal(18,2)"))).first()
    assert (row["vendors"], int(row["total"]), row["top_vendor"], row["top_share"]) == (2, 100, "Ink", 0.3)
