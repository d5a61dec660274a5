"""Column expressions on small, hand-built inputs."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import (
    clean_school_name,
    display_name,
    dollars_text,
    encode_uri_component,
    fields_through_last_value,
    ratio_half_up,
    round_half_up,
    split_csv_fields,
    strip_control,
)
from ledgerlens.operators.audit import magnitude_bucket


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_csv_split_quoting(spark):
    cases = {
        "a,b,c,d": ["a", "b", "c", "d"],
        'a,b,"c, d",e': ["a", "b", "c, d", "e"],
        'a,"x ""y"" z",c': ["a", 'x "y" z', "c"],
        'a,"b,",c': ["a", "b,", "c"],
        "a,,": ["a", "", ""],
        '"open, to the end': ["open, to the end"],
        'a,b"c,d': ["a", 'b"c', "d"],
        '"",x': ["", "x"],
        " padded , kept ": [" padded ", " kept "],
    }
    df = _one_col(spark, list(cases))
    got = {r.v: r.f for r in df.select("v", split_csv_fields("v").alias("f")).collect()}
    assert got == cases


def test_fields_through_last_value(spark):
    rows = ["a" + ",x" * 29, "a" + ",x" * 30, "a" + ",x" * 29 + ",", ",,"]
    df = _one_col(spark, rows).select(fields_through_last_value(split_csv_fields("v")).alias("n"))
    assert [r.n for r in df.collect()] == [30, 31, 30, 0]


def test_clean_school_name(spark):
    cases = {
        "Oak High* ": "Oak High School",
        "Oak High, The": "Oak High, The",
        "Oak High School": "Oak High School",
        "\tElm Middle\x01": "Elm Middle School",
        "*Ash Elementary": "Ash Elementary School",
        "Birch high": "Birch high",
        "Pine K-8": "Pine K-8",
    }
    df = _one_col(spark, list(cases))
    cleaned = df.select("v", clean_school_name("v").alias("c"))
    got = {r.v: r.c for r in cleaned.collect()}
    assert got == cases
    again = cleaned.select("c", clean_school_name("c").alias("cc")).collect()
    assert all(r.c == r.cc for r in again)


def test_strip_control_leaves_inner_spaces(spark):
    df = _one_col(spark, ["  a  b\t", "\x00x\x1f"]).select(strip_control("v").alias("s"))
    assert [r.s for r in df.collect()] == ["a  b", "x"]


def test_display_name_replaces_first_slash_only(spark):
    df = _one_col(spark, ["A/B/C", "plain", "/lead"]).select(display_name("v").alias("d"))
    assert [r.d for r in df.collect()] == ["A B/C", "plain", " lead"]


def test_dollars_text(spark):
    df = _one_col(spark, [1234567, -123, -1234, 0, None], "v long").select(dollars_text("v").alias("t"))
    assert [r.t for r in df.collect()] == ["$1,234,567", "$-123", "$-1,234", "$0", None]


def test_encode_uri_component(spark):
    # Made-up names exercising every character class.
    df = _one_col(spark, ["O'Neil, A & B", "x+y ~!*()", "Café/École"]).select(
        encode_uri_component("v").alias("e")
    )
    assert [r.e for r in df.collect()] == [
        "O'Neil%2C%20A%20%26%20B",
        "x%2By%20~!*()",
        "Caf%C3%A9%2F%C3%89cole",
    ]


def test_round_half_up_and_ratio(spark):
    df = spark.createDataFrame(
        [("5.00", 2), ("-5.00", 2), ("19.00", 10), ("1.50", 1), ("-2.50", 1), ("7.00", 0), (None, 3)],
        "t string, n int",
    ).select(F.col("t").cast("decimal(28,2)").alias("t"), "n")
    got = [(r.r, r.h) for r in df.select(ratio_half_up("t", "n").alias("r"), round_half_up("t").alias("h")).collect()]
    assert got == [(3, 5), (-2, -5), (2, 19), (2, 2), (-2, -2), (None, 7), (None, None)]


def test_magnitude_bucket_is_exact_at_powers_of_ten(spark):
    values = ["0.01", "0.09", "0.10", "0.50", "1.00", "9.99", "999.99", "1000.00", "9999999999999999.99"]
    df = _one_col(spark, values).select(magnitude_bucket(F.col("v").cast("decimal(18,2)")).alias("b"))
    assert [r.b for r in df.collect()] == [-2, -2, -1, -1, 0, 0, 2, 3, 15]


def test_decimal_sums_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(Decimal("0.10"),)] * 10, "amount decimal(18,2)")
    for parts in (1, 3, 10):
        total = df.repartition(parts).agg(F.sum("amount").alias("t")).collect()[0].t
        assert total == Decimal("1.00")
