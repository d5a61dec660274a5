"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python UDF.
"""

from ledgerlens.functions.csvline import split_csv_fields, fields_through_last_value
from ledgerlens.functions.money import (
    dollars_text,
    round_half_up,
    ratio_half_up,
)
from ledgerlens.functions.names import (
    clean_school_name,
    display_name,
    encode_uri_component,
    has_edge_control,
    strip_control,
)

__all__ = [
    "split_csv_fields",
    "fields_through_last_value",
    "dollars_text",
    "round_half_up",
    "ratio_half_up",
    "clean_school_name",
    "display_name",
    "encode_uri_component",
    "has_edge_control",
    "strip_control",
]
