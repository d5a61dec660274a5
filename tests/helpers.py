"""Shared helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "payments",
    "ledger_lines",
    "buildings",
    "roster_lines",
    "program_aliases",
    "comparison_requests",
    "comparison_views",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return decimal.Decimal(value).normalize()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def normalised(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=_sort_key)


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    """Spark result equals the SQL result as a multiset of rows."""
    columns, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = normalised([tuple(r) for r in spark_df.collect()], digits)
    want = normalised(expected, digits)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
