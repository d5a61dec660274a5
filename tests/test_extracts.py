"""Raw-line parsing checked against a plain-Python reading of the same rules."""

import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources import extracts
from ledgerlens.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def split_line(line: str) -> list[str]:
    """Field splitter written as a character loop."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if not closed:
                fields.append("".join(buf))
                i = n
            elif j == n or line[j] == ",":
                fields.append("".join(buf))
                i = j
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def _data_lines(rows):
    for r in rows:
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no != 1 and line != "":
            yield r.source_file, r.line_no, line


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_ledger_lines(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "ledger_lines")
    want = {(f, n): split_line(line) for f, n, line in _data_lines(lines.collect())}
    got = {(r.source_file, r.line_no): (r.fields, r.field_count) for r in extracts.split_ledger_lines(lines).collect()}
    assert set(got) == set(want)
    for key, fields in want.items():
        assert got[key] == (fields, len(fields)), key


INT = re.compile(r"[+-]?[0-9]+")
MONEY = re.compile(r"\$?([+-]?(?:[0-9]+(?:\.[0-9]{1,2})?|\.[0-9]{1,2}))")


def parse_ledger(line: str):
    """(values, None) for an accepted line, (None, reason) for a rejected one."""
    f = split_line(line)
    if len(f) < 16:
        return None, "short"
    if len(f) > 16:
        f = f[:9] + [",".join(f[9 : len(f) - 6])] + f[-6:]
    out = {}
    for pos in (1, 2, 4, 5, 7, 8):
        if not INT.fullmatch(f[pos]) or not -(2**31) <= int(f[pos]) < 2**31:
            return None, "int"
    if f[10] != "" and not INT.fullmatch(f[10]):
        return None, "account"
    if f[15] != "" and not MONEY.fullmatch(f[15]):
        return None, "amount"
    out["voucher"] = f[0] or None
    out["vendor_name"] = f[9] or None
    out["account"] = int(f[10]) if f[10] else None
    out["amount"] = Decimal(MONEY.fullmatch(f[15]).group(1)).quantize(Decimal("0.01")) if f[15] else None
    out["program"] = f[14] or None
    out["year"] = int(f[7])
    return out, None


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_ledger_extracts(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "ledger_lines")
    want_ok, want_bad = {}, set()
    for f, n, line in _data_lines(lines.collect()):
        values, reason = parse_ledger(line)
        if reason:
            want_bad.add((f, n))
        else:
            want_ok[(f, n)] = values
    parsed = extracts.load_ledger_extracts(lines)
    got = {
        (r.source_file, r.line_no): {k: getattr(r, k) for k in ("voucher", "vendor_name", "account", "amount", "program", "year")}
        for r in parsed.accepted.collect()
    }
    assert got == want_ok
    assert {(r.source_file, r.line_no) for r in parsed.rejected.collect()} == want_bad
    assert want_bad, "the extract lines include malformed rows"


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_roster_lines(spark, data_root, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "roster_lines")
    want = {}
    for f, n, line in _data_lines(lines.collect()):
        fields = split_line(line)
        while fields and fields[-1] == "":
            fields.pop()
        if len(fields) > 30:
            want[(f, n)] = fields
    parsed = extracts.load_roster_lines(lines)
    kept = parsed.accepted.unionByName(
        parsed.rejected.select("source_file", "line_no"), allowMissingColumns=True
    )
    assert {(r.source_file, r.line_no) for r in kept.collect()} == set(want)
    for r in parsed.accepted.collect():
        fields = want[(r.source_file, r.line_no)]
        assert r.address == fields[5]
        assert r.students == (int(fields[26]) if fields[26] else None)


def test_ledger_repair_and_quarantine_on_made_up_lines(spark):
    # Made-up extract lines: an unquoted vendor comma, a $ amount, malformed amounts.
    head = "voucher,header"
    good = "V1,1,1,01/02/2015,1,7,Jan,2015,2015,Acme, Inc,52000,Books,101,Public School Dept,Oak,$-5.00\r"
    quoted = 'V2,1,1,,1,7,Jan,2015,2015,"Acme, Inc",,Books,101,Public School Dept,"Pgm, Oak",12.5'
    rows = [
        ("f", 1, head),
        ("f", 2, good),
        ("f", 3, quoted),
        ("f", 4, "V3,1,1,,1,7,Jan,2015,2015,Acme,52000,Books,101,Public School Dept,Oak,-$5.00"),
        ("f", 5, 'V4,1,1,,1,7,Jan,2015,2015,Acme,52000,Books,101,Public School Dept,Oak,"$1,234.00"'),
        ("f", 6, "V5,1,1,,NA,7,Jan,2015,2015,Acme,52000,Books,101,Public School Dept,Oak,1"),
        ("f", 7, "V6,1,1,,1,7,Jan,2015"),
        ("f", 8, ""),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    parsed = extracts.load_ledger_extracts(lines)
    ok = {r.voucher: r for r in parsed.accepted.collect()}
    assert set(ok) == {"V1", "V2"}
    assert ok["V1"].vendor_name == "Acme, Inc" and ok["V1"].amount == Decimal("-5.00")
    assert ok["V1"].program == "Oak" and ok["V1"].account == 52000
    assert ok["V2"].account is None and ok["V2"].program == "Pgm, Oak" and ok["V2"].entered is None
    reasons = {r.line_no: r.reason for r in parsed.rejected.collect()}
    assert reasons == {4: "bad amount", 5: "bad amount", 6: "bad month_num", 7: "fewer than 16 fields"}


def test_parse_evaluates_the_split_once(spark):
    lines = spark.createDataFrame([("f", 2, "a,b")], "source_file string, line_no long, line string")
    accepted = extracts.load_ledger_extracts(lines).accepted
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 3
    assert accepted.where(F.col("voucher").isNotNull()).count() == 0
