"""Every job with a reference SQL statement returns what the SQL returns.

The SQL runs in DuckDB over the same Parquet tables, so each comparison is an
independent restatement of the job's definition.  The odd folder holds nulls,
repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from helpers import assert_same_rows

MODULES = ["spending", "audits", "reporting", "publish", "matching", "insights", "reviews", "watches"]


def _cases():
    cases = []
    for module_name in MODULES:
        module = importlib.import_module(f"ledgerlens.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                cases.append((module_name, attr[: -len("_SQL")].lower()))
    return cases


CASES = _cases()


def test_every_sql_has_a_job():
    for module_name, job in CASES:
        assert hasattr(importlib.import_module(f"ledgerlens.plans.{module_name}"), job), job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module_name,job", CASES)
def test_job_matches_sql(spark, data_root, folder, module_name, job):
    module = importlib.import_module(f"ledgerlens.plans.{module_name}")
    data_dir = os.path.join(data_root, folder)
    df = getattr(module, job)(spark, data_dir)
    assert_same_rows(df, data_dir, getattr(module, f"{job.upper()}_SQL"))
