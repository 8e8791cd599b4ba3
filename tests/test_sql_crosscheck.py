"""Each job with a SQL statement of its result matches that SQL run by DuckDB.

Runs over the sf0.01 tables and over the small "odd" tables, which carry NULLs,
repeated rows and repeated keys.
"""

import importlib
import os

import pytest

from tests.oracle import assert_same

MODULES = ["billing", "reports", "screening", "entitlements", "changes", "validation", "analytics", "streams", "ledger"]


def _cases():
    for module_name in MODULES:
        module = importlib.import_module(f"subledger.plans.{module_name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(module, job):
                    yield module_name, job


CASES = list(_cases())


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01")] + ([os.path.join(base, "odd")] if os.path.isdir(
        os.path.join(base, "odd")) else [])


@pytest.mark.parametrize("root", _roots(), ids=os.path.basename)
@pytest.mark.parametrize("module_name,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, root, module_name, job):
    module = importlib.import_module(f"subledger.plans.{module_name}")
    sql = getattr(module, job.upper() + "_SQL")
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    assert_same(getattr(module, job)(spark, root), root, sql, ordered=ordered)
