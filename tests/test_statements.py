"""Every job that has a DuckDB statement of its result must match it, on a clean
and on a dirty copy of the tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib

import pytest
from comparison import assert_same_rows, duck

MODULES = (
    "cleaning", "master", "reports", "validate", "cohorts", "audit", "quality",
    "applications", "people", "marketing", "layout", "journeys", "history", "discovery", "staging",
    "release", "repair",
)
# Jobs whose result is stated elsewhere than under their own name.
SQL_OF = {"merge_master_increment": "MERGE_MASTER_INCREMENT_SQL", "write_master_lookup_layout": "WRITE_MASTER_LOOKUP_LAYOUT_SQL", "run_master_etl": "MASTER_SQL"}


def _pairs():
    out = []
    sql_pool = {}
    for m in MODULES:
        mod = importlib.import_module(f"quarry.plans.{m}")
        sql_pool.update({k: v for k, v in vars(mod).items() if k.endswith("_SQL") and isinstance(v, str)})
    for m in MODULES:
        mod = importlib.import_module(f"quarry.plans.{m}")
        for name, fn in vars(mod).items():
            if not name.endswith("_job") or not callable(fn):
                continue
            base = name[:-4]
            sql = sql_pool.get(SQL_OF.get(base, base.upper() + "_SQL"))
            if sql is not None:
                out.append((base, fn, sql))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_statement(spark, folder, name, job, sql):
    path, con = folder
    assert_same_rows(job(spark, path), con, sql)


def test_every_report_has_a_statement():
    names = {p[0] for p in PAIRS}
    assert {"category_popularity", "run_master_etl", "validate_master", "orphan_report", "upsert_user_profiles"} <= names
    assert len(names) >= 65
