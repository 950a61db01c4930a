"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from quarry.__main__ import jobs, main
from quarry.plans import reports
from quarry.session import run_dir
from quarry.sources.csv import same_rows


def test_list_names_every_plan_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    for name in ("run_master_etl", "category_popularity", "audit_raw_tables", "upsert_user_profiles"):
        assert name in printed
    assert len(jobs()) >= 80


def test_run_writes_the_job_result(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = run_dir(spark, "test_cli") + "/categories"
    assert main(["run", "category_popularity", folder, "--out", out]) == 0
    assert same_rows(spark.read.parquet(out), reports.category_popularity_job(spark, folder))


def test_unknown_job_is_refused():
    assert main(["run", "no_such_job", "/nowhere"]) == 2
