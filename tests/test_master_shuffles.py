"""What the master's load and merge send between tasks and to the driver."""

from __future__ import annotations

import re

from quarry.plans import master, validate
from quarry.plans.cleaning import CleanTables
from quarry.schemas import MASTER_COLUMNS, MASTER_KEY
from quarry.session import run_dir, stored
from quarry.sources.buckets import BucketedTable
from quarry.sources.csv import same_rows


def test_no_shuffle_of_the_load_carries_opportunity_texts(spark, data_root, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many users
    try:
        master.master_from_raw(spark, f"{data_root}/sf0.001").explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", capsys.readouterr().out)
    assert any("opportunity_code" in columns for columns in shuffled)
    assert not any("tracking_questions" in columns for columns in shuffled)
    assert not any("opportunity_id" in columns and "user_id" in columns for columns in shuffled)


def test_rows_are_dealt_to_buckets_before_they_get_opportunity_texts(spark, data_root, capsys):
    tables = CleanTables(spark, f"{data_root}/sf0.001")
    target = BucketedTable(spark, run_dir(spark, "test_buckets"), MASTER_KEY, 4)
    small = master.SmallSides(tables.opportunities, tables.cohorts)
    rows = master.master_rows(tables.applications, master.people(tables.users, tables.learners), small, True, target)
    rows.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", capsys.readouterr().out)
    assert any("key_bucket" in columns for columns in shuffled)
    assert not any("tracking_questions" in columns and "user_id" in columns for columns in shuffled)
    target.replace(rows, master.accept_master)
    assert same_rows(target.read().select(*MASTER_COLUMNS), master.master_from_raw(spark, f"{data_root}/sf0.001"))


def test_one_shuffle_by_user_serves_the_choice_and_the_join(spark, data_root, capsys):
    t = CleanTables(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many users
    try:
        rows = master.build_master(t.users, t.learners, t.applications, t.opportunities, t.cohorts, by_user=True)
        rows.explain("formatted")
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", capsys.readouterr().out)
        assert sum("apply_date" in columns for columns in shuffled) == 1
        assert same_rows(rows, master.master_from_raw(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keys_of_a_large_batch_are_not_broadcast(spark, data_root, monkeypatch, capsys):
    rows = stored(master.master_from_raw(spark, f"{data_root}/sf0.001", keep_choice=True), "rows")
    old, batch = rows.where("user_id < 'c'"), rows.where("user_id > '4'").selectExpr("* EXCEPT (status)", "'Withdrawn' AS status")
    few = master.merge_by_key(old, batch)
    monkeypatch.setattr(master, "FEW_KEYS_BYTES", 0)
    many = master.merge_by_key(old, batch)
    many.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert same_rows(few, many)


def test_reconciling_reads_applications_once_for_each_count(spark, data_root, monkeypatch):
    applications, read = CleanTables.applications.fget, []
    monkeypatch.setattr(CleanTables, "applications", property(lambda tables: read.append(1) or applications(tables)))
    assert validate.reconcile_master_counts(spark, f"{data_root}/sf0.001").first()["matches"]
    assert len(read) == 3  # what the joins extract, all applications, and the load
