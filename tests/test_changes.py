"""Jobs that report or apply changes to tables, on small rows made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import types as T

from quarry.operators.integrate import missing_keys
from quarry.operators.sequence import in_force
from quarry.plans.cleaning import clean_opportunities
from quarry.plans.effects import cleaning_effects, column_effects
from quarry.plans.erasure import erase_people
from quarry.plans.journeys import opportunities_applied_together
from quarry.session import run_dir
from quarry.sources import tables
from quarry.sources.raw import RawTables


def test_effects_of_cleaning_per_column(spark):
    raw = spark.createDataFrame(
        [("o1", " Data ", "c", "x", "NULL"), ("o2", "Web", None, "", "q"), ("o2", "  ", "c", "x", None)],
        "opportunity_id string, opportunity_name string, category string, opportunity_code string, tracking_questions string",
    )
    found = column_effects(raw, lambda df, carry: clean_opportunities(df, enforce_key=False, carry=carry), "opportunities")
    counts = {r["column_name"]: tuple(r)[2:] for r in found.collect()}
    # rows, missing before, missing after, lost, filled, rewritten
    assert counts == {
        "opportunity_id": (3, 0, 0, 0, 0, 0),
        "opportunity_name": (3, 0, 1, 1, 0, 1),
        "category": (3, 1, 1, 0, 0, 0),
        "opportunity_code": (3, 1, 1, 0, 0, 0),
        "tracking_questions": (3, 2, 2, 0, 0, 0),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_effects_balance_for_every_column(spark, data_root, scale):
    rows = cleaning_effects(RawTables(spark, f"{data_root}/{scale}")).collect()
    assert len(rows) == 43
    assert all(r["missing_after"] == r["missing_before"] + r["lost"] - r["filled"] for r in rows)


def test_batches_are_appended_whole_or_not_at_all(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType())])
    tables.create_table(spark, "t_batches", schema)

    def offer(*rows):
        r = tables.append_batch(spark.createDataFrame(list(rows), "n string, id string"), "t_batches", ["id"])
        return r.null_keys, r.repeated_keys, r.unreadable, r.accepted, r.stored

    assert offer(("1", "a"), (None, "b")) == (0, 0, 0, True, 2)
    assert offer(("1", None), ("2", "c")) == (1, 0, 0, False, 2)
    assert offer(("many", "c")) == (0, 0, 1, False, 2)
    assert offer(("3", "a"), ("4", "c"), ("5", "c")) == (0, 2, 0, False, 2)
    assert offer(("4", "c")) == (0, 0, 0, True, 3)
    assert sorted(map(tuple, spark.table("t_batches").collect())) == [("a", 1), ("b", None), ("c", 4)]


def test_people_are_erased_under_every_spelling(spark):
    users = spark.createDataFrame([("AB", 1), ("cd", 2), (None, 3)], "user_id string, n int")
    apps = spark.createDataFrame([("Learner#ab", 1), ("LEARNER#AB", 1), ("Learner#cd", 2), ("Learner#cd", 2)], "enrollment_id string, n int")
    folder = run_dir(spark, "test_erasure")
    requests = spark.createDataFrame([("ab",), ("ab",), ("nobody",), (None,)], "person string")
    found = {tuple(r) for r in erase_people({"portal_users": users, "applications": apps}, requests, folder).collect()}
    assert found == {("portal_users", 3, 1, 2, 1), ("applications", 4, 2, 2, 1)}
    assert sorted(r["n"] for r in spark.read.parquet(f"{folder}/portal_users").collect()) == [2, 3]
    assert [r["n"] for r in spark.read.parquet(f"{folder}/applications").collect()] == [2, 2]


def test_opportunities_sharing_learners(spark):
    rows = [("u", "x"), ("u", "y"), ("u", "y"), ("v", "x"), ("v", "y"), ("w", "z"), ("w", "x"), (None, "x"), ("u", None)]
    pairs = opportunities_applied_together(spark.createDataFrame(rows, "user_id string, learner_id string"))
    assert sorted(map(tuple, pairs.collect())) == [("x", "y", 3, 2, 2, 1.0), ("x", "z", 3, 1, 1, 1.0)]


def test_missing_keys_are_distinct(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    parents = spark.createDataFrame([("a",), (None,)], "p string")
    assert [r["k"] for r in missing_keys(keys, parents).collect()] == ["b"]


def test_version_in_force_over_many_ranges(spark):
    # One group holds nearly all rows; versions begin at 10, 20, ... and one at an unknown time.
    versions = spark.sql(
        "SELECT 'hot' AS g, struct(id * 10 AS t, id AS n) AS v FROM range(1, 200) UNION ALL "
        "SELECT 'late', struct(50L, 7L) UNION ALL SELECT 'untimed', struct(CAST(NULL AS LONG), 8L)"
    )
    rows = spark.sql("SELECT 'hot' AS g, id AS at FROM range(3000) UNION ALL SELECT 'late', 1L UNION ALL SELECT 'untimed', 1L")
    found = in_force(rows, versions, "g", "at", "v").collect()
    assert len(found) == 3002
    for r in found:
        want = {"late": 7, "untimed": 8}.get(r["g"], min(max(r["at"] // 10, 1), 199))
        assert r["v"]["n"] == want, r
    cut = in_force(rows, versions, "g", "at", "v", large=100).collect()
    assert sorted(map(tuple, cut)) == sorted(map(tuple, found))


def test_rows_meet_their_versions_without_being_stored_between(spark, capsys):
    versions = spark.range(50).selectExpr("id % 7 AS g", "struct(id AS t, id AS n) AS v")
    rows = spark.range(90).selectExpr("id % 7 AS g", "id AS at", "'text' AS wide")
    in_force(rows, versions, "g", "at", "v").explain("formatted")
    plan = capsys.readouterr().out
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    scanned = re.findall(r"\) Scan parquet.*\nOutput \[\d+\]: \[(.*?)\]\n", plan)
    assert sum("__row" in columns for columns in shuffled) == 1
    assert scanned and not any("__row" in columns for columns in scanned)
