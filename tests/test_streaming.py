"""Streaming jobs over small made-up arrivals: restart, replay and arrival order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.plans.people import merge_users, public_users, versioned_users
from quarry.schemas import RAW_SCHEMAS
from quarry.sources.csv import same_rows

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _apps(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["applications"])


def _made_up_applications(spark):
    # Made up for the test: a repeated row, a late row, a fake-null date, a zone-less date and a NULL date.
    base = [
        ("Learner#u1", "Opportunity#A", "B000001", "2024-03-01T10:00:00.000Z", "Applied", T0),
        ("Learner#u1", "Opportunity#A", "B000001", "2024-03-01T10:00:00.000Z", "Applied", T0),
        ("Learner#u2", "Opportunity#A", "NULL", "2024-03-02T10:00:00.000", "Started", T0 + dt.timedelta(days=1)),
        ("Learner#u3", "Opportunity#B", "", "NULL", None, T0 + dt.timedelta(days=1)),
        ("Learner#u4", "Opportunity#B", "B000002", "2024-02-01T09:00:00.000Z", "Dropped Out", T0 + dt.timedelta(days=2)),
        ("Learner#u5", "Opportunity#C", "B000002", None, "", T0 + dt.timedelta(days=2)),
    ]
    return [_apps(spark, base[:2]), _apps(spark, base[2:4]), _apps(spark, base[4:])]


def _made_up_users(spark):
    # Made up for the test: one stored user, a newer change, a stale change and a new user.
    schema = RAW_SCHEMAS["portal_users"]
    stored = spark.createDataFrame(
        [("u1", "a@x.org", "Male", "2024-01-01T00:00:00.000Z", "2024-01-02T00:00:00.000Z", "01/01/1990", "oslo", "123", "ny")],
        schema,
    )
    changes = spark.createDataFrame(
        [
            ("u1", "b@x.org", "Male", "2024-01-01T00:00:00.000Z", "2024-02-01T00:00:00.000Z", "01/01/1990", "bergen", "123", "ny"),
            ("u1", "c@x.org", "NULL", "2024-01-01T00:00:00.000Z", "2023-12-01T00:00:00.000Z", "NULL", "NULL", "NULL", "NULL"),
            ("u2", "d@x.org", "Female", "2024-01-05T00:00:00.000Z", "2024-01-05T00:00:00.000Z", "02/02/1992", "rome", "9", "la"),
        ],
        schema,
    )
    return stored, changes


def test_user_merge_is_idempotent(spark):
    stored, changes = _made_up_users(spark)
    s = versioned_users(stored, False, True)
    c = versioned_users(changes, True, False)
    once = merge_users(s, c)
    twice = merge_users(once, c)
    assert same_rows(public_users(once), public_users(twice))
    assert once.where(F.col("user_id") == "u1").first()["city"] == "Bergen"


def test_user_merge_checks_stored_keys_in_its_only_shuffle(spark, capsys):
    stored, changes = _made_up_users(spark)
    s, c = versioned_users(stored, False, False), versioned_users(changes, True, False)
    merge_users(s, c).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    nobody = c.limit(1).withColumn("user_id", F.lit(None).cast("string"))
    assert merge_users(s, c.unionByName(nobody)).where("user_id IS NULL").count() == 1
    with pytest.raises(Exception, match="users: repeated key"):
        merge_users(s.unionByName(s), c).collect()
    with pytest.raises(Exception, match="users: NULL key"):
        merge_users(s.unionByName(nobody), c).collect()
