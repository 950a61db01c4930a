"""Catalog table verbs and the versioned store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.keys import KeyViolation, assert_key, repeated_keys
from quarry.session import run_dir
from quarry.sources import tables
from quarry.sources.buckets import BucketedTable
from quarry.sources.store import NoCommittedVersion, VersionedTable


def test_stage_create_append(spark):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType())])
    created = tables.create_table(spark, "t_people", schema)
    assert created.count() == 0
    rows = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    tables.append_table(rows, "t_people", keys=["id"])
    assert spark.table("t_people").count() == 2
    with pytest.raises(KeyViolation):
        tables.append_table(spark.createDataFrame([("b", 3)], schema), "t_people", keys=["id"])
    assert spark.table("t_people").count() == 2
    empty = tables.stage_table(rows, "t_stage", with_data=False)
    assert empty.count() == 0 and empty.schema == rows.schema


def test_versioned_table_keeps_last_good_version(spark):
    target = VersionedTable(spark, run_dir(spark, "test_versions"))
    with pytest.raises(NoCommittedVersion):
        target.current()
    first = target.commit(spark.range(5))
    assert target.read().count() == 5 and first.rows == 5
    with pytest.raises(ValueError):
        target.commit(spark.range(7), validate=lambda df: (_ for _ in ()).throw(ValueError("no")))
    assert target.current() == first
    second = target.commit(spark.range(3))
    assert target.current() == second and target.read().count() == 3


def _newest(stored, batch):
    return stored.unionByName(batch).groupBy("id", "part").agg(F.max("n").alias("n"))


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark):
    table = BucketedTable(spark, run_dir(spark, "test_buckets"), ["id", "part"], 8)
    shape = "id long, part string, n long"
    with pytest.raises(NoCommittedVersion):
        table.current()
    first = table.replace(spark.createDataFrame([(i, None if i % 5 else "p", 1) for i in range(200)], shape))
    files = set(table.read().inputFiles())
    second = table.merge(spark.createDataFrame([(7, None, 2)], shape), _newest)
    changed = [b for b in first.folders if first.folders[b] != second.folders[b]]
    assert len(changed) == 1 and len(first.folders) == 8
    assert {f for f in files if f"key_bucket={changed[0]}/" not in f} <= set(table.read().inputFiles())
    rows = {(r["id"], r["part"]): r["n"] for r in table.read().collect()}
    assert len(rows) == 200 and rows[7, None] == 2 and sum(rows.values()) == 201
    moved = table.difference(first, second)
    assert moved.agg(F.sum(F.col("sign") * F.col("n"))).first()[0] == 1 and moved.count() < 100
    assert table.merge(spark.createDataFrame([], shape), _newest) == second
    # A merge that fails, or whose rows are refused, changes nothing.
    with pytest.raises(KeyViolation):
        table.merge(spark.createDataFrame([(8, None, 5)], shape), _newest, lambda rows: assert_key(rows, "part"))
    assert table.current() == second
    # A merge can empty a bucket and fill it again.
    gone = table.merge(spark.createDataFrame([(7, None, 0)], shape), lambda stored, batch: stored.where("false"))
    assert len(gone.folders) == 7
    assert table.merge(spark.createDataFrame([(7, None, 3)], shape), _newest).folders.keys() == first.folders.keys()


def test_a_bucketed_table_can_begin_with_a_merge_or_with_nothing(spark):
    shape = "id long, part string, n long"
    rows = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], shape)
    table = BucketedTable(spark, run_dir(spark, "test_buckets"), ["id", "part"], 3)
    table.merge(rows, _newest)
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", 1), (2, "b", 2)]
    empty = BucketedTable(spark, run_dir(spark, "test_buckets"), ["id", "part"], 3)
    empty.replace(rows.limit(0))
    assert empty.exists() and empty.read().count() == 0 and empty.read().schema == rows.schema


def test_the_best_row_of_each_key_is_merged_with_one_shuffle(spark, capsys):
    shape = "id long, part string, n long"
    table = BucketedTable(spark, run_dir(spark, "test_buckets"), ["id", "part"], 8)
    plans = []

    def best(rows, keys):
        chosen = rows.groupBy(*keys).agg(F.max("n").alias("n"))
        capsys.readouterr()
        chosen.explain()
        plans.append(capsys.readouterr().out)
        return chosen

    table.merge_best(spark.createDataFrame([(i, None if i % 5 else "p", 1) for i in range(200)], shape), best)
    first = table.current()
    second = table.merge_best(spark.createDataFrame([(7, None, 2), (7, None, 0), (8, None, 0)], shape), best)
    assert [plan.count("Exchange ") for plan in plans] == [1, 1]
    assert 1 <= sum(first.folders[b] != second.folders[b] for b in first.folders) <= 2
    rows = {(r["id"], r["part"]): r["n"] for r in table.read().collect()}
    assert table.read().count() == len(rows) == 200 and rows[7, None] == 2 and rows[8, None] == 1
    assert table.merge_best(spark.createDataFrame([], shape), best) == second


def test_rows_are_removed_from_the_buckets_of_their_keys_alone(spark):
    shape = "id long, part string, n long"
    table = BucketedTable(spark, run_dir(spark, "test_buckets"), ["id", "part"], 8)
    first = table.replace(spark.createDataFrame([(i % 100, None if i < 100 else "p", i) for i in range(200)], shape))
    second = table.remove(table.read().where("id = 7"), ["id"])
    assert 1 <= sum(first.folders[b] != second.folders.get(b) for b in first.folders) <= 2
    assert table.read().count() == 198 and table.read().where("id = 7").isEmpty() and table.read().schema == first.schema
    assert table.remove(table.read().where("id = 7"), ["id"]) == second


def test_repeated_keys_tell_null_from_values(spark):
    rows = [(None, "a"), ("a", None), ("a", "a"), (None, None), (None, None), ("b", None), ("b", None), ("b", None)]
    found = repeated_keys(spark.createDataFrame(rows, "x string, y string"), ["x", "y"]).collect()
    assert {tuple(r) for r in found} == {(None, None, 2), ("b", None, 3)}
