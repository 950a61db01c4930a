"""Differences between two tables against a comparison of all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.compare import table_differences


@pytest.mark.parametrize("leaves", [1, 50])
def test_differences_equal_a_full_comparison(spark, leaves):
    draw = random.Random(leaves)
    shape = "id int, part string, a string, b int, `c` string"
    old = {(i, draw.choice([None, "x"])): (draw.choice([None, "", "v"]), draw.choice([None, 1]), "same") for i in range(300)}
    new = dict(old)
    for key in draw.sample(sorted(old, key=str), 40):
        new[key] = (draw.choice([None, "", "w"]), draw.choice([None, 1, 2]), "same")
    for key in draw.sample(sorted(old, key=str), 9):
        del new[key]
    new |= {(1000 + i, None): (None, None, None) for i in range(7)}
    new[None, None] = ("k", 1, "new")
    want = set()
    for key in old.keys() | new.keys():
        if key not in new or key not in old:
            want.add((*key, "only_left" if key in old else "only_right", ()))
        elif old[key] != new[key]:
            want.add((*key, "changed", tuple(n for n, x, y in zip("abc", old[key], new[key], strict=True) if x != y)))
    left, right = (spark.createDataFrame([(*k, *v) for k, v in rows.items()], shape).repartition(3) for rows in (old, new))
    found = [(r[0], r[1], r[2], tuple(r[3])) for r in table_differences(left, right, ["id", "part"], leaves).collect()]
    assert len(found) == len(want) > 20 and set(found) == want
    assert table_differences(left, left.repartition(5), ["id", "part"], leaves).count() == 0
    assert table_differences(left.limit(0), left, ["id", "part"], leaves).count() == 300


def test_tables_dealt_by_a_key_are_compared_without_a_shuffle(spark, capsys):
    old = spark.range(500).selectExpr("nullif(id % 40, 7) AS user", "nullif(id, 30) AS item", "'v' AS a", "id AS b")
    new = old.where("b > 10").selectExpr("user", "item", "if(b % 9 = 0, NULL, a) AS a", "b").unionByName(old.where("b = 3").withColumn("item", F.lit(-1)))
    want = table_differences(old, new, ["user", "item"]).collect()
    left, right = (df.repartition("user") for df in (old, new))
    found = table_differences(left, right, ["user", "item"], by="user")
    assert sorted(map(str, found.collect())) == sorted(map(str, want))
    assert {r["difference"] for r in want} == {"only_left", "only_right", "changed"}
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
