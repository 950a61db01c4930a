"""Keys and misspellings found from values, against searches over all sets and all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from quarry.operators.discover import candidate_keys, near_spellings
from quarry.schemas import ALL_RAW_TABLES
from quarry.sources.raw import read_raw


def _keys(names: list[str], rows: list[tuple]) -> set[tuple]:
    rows, found = set(rows), []
    for size in (1, 2, 3):
        for s in combinations(range(len(names)), size):
            if not any(set(k) <= set(s) for k in found) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                found.append(s)
    return {(tuple(sorted(names[i] for i in k)), sum(any(r[i] is None for i in k) for r in rows)) for k in found}


def test_keys_equal_a_search_over_all_sets(spark):
    draw = random.Random(6)
    names = ["e", "b", "c", "d", "a"]
    for values in (2, 4, 9, 40):
        rows = [tuple(draw.choice([None, "", "NULL", *map(str, range(values))]) for _ in names) for _ in range(60)]
        table = spark.createDataFrame(rows + rows[:9], ", ".join(f"{n} string" for n in names))
        assert set(candidate_keys(table)) == _keys(names, rows)
    one = spark.createDataFrame([("x", None)], "a string, b string")
    assert set(candidate_keys(one)) == {(("a",), 0), (("b",), 1)}


@pytest.mark.parametrize("table", ["portal_users", "applications", "cohorts"])
def test_keys_of_raw_tables(spark, odd_dir, table):
    assert table in ALL_RAW_TABLES
    raw = read_raw(spark, odd_dir, table)
    assert set(candidate_keys(raw)) == _keys(raw.columns, [tuple(r) for r in raw.collect()])


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_spellings_equal_all_pairs(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["city", "state"]), "".join(draw.choice("abé漢 B") for _ in range(draw.randrange(5)))) for _ in range(900)]
    rows += [("city", None), ("state", "x" * 500), ("state", "x" * 499), ("state", "x" * 498), ("other", "aa")]
    uses = Counter(r for r in rows if r[1])
    want = set()
    for (c, a), (d, b) in combinations(sorted(uses), 2):
        if c == d and _near(a, b):
            good, bad = sorted((a, b), key=lambda v: (-uses[c, v], v))
            want.add((c, bad, good, uses[c, bad], uses[c, good]))
    found = near_spellings(spark.createDataFrame(rows, "column_name string, value string")).collect()
    assert len(found) == len(want) > 300 and set(map(tuple, found)) == want
    assert near_spellings(spark.createDataFrame([], "column_name string, value string")).count() == 0
