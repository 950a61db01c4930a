"""The public release and the repair of references, on small made-up rows and on whole exports."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest

from quarry.operators.keys import KeyViolation
from quarry.plans import quality, release, repair
from quarry.plans.master import MASTER_KEY, master_from_raw
from quarry.schemas import RAW_SCHEMAS
from quarry.sources.raw import read_raw
from quarry.sources.store import VersionedTable


def _released(people: list[tuple], least: int) -> list[tuple]:
    """Round by round over single people, as the rule is worded."""
    details = [list(p) for p in people]
    left, done = set(range(len(people))), {}
    for lost in (4, 3, 2, 1, None):
        sizes = Counter(tuple(details[i]) for i in left)
        out = {i for i in left if sizes[tuple(details[i])] >= least}
        done |= {i: tuple(details[i]) for i in out}
        left -= out
        for i in left if lost else ():
            details[i][lost] = None
    return [done.get(i, (None,) * 5) for i in range(len(people))]


def test_details_are_blanked_round_by_round(spark):
    people = [
        (["f", "m", None][i % 3], ["A", "B", None][i // 3 % 3], ["S", None][i // 7 % 2], [1990, None, 2000][i // 11 % 3], [None, "X", "Y"][i // 5 % 3])
        for i in range(90)
    ] + [("x", "A", "S", 1990, "X")] * 3 + [("one of a kind", "C", None, None, None)]
    users = spark.createDataFrame(people, "gender string, country string, state string, birth_decade int, city string")
    got = {tuple(r[f"_{c}"] for c in release.DETAILS): tuple(r[c] for c in release.DETAILS) for r in release.blanked_details(users, 4).collect()}
    want = _released(people, 4)
    assert [got[p] for p in people] == want
    assert len({sum(v is None for v in w) for w in want}) > 2  # several rounds took part


def test_release_keeps_every_row_and_hides_everyone(spark, sf_dir, tmp_path):
    master = master_from_raw(spark, sf_dir)
    rows = release.release_master(master, VersionedTable(spark, str(tmp_path / "release")))
    assert rows.columns == ["gender", "country", "state", "city", "birth_decade", "category", "status", "apply_month"]
    assert rows.count() == master.count()


def test_release_of_no_rows(spark, sf_dir, tmp_path):
    rows = release.release_master(master_from_raw(spark, sf_dir).where("false"), VersionedTable(spark, str(tmp_path / "release")))
    assert rows.count() == 0


def test_plain_keys(spark):
    # Made-up keys: a no-break space, a tab and prefixes in any case do not matter.
    rows = spark.createDataFrame([(" LEARNER#Ab c\t",), ("abc",), ("Learner#LEARNER#ABC",), (None,), ("",)], "k string")
    assert [r[0] for r in rows.select(repair.plain_key("k")).collect()] == ["abc", "abc", "abc", None, ""]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repaired_exports_lose_exactly_the_matched_orphans(spark, data_root, tmp_path, name):
    source, folder = f"{data_root}/{name}", str(tmp_path / "exports")
    target = VersionedTable(spark, str(tmp_path / "master"))
    matches = repair.repair_orphan_references(spark, source, folder, target).collect()
    for table in ("portal_users", "opportunities", "cohorts"):
        shutil.copy(f"{source}/{table}.parquet", f"{folder}/{table}.parquet")
    mended, orphans = Counter(), Counter()
    for r in matches:
        orphans[r["relationship"]] += r["orphan_rows"]
        mended[r["relationship"]] += r["orphan_rows"] if r["parent_key"] is not None else 0
        assert (r["parent_key"] is not None) == (r["candidates"] == 1)
    assert sum(mended.values()) > 0

    def report(path):
        return {r["relationship"]: r["orphans"] for r in quality.orphan_report(spark, path).where("stage = 'clean'").collect()}

    before, after = report(source), report(folder)
    assert {r: n for r, n in before.items() if n} == dict(orphans)
    assert {r: before[r] - after[r] for r in before} == {r: mended[r] for r in before}
    for table in ("learner_profiles", "applications"):
        kept = [c for c in RAW_SCHEMAS[table].names if c not in ("learner_id", "enrollment_id", "assigned_cohort")]
        old, new = (read_raw(spark, path, table).select(*kept) for path in (source, folder))
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    keys = master_from_raw(spark, source).select(*MASTER_KEY)
    assert keys.subtract(target.read().select(*MASTER_KEY)).isEmpty()


def test_references_with_two_fitting_parents_stay(spark, tmp_path):
    # Made-up exports: two cohorts differ only by case, so an application to neither is left alone.
    def write(table, rows):
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.parquet(str(tmp_path / "in" / f"{table}.parquet"))

    write("portal_users", [("u1", "a@example.org", None, None, None, None, None, None, None)])
    write("learner_profiles", [("Learner#U1", None, None, None, None)])
    write("applications", [("learner#u1", "O1 ", "ab", None, None, None), ("Learner#u1", "o1", "cd", None, None, None), (None, None, None, None, None, None)])
    write("opportunities", [("o1", "Name", "Course", "C1", None)])
    write("cohorts", [("Cohort#", "AB", None, None, None), ("Cohort#", "Ab", None, None, None), ("Cohort#", "CD", None, None, None)])
    target = VersionedTable(spark, str(tmp_path / "master"))
    found = repair.repair_orphan_references(spark, str(tmp_path / "in"), str(tmp_path / "out"), target).collect()
    assert {tuple(r) for r in found} == {
        ("application_cohort", "ab", 1, 2, None),
        ("application_cohort", "cd", 1, 1, "CD"),
        ("application_opportunity", "O1 ", 1, 1, "o1"),
        ("application_user", "learner#u1", 1, 1, "u1"),
        ("learner_user", "U1", 1, 1, "u1"),
    }
    copies = {tuple(r)[:3] for r in read_raw(spark, str(tmp_path / "out"), "applications").collect()}
    assert copies == {("Learner#u1", "o1", "ab"), ("Learner#u1", "o1", "CD"), (None, None, None)}
    assert [r["cohort_code"] for r in target.read().collect()] == ["CD"]


def test_repair_needs_keys(spark, tmp_path):
    for table, schema in RAW_SCHEMAS.items():
        rows = [("u1", *[None] * 8), ("u1", *[None] * 8)] if table == "portal_users" else []
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(KeyViolation):
        repair.repair_orphan_references(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
