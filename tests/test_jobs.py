"""Jobs whose result no SQL states: checked against brute force, bounds, round trips,
held-out quality and failure behaviour."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import attribute_components
from quarry.operators.keys import KeyViolation
from quarry.plans import cleaning, learning, master, people, profiles, quality, reports, staging
from quarry.plans.cleaning import CleanTables
from quarry.session import run_dir
from quarry.sources.csv import export_csv, load_csv, rows_compared, same_rows
from quarry.sources.store import TableSet, VersionedTable


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for node, attr in pairs:
        find(node)
        if attr is not None:
            by_attr.setdefault(attr, []).append(node)
    for nodes in by_attr.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}


def test_linked_accounts_equal_union_find(spark, small):
    t = cleaning.RawTables(spark, small)
    got = {r["user_id"]: (r["group_id"], r["group_size"]) for r in people.linked_user_accounts_job(spark, small).collect()}
    rows = [(r["user_id"], r["email"]) for r in t.users.select("user_id", "email").collect()]
    rows += [(r["user_id"], r["email"]) for r in t.profile_updates.select("user_id", "email").collect()]
    pairs = [(u, e.strip().lower() if e is not None else None) for u, e in rows if u is not None]
    assert got == _union_find(pairs)


def test_components_of_a_long_chain(spark):
    # A path n000-n001-...-n500 through shared attributes needs many rounds to settle.
    pairs = [(f"n{i:03d}", f"e{i}") for i in range(500)] + [(f"n{i + 1:03d}", f"e{i}") for i in range(500)]
    df = spark.createDataFrame(pairs, "node string, attr string")
    got = {r["node"]: r["component"] for r in attribute_components(df).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 501


def test_lead_time_quantiles_are_close_ranks(spark, small):
    m = master.master_from_raw(spark, small)
    got = {r["category"]: r for r in reports.approx_lead_time_quantiles(m).collect()}
    values = {}
    for r in reports.lead_days(m).select("category", "lead_days").collect():
        values.setdefault(r["category"], []).append(r["lead_days"])
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["rows"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_institutions_bounds(spark, small):
    learners = CleanTables(spark, small).learners
    got = {r["institution"]: r["learners_estimate"] for r in people.approx_top_institutions_job(spark, small).collect()}
    rows = learners.where(F.col("institution").isNotNull() & (F.col("institution") != "")).select("institution").collect()
    counts = Counter(r[0] for r in rows)
    n = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for inst, e in got.items():
        assert counts[inst] <= e <= counts[inst] + 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    for inst, c in counts.items():
        if c > twentieth + 0.001 * n:
            assert inst in got


def test_preview_returns_table_rows(spark, small):
    from quarry.plans import audit

    got = audit.preview_sample_job(spark, small)
    assert got.count() == 30
    assert got.exceptAll(cleaning.RawTables(spark, small).applications).isEmpty()


def test_dropout_risk_has_useful_ranking(spark, small):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    m = master.master_from_raw(spark, small)
    scores = learning.dropout_risk_scores_job(spark, small)
    assert scores.where((F.col("risk") < 0) | (F.col("risk") > 1)).isEmpty()
    keyed = scores.join(m.select("user_id", "opportunity_code", "cohort_code", "status"), ["user_id", "opportunity_code", "cohort_code"])
    assert scores.count() == m.where(F.col("apply_date") >= F.lit(learning.SPLIT_AT)).count()
    labelled = keyed.where(F.col("status").isNotNull()).withColumn("label", (F.col("status") == "Dropped Out").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(labelled)
    assert auc >= 0.58


def test_degree_imputation_fills_every_missing_degree(spark, small):
    t = CleanTables(spark, small)
    out = learning.impute_missing_degree(t.learners, t.users)
    assert out.count() == t.learners.count()
    assert out.where(F.col("degree").isNull() | (F.col("degree") == "")).isEmpty()
    held = t.learners.withColumn("hide", F.rand(3) < 0.2)
    known = F.col("degree").isNotNull() & (F.col("degree") != "")
    hidden = held.withColumn("degree", F.when(F.col("hide") & known, F.lit(None)).otherwise(F.col("degree"))).drop("hide")
    truth = held.where(F.col("hide") & known).select("learner_id", F.col("degree").alias("truth"))
    pred = learning.impute_missing_degree(hidden, t.users).join(truth, "learner_id")
    accuracy = pred.where(F.col("degree") == F.col("truth")).count() / pred.count()
    majority = truth.groupBy("truth").count().orderBy(F.desc("count")).first()["count"] / truth.count()
    assert accuracy >= majority - 0.05


def test_clean_users_fails_on_repeated_key(spark, small):
    raw = cleaning.RawTables(spark, small).users
    doubled = raw.unionByName(raw.limit(1))
    with pytest.raises(Exception, match="repeated key"):
        cleaning.clean_users(doubled).collect()


def test_key_gate_refuses_to_write_rejected_table(spark, small):
    raw = cleaning.RawTables(spark, small).users
    target = VersionedTable(spark, run_dir(spark, "test_gate"))
    with pytest.raises(KeyViolation):
        quality.write_if_key_holds(raw.unionByName(raw.limit(1)), "user_id", target)
    assert not target.exists()
    quality.write_if_key_holds(raw, "user_id", target)
    assert target.read().count() == raw.count()


def test_failed_load_leaves_previous_master(spark, small):
    target = VersionedTable(spark, run_dir(spark, "test_master_store"))
    loaded = master.run_master_etl(spark, small, target)
    before = target.current()
    assert before.rows == loaded.count()

    def refuse(_):
        raise KeyViolation("refused for the test")

    with pytest.raises(KeyViolation):
        target.commit(master.master_from_raw(spark, small, keep_choice=True), validate=refuse)
    assert target.current() == before
    again = master.run_master_etl(spark, small, target)
    assert same_rows(again, loaded)


def test_load_refuses_other_column_types(spark, small):
    target = VersionedTable(spark, run_dir(spark, "test_types"))
    built = master.master_from_raw(spark, small, keep_choice=True)
    with pytest.raises(TypeError, match="size is string, not int"):
        target.commit(built.withColumn("size", F.col("size").cast("string")), validate=master.accept_master)
    with pytest.raises(TypeError, match="status is missing"):
        target.commit(built.drop("status"), validate=master.accept_master)
    assert not target.exists()


def test_current_master_notices_any_changed_export(spark, small):
    copy = run_dir(spark, "test_current")
    raw = cleaning.RawTables(spark, small)
    for t in master.EXPORTS:
        raw[t].write.parquet(f"{copy}/{t}.parquet")
    first = master.current_master(spark, copy)
    assert master.current_master(spark, copy).inputFiles() == first.inputFiles()
    assert same_rows(first, master.master_from_raw(spark, small))
    raw.applications.limit(50).write.mode("overwrite").parquet(f"{copy}/applications.parquet")
    state = master.exports_state(spark, copy)
    second = master.current_master(spark, copy)
    assert second.inputFiles() != first.inputFiles() and same_rows(second, master.master_from_raw(spark, copy))
    assert state == master.exports_state(spark, copy)


def test_staging_tables_are_replaced_together(spark, small):
    target = TableSet(spark, run_dir(spark, "test_staging"))
    clean = CleanTables(spark, small)
    for _ in range(2):
        staging.stage_exports(spark, small, target)
        assert same_rows(target.read("applications"), clean.applications) and same_rows(target.read("cohorts"), clean.cohorts)
    # Made up for the test: one table that cannot be cleaned.
    bad = clean.cohorts.withColumn("size", F.raise_error(F.lit("bad size")).cast("int"))
    with pytest.raises(Exception, match="bad size"):
        target.replace({"applications": clean.applications.limit(1), "cohorts": bad})
    assert same_rows(target.read("applications"), clean.applications)


def test_profiles_read_only_new_files(spark, small):
    folder, root = run_dir(spark, "test_profiles"), run_dir(spark, "test_profiles_stored")
    rows = cleaning.RawTables(spark, small).applications
    path = f"{folder}/applications.parquet"
    early = F.col("exported_at") < F.lit("2024-06-01").cast("timestamp")
    rows.where(early).coalesce(1).write.parquet(path)
    first = profiles.profile_new_files(spark, folder, root)
    before = {r["file"] for r in first.collect()}
    rows.where(~early).coalesce(1).write.mode("append").parquet(path)
    found = profiles.profile_new_files(spark, folder, root)
    stored = spark.read.parquet(root)
    assert before < {r["file"] for r in found.collect()} and stored.count() == found.count()
    last = profiles.profile_history(found).orderBy(F.desc("export_month")).where("column_name = 'enrollment_id'").first()
    held = F.when(~F.col("enrollment_id").isin("NULL", ""), F.col("enrollment_id"))
    total, missing, least, most, values = rows.agg(
        F.count(F.lit(1)), F.count_if(held.isNull()), F.min(held), F.max(held), F.count_distinct(held)
    ).first()
    assert tuple(last)[2:6] == (total, missing, least, most) and abs(last["distinct_values"] - values) <= 0.05 * values


def test_a_csv_file_is_split_unless_a_value_spans_lines(spark):
    # Made-up texts with the signs that CSV gives a meaning.
    for last, split in (('say "so", # or', True), ("two\nlines", False), ("a lone\rreturn", False)):
        df = spark.createDataFrame([(str(i), None if i % 2 else "", " x ") for i in range(4_000)] + [("4000", last, "NULL")], "a string, b string, c string")
        path = export_csv(df.coalesce(1), run_dir(spark, "test_csv") + "/out.csv")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        try:
            back = load_csv(spark, path, df.schema)
            assert (back.rdd.getNumPartitions() > 1) == split
            assert rows_compared(back, df) == (4_001, True) and rows_compared(back, df.limit(4_000)) == (4_001, False)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with quotes, commas, padding, tabs, '#', non-ASCII and all three missing spellings.
    rows = [('a "q", b', "", None, " pad ", 1), ("#x", "NULL", "é\tz", None, None), (None, " ", "", "line\nbreak", 3)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, n long")
    path = export_csv(df, run_dir(spark, "test_csv") + "/out.csv")
    back = load_csv(spark, path, df.schema)
    assert same_rows(df, back)


def test_lookup_layout_reads_back_and_filters(spark, small):
    from quarry.plans import layout

    m = master.master_from_raw(spark, small)
    commit = layout.write_for_lookup(m, VersionedTable(spark, run_dir(spark, "test_layout")))
    assert same_rows(spark.read.parquet(commit.path).select(*m.columns), m)
    assert layout.lookup(spark, commit.path, "user_id", "no such user").isEmpty()
    one = m.select("user_id", "email", "gender", "degree", "category", "opportunity_code", "cohort_code").first()
    for c in layout.LOOKUP_COLUMNS:
        got = layout.lookup(spark, commit.path, c, one[c])
        assert same_rows(got, m.where(F.col(c) == one[c]))


def test_lookup_layout_reads_few_row_groups(spark):
    from quarry.plans import layout

    draw = random.Random(3)
    few = {"gender": ["Female", "Male", "Other"], "degree": ["a", "b", "c", "d"], "category": ["Course", "Event"]}
    rows = [
        (*[draw.choice(v) for v in few.values()], f"O{draw.randrange(40)}", f"B{draw.randrange(40)}", f"{i * 7919 % 20_000:05d}", f"{i * 104_729 % 20_000:05d}@x.org")
        for i in range(20_000)
    ]
    master_like = spark.createDataFrame(rows, "gender string, degree string, category string, opportunity_code string, cohort_code string, user_id string, email string")
    # Many small files stand for the row groups of a large table.
    changed = {}
    for name, value in (("spark.sql.shuffle.partitions", "60"), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        changed[name] = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        commit = layout.write_for_lookup(master_like, VersionedTable(spark, run_dir(spark, "test_row_groups")))
    finally:
        for name, value in changed.items():
            spark.conf.set(name, value)
    groups = []
    for file in spark.read.parquet(commit.path).inputFiles():
        meta = pq.read_metadata(file.removeprefix("file://"))
        columns = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        groups += [{c: meta.row_group(g).column(i).statistics for c, i in columns.items()} for g in range(meta.num_row_groups)]
    for column, value, most in (("gender", "Male", 0.6), ("degree", "b", 0.7), ("category", "Event", 0.6)):
        read = sum(g[column].min <= value <= g[column].max for g in groups)
        assert 0 < read <= most * len(groups), (column, read, len(groups))


def test_daily_pipeline_writes_every_output(spark, data_root):
    from quarry.plans.pipeline import MASTER_REPORTS, run_daily

    folder = f"{data_root}/sf0.001"
    written = run_daily(spark, folder, run_dir(spark, "test_daily") + "/out")
    assert set(MASTER_REPORTS) | {"audit_raw_tables", "orphan_report", "marketing_summary"} == set(written)
    categories = spark.read.parquet(written["category_popularity"])
    assert same_rows(categories, reports.category_popularity_job(spark, folder))


def test_load_failing_in_cleaning_keeps_previous_master(spark, data_root):
    folder = f"{data_root}/sf0.001"
    target = VersionedTable(spark, run_dir(spark, "test_bad_load"))
    good = master.run_master_etl(spark, folder, target)
    before = target.current()
    # A copy of the raw tables in which one user's birth date is a right-shaped impossible date (made up for the test).
    broken = run_dir(spark, "test_bad_load_input")
    raw = cleaning.RawTables(spark, folder)
    for t in ("learner_profiles", "applications", "opportunities", "cohorts"):
        raw[t].write.parquet(f"{broken}/{t}.parquet")
    first = raw.users.select("user_id").orderBy("user_id").first()["user_id"]
    raw.users.withColumn(
        "birth_date", F.when(F.col("user_id") == first, F.lit("31/02/2000")).otherwise(F.col("birth_date"))
    ).write.parquet(f"{broken}/portal_users.parquet")
    with pytest.raises(Exception, match="impossible day-first date"):
        master.run_master_etl(spark, broken, target)
    assert target.current() == before
    assert same_rows(target.read().select(*good.columns), good)
