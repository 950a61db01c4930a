"""Hand-written edge cases for the column functions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import dates as D
from quarry.functions import text as X
from quarry.functions import rules as R
from quarry.operators import explore, integrate, profile
from quarry.operators.keys import latest_per_key
from quarry.plans.cleaning import clean_marketing
from quarry.schemas import RAW_SCHEMAS


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    df = one_col(spark, ["winston-salem o'FALLON", "3RD (iit)", "", None, "st. o'FALLON-x"])
    got = [r[0] for r in df.select(X.title_case("v")).collect()]
    assert got == ["Winston-Salem O'Fallon", "3rd (Iit)", "", None, "St. O'Fallon-X"]


def test_sentinels_match_exactly(spark):
    got = [r[0] for r in one_col(spark, ["NULL", "null", "", " NULL"]).select(X.nullify("v")).collect()]
    assert got == [None, "null", "", " NULL"]


def test_day_first_dates_parse_only_the_right_shape(spark):
    df = one_col(spark, ["05/03/2000", "5/3/2000", "Not Given", "2000-03-05", None])
    got = [r[0] for r in df.select(D.parse_day_first("v")).collect()]
    assert got == [dt.date(2000, 3, 5), None, None, None, None]


def test_impossible_right_shaped_date_fails_when_strict(spark):
    df = one_col(spark, ["31/02/2000"])
    assert df.select(D.parse_day_first("v", strict=False)).first()[0] is None
    with pytest.raises(Exception, match="impossible day-first date"):
        df.select(D.parse_day_first("v", strict=True)).collect()


def test_epochs_in_both_forms_and_negative(spark):
    df = one_col(spark, ["1.6805E+12", "-1", "1736455194000", "NULL", "", None])
    got = [r[0] for r in df.select(D.epoch_ms_to_date("v")).collect()]
    assert got == [dt.date(2023, 4, 3), dt.date(1970, 1, 1), dt.date(2025, 1, 9), None, None, None]


def test_bad_epoch_text_fails(spark):
    with pytest.raises(Exception, match="not an epoch"):
        one_col(spark, ["soon"]).select(D.epoch_ms_to_date("v")).collect()


@pytest.mark.parametrize("text", [" 1736455194000", "1736455194000.5", "1736455194000 "])
def test_padded_and_fractional_epochs_fail(spark, text):
    with pytest.raises(Exception, match="not an epoch"):
        one_col(spark, [text]).select(D.epoch_ms_to_date("v")).collect()


def test_years_and_times_of_day_are_no_instants(spark):
    got = one_col(spark, ["2024", "12:30", "2024-05", " 2024-05-01T10:00:00Z"]).select(D.iso_instant("v")).collect()
    assert [r[0] for r in got] == [None] * 4


def test_keys_ignore_every_kind_of_white_space(spark):
    got = one_col(spark, ["\u00a0A\u2003 b\u00a0"]).select(X.squeeze_key("v"), X.fold_key("v")).first()
    assert tuple(got) == ("a b", "a\u2003 b")


@pytest.mark.parametrize("column,text", [("outbound", "12.0"), ("reach", "1,234"), ("amount_spent_aed", "x")])
def test_unreadable_marketing_numbers_fail(spark, column, text):
    row = {c: None for c in RAW_SCHEMAS["ad_campaigns"].fieldNames()} | {"ad_account_name": "a", column: text}
    raw = spark.createDataFrame([tuple(row.values())], RAW_SCHEMAS["ad_campaigns"])
    with pytest.raises(Exception, match=f"unreadable {column}"):
        clean_marketing(raw).collect()


def test_trim_strips_spaces_not_tabs(spark):
    got = [r[0] for r in one_col(spark, [" \ta "]).select(X.strip_spaces("v")).collect()]
    assert got == ["\ta"]


def test_iso_instants_with_and_without_zone_are_utc(spark):
    df = one_col(spark, ["2024-05-01T10:00:00.123Z", "2024-05-01T10:00:00.123456", "junk"])
    got = [r[0] for r in df.select(D.iso_instant("v")).collect()]
    assert got[0] == dt.datetime(2024, 5, 1, 10, 0, 0, 123000)
    assert got[1] == dt.datetime(2024, 5, 1, 10, 0, 0, 123000)
    assert got[2] is None


def test_email_shape_rule(spark):
    df = one_col(spark, ["a@b.c", "a@b", "ab.c", "@.", "x@y.z ", None])
    got = [r[0] for r in df.select(R.not_email_shaped("v")).collect()]
    assert got == [False, True, True, False, False, None]


def test_uuid_rule_counts_null_as_violation(spark):
    df = one_col(spark, ["c4ca4238-a0b9-4382-8dcc-509a6f75849b", "C4CA4238-A0B9-4382-8DCC-509A6F75849B",
                         "c4ca4238-a0b9-0382-8dcc-509a6f75849b", None])
    got = [r[0] for r in df.select(R.uuid_v1_to_v5("v")).collect()]
    assert got == [False, False, True, True]


def test_orphans_follow_report_and_sql_semantics(spark):
    child = one_col(spark, ["a", "x", "x", None])
    parent = one_col(spark, ["a"])
    report = sorted(r[0] for r in integrate.find_orphans(child, "v", parent, "v").collect())
    assert report == ["x", "x"]
    with_null_parent = one_col(spark, ["a", None])
    assert integrate.find_orphans(child, "v", with_null_parent, "v", nulls="sql").count() == 0
    empty_parent = spark.createDataFrame([], "v string")
    assert integrate.find_orphans(child, "v", empty_parent, "v", nulls="sql").count() == 4


def test_duplicate_measures_keep_groups_and_rows_apart(spark):
    df = one_col(spark, ["d", "d", "d", "e"])
    groups = profile.duplicate_groups(df).collect()
    assert [(r["v"], r["copies"]) for r in groups] == [("d", 3)]
    s = profile.surplus_count(df).first()
    assert (s["surplus_rows"], s["groups"]) == (2, 1)
    numbered = sorted((r["v"], r["row_num"]) for r in profile.number_copies(df).collect())
    assert numbered == [("d", 1), ("d", 2), ("d", 3), ("e", 1)]
    assert profile.surplus_rows(df).count() == 2


def test_numbering_splits_a_hot_group_across_slices(spark):
    df = spark.range(2500).select(F.lit("hot").alias("v"))
    nums = sorted(r["row_num"] for r in profile.number_copies(df, per_task=100).collect())
    assert nums == list(range(1, 2501))


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = one_col(spark, ["a", "x", "x", None])
    got = sorted((r[0] for r in explore.delete_where(df, F.col("v") == "a").collect()), key=lambda v: (v is None, v))
    assert got == ["x", "x", None]


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("k", 1, None), ("k", 1, "b"), ("k", None, "z"), ("j", None, None)], "key string, t int, s string"
    )
    got = {r["key"]: (r["t"], r["s"]) for r in latest_per_key(df, ["key"], ["t", "s"]).collect()}
    assert got == {"k": (1, "b"), "j": (None, None)}


def test_missing_profile_counts_three_spellings(spark):
    df = spark.createDataFrame([("NULL", 1), ("", None), (None, 2), (" NULL", 3)], "a string, b int")
    got = {r["column_name"]: (r["total_rows"], r["sql_null"], r["null_text"], r["empty_text"]) for r in profile.missing_profile(df, "t").collect()}
    assert got == {"a": (4, 1, 1, 1), "b": (4, 1, 0, 0)}


def test_exploration_operators(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame(
        [("Don%27t", "a", 3), ("Male", None, 1), (" Don", "b", None), ("Female", "c", 2)], "g string, t string, n int"
    )
    assert [r[0] for r in explore.search_like(df, "g", "Don%").collect()] == ["Don%27t"]
    assert sorted(r[0] for r in explore.search_regex(df, "g", "^(male|female)$", ignore_case=True).collect()) == ["Female", "Male"]
    assert explore.search_regex(df, "g", "ale", negate=True).count() == 2
    assert explore.rows_with_nulls(df, ["t", "n"]).count() == 2
    assert explore.lookup_rows(df, "g", "Male").count() == 1
    top = explore.top_k(df, [F.col("n").desc_nulls_first(), F.col("g")], 2).collect()
    assert [r["n"] for r in top] == [None, 3]
    renamed = explore.reshape_columns(df, add={"z": T.DateType()}, drop=["t"], rename={"g": "gender"})
    assert renamed.columns == ["gender", "n", "z"] and renamed.schema["z"].dataType == T.DateType()
    conformed = explore.conform_schema(df, T.StructType([T.StructField("n", T.LongType()), T.StructField("g", T.StringType())]))
    assert conformed.columns == ["n", "g"] and conformed.schema["n"].dataType == T.LongType()
    picked = explore.select_columns(df, {"label": "g", "twice": F.col("n") * 2})
    assert picked.columns == ["label", "twice"]
    assert explore.preview(df, 3).count() == 3
    assert [r["g"] for r in explore.preview(df, 2, [F.col("g")]).collect()] == [" Don", "Don%27t"]


def test_reconcile_and_summary(spark):
    src = spark.range(5)
    tgt = spark.range(4)
    row = profile.reconcile_counts(src, tgt).first()
    assert (row["source_rows"], row["target_rows"], row["matches"]) == (5, 4, False)
    df = spark.createDataFrame(
        [("k1", dt.date(2024, 1, 2), dt.date(2024, 1, 1)), ("k1", None, None), (None, dt.date(2024, 1, 1), dt.date(2024, 1, 1))],
        "k string, s date, e date",
    )
    summary = profile.quality_summary(df, ["k"], date_order=("s", "e"), future=F.col("s") > F.lit(dt.date(2024, 1, 1))).first()
    assert tuple(summary) == (3, 1, 1, 1, 1)


def test_value_changes_across_partition_edges(spark):
    from quarry.operators.sequence import value_changes

    # Made up for the test: one hot group of 3000 ordered rows that the range sort splits
    # over several tasks, a second group, and NULL statuses and group parts.
    rows = [("hot", i, ["a", "b", None][(i // 7) % 3]) for i in range(3000)]
    rows += [(None, i, ["x", "y"][i % 2]) for i in range(50)]
    rows += [("small", 1, "a"), ("small", 2, "a"), ("small", 3, None)]
    df = spark.createDataFrame(rows, "g string, t int, s string").repartition(8)
    # Keep the eight ranges apart so the hot group really is cut into pieces.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = value_changes(df, ["g"], ["t"], "s")
        pieces = df.repartitionByRange("g", "t").select(F.spark_partition_id().alias("p"), "g").where("g = 'hot'").distinct().count()
        got = {(r["from_value"], r["to_value"]): r["changes"] for r in result.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert pieces > 1
    want = {}
    by_group = {}
    for g, t, s in rows:
        by_group.setdefault(g, []).append((t, s))
    for seq in by_group.values():
        seq.sort(key=lambda x: x[0])
        for (_, a), (_, b) in zip(seq, seq[1:]):
            if a != b:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_marketing_summary_keeps_result_types_apart(spark):
    from quarry.plans.marketing import marketing_summary

    # Made-up campaign rows: two result types under one account.
    df = spark.createDataFrame(
        [("A", "Reach", 100, 5, 10, 2.0), ("A", "Leads", 200, 7, 3, 4.0), ("A", "Leads", 50, 1, 1, 1.0)],
        "ad_account_name string, result_type string, reach long, outbound long, result long, amount_spent_aed double",
    )
    got = {r["result_type"]: (r["campaigns"], r["total_results"]) for r in marketing_summary(df, by=("ad_account_name",)).collect()}
    assert got == {"Reach": (1, 10), "Leads": (2, 4)}


def test_table_level_checks(spark):
    from quarry.operators import checks

    # Made-up rows covering each rule's edge.
    df = spark.createDataFrame(
        [
            ("a@b.c", " pad", "Learner#1", "2024-01-01T00:00:00Z", "cohort#", "{x}", "B000001", "1700000000000", 5,
             dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 1)),
            ("nope", "ok", "1", "2024-01-01T00:00:00", "Cohort #", "{x", "B00.001", "1.7E+12", -1,
             dt.date(2020, 1, 3), dt.date(2020, 1, 2), dt.date(2030, 1, 1)),
        ],
        "email string, t string, lid string, ts string, cid string, q string, code string, ep string, n int, "
        "s date, e date, d date",
    )
    assert checks.check_email(df, "email").count() == 1
    assert checks.check_whitespace(df, ["t"]).count() == 1
    assert checks.check_prefix(df, "lid", "Learner#").count() == 1
    assert checks.check_suffix(df, "ts", "Z").count() == 1
    assert checks.check_constant(df, "cid", "cohort#").count() == 1
    assert checks.check_enclosed(df, "q", "{", "}").count() == 1
    assert checks.check_length(df, "code", 7).count() == 0
    assert checks.check_charset(df, "code").count() == 1
    assert checks.check_epoch(df, "ep").count() == 1
    assert checks.check_non_negative(df, ["n"]).count() == 1
    assert checks.check_positive(df, "n", "code").collect()[0]["n"] == -1
    assert checks.check_date_order(df, "s", "e").count() == 1
    assert checks.check_future(df, ["d"], dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).count() == 1
    assert checks.check_too_old(df, "s", dt.date(2020, 1, 2)).count() == 1
