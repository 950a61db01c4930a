"""The master over time: its versions as later exports were merged, and learners as they were when applying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.keys import latest_per_key
from quarry.operators.sequence import in_force
from quarry.plans.cleaning import CLEAN_USERS_SQL, CleanTables
from quarry.plans.layout import stored_lookup
from quarry.plans.master import (
    CHOICE_ORDER,
    FACT_TIE_BREAK,
    JOINED_SQL,
    MASTER_SQL,
    SmallSides,
    application_facts,
    assert_load_keys,
)
from quarry.plans.people import UPSERT_ORDER, versioned_users
from quarry.schemas import MASTER_COLUMNS, MASTER_KEY
from quarry.session import prepare
from quarry.sources.raw import RawTables

# What later exports can change in a stored row: the other columns follow from the key.
CHANGING = ("apply_date", "category", "opportunity_name", "status", "tracking_questions")
# The account columns that move with the time of applying; the first is when a version begins.
ACCOUNT = ("user_last_modified_date", "email", "gender", "birth_date", "city", "state")


def master_change_history(tables: CleanTables) -> DataFrame:
    """One row per version of a master key, when applications are merged one export day after another.

    A later day always wins over an earlier one, so the row stored after each merge is
    the winner among that day's exports of the key.  All days are worked out together;
    a key has one narrow row per day, however often it was exported.
    """
    assert_load_keys(tables.raw)
    small = SmallSides(tables.opportunities, tables.cohorts)
    facts = application_facts(tables.applications, small).withColumn("merged_day", F.to_date("exported_at"))
    per_day = latest_per_key(facts, [*MASTER_KEY, "merged_day"], CHOICE_ORDER, FACT_TIE_BREAK)
    profiles = tables.learners.select("user_id").distinct()
    stored_rows = small.with_opportunity(per_day.join(tables.users.select("user_id").join(profiles, "user_id"), "user_id", "left_semi"))
    by_day = Window.partitionBy(*MASTER_KEY).orderBy("merged_day")
    compared = stored_rows.withColumn("before", F.lag(F.struct(*CHANGING)).over(by_day)).withColumn(
        "changed_columns",
        F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CHANGING])),
    )
    versions = compared.where(F.col("before").isNull() | (F.size("changed_columns") > 0))
    return versions.select(
        *MASTER_KEY,
        F.row_number().over(by_day).alias("version"),
        "merged_day",
        F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.col("changed_columns")).alias("changed_columns"),
        "status",
        F.col("before.status").alias("previous_status"),
        "apply_date",
        F.col("before.apply_date").alias("previous_apply_date"),
        (F.count(F.lit(1)).over(Window.partitionBy(*MASTER_KEY)) - 1).alias("changes"),
    )


def account_versions(tables: RawTables) -> DataFrame:
    """Every version of each user, from the user table and the change feed: user_id and the
    struct ``account``.  Of versions with one time, the one that the user upsert keeps."""
    both = versioned_users(tables.users, False, False).unionByName(versioned_users(tables.profile_updates, True, False))
    best = latest_per_key(both.where("user_id IS NOT NULL"), ["user_id", ACCOUNT[0]], UPSERT_ORDER[1:], ACCOUNT[1:])
    return best.select("user_id", F.struct(*ACCOUNT).alias("account"))


def master_as_applied(master: DataFrame, versions: DataFrame) -> DataFrame:
    """The master with each learner's account as it stood when applying; rows without an
    apply time stay as they are."""
    master = master.select(*MASTER_COLUMNS)
    dated = in_force(master.where("apply_date IS NOT NULL").drop(*ACCOUNT), versions, "user_id", "apply_date", "account")
    then = dated.select(*[F.col(f"account.{c}").alias(c) if c in ACCOUNT else F.col(c) for c in MASTER_COLUMNS])
    return then.unionByName(master.where("apply_date IS NULL"))


def master_as_applied_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_as_applied(stored_lookup(spark, data_dir), account_versions(RawTables(prepare(spark), data_dir)))


def master_change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_change_history(CleanTables(spark, data_dir))


_BEFORE = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in CHANGING)
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in CHANGING)
MASTER_CHANGE_HISTORY_SQL = f"""
WITH j AS ({JOINED_SQL}),
d AS (SELECT *, CAST(exported_at AS DATE) AS day FROM j
  QUALIFY row_number() OVER (PARTITION BY user_id, opportunity_code, cohort_code, CAST(exported_at AS DATE)
    ORDER BY exported_at DESC, apply_date DESC NULLS LAST, status DESC NULLS LAST, opportunity_id DESC) = 1),
b AS (SELECT *, row_number() OVER w AS n, {_BEFORE} FROM d
  WINDOW w AS (PARTITION BY user_id, opportunity_code, cohort_code ORDER BY day)),
v AS (SELECT *, CASE WHEN n = 1 THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed FROM b)
SELECT user_id, opportunity_code, cohort_code,
  row_number() OVER (PARTITION BY user_id, opportunity_code, cohort_code ORDER BY day) AS version, day, changed,
  status, old_status, apply_date, old_apply_date,
  count(*) OVER (PARTITION BY user_id, opportunity_code, cohort_code) - 1 AS changes
FROM v WHERE n = 1 OR len(changed) > 0
"""

_TIES = ", ".join(f"r.{c} NULLS FIRST" for c in ("email", "city", "state", "gender", "birth_date", "zipcode"))
_VERSIONS = CLEAN_USERS_SQL.replace("SELECT user_id,", f"SELECT row_number() OVER (ORDER BY from_feed, {_TIES}) AS place, user_id,").replace(
    "FROM portal_users", "FROM r"
)
_THEN = ", ".join(f"CASE WHEN m.apply_date IS NULL THEN m.{c} ELSE v.{c} END AS {c}" if c in ACCOUNT else f"m.{c}" for c in MASTER_COLUMNS)
MASTER_AS_APPLIED_SQL = f"""
WITH r AS (SELECT *, 0 AS from_feed FROM portal_users UNION ALL SELECT *, 1 FROM profile_updates),
v AS ({_VERSIONS}), m AS ({MASTER_SQL})
SELECT {_THEN} FROM m JOIN v ON v.user_id = m.user_id
QUALIFY row_number() OVER (PARTITION BY m.user_id, m.opportunity_code, m.cohort_code ORDER BY
  coalesce(v.user_last_modified_date <= m.apply_date, v.user_last_modified_date IS NULL) DESC,
  CASE WHEN v.user_last_modified_date <= m.apply_date THEN v.user_last_modified_date END DESC NULLS LAST,
  v.user_last_modified_date NULLS FIRST, v.place DESC) = 1
"""
