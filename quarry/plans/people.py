"""Jobs about people: shared and linked accounts, the user upsert from the change
feed, canonical user keys, and education-profile quality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import canonical_uuid
from quarry.functions.text import fold_key, squeeze_key, title_case
from quarry.operators.graph import attribute_components
from quarry.operators.integrate import checked_broadcast
from quarry.operators.keys import guard_unique, unique_or_fail
from quarry.plans.cleaning import CLEAN_LEARNERS_SQL, TITLE_CASE_SQL, CleanTables, clean_users
from quarry.schemas import CLEAN_USERS
from quarry.session import prepare, stored, table_root
from quarry.sources.raw import RawTables
from quarry.sources.store import VersionedTable

USER_COLUMNS = tuple(f.name for f in CLEAN_USERS.fields)
# Raw texts that break ties between change rows with the same modification time, in order.
TIE_TEXTS = ("email", "city", "state", "gender", "birth_date", "zipcode")
UPSERT_ORDER = ("user_last_modified_date", "from_feed", *[f"raw_{c}" for c in TIE_TEXTS])
_VERSION_COLUMNS = (*UPSERT_ORDER, *[c for c in USER_COLUMNS if c not in ("user_id", "user_last_modified_date")])


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(prepare(spark), data_dir)


def shared_email_accounts(users: DataFrame) -> DataFrame:
    """One row per account whose e-mail key (trimmed, lower-cased) is held by two or more
    accounts: email_key, user_id and accounts.  Counts come from a partial aggregate, are
    stored and joined back, so no group is ever gathered in one place."""
    keyed = users.where(F.col("email").isNotNull()).select(fold_key("email").alias("email_key"), "user_id")
    counts = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= 2)
    return keyed.join(checked_broadcast(stored(counts, "shared_emails")), "email_key")


def shared_email_users(users: DataFrame) -> DataFrame:
    """E-mail keys held by two or more accounts, with the sorted user ids as one array.

    The array form puts all accounts of one e-mail in one row; for e-mails shared
    by very many accounts use ``shared_email_accounts``, which stays one row per account.
    """
    accounts = shared_email_accounts(users)
    grouped = accounts.groupBy("email_key").agg(
        F.max("accounts").alias("accounts"), F.array_sort(F.collect_list("user_id")).alias("user_ids")
    )
    return grouped.select("email_key", "accounts", "user_ids")


def linked_user_accounts(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Accounts linked directly or transitively by having held the same e-mail key in either table.

    One row per user_id in a group of two or more: group_id (smallest id) and group_size.
    """
    pairs = users.select("user_id", "email").unionByName(updates.select("user_id", "email")).select(
        F.col("user_id").alias("node"), fold_key("email").alias("attr")
    )
    components = attribute_components(pairs)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        components.join(sizes.where(F.col("group_size") >= 2), "component")
        .select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")
    )


def versioned_users(raw: DataFrame, from_feed: bool, enforce_key: bool) -> DataFrame:
    """Raw user rows cleaned, carrying what the upsert's choice rule compares: the raw
    tie-break texts and whether the row came from the change feed."""
    carried = raw.withColumns({f"raw_{c}": F.col(c) for c in TIE_TEXTS})
    clean = clean_users(carried, enforce_key=False, carry=tuple(f"raw_{c}" for c in TIE_TEXTS))
    if enforce_key:
        clean = guard_unique(clean, "user_id", "users")
    return clean.withColumn("from_feed", F.lit(1 if from_feed else 0))


def newest_users(versions: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Newest version of each user: latest modification time, then a feed row over the stored
    row, then the greatest raw texts (NULLs lowest)."""
    return _newest(versions, keys).select(*keys, *_VERSION_COLUMNS)


def _newest(versions: DataFrame, keys: Sequence[str], *counts: Column) -> DataFrame:
    best = versions.groupBy(*keys).agg(F.max(F.struct(*_VERSION_COLUMNS)).alias("b"), *counts)
    return best.select("*", "b.*").drop("b")


def merge_users(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The newest version of each user in both.  A maximum, so replays and arrival order do not matter.

    A NULL or repeated user_id among the stored rows fails the job; it is counted while the versions
    are grouped, so the stored rows need no shuffle of their own for it.
    """
    both = stored.withColumn("held", F.lit(1)).unionByName(changes.withColumn("held", F.lit(0)))
    newest = _newest(both, ["user_id"], F.sum("held").alias("held"))
    return newest.where(unique_or_fail(["user_id"], "held", "users")).select("user_id", *_VERSION_COLUMNS)


def users_with_history(tables: RawTables) -> tuple[DataFrame, DataFrame]:
    """The stored users and the change rows, both cleaned and carrying the tie-break texts."""
    return versioned_users(tables.users, False, False), versioned_users(tables.profile_updates, True, False)


def public_users(df: DataFrame) -> DataFrame:
    return df.select(*USER_COLUMNS)


def upsert_user_profiles(spark: SparkSession, data_dir: str, target: VersionedTable | None = None) -> DataFrame:
    """Apply the change feed to the user table and store the result in place of the old table."""
    stored, changes = users_with_history(_raw(spark, data_dir))
    merged = merge_users(stored, changes)
    target = target or VersionedTable(spark, table_root(spark, "users", data_dir))
    commit = target.commit(merged)
    return public_users(spark.read.parquet(commit.path))


def normalize_user_uuids(users: DataFrame) -> DataFrame:
    """Each raw user id with its canonical lower-case UUID; a non-UUID id or two ids with the
    same canonical form fail the job.  NULL stays NULL."""
    canon = users.select(F.col("user_id").alias("user_id_raw"), canonical_uuid("user_id").alias("user_id"))
    present = guard_unique(canon.where(F.col("user_id").isNotNull()), "user_id", "canonical user ids")
    return present.unionByName(canon.where(F.col("user_id").isNull())).select("user_id_raw", "user_id")


def institution_name_variants(learners: DataFrame) -> DataFrame:
    """Institution keys (lower-cased, white space squeezed) written in two or more raw ways."""
    rows = learners.where(F.col("institution").isNotNull() & ~F.col("institution").isin("NULL", ""))
    keyed = rows.select(squeeze_key("institution").alias("institution_key"), "institution")
    per = keyed.groupBy("institution_key").agg(
        F.count_distinct("institution").alias("spellings"), F.count(F.lit(1)).alias("learners")
    )
    return per.where(F.col("spellings") >= 2).select(
        "institution_key", "spellings", "learners", title_case("institution_key").alias("title_cased")
    )


def learner_profile_completeness(learners: DataFrame) -> DataFrame:
    def present(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    return learners.groupBy("country").agg(
        F.count(F.lit(1)).alias("learners"),
        F.count_if(present("degree")).cast("long").alias("with_degree"),
        F.count_if(present("institution")).cast("long").alias("with_institution"),
        F.count_if(present("major")).cast("long").alias("with_major"),
        F.avg((present("degree") & present("institution") & present("major")).cast("double")).alias("complete_share"),
    )


def top_institutions(learners: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` institutions with the most learners and their counts.

    Counts are exact: one pass with map-side partial counts, then a per-task
    top-k merged into the result (no global sort), so an estimate's error
    bound holds with zero error.
    """
    rows = learners.where(F.col("institution").isNotNull() & (F.col("institution") != ""))
    counts = rows.groupBy("institution").agg(F.count(F.lit(1)).alias("learners_estimate"))
    return counts.orderBy(F.col("learners_estimate").desc(), F.col("institution")).limit(k)


def shared_email_users_job(spark, data_dir):
    return shared_email_users(_raw(spark, data_dir).users)


def linked_user_accounts_job(spark, data_dir):
    t = _raw(spark, data_dir)
    return linked_user_accounts(t.users, t.profile_updates)


def upsert_user_profiles_job(spark, data_dir):
    return upsert_user_profiles(spark, data_dir)


def normalize_user_uuids_job(spark, data_dir):
    return normalize_user_uuids(_raw(spark, data_dir).users)


def institution_name_variants_job(spark, data_dir):
    return institution_name_variants(_raw(spark, data_dir).learners)


def learner_profile_completeness_job(spark, data_dir):
    return learner_profile_completeness(CleanTables(spark, data_dir).learners)


def approx_top_institutions_job(spark, data_dir):
    return top_institutions(CleanTables(spark, data_dir).learners, 20)


SHARED_EMAIL_USERS_SQL = """
SELECT email_key, count(*) AS accounts, list_sort(list(user_id)) AS user_ids
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, user_id FROM portal_users WHERE email IS NOT NULL)
GROUP BY email_key HAVING count(*) >= 2
"""
NORMALIZE_USER_UUIDS_SQL = "SELECT user_id AS user_id_raw, lower(user_id) AS user_id FROM portal_users"
INSTITUTION_NAME_VARIANTS_SQL = f"""
SELECT institution_key, count(DISTINCT institution) AS spellings, count(*) AS learners,
  {TITLE_CASE_SQL.format(c="institution_key")} AS title_cased
FROM (SELECT regexp_replace(lower(regexp_replace(institution, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g') AS institution_key, institution
      FROM learner_profiles WHERE institution IS NOT NULL AND institution NOT IN ('NULL', ''))
GROUP BY institution_key HAVING count(DISTINCT institution) >= 2
"""
LEARNER_PROFILE_COMPLETENESS_SQL = f"""
WITH l AS ({CLEAN_LEARNERS_SQL})
SELECT country, count(*) AS learners,
  count(*) FILTER (WHERE degree IS NOT NULL AND degree <> '') AS with_degree,
  count(*) FILTER (WHERE institution IS NOT NULL AND institution <> '') AS with_institution,
  count(*) FILTER (WHERE major IS NOT NULL AND major <> '') AS with_major,
  avg(CASE WHEN degree <> '' AND institution <> '' AND major <> '' THEN 1.0 ELSE 0.0 END) AS complete_share
FROM l GROUP BY country
"""
UPSERT_USER_PROFILES_SQL = """
WITH r AS (
  SELECT *, 0 AS from_feed FROM portal_users UNION ALL SELECT *, 1 AS from_feed FROM profile_updates),
c AS (SELECT *, date_trunc('millisecond', TRY_CAST(rtrim(user_last_modified_date, 'Z') AS TIMESTAMP)) AS modified FROM r)
SELECT user_id, email, gender, birth_date, city, zipcode, state, user_create_date, user_last_modified_date FROM (
  SELECT user_id, email, gender_c AS gender, birth_c AS birth_date, city_c AS city, zip_c AS zipcode, state_c AS state,
    created AS user_create_date, modified AS user_last_modified_date,
    row_number() OVER (PARTITION BY user_id ORDER BY modified DESC NULLS LAST, from_feed DESC, email DESC NULLS LAST,
      city DESC NULLS LAST, state DESC NULLS LAST, gender DESC NULLS LAST, birth_date DESC NULLS LAST,
      zipcode DESC NULLS LAST) AS rn
  FROM (SELECT *,
    CASE WHEN coalesce(NULLIF(gender, 'NULL'), 'Not Specified') = 'Don%27t want to specify' THEN 'Don''t want to specify'
         ELSE coalesce(NULLIF(gender, 'NULL'), 'Not Specified') END AS gender_c,
    CASE WHEN regexp_full_match(NULLIF(birth_date, 'NULL'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(strptime(birth_date, '%d/%m/%Y') AS DATE) END AS birth_c,
    {TITLE_CITY} AS city_c, NULLIF(zipcode, 'NULL') AS zip_c, upper(NULLIF(state, 'NULL')) AS state_c,
    date_trunc('millisecond', TRY_CAST(rtrim(user_create_date, 'Z') AS TIMESTAMP)) AS created FROM c))
WHERE rn = 1
""".replace("{TITLE_CITY}", TITLE_CASE_SQL.format(c="NULLIF(city, 'NULL')").replace("{{", "{").replace("}}", "}"))
