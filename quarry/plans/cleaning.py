"""Cleaning jobs: raw exports to typed, joinable tables.

Each cleaner is one projection over one scan (plus, where a key is declared,
one grouping on the key that enforces it).  ``carry`` names extra input columns
that a cleaner passes through unchanged.  Fake nulls become NULL before any
cast, so a ``'NULL'`` text can never break a conversion.  The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import dates as D
from quarry.functions import ids as I
from quarry.functions import text as X
from quarry.operators.keys import guard_unique
from quarry.session import prepare
from quarry.sources.raw import RawTables

# Whole-value repairs of percent-encoded exports.
GENDER_REPAIRS = {"Don%27t want to specify": "Don't want to specify"}
COUNTRY_REPAIRS = {"Cote d%27ivoire": "Côte d'Ivoire"}
GENDER_DEFAULT = "Not Specified"


def clean_users(raw: DataFrame, enforce_key: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed user rows: fake nulls removed, gender defaulted and repaired, city title-cased,
    state upper-cased, day-first birth dates parsed (an impossible one fails the job) and
    ISO instants typed.  A NULL or repeated user_id fails the job.  ``carry`` names extra
    input columns passed through unchanged."""
    out = raw.select(
        "user_id",
        "email",
        X.recode(F.coalesce(X.nullify("gender"), F.lit(GENDER_DEFAULT)), GENDER_REPAIRS).alias("gender"),
        D.parse_day_first(X.nullify("birth_date"), strict=True).alias("birth_date"),
        X.title_case(X.nullify("city")).alias("city"),
        X.nullify("zipcode").alias("zipcode"),
        F.upper(X.nullify("state")).alias("state"),
        D.iso_instant("user_create_date").alias("user_create_date"),
        D.iso_instant("user_last_modified_date").alias("user_last_modified_date"),
        *carry,
    )
    return guard_unique(out, "user_id", "users") if enforce_key else out


def clean_learners(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Education profiles with the user join key derived (every ``Learner#`` removed),
    ``NULL`` texts made NULL, the encoded country repaired and institutions title-cased."""
    return raw.select(
        "learner_id",
        X.remove_token("learner_id", I.LEARNER_PREFIX).alias("user_id"),
        X.recode(X.nullify("country"), COUNTRY_REPAIRS).alias("country"),
        X.nullify("degree").alias("degree"),
        X.title_case(X.nullify("institution")).alias("institution"),
        X.nullify("major").alias("major"),
        *carry,
    )


def clean_applications(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Applications with ``NULL``/``''`` made NULL, apply time typed and the user key derived.

    ``carry`` names extra input columns passed through unchanged at the end.
    """
    return raw.select(
        "enrollment_id",
        X.remove_token("enrollment_id", I.LEARNER_PREFIX).alias("user_id"),
        "learner_id",
        X.nullify("assigned_cohort", ("NULL", "")).alias("assigned_cohort"),
        D.iso_instant(X.nullify("apply_date", ("NULL", ""))).alias("apply_date"),
        X.nullify("status", ("NULL", "")).alias("status"),
        "exported_at",
        *carry,
    )


def clean_opportunities(raw: DataFrame, enforce_key: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Opportunities with names stripped of outer spaces and ``NULL`` questions made NULL.
    A NULL or repeated opportunity_id fails the job."""
    out = raw.select(
        "opportunity_id",
        X.strip_spaces("opportunity_name").alias("opportunity_name"),
        "category",
        "opportunity_code",
        X.nullify("tracking_questions").alias("tracking_questions"),
        *carry,
    )
    return guard_unique(out, "opportunity_id", "opportunities") if enforce_key else out


def clean_cohorts(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cohorts with epoch-millisecond texts turned into UTC dates and sizes into integers."""
    return raw.select(
        "cohort_id",
        "cohort_code",
        D.epoch_ms_to_date("start_date").alias("start_date"),
        D.epoch_ms_to_date("end_date").alias("end_date"),
        D.strict_int("size", "integer size").alias("size"),
        *carry,
    )


def clean_marketing(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The advertising export: rows with no account (summary and blank rows) dropped first,
    ``empty`` renamed ``unnamed``, missing names and statuses set to ``Unknown``, missing click
    measures set to 0, counts and money typed, and the reporting date read from either shape.
    A count or an amount that is there but cannot be read fails the job."""
    rows = raw.where(F.col("ad_account_name").isNotNull())

    def number(c: str, kind: str, shape: str) -> F.Column:
        readable = F.when(F.col(c).rlike(shape), F.col(c).try_cast(kind))
        bad = F.raise_error(F.concat(F.lit(f"unreadable {c}: "), c))
        return F.when(F.col(c).isNotNull(), F.coalesce(readable, bad))

    def count(c: str) -> F.Column:
        return number(c, "long", r"^-?[0-9]+\z")

    def money(c: str) -> F.Column:
        return number(c, "decimal(18,6)", r"^-?[0-9]+(\.[0-9]+)?\z")

    return rows.select(
        "ad_account_name",
        F.coalesce("campaign_name", F.lit("Unknown")).alias("campaign_name"),
        F.coalesce("delivery_status", F.lit("Unknown")).alias("delivery_status"),
        "delivery_level",
        count("reach").alias("reach"),
        F.coalesce(count("outbound"), F.lit(0).cast("long")).alias("outbound"),
        F.coalesce(count("empty"), F.lit(0).cast("long")).alias("unnamed"),
        "result_type",
        count("result").alias("result"),
        money("cost_per_result").alias("cost_per_result"),
        money("amount_spent_aed").alias("amount_spent_aed"),
        F.coalesce(money("cost_per_link_click"), F.lit(0).cast("decimal(18,6)")).alias("cost_per_link_click"),
        D.parse_iso_or_day_first("reporting_starts").alias("reporting_starts"),
        *carry,
    )


class CleanTables:
    """The cleaned tables of one raw folder, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = RawTables(prepare(spark), data_dir)

    @property
    def users(self) -> DataFrame:
        return clean_users(self.raw.users)

    @property
    def learners(self) -> DataFrame:
        return clean_learners(self.raw.learners)

    @property
    def applications(self) -> DataFrame:
        return clean_applications(self.raw.applications)

    @property
    def opportunities(self) -> DataFrame:
        return clean_opportunities(self.raw.opportunities)

    @property
    def cohorts(self) -> DataFrame:
        return clean_cohorts(self.raw.cohorts)

    @property
    def marketing(self) -> DataFrame:
        return clean_marketing(self.raw.campaigns)


def clean_users_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).users


def clean_learners_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).learners


def clean_applications_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).applications


def clean_opportunities_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).opportunities


def clean_cohorts_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleanTables(spark, data_dir).cohorts


# ---------------------------------------------------------------------------
# The same cleaning in DuckDB SQL, over the raw tables registered as views.

TITLE_CASE_SQL = (
    "array_to_string(list_transform(regexp_extract_all({c}, '([\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+)'), "
    "lambda w: CASE WHEN regexp_matches(w, '^[\\p{{L}}\\p{{Nd}}]') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')"
)


def title_case_sql(c: str) -> str:
    return TITLE_CASE_SQL.format(c=c)


def iso_instant_sql(c: str) -> str:
    return f"date_trunc('millisecond', TRY_CAST(rtrim({c}, 'Z') AS TIMESTAMP))"


def epoch_date_sql(c: str) -> str:
    v = f"NULLIF(NULLIF({c}, 'NULL'), '')"
    return (
        f"CAST(DATE '1970-01-01' + to_days(CAST(floor(CAST(trunc(CAST(CAST({v} AS DOUBLE) AS DECIMAL(38,6)) / 1000) "
        f"AS BIGINT) / 86400) AS INTEGER)) AS DATE)"
    )


CLEAN_USERS_SQL = f"""
SELECT user_id, email,
  CASE WHEN coalesce(NULLIF(gender, 'NULL'), 'Not Specified') = 'Don%27t want to specify'
       THEN 'Don''t want to specify' ELSE coalesce(NULLIF(gender, 'NULL'), 'Not Specified') END AS gender,
  CASE WHEN regexp_full_match(NULLIF(birth_date, 'NULL'), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
       THEN CAST(strptime(birth_date, '%d/%m/%Y') AS DATE) END AS birth_date,
  {title_case_sql("NULLIF(city, 'NULL')")} AS city,
  NULLIF(zipcode, 'NULL') AS zipcode,
  upper(NULLIF(state, 'NULL')) AS state,
  {iso_instant_sql("user_create_date")} AS user_create_date,
  {iso_instant_sql("user_last_modified_date")} AS user_last_modified_date
FROM portal_users
"""

CLEAN_LEARNERS_SQL = f"""
SELECT learner_id, replace(learner_id, 'Learner#', '') AS user_id,
  CASE WHEN NULLIF(country, 'NULL') = 'Cote d%27ivoire' THEN 'Côte d''Ivoire' ELSE NULLIF(country, 'NULL') END AS country,
  NULLIF(degree, 'NULL') AS degree,
  {title_case_sql("NULLIF(institution, 'NULL')")} AS institution,
  NULLIF(major, 'NULL') AS major
FROM learner_profiles
"""

CLEAN_APPLICATIONS_SQL = f"""
SELECT enrollment_id, replace(enrollment_id, 'Learner#', '') AS user_id, learner_id,
  NULLIF(NULLIF(assigned_cohort, 'NULL'), '') AS assigned_cohort,
  {iso_instant_sql("NULLIF(NULLIF(apply_date, 'NULL'), '')")} AS apply_date,
  NULLIF(NULLIF(status, 'NULL'), '') AS status,
  CAST(exported_at AS TIMESTAMP) AS exported_at
FROM applications
"""

CLEAN_OPPORTUNITIES_SQL = """
SELECT opportunity_id, trim(opportunity_name, ' ') AS opportunity_name, category, opportunity_code,
  NULLIF(tracking_questions, 'NULL') AS tracking_questions
FROM opportunities
"""

CLEAN_COHORTS_SQL = f"""
SELECT cohort_id, cohort_code,
  {epoch_date_sql("start_date")} AS start_date,
  {epoch_date_sql("end_date")} AS end_date,
  CAST(NULLIF(NULLIF(size, 'NULL'), '') AS INTEGER) AS size
FROM cohorts
"""

CLEAN_MARKETING_SQL = """
SELECT ad_account_name,
  coalesce(campaign_name, 'Unknown') AS campaign_name,
  coalesce(delivery_status, 'Unknown') AS delivery_status,
  delivery_level,
  TRY_CAST(reach AS BIGINT) AS reach,
  coalesce(TRY_CAST(outbound AS BIGINT), 0) AS outbound,
  coalesce(TRY_CAST("empty" AS BIGINT), 0) AS unnamed,
  result_type,
  TRY_CAST(result AS BIGINT) AS result,
  TRY_CAST(cost_per_result AS DECIMAL(18,6)) AS cost_per_result,
  TRY_CAST(amount_spent_aed AS DECIMAL(18,6)) AS amount_spent_aed,
  coalesce(TRY_CAST(cost_per_link_click AS DECIMAL(18,6)), 0) AS cost_per_link_click,
  CASE WHEN regexp_full_match(reporting_starts, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(reporting_starts AS DATE)
       WHEN regexp_full_match(reporting_starts, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(reporting_starts, '%d/%m/%Y') AS DATE)
  END AS reporting_starts
FROM ad_campaigns
WHERE ad_account_name IS NOT NULL
"""
