"""Raw-table audit checks: format rules, prefix and shape checks, searches and domains.

Each check reads the raw export with its declared schema and applies one or
more rules from ``quarry.functions.rules``.  Where several columns of one table
are checked, all of them are evaluated in the same scan and unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import rules as R
from quarry.functions.dates import ACCEPTED_DATE_SHAPES
from quarry.functions.ids import LEARNER_PREFIX, OPPORTUNITY_PREFIX
from quarry.operators.checks import violating_rows, violating_values, violations
from quarry.operators.explore import preview, search_like, search_regex
from quarry.operators.profile import value_counts
from quarry.schemas import AUDITED_TABLES, RAW_SCHEMAS
from quarry.session import prepare
from quarry.sources.raw import RawTables


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(prepare(spark), data_dir)


def padded_values(tables: RawTables) -> DataFrame:
    """Distinct text values with leading or trailing U+0020 spaces, per column of the six tables."""
    parts = []
    for t in AUDITED_TABLES:
        text_cols = [f.name for f in RAW_SCHEMAS[t].fields if f.dataType.typeName() == "string"]
        parts.append(violating_values(tables[t], t, [(c, R.padded(c)) for c in text_cols]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_emails(users: DataFrame) -> DataFrame:
    return violations(users, R.not_email_shaped("email")).select("user_id", "email")


def bad_id_prefixes(tables: RawTables) -> DataFrame:
    learners = violating_values(tables.learners, "learner_profiles", [("learner_id", R.missing_prefix("learner_id", LEARNER_PREFIX))])
    apps = violating_values(
        tables.applications,
        "applications",
        [
            ("enrollment_id", R.missing_prefix("enrollment_id", LEARNER_PREFIX)),
            ("learner_id", R.missing_prefix("learner_id", OPPORTUNITY_PREFIX)),
        ],
    )
    opps = violating_values(
        tables.opportunities, "opportunities", [("opportunity_id", R.missing_prefix("opportunity_id", OPPORTUNITY_PREFIX))]
    )
    return learners.unionByName(apps).unionByName(opps)


def apply_dates_without_z(applications: DataFrame) -> DataFrame:
    return violations(applications, R.missing_suffix("apply_date", "Z", ignore=("NULL",)))


def bad_cohort_ids(cohorts: DataFrame) -> DataFrame:
    return violations(cohorts, R.not_constant_ignoring_case("cohort_id", "cohort#")).select("cohort_code", "cohort_id")


def unbraced_tracking_questions(opportunities: DataFrame) -> DataFrame:
    return violations(opportunities, R.not_enclosed("tracking_questions", "{", "}", ignore=("NULL",))).select(
        "opportunity_id", "tracking_questions"
    )


def bad_code_lengths(tables: RawTables) -> DataFrame:
    apps = violating_values(
        tables.applications, "applications", [("assigned_cohort", R.wrong_length("assigned_cohort", 7, ignore=("NULL",)))]
    )
    opps = violating_values(tables.opportunities, "opportunities", [("opportunity_code", R.wrong_length("opportunity_code", 7))])
    cohorts = violating_values(tables.cohorts, "cohorts", [("cohort_code", R.wrong_length("cohort_code", 7))])
    return apps.unionByName(opps).unionByName(cohorts)


def bad_code_characters(tables: RawTables) -> DataFrame:
    cohorts = violating_rows(tables.cohorts, "cohorts", [("cohort_code", R.bad_characters("cohort_code"))])
    opps = violating_rows(tables.opportunities, "opportunities", [("opportunity_code", R.bad_characters("opportunity_code"))])
    return cohorts.unionByName(opps)


def bad_birth_date_shapes(users: DataFrame) -> DataFrame:
    bad = violations(users, R.no_accepted_shape("birth_date", ACCEPTED_DATE_SHAPES, ignore=("NULL",)))
    return value_counts(bad, "birth_date")


def non_digit_epochs(cohorts: DataFrame) -> DataFrame:
    start_bad = F.coalesce(R.not_digits("start_date"), F.lit(False))
    end_bad = F.coalesce(R.not_digits("end_date"), F.lit(False))
    return cohorts.where(start_bad | end_bad).select(
        "cohort_code", "start_date", "end_date", start_bad.alias("start_bad"), end_bad.alias("end_bad")
    )


def invalid_user_uuids(users: DataFrame) -> DataFrame:
    return violations(users, R.uuid_v1_to_v5("user_id")).select("user_id")


CAMPAIGN_MEASURES = (
    "reach", "outbound", "empty", "result", "cost_per_result", "amount_spent_aed", "cost_per_link_click",
)


def negative_campaign_measures(campaigns: DataFrame) -> DataFrame:
    return violations(campaigns, R.any_of(R.negative(F.col(c).try_cast("decimal(38,10)")) for c in CAMPAIGN_MEASURES))


def search_gender_like(users: DataFrame, prefix: str = "Don") -> DataFrame:
    """Users whose raw gender starts with ``prefix`` (case-sensitive, untrimmed)."""
    escaped = prefix.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return search_like(users, "gender", f"{escaped}%").select("user_id", "gender")


def search_campaign_names(campaigns: DataFrame, pattern: str = "intern(ship)?") -> DataFrame:
    """Campaigns whose name matches ``pattern`` anywhere, ignoring case."""
    return search_regex(campaigns, "campaign_name", pattern, ignore_case=True).select(
        "ad_account_name", "campaign_name", "delivery_status", "result_type"
    )


def preview_sample(applications: DataFrame, n: int = 30) -> DataFrame:
    return preview(applications, n)


# Categorical raw columns whose value frequencies the audit inspects.
PROFILED_COLUMNS = (
    ("portal_users", "gender"), ("portal_users", "state"), ("learner_profiles", "country"),
    ("learner_profiles", "degree"), ("applications", "status"), ("applications", "assigned_cohort"),
    ("opportunities", "category"), ("cohorts", "size"), ("ad_campaigns", "delivery_status"),
    ("ad_campaigns", "result_type"),
)


def value_frequencies(tables: RawTables) -> DataFrame:
    """Rows per exact value of each profiled column; columns of one table share one scan."""
    out = None
    by_table: dict[str, list[str]] = {}
    for t, c in PROFILED_COLUMNS:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
        part = (
            tables[t].select(F.explode(F.array(*entries)).alias("e"))
            .groupBy(F.col("e.column_name").alias("column_name"), F.col("e.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "column_name", "value", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def distinct_state_spellings(users: DataFrame) -> DataFrame:
    """Each distinct raw state with its upper-cased form and how many raw spellings share it."""
    states = users.select("state").distinct().withColumn("upper_form", F.upper("state"))
    return states.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("upper_form")))


# (spark, folder) forms -----------------------------------------------------------

def padded_values_job(spark, data_dir):
    return padded_values(_raw(spark, data_dir))


def invalid_emails_job(spark, data_dir):
    return invalid_emails(_raw(spark, data_dir).users)


def bad_id_prefixes_job(spark, data_dir):
    return bad_id_prefixes(_raw(spark, data_dir))


def apply_dates_without_z_job(spark, data_dir):
    return apply_dates_without_z(_raw(spark, data_dir).applications)


def bad_cohort_ids_job(spark, data_dir):
    return bad_cohort_ids(_raw(spark, data_dir).cohorts)


def unbraced_tracking_questions_job(spark, data_dir):
    return unbraced_tracking_questions(_raw(spark, data_dir).opportunities)


def bad_code_lengths_job(spark, data_dir):
    return bad_code_lengths(_raw(spark, data_dir))


def bad_code_characters_job(spark, data_dir):
    return bad_code_characters(_raw(spark, data_dir))


def bad_birth_date_shapes_job(spark, data_dir):
    return bad_birth_date_shapes(_raw(spark, data_dir).users)


def non_digit_epochs_job(spark, data_dir):
    return non_digit_epochs(_raw(spark, data_dir).cohorts)


def invalid_user_uuids_job(spark, data_dir):
    return invalid_user_uuids(_raw(spark, data_dir).users)


def negative_campaign_measures_job(spark, data_dir):
    return negative_campaign_measures(_raw(spark, data_dir).campaigns)


def search_gender_like_job(spark, data_dir):
    return search_gender_like(_raw(spark, data_dir).users, "Don")


def search_campaign_names_job(spark, data_dir):
    return search_campaign_names(_raw(spark, data_dir).campaigns, "intern(ship)?")


def preview_sample_job(spark, data_dir):
    return preview_sample(_raw(spark, data_dir).applications, 30)


def value_frequencies_job(spark, data_dir):
    return value_frequencies(_raw(spark, data_dir))


def distinct_state_spellings_job(spark, data_dir):
    return distinct_state_spellings(_raw(spark, data_dir).users)


# DuckDB statements -----------------------------------------------------------------

def _padded_sql() -> str:
    parts = []
    for t in AUDITED_TABLES:
        for f in RAW_SCHEMAS[t].fields:
            if f.dataType.typeName() == "string":
                parts.append(
                    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, \"{f.name}\" AS value, count(*) AS rows "
                    f"FROM {t} WHERE \"{f.name}\" <> trim(\"{f.name}\", ' ') GROUP BY \"{f.name}\""
                )
    return "\nUNION ALL ".join(parts)


PADDED_VALUES_SQL = _padded_sql()
INVALID_EMAILS_SQL = "SELECT user_id, email FROM portal_users WHERE email NOT LIKE '%@%.%'"
BAD_ID_PREFIXES_SQL = """
SELECT 'learner_profiles' AS table_name, 'learner_id' AS column_name, learner_id AS value, count(*) AS rows
  FROM learner_profiles WHERE NOT starts_with(learner_id, 'Learner#') GROUP BY learner_id
UNION ALL SELECT 'applications', 'enrollment_id', enrollment_id, count(*) FROM applications
  WHERE NOT starts_with(enrollment_id, 'Learner#') GROUP BY enrollment_id
UNION ALL SELECT 'applications', 'learner_id', learner_id, count(*) FROM applications
  WHERE NOT starts_with(learner_id, 'Opportunity#') GROUP BY learner_id
UNION ALL SELECT 'opportunities', 'opportunity_id', opportunity_id, count(*) FROM opportunities
  WHERE NOT starts_with(opportunity_id, 'Opportunity#') GROUP BY opportunity_id
"""
APPLY_DATES_WITHOUT_Z_SQL = (
    "SELECT enrollment_id, learner_id, assigned_cohort, apply_date, status, CAST(exported_at AS TIMESTAMP) AS exported_at "
    "FROM applications WHERE NOT ends_with(apply_date, 'Z') AND apply_date <> 'NULL'"
)
BAD_COHORT_IDS_SQL = "SELECT cohort_code, cohort_id FROM cohorts WHERE lower(cohort_id) <> 'cohort#'"
UNBRACED_TRACKING_QUESTIONS_SQL = (
    "SELECT opportunity_id, tracking_questions FROM opportunities WHERE tracking_questions <> 'NULL' "
    "AND NOT (starts_with(tracking_questions, '{') AND ends_with(tracking_questions, '}'))"
)
BAD_CODE_LENGTHS_SQL = """
SELECT 'applications' AS table_name, 'assigned_cohort' AS column_name, assigned_cohort AS value, count(*) AS rows
  FROM applications WHERE length(assigned_cohort) <> 7 AND assigned_cohort <> 'NULL' GROUP BY assigned_cohort
UNION ALL SELECT 'opportunities', 'opportunity_code', opportunity_code, count(*) FROM opportunities
  WHERE length(opportunity_code) <> 7 GROUP BY opportunity_code
UNION ALL SELECT 'cohorts', 'cohort_code', cohort_code, count(*) FROM cohorts
  WHERE length(cohort_code) <> 7 GROUP BY cohort_code
"""
BAD_CODE_CHARACTERS_SQL = """
SELECT 'cohorts' AS table_name, 'cohort_code' AS column_name, cohort_code AS value FROM cohorts
  WHERE regexp_matches(cohort_code, '[^A-Za-z0-9_-]')
UNION ALL SELECT 'opportunities', 'opportunity_code', opportunity_code FROM opportunities
  WHERE regexp_matches(opportunity_code, '[^A-Za-z0-9_-]')
"""
BAD_BIRTH_DATE_SHAPES_SQL = """
SELECT birth_date, count(*) AS rows FROM portal_users
WHERE birth_date <> 'NULL' AND NOT regexp_full_match(birth_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND NOT regexp_full_match(birth_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
GROUP BY birth_date
"""
NON_DIGIT_EPOCHS_SQL = """
SELECT cohort_code, start_date, end_date, start_bad, end_bad FROM (
  SELECT *, coalesce(NOT regexp_full_match(start_date, '[0-9]+'), false) AS start_bad,
            coalesce(NOT regexp_full_match(end_date, '[0-9]+'), false) AS end_bad FROM cohorts)
WHERE start_bad OR end_bad
"""
INVALID_USER_UUIDS_SQL = (
    "SELECT user_id FROM portal_users WHERE user_id IS NULL OR NOT regexp_full_match(lower(user_id), "
    "'[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')"
)
NEGATIVE_CAMPAIGN_MEASURES_SQL = "SELECT * FROM ad_campaigns WHERE " + " OR ".join(
    f"coalesce(TRY_CAST(\"{c}\" AS DECIMAL(38,10)) < 0, false)" for c in CAMPAIGN_MEASURES
)
SEARCH_GENDER_LIKE_SQL = "SELECT user_id, gender FROM portal_users WHERE starts_with(gender, 'Don')"
SEARCH_CAMPAIGN_NAMES_SQL = (
    "SELECT ad_account_name, campaign_name, delivery_status, result_type FROM ad_campaigns "
    "WHERE regexp_matches(campaign_name, 'intern(ship)?', 'i')"
)
VALUE_FREQUENCIES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, count(*) AS rows FROM {t} GROUP BY \"{c}\""
    for t, c in PROFILED_COLUMNS
)
DISTINCT_STATE_SPELLINGS_SQL = """
SELECT state, upper(state) AS upper_form, count(*) OVER (PARTITION BY upper(state)) AS variants
FROM (SELECT DISTINCT state FROM portal_users)
"""
