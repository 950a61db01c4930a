"""Declared schemas of the raw exports and of the cleaned and master tables.

Raw exports are read with these all-text schemas (applications' export time is
the one typed column), never with schema inference, so fake nulls, padding and
malformed values survive for the checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S, True) for n in names])


USERS_COLUMNS = (
    "user_id", "email", "gender", "user_create_date", "user_last_modified_date",
    "birth_date", "city", "zipcode", "state",
)
LEARNERS_COLUMNS = ("learner_id", "country", "degree", "institution", "major")
APPLICATIONS_TEXT_COLUMNS = ("enrollment_id", "learner_id", "assigned_cohort", "apply_date", "status")
OPPORTUNITIES_COLUMNS = ("opportunity_id", "opportunity_name", "category", "opportunity_code", "tracking_questions")
COHORTS_COLUMNS = ("cohort_id", "cohort_code", "start_date", "end_date", "size")
CAMPAIGNS_COLUMNS = (
    "ad_account_name", "campaign_name", "delivery_status", "delivery_level", "reach", "outbound",
    "empty", "result_type", "result", "cost_per_result", "amount_spent_aed", "cost_per_link_click",
    "reporting_starts",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "portal_users": _text(*USERS_COLUMNS),
    "learner_profiles": _text(*LEARNERS_COLUMNS),
    "applications": T.StructType(
        [T.StructField(n, S, True) for n in APPLICATIONS_TEXT_COLUMNS]
        + [T.StructField("exported_at", T.TimestampType(), True)]
    ),
    "opportunities": _text(*OPPORTUNITIES_COLUMNS),
    "cohorts": _text(*COHORTS_COLUMNS),
    "ad_campaigns": _text(*CAMPAIGNS_COLUMNS),
    "profile_updates": _text(*USERS_COLUMNS),
}

# The six tables the raw audit covers, and the seven the scorecards cover.
AUDITED_TABLES = ("portal_users", "learner_profiles", "applications", "opportunities", "cohorts", "ad_campaigns")
ALL_RAW_TABLES = AUDITED_TABLES + ("profile_updates",)

# Header names of the advertising spreadsheet export, in column order; the
# seventh column's header is a single space.
CAMPAIGN_EXPORT_HEADER = (
    "Ad Account Name", "Campaign name", "Delivery status", "Delivery level", "Reach",
    "Outbound clicks", " ", "Result type", "Results", "Cost per result", "Amount spent (AED)",
    "CPC (cost per link click)", "Reporting starts",
)

CLEAN_USERS = T.StructType([
    T.StructField("user_id", S), T.StructField("email", S), T.StructField("gender", S),
    T.StructField("birth_date", T.DateType()), T.StructField("city", S), T.StructField("zipcode", S),
    T.StructField("state", S), T.StructField("user_create_date", T.TimestampType()),
    T.StructField("user_last_modified_date", T.TimestampType()),
])

MASTER = T.StructType([
    T.StructField("user_id", S), T.StructField("email", S), T.StructField("gender", S),
    T.StructField("birth_date", T.DateType()), T.StructField("city", S), T.StructField("state", S),
    T.StructField("country", S), T.StructField("degree", S), T.StructField("institution", S),
    T.StructField("major", S), T.StructField("opportunity_code", S), T.StructField("opportunity_name", S),
    T.StructField("category", S), T.StructField("tracking_questions", S),
    T.StructField("apply_date", T.TimestampType()), T.StructField("status", S),
    T.StructField("cohort_code", S), T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()), T.StructField("size", T.IntegerType()),
    T.StructField("user_created_date", T.TimestampType()),
    T.StructField("user_last_modified_date", T.TimestampType()),
])

MASTER_COLUMNS = tuple(f.name for f in MASTER.fields)
MASTER_KEY = ("user_id", "opportunity_code", "cohort_code")
