"""Post-load validation of the master: the check suite, the one-row quality
summary and the reconciliation of extracted against loaded rows.

Row-level checks are counted in the same grouping by key that finds repeated
keys, and the per-key partial counts are summed once more: one shuffle of
the master for the whole suite.  Applications that matched no parent are
those that the load's joins did not extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import rules as R
from quarry.operators.profile import quality_summary
from quarry.plans.cleaning import (
    CLEAN_APPLICATIONS_SQL,
    CLEAN_COHORTS_SQL,
    CLEAN_LEARNERS_SQL,
    CLEAN_OPPORTUNITIES_SQL,
    CLEAN_USERS_SQL,
    CleanTables,
)
from quarry.plans.master import MASTER_SQL, SmallSides, application_facts, current_master, people, run_master_etl
from quarry.schemas import MASTER_KEY
from quarry.session import prepare

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AS_OF_DATE = dt.date(2026, 1, 1)


def _row_rules(as_of: dt.datetime, as_of_date: dt.date) -> dict[str, F.Column]:
    return {
        "bad_user_id": R.uuid_v1_to_v5("user_id"),
        "null_key_part": F.col("user_id").isNull() | F.col("opportunity_code").isNull() | F.col("cohort_code").isNull(),
        "start_after_end": R.starts_after_ends("start_date", "end_date"),
        "future_date": F.coalesce(R.after_date("birth_date", as_of_date), F.lit(False))
        | F.coalesce(R.after_instant("apply_date", as_of), F.lit(False)),
        "missing_gender": F.col("gender").isNull(),
        "missing_city": F.col("city").isNull(),
        "missing_country": F.col("country").isNull(),
    }


def validate_master(master: DataFrame, as_of: dt.datetime = AS_OF, as_of_date: dt.date = AS_OF_DATE) -> DataFrame:
    """One violation count per named check (rows unless stated):
    bad_user_id, repeated_key (key groups with 2+ rows), null_key_part, start_after_end,
    future_date, missing_gender, missing_city, missing_country and bad_size (distinct
    (cohort_code, size) pairs with size NULL or at most 0)."""
    rules = _row_rules(as_of, as_of_date)
    per_key = master.groupBy(*MASTER_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.coalesce(r, F.lit(False))).alias(name) for name, r in rules.items()],
    )
    totals = per_key.agg(
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_key"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in rules],
    )
    names = ["bad_user_id", "repeated_key", *[n for n in rules if n != "bad_user_id"]]
    row_checks = totals.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("violations")) for n in names])).alias("e")
    ).select("e.check", "e.violations")
    bad_size = (
        master.where(R.not_positive("size")).select("cohort_code", "size").distinct()
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("bad_size").alias("check"), "violations")
    )
    return row_checks.unionByName(bad_size)


def master_quality_summary(master: DataFrame, as_of: dt.datetime = AS_OF, as_of_date: dt.date = AS_OF_DATE) -> DataFrame:
    """Exactly one row: total_rows, nulls_in_critical, duplicate_rows (key groups with 2+ rows),
    invalid_dates and future_dates (each row counted once); 0 over no rows."""
    rules = _row_rules(as_of, as_of_date)
    return quality_summary(master, MASTER_KEY, MASTER_KEY, ("start_date", "end_date"), rules["future_date"])


def reconcile_master_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows extracted by the load's joins before one row per key is kept (repeats included),
    their distinct keys, rows loaded into the stored master by a fresh load, and
    applications that matched no user, learner, opportunity or cohort."""
    t = CleanTables(spark, data_dir)
    small = SmallSides(t.opportunities, t.cohorts)
    facts = application_facts(t.applications, small)
    persons = people(t.users, t.learners).select("user_id")
    # Rows are counted per key before they meet the people, so a hot user is a few rows there.
    by_key = facts.groupBy(*MASTER_KEY).agg(F.count(F.lit(1)).alias("rows")).join(persons, "user_id")
    counts = by_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("extracted_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).first()
    # Users, opportunities and cohort codes are unique there, so an application is extracted once or not at all.
    dropped = t.applications.count() - counts["extracted_rows"]
    loaded = run_master_etl(spark, data_dir).count()
    return spark.createDataFrame(
        [(int(counts["extracted_rows"]), int(counts["distinct_keys"]), int(loaded), int(dropped),
          int(loaded) == int(counts["distinct_keys"]))],
        "extracted_rows long, distinct_keys long, loaded_rows long, dropped_applications long, matches boolean",
    )


def validate_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_master(current_master(spark, data_dir))


def master_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_quality_summary(current_master(spark, data_dir))


def reconcile_master_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_master_counts(prepare(spark), data_dir)


_M = f"WITH master AS ({MASTER_SQL})\n"
_UUID = "'[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'"
VALIDATE_MASTER_SQL = _M + f"""
SELECT 'bad_user_id' AS "check", count(*) FILTER (WHERE user_id IS NULL OR NOT regexp_full_match(lower(user_id), {_UUID})) AS violations FROM master
UNION ALL SELECT 'repeated_key', (SELECT count(*) FROM (SELECT 1 FROM master GROUP BY user_id, opportunity_code, cohort_code HAVING count(*) > 1))
UNION ALL SELECT 'null_key_part', count(*) FILTER (WHERE user_id IS NULL OR opportunity_code IS NULL OR cohort_code IS NULL) FROM master
UNION ALL SELECT 'start_after_end', count(*) FILTER (WHERE start_date > end_date) FROM master
UNION ALL SELECT 'future_date', count(*) FILTER (WHERE coalesce(birth_date > DATE '2026-01-01', false) OR coalesce(apply_date > TIMESTAMP '2026-01-01 00:00:00', false)) FROM master
UNION ALL SELECT 'missing_gender', count(*) FILTER (WHERE gender IS NULL) FROM master
UNION ALL SELECT 'missing_city', count(*) FILTER (WHERE city IS NULL) FROM master
UNION ALL SELECT 'missing_country', count(*) FILTER (WHERE country IS NULL) FROM master
UNION ALL SELECT 'bad_size', (SELECT count(*) FROM (SELECT DISTINCT cohort_code, size FROM master WHERE size IS NULL OR size <= 0))
"""
MASTER_QUALITY_SUMMARY_SQL = _M + """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE user_id IS NULL OR opportunity_code IS NULL OR cohort_code IS NULL) AS nulls_in_critical,
  (SELECT count(*) FROM (SELECT 1 FROM master GROUP BY user_id, opportunity_code, cohort_code HAVING count(*) > 1)) AS duplicate_rows,
  count(*) FILTER (WHERE start_date > end_date) AS invalid_dates,
  count(*) FILTER (WHERE coalesce(birth_date > DATE '2026-01-01', false) OR coalesce(apply_date > TIMESTAMP '2026-01-01 00:00:00', false)) AS future_dates
FROM master
"""

RECONCILE_MASTER_COUNTS_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL}),
l0 AS ({CLEAN_LEARNERS_SQL}),
p AS (SELECT DISTINCT l0.user_id FROM l0 JOIN u ON l0.user_id = u.user_id),
a AS ({CLEAN_APPLICATIONS_SQL}),
o AS ({CLEAN_OPPORTUNITIES_SQL}),
c AS (SELECT DISTINCT cohort_code FROM ({CLEAN_COHORTS_SQL})),
x AS (SELECT a.user_id, o.opportunity_code, c.cohort_code FROM a JOIN p ON a.user_id = p.user_id
      JOIN o ON a.learner_id = o.opportunity_id JOIN c ON a.assigned_cohort = c.cohort_code),
m AS ({MASTER_SQL})
SELECT (SELECT count(*) FROM x) AS extracted_rows,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, opportunity_code, cohort_code FROM x)) AS distinct_keys,
  (SELECT count(*) FROM m) AS loaded_rows,
  (SELECT count(*) FROM a) - (SELECT count(*) FROM a WHERE user_id IN (SELECT user_id FROM p)
     AND learner_id IN (SELECT opportunity_id FROM o) AND assigned_cohort IN (SELECT cohort_code FROM c)) AS dropped_applications,
  (SELECT count(*) FROM m) = (SELECT count(*) FROM (SELECT DISTINCT user_id, opportunity_code, cohort_code FROM x)) AS matches
"""
