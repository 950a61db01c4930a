"""Cohort checks and the cohort schedule, over the cleaned cohort list, plus the
future-date check across the dated columns of three tables.

Cohort exports may hold exact copies of a cohort's row; checks that report
"one row per cohort" remove those copies first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import rules as R
from quarry.functions.dates import iso_date_text, iso_millis_text
from quarry.operators.checks import violations
from quarry.operators.explore import top_k
from quarry.plans.cleaning import CLEAN_APPLICATIONS_SQL, CLEAN_COHORTS_SQL, CLEAN_USERS_SQL, CleanTables

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AS_OF_DATE = dt.date(2026, 1, 1)
EPOCH_FLOOR = dt.date(1970, 1, 1)


def largest_cohorts(cohorts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest cohorts by declared size, NULL sizes first, ties by cohort_code; numbered 1..k."""
    order = [F.col("size").desc_nulls_first(), F.col("cohort_code").asc_nulls_first()]
    top = top_k(cohorts.select("cohort_code", "size"), order, k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "cohort_code", "size")


def non_positive_sizes(cohorts: DataFrame) -> DataFrame:
    return violations(cohorts, R.not_positive("size")).select("cohort_code", "size").distinct()


def date_order_violations(cohorts: DataFrame) -> DataFrame:
    bad = violations(cohorts, R.starts_after_ends("start_date", "end_date"))
    return bad.select(
        "cohort_code", "start_date", "end_date", F.datediff("start_date", "end_date").alias("days_reversed")
    ).distinct()


def dates_before(cohorts: DataFrame, floor: dt.date = EPOCH_FLOOR) -> DataFrame:
    rule = F.coalesce(R.before_date("start_date", floor), F.lit(False)) | F.coalesce(R.before_date("end_date", floor), F.lit(False))
    return cohorts.where(rule).select("cohort_code", "start_date", "end_date").distinct()


def schedule_load(cohorts: DataFrame) -> DataFrame:
    """Per calendar month: cohorts running in it and the positive seats they offer.

    Each cohort is expanded to the months it touches (a bounded range per row),
    then months are counted with partial aggregation.
    """
    valid = cohorts.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date"))
    ).dropDuplicates()
    months = valid.select(
        F.explode(
            F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
        F.when(F.col("size") > 0, F.col("size")).alias("seats"),
    )
    return months.groupBy("month").agg(
        F.count(F.lit(1)).alias("cohorts"), F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("seats")
    )


def future_dated_rows(tables: CleanTables, as_of: dt.datetime = AS_OF, as_of_date: dt.date = AS_OF_DATE) -> DataFrame:
    """Per checked column: rows dated after the as-of point and the latest such value as ISO text."""
    checks = [
        ("portal_users", "birth_date", tables.users, F.col("birth_date") > F.lit(as_of_date), iso_date_text),
        ("applications", "apply_date", tables.applications, F.col("apply_date") > F.lit(as_of), iso_millis_text),
        ("cohorts", "start_date", tables.cohorts, F.col("start_date") > F.lit(as_of_date), iso_date_text),
        ("cohorts", "end_date", tables.cohorts, F.col("end_date") > F.lit(as_of_date), iso_date_text),
    ]
    parts = []
    for table, column, df, rule, fmt in checks:
        one = df.agg(
            F.count_if(F.coalesce(rule, F.lit(False))).cast("long").alias("future_rows"),
            F.max(F.when(rule, F.col(column))).alias("latest_value"),
        )
        parts.append(
            one.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "future_rows",
                fmt("latest_value").alias("latest"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def largest_cohorts_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_cohorts(CleanTables(spark, data_dir).cohorts, 10)


def non_positive_cohort_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_positive_sizes(CleanTables(spark, data_dir).cohorts)


def cohort_date_order_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_order_violations(CleanTables(spark, data_dir).cohorts)


def cohort_dates_before_1970_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dates_before(CleanTables(spark, data_dir).cohorts, EPOCH_FLOOR)


def cohort_schedule_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_load(CleanTables(spark, data_dir).cohorts)


def future_dated_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return future_dated_rows(CleanTables(spark, data_dir))


_C = f"WITH c AS ({CLEAN_COHORTS_SQL})\n"
LARGEST_COHORTS_TOP10_SQL = _C + (
    "SELECT CAST(row_number() OVER (ORDER BY size DESC NULLS FIRST, cohort_code ASC NULLS FIRST) AS INTEGER) AS position, "
    "cohort_code, size FROM c ORDER BY size DESC NULLS FIRST, cohort_code ASC NULLS FIRST LIMIT 10"
)
NON_POSITIVE_COHORT_SIZES_SQL = _C + "SELECT DISTINCT cohort_code, size FROM c WHERE size IS NULL OR size <= 0"
COHORT_DATE_ORDER_VIOLATIONS_SQL = _C + (
    "SELECT DISTINCT cohort_code, start_date, end_date, CAST(start_date - end_date AS INTEGER) AS days_reversed "
    "FROM c WHERE start_date > end_date"
)
COHORT_DATES_BEFORE_1970_SQL = _C + (
    "SELECT DISTINCT cohort_code, start_date, end_date FROM c "
    "WHERE start_date < DATE '1970-01-01' OR end_date < DATE '1970-01-01'"
)
COHORT_SCHEDULE_LOAD_SQL = _C + """
SELECT CAST(m AS DATE) AS month, count(*) AS cohorts, CAST(coalesce(sum(CASE WHEN size > 0 THEN size END), 0) AS BIGINT) AS seats
FROM (SELECT DISTINCT * FROM c WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date) v,
     unnest(generate_series(date_trunc('month', v.start_date), date_trunc('month', v.end_date), INTERVAL 1 MONTH)) AS t(m)
GROUP BY 1
"""
FUTURE_DATED_ROWS_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL}), a AS ({CLEAN_APPLICATIONS_SQL}), c AS ({CLEAN_COHORTS_SQL})
SELECT 'portal_users' AS table_name, 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date > DATE '2026-01-01') AS future_rows,
  strftime(max(birth_date) FILTER (WHERE birth_date > DATE '2026-01-01'), '%Y-%m-%d') AS latest FROM u
UNION ALL SELECT 'applications', 'apply_date', count(*) FILTER (WHERE apply_date > TIMESTAMP '2026-01-01 00:00:00'),
  strftime(max(apply_date) FILTER (WHERE apply_date > TIMESTAMP '2026-01-01 00:00:00'), '%Y-%m-%dT%H:%M:%S.%gZ') FROM a
UNION ALL SELECT 'cohorts', 'start_date', count(*) FILTER (WHERE start_date > DATE '2026-01-01'),
  strftime(max(start_date) FILTER (WHERE start_date > DATE '2026-01-01'), '%Y-%m-%d') FROM c
UNION ALL SELECT 'cohorts', 'end_date', count(*) FILTER (WHERE end_date > DATE '2026-01-01'),
  strftime(max(end_date) FILTER (WHERE end_date > DATE '2026-01-01'), '%Y-%m-%d') FROM c
"""
